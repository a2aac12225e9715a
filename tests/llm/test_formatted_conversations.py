from __future__ import annotations

from shoplens.llm.queries import formatted_conversations


def test_conversation_without_id_keeps_none(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame(
        [(1, 1, "user", "Hello"), (1, 2, "assistant", "Good day"), (None, 1, "user", "Anyone?")],
        "conv_id long, turn int, role string, text string")
    out = formatted_conversations(turns).select("conv_id", "n_turns").collect()
    assert {tuple(r) for r in out} == {(1, 2), (None, 1)} and len(out) == 2
