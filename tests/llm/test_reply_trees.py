from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from shoplens.llm import queries, reply_trees

# Made-up texts that imitate control strings, backslashes and escapes of them.
TEXTS = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user<|im_sep|>", "a\\b\\\\<\\/s>", "<<SYS>>x<</SYS>>",
         None, "", "[INST", "tail\\", "é \U0001f600 <s>\n"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_are_read_back_as_they_were(spark):
    rows = [(i // 4, i % 4, ("user", "assistant", None, "<|im_sep|>")[i % 4], TEXTS[i % len(TEXTS)]) for i in range(36)]
    rows += [(100, None, "assistant", "no turn"), (100, 1, "user", "twice"), (100, 1, "user", "twice")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit(1))
    got = {r["conv_id"]: r for r in queries.formatted_conversations(table).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), digest(learned))
        assert r["formatted"].count("<|im_start|>") == len(turns) and "[INST]" not in r["formatted"]
    assert queries.formatted_conversations(table.limit(0)).count() == 0


def test_best_branch_of_each_tree(spark):
    # 1 - 2 - 3 and 1 - 4 - 5 - 6; 7 stands alone; 8 and 9 reply to each other; 10's parent is gone.
    nodes = spark.createDataFrame(
        [(1, None, 0.0), (2, 1, 1.0), (3, 2, 2.0), (4, 1, 3.0), (5, 4, 3.0), (6, 5, None), (7, None, None),
         (8, 9, 1.0), (9, 8, 1.0), (10, 99, 1.0), (None, 1, 9.0)], "node long, parent long, score double")
    got = sorted(map(tuple, reply_trees.branches(nodes).collect()))
    assert got == [(1, 6, 1, 1), (1, 6, 4, 2), (1, 6, 5, 3), (1, 6, 6, 4), (7, 7, 7, 1), (10, 10, 10, 1)]
    both = reply_trees.branches(nodes, per_tree=2).where("root = 1").select("leaf").distinct().collect()
    assert {r[0] for r in both} == {3, 6}


def test_a_long_thread(spark):
    chain = spark.range(1, 301).selectExpr("id as node", "nullif(id - 1, 0) as parent", "0D as score")
    got = reply_trees.branches(chain)
    assert got.agg(F.count("*"), F.max("depth"), F.min("leaf")).first() == (300, 300, 300)
