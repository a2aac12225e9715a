from __future__ import annotations

import hashlib
import random

import pytest

from shoplens.llm import prefix_trie, queries

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every prefix of every conversation, looked at one by one."""
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, list[tuple]] = {node: [] for node in nodes}
    for node in nodes:
        if node:
            children[node[:-1]].append(node)

    def leaves(node: tuple) -> int:
        return sum(map(leaves, children[node])) or 1

    def saved(node: tuple) -> int:
        own = (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return own + sum(map(saved, children[node]))

    def ends(node: tuple) -> str:
        ids = sorted(c for c, turns in conversations.items() if tuple(turns) == node)
        return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return {(min(convs), len(node), min(nodes[node[:-1]]) if node else None, len(convs), len(children[node]),
             leaves(node), saved(node), ends(node)) for node, convs in nodes.items()}


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations of few different turns, so that many begin alike; some have no turns."""
    draw = random.Random(8)
    turns = [("user", "hi"), ("user", "größer"), ("assistant", "hi"), ("", ""), ("u", "serhi")]
    out = {draw.randrange(-5000, 5000): draw.choices(turns, (9, 2, 2, 1, 1), k=draw.randrange(6)) for _ in range(300)}
    return out | {9000 + i: turns[:3] for i in range(1500)} | {20000: turns * 40, 20001: turns * 40 + turns[:1]}


def test_equals_looking_at_every_prefix(spark, conversations):
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = queries.conversation_prefixes(spark.createDataFrame(rows, SCHEMA), ids)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                           "ends_sha256"]
    assert len(got.collect()) == got.count()
    assert {tuple(r) for r in got.collect()} == expected(conversations)


def test_end_lists_are_split_and_in_order(spark, conversations):
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    lists = prefix_trie.end_lists(prefix_trie.collapse(spark.createDataFrame(rows, SCHEMA))).collect()
    for turns in (conversations[9000], conversations[20000]):
        same = sorted(c for c in conversations if conversations[c] == turns)
        parts = sorted((r["part"], r["conv_ids"]) for r in lists if r["sequence"] == same[0])
        assert sum((ids for _, ids in parts), []) == same
        assert all(len(ids) <= 1024 for _, ids in parts)


def test_missing_values_repeated_rows_and_no_rows(spark):
    rows = [(None, 0, "user", "lost"), (1, None, "user", "first"), (1, 0, "user", "second"), (2, 0, "user", "first"),
            (2, 1, "user", "second"), (3, 0, "user", "first"), (3, 0, "user", "first")]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = turns.select("conv_id").distinct()
    got = queries.conversation_prefixes(turns, ids)
    first, second = ("user", "first"), ("user", "second")
    assert {tuple(r) for r in got.collect()} == expected({1: [first, second], 2: [first, second], 3: [first, first]})
    assert queries.conversation_prefixes(turns.limit(0), ids.limit(0)).count() == 0
