from __future__ import annotations

import random
import re

from shoplens.llm import substring_dedup
from tests.llm.conftest import ODD_ROWS


def plain_removal(rows, window=50):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, w in words:
        for s in range(len(w) - window + 1):
            if i is not None:
                run = tuple(w[s:s + window])
                first[run] = min(first.get(run, i), i)
    out = []
    for i, w in words:
        gone = set()
        for s in range(len(w) - window + 1):
            if i is not None and first[tuple(w[s:s + window])] < i:
                gone.update(range(s, s + window))
        out.append((str(i), len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)


def removed(df):
    return sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["text"])
                  for r in substring_dedup.drop_repeated_passages(df).collect())


def test_cover_holds_every_difference():
    cover, period = substring_dedup.COVER, substring_dedup.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_equals_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    expected = plain_removal([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert removed(docs) == expected
    assert any(r[2] for r in expected)


def test_shared_passages_at_all_distances(documents):
    draw = random.Random(4)

    def fresh(n):
        return [f"w{draw.random()}" for _ in range(n)]
    passage, rows = fresh(50), []
    for i in range(35):
        rows.append((i + 10, " ".join(fresh(i) + passage[:50 - (i == 7)] + fresh(3))))
    rows += ODD_ROWS + [(100, "a " * 300), (101, "a " * 60), (102, "a " * 49), (None, rows[0][1])]
    assert removed(documents(rows)) == plain_removal(rows)
    assert removed(documents([])) == []


def test_windows_are_hashed_once(documents, capsys):
    text = " ".join(f"w{i}" for i in range(80))
    found = substring_dedup.repeated_windows(documents([(1, text), (2, f"new {text}")]))
    found.explain()
    assert capsys.readouterr().out.count("MapInPandas") == 1
    assert sorted(found.collect()[0]["starts"]) == list(range(1, 32))
