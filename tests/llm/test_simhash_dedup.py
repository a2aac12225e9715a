from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from shoplens.llm import simhash_dedup
from shoplens.llm.components import components
from tests.llm.conftest import ODD_ROWS


def plain_simhash(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows: list[tuple[int, str]], max_bits: int = 3) -> dict[int, int]:
    root = {i: i for i, _ in rows}
    prints = {i: plain_simhash(t) for i, t in rows}

    def find(i):
        return i if root[i] == i else find(root[i])
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in root}


def test_every_close_pair_meets_under_some_mask():
    masks = simhash_dedup.covering_masks(3)
    assert len(masks) == 15
    for bits in combinations(range(64), 3):
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


def test_groups_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    got = simhash_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_groups(rows)
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == {i: plain_simhash(t) for i, t in rows}


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK", 5)
    draw = random.Random(1)
    values = sorted({sum(1 << b for b in draw.sample(range(20), 4)) for _ in range(60)})
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"))
    got = {r["node"]: r["root"] for r in components(links).collect()}
    left = dict.fromkeys(values)
    expected = {}
    for v in values:  # each group is reached from its smallest member
        if v in left:
            queue = [v]
            del left[v]
            while queue:
                at = queue.pop()
                expected[at] = v
                near = [x for x in left if (x ^ at).bit_count() <= 3]
                queue += near
                for x in near:
                    del left[x]
    assert {v: got.get(v, v) for v in values} == expected


def test_linked_groups_follow_chains():
    values = np.array([0, 0b111, 0b111111, 0xFF << 40], np.uint64)
    assert simhash_dedup.linked_groups(values, 3).tolist() == [0, 0, 0, 3]


def test_odd_rows(documents):
    docs = documents(ODD_ROWS)
    got = sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"])
                 for r in simhash_dedup.near_duplicates(docs).collect())
    assert len(got) == len(ODD_ROWS)
    assert [g for g in got if g[0] in "123"] == [("1", 0, 1), ("2", 0, 1), ("3", 0, 1)]
    kept = simhash_dedup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "4", "5", "6", "6", "6", "None"]
    assert simhash_dedup.near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).selectExpr("id as a", "id + 1 as b")
    assert {tuple(r) for r in components(links).collect()} == {(i, 1) for i in range(2, 41)}
