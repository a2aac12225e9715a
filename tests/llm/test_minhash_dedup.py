from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import minhash_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)}


def expected(rows: list[tuple[int, str | None]], size: int, percent: int) -> set[tuple[int, int, int]]:
    """Every pair compared."""
    sets = {i: word_set(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    """Made-up texts: families of edited copies of very different sizes and odd rows."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Äther", "STRASSE", " x"]
    out: list[tuple[int, str | None]] = [
        (1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one "), (6, "one two"), (7, "ONE\ttwo"), (8, "äther"),
        (9, "ÄTHER"), (10, "a b c d e f"), (11, "a b c d e f g"), (12, "a b a b a b"), (13, "b a b"), (-4, "one two")]
    for copies, size in ((60, 40), (5, 6), (25, 300), (2, 3000), (12, 15)):
        base = draw.choices(words, k=size)
        for _ in range(copies):
            text = [draw.choice(words) if draw.random() < draw.choice((0, 0.03, 0.08)) else w for w in base]
            out.append((100 + len(out) * 7, " ".join(text)))
    draw.shuffle(out)
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_equals_comparing_every_pair(spark, rows, size):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("extra"))
    got = minhash_dedup.near_duplicates(docs, shingle_words=size)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert {tuple(r) for r in got.collect()} == expected(rows, size, 80)


def test_blocks_give_the_same_groups(spark, rows, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_SETS", 7)
    monkeypatch.setattr(minhash_dedup, "BLOCK_CHARACTERS", 2000)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = minhash_dedup.near_duplicates(docs, shingle_words=2)
    assert {tuple(r) for r in got.collect()} == expected(rows, 2, 80)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (3, "x y z"), (9, "A B C"), (8, "x y z"), (7, None)]
    docs = spark.createDataFrame(rows, "key int, body string")
    got = minhash_dedup.near_duplicates(docs, shingle_words=2, id_column="key", text_column="body")
    assert sorted(map(tuple, got.collect()), key=str) == [
        (3, 2, 3), (3, 2, 3), (3, 2, 3), (7, 0, 7), (8, 2, 3), (9, 2, 3), (None, 2, None)]
    assert minhash_dedup.near_duplicates(docs.limit(0), id_column="key", text_column="body").count() == 0
