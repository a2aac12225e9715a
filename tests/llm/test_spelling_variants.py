from __future__ import annotations

import random

import pytest

from shoplens.llm import spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words: dict[str, int], dominance: int = 5) -> set[tuple]:
    """Every pair of words compared."""
    form, count = {}, {}
    for word, n in words.items():
        around = sorted((-words[w], w) for w in words if near(word, w))
        count[word] = len(around)
        form[word] = around[0][1] if around and -around[0][0] >= dominance * n else None

    def root(word: str) -> str:
        return word if form[word] is None else root(form[word])
    return {(w, form[w], root(w), n, count[w], words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def words() -> dict[str, int]:
    """Made-up words with few letters, so that many are near each other."""
    draw, out = random.Random(3), {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaab": 5000, "aaaabab": 125}
    for _ in range(700):
        size = draw.choice((1, 2, 6, 6, 7, 8, 13))
        out["".join(draw.choices("abcé\U0001f600", k=size))] = draw.choice((1, 5, 5, 25, 30, 200, 1000))
    return out


def table(spark, words):
    return spark.createDataFrame(list(words.items()), "word string, n long")


def test_equals_comparing_every_pair(spark, words):
    got = spelling_variants.spelling_variants(table(spark, words))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == expected(words)


def test_split_filters_sent_in_turns_find_the_same(spark, words, monkeypatch):
    monkeypatch.setattr(spelling_variants, "SHARD_WORDS", 40)
    monkeypatch.setattr(spelling_variants, "SHARDS_AT_A_TIME", 5)
    monkeypatch.setattr(spelling_variants, "EDITS_AT_A_TIME", 100)
    got = spelling_variants.spelling_variants(table(spark, words))
    assert {tuple(r) for r in got.collect()} == expected(words)


def test_filters_sort_out_most_edits(spark, words):
    filters = {r["length"]: r for r in spelling_variants.vocabulary_filters(table(spark, words)).collect()}
    assert sorted(filters) == sorted({len(w) for w in words})
    assert all(r["parts"] == 1 and len(r["filter"]) <= 8 * len(words) for r in filters.values())


def test_repeated_and_missing_words(spark):
    rows = [("colour", 3), ("colour", 7), ("color", 50), (None, 9), ("", 1), ("x", 1)]
    got = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    assert {tuple(r) for r in got.collect()} == {
        ("colour", "color", "color", 10, 1, 50), ("color", None, "color", 50, 1, None),
        ("", None, "", 1, 1, None), ("x", None, "x", 1, 1, None)}
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts(spark):
    rows = [(1, "Straße STRASSE strasse, ÉTOILE étoile!", "x"), (2, None, "x"), (3, "", None), (4, "strasse1strasse ab ab ab", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = spelling_variants.word_counts(docs, min_length=6, min_count=1)
    assert {tuple(r) for r in got.collect()} == {("straße", 1), ("strasse", 4), ("Étoile", 1), ("étoile", 1)}
    assert {tuple(r) for r in spelling_variants.word_counts(docs, min_length=2, min_count=3).collect()} == {
        ("strasse", 4), ("ab", 3)}
