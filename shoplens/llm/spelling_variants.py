"""Spelling variants of the words of a corpus, found through Bloom filters of its vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import LOWER, UPPER, saved

U64 = np.uint64
#: Runs of letters: a-z, A-Z and the Latin-1 range from À to ÿ, as a Java pattern.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Multipliers of the words' hashes.
FIRST, SECOND = U64(0x9E3779B97F4A7C15), U64(0xD1342543DE82EF95)
#: Words of one filter, and words for each of its 64-bit blocks: of the edits that
#: are no words, one in some hundreds passes.
SHARD_WORDS, BLOCK_WORDS = 1 << 19, 2
#: Filters that are sent to every task at a time: 64 MB at most.
SHARDS_AT_A_TIME = 32
#: Edits that a task holds at a time.
EDITS_AT_A_TIME = 1 << 20


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5, pattern: str = LETTERS,
                text_column: str = "text") -> DataFrame:
    """word and n, how often it occurs in all texts, for words that are long and frequent enough.

    Words are the longest runs that ``pattern`` matches, with A-Z in lower case.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text_column, F.lit(pattern), 0)).alias("run"))
    counts = runs.where(F.length("run") >= min_length).groupBy("run").agg(F.count("*").alias("n"))
    return counts.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _powers(length: int) -> np.ndarray:
    """What the characters of a word of ``length`` characters count for in its hash."""
    powers = np.full(length, FIRST)
    powers[-1:] = 1
    return np.cumprod(powers[::-1], dtype=U64)[::-1]


def _codes(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row a word."""
    raw = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(raw, "<u4").reshape(len(words), length).astype(U64) + U64(1)


def _probe(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the hash of a word: the filter's part it belongs to, its block there and its five bits."""
    mixed = (hashes ^ hashes >> U64(32)) * SECOND
    mixed ^= mixed >> U64(29)
    bits = np.zeros_like(mixed)
    for i in range(5):
        bits |= U64(1) << (mixed >> U64(6 * i) & U64(63))
    return mixed >> U64(30) & U64(0xFFFF), mixed >> U64(46), bits


def vocabulary_filters(words: DataFrame) -> DataFrame:
    """Blocked Bloom filters of the column word: length, parts, part, filter (binary).

    There is one for each word length, or as many parts as keep each below about
    :data:`SHARD_WORDS` words; a word's hash says which part it is in.
    """
    sizes = words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).withColumn(
        "parts", F.ceil(F.col("n") / SHARD_WORDS).cast("int"))
    sizes = sizes.select("length", "parts", F.ceil(F.col("n") / F.col("parts") / BLOCK_WORDS).cast("int").alias("size"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (length, parts, size), group in batch.groupby(["length", "parts", "size"]):
                part, block, bits = _probe(_codes(list(group["word"]), length) @ _powers(length))
                yield pd.DataFrame({"length": length, "parts": parts, "size": size,
                                    "part": (part % U64(parts)).astype(np.int32),
                                    "block": (block % U64(size)).astype(np.int32), "bits": bits.view(np.int64)})

    rows = words.withColumn("length", F.length("word")).join(sizes, "length").select(*sizes.columns, "word")
    filled = rows.mapInPandas(hashed, "length int, parts int, size int, part int, block int, bits long").groupBy(
        "length", "parts", "size", "part", "block").agg(F.bit_or("bits").alias("bits"))

    @F.pandas_udf("binary")
    def table(size: pd.Series, block: pd.Series, bits: pd.Series) -> pd.Series:
        out = [np.zeros(n, np.int64) for n in size]
        for row, at, values in zip(out, block, bits):
            row[at] = values
        return pd.Series([row.tobytes() for row in out])

    return filled.groupBy("length", "parts", "size", "part").agg(
        F.collect_list("block").alias("block"), F.collect_list("bits").alias("bits")).select(
        "length", "parts", "part", table("size", "block", "bits").alias("filter"))


def _hits(hashes: np.ndarray, parts: int, filters: dict[int, np.ndarray]) -> np.ndarray:
    """Which hashes pass the filter of the part they belong to, if it is among ``filters``."""
    part, block, bits = _probe(hashes)
    found = np.zeros(hashes.shape, bool)
    for number, table in filters.items():
        mine = part % U64(parts) == U64(number)
        found[mine] = table[block[mine] % U64(len(table))] & bits[mine] == bits[mine]
    return found


def edits_in_filters(words: list[str], alphabet: np.ndarray,
                     filters: dict[int, tuple[int, dict[int, np.ndarray]]]) -> Iterator[tuple[str, str]]:
    """Pairs of a word and an edit of it that passes the filters; ``words`` have one length.

    Edits are the word without one character, and with one replaced by a later one of the
    ``alphabet``: each pair of near words is made once, from one of the two.
    """
    length = len(words[0])
    codes, powers = _codes(words, length), _powers(length)
    terms = codes * powers
    if length - 1 in filters:
        before = np.cumsum(terms, axis=1, dtype=U64) - terms
        after = terms.sum(axis=1, dtype=U64)[:, None] - before - terms
        # Characters before the gap lose one power.
        shorter = before * U64(pow(int(FIRST), -1, 1 << 64)) + after
        for word, at in zip(*np.nonzero(_hits(shorter, *filters[length - 1]))):
            yield words[word], words[word][:at] + words[word][at + 1:]
    if length in filters:
        whole, letters = terms.sum(axis=1, dtype=U64), alphabet.astype(U64) + U64(1)
        for at in range(length):
            changed = (whole - terms[:, at])[:, None] + letters * powers[at]
            found = _hits(changed, *filters[length]) & (letters > codes[:, at, None])
            for word, letter in zip(*np.nonzero(found)):
                yield words[word], words[word][:at] + chr(alphabet[letter]) + words[word][at + 1:]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near, n, near_n), each in both orders, that differ by one character.

    ``words`` holds word, without repeats or nulls, and n. Every edit of a word is looked up
    in Bloom filters of the vocabulary; those that pass are joined with the vocabulary itself.
    Filters go to the tasks :data:`SHARDS_AT_A_TIME` at a time, however many there are.
    """
    spark = words.sparkSession
    filters = saved(vocabulary_filters(words))
    shards = [tuple(r) for r in filters.select("length", "parts", "part").orderBy("length", "part").collect()]
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct().where("c != ''")
    alphabet = np.array(sorted(ord(r["c"]) for r in letters.collect()), np.uint32)
    found = None
    for start in range(0, len(shards), SHARDS_AT_A_TIME):
        wave = shards[start:start + SHARDS_AT_A_TIME]
        lengths = sorted({length for length, _, _ in wave})
        chosen = filters.where(F.concat_ws(":", "length", "part").isin([f"{length}:{part}" for length, _, part in wave]))
        tables: dict[int, tuple[int, dict[int, bytes]]] = {}
        for row in chosen.collect():
            tables.setdefault(row["length"], (row["parts"], {}))[1][row["part"]] = bytes(row["filter"])
        sent = spark.sparkContext.broadcast(tables)

        def probe(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            filled = {length: (parts, {p: np.frombuffer(t, U64) for p, t in shard.items()})
                      for length, (parts, shard) in sent.value.items()}
            for batch in batches:
                for length, group in batch.groupby(batch["word"].str.len())["word"]:
                    step = max(EDITS_AT_A_TIME // (length + len(alphabet)), 1)
                    for at in range(0, len(group), step):
                        pairs = list(edits_in_filters(list(group[at:at + step]), alphabet, filled))
                        yield pd.DataFrame(pairs, columns=["word", "near"], dtype=object)

        near_lengths = {length + longer for length in lengths for longer in (0, 1)}
        edits = words.where(F.length("word").isin(near_lengths)).select("word").mapInPandas(
            probe, "word string, near string").distinct()
        found = edits if found is None else found.union(edits)
    if found is None:
        found = words.select("word", F.col("word").alias("near"))
    pairs = (found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
             .join(words, "word").select("word", "near", "n", "near_n"))
    return pairs.union(pairs.select("near", "word", "near_n", "n"))


def spelling_variants(words: DataFrame, dominance: int = 5) -> DataFrame:
    """Each word with the much more frequent word that it is probably a variant of.

    ``words`` holds word and n. Two words are near if one inserted, deleted or replaced
    character turns one into the other. A word's form is its most frequent near word (of
    equal ones the first by code points) if that occurs at least ``dominance`` times as often
    as the word, else null. Returns word, form, root, the word at which following the forms
    ends, n, n_near, how many near words there are, and form_n.

    Null words are left out, and rows with one word count as one with the sum of their n.
    """
    words = saved(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    best = saved(near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")))
    forms = best.where(-F.col("best.col1") >= dominance * F.col("n")).select(
        "word", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    # Every step looks twice as far ahead; counts grow along the way, so it ends.
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return (words.join(best.select("word", "n_near"), "word", "left").join(forms, "word", "left")
            .join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
