"""Near-duplicate documents by SimHash and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved
from shoplens.llm.components import components

BITS = 64
#: Shingles that are hashed before their bits are added up, and distinct
#: fingerprints of one bucket that are compared at a time: both bound memory.
SHINGLES_AT_A_TIME = 1 << 15
BLOCK = 2048


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of the words of ``text``.

    A-Z are lower-cased, words lie between ASCII white space, and every run of
    ``shingle_words`` words, repeats included, is hashed with XXH64 (seed 42).
    Texts with fewer words are one shingle; without any word the result is 0.
    A bit is 1 if it is set in more than half of the hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    n = len(words) - shingle_words + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, SHINGLES_AT_A_TIME):
        part = words[start:min(start + SHINGLES_AT_A_TIME, n) + shingle_words - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int = 3) -> Column:
    """:func:`simhash` of a text column, as a (signed) long."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], "u8").view("i8"))
    return fingerprints(text)


def covering_masks(radius: int) -> list[int]:
    """Masks of which one keeps none of any ``radius`` bits.

    Bit i gets a non-zero vector m(i) over GF(2) with radius + 1 components; the
    mask of v keeps the bits with m(i)*v = 1. For any ``radius`` bits some v
    that isn't zero has m(i)*v = 0 for all of them, so two fingerprints that
    differ in these bits only are equal under that mask.
    """
    top = 2 ** (radius + 1)
    vectors = [i % (top - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2)
            for v in range(1, top)]


def linked_groups(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the unsigned ``values`` the index of a member of its group.

    Groups are what links of ``max_bits`` or fewer differing bits connect. Each
    value is compared only with those not reached yet, so a dense group takes
    few passes, and nothing is kept per pair.
    """
    root = np.full(len(values), -1)
    left = np.arange(len(values))
    while len(left):
        seed, left = left[0], left[1:]
        root[seed], queue = seed, [seed]
        while queue and len(left):
            near = np.bitwise_count(values[left] ^ values[queue.pop()]) <= max_bits
            root[left[near]] = seed
            queue.extend(left[near])
            left = left[~near]
    return root


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits.

    ``fingerprints`` has one long column, fp, without repeats. Every pair within
    the distance meets in a bucket of some covering mask. Buckets are cut into
    blocks of about :data:`BLOCK` fingerprints and compared block by block, so no
    task holds a whole large bucket, and each comparison returns at most one link
    for each fingerprint: enough to connect what belongs together.
    """
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in covering_masks(max_bits)]
    keys = fingerprints.select("fp", F.posexplode(F.array(
        *(F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in masks))).alias("mask", "key"))
    shared = keys.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = (keys.join(shared, ["mask", "key"])
              .withColumn("block", F.pmod(F.xxhash64("fp"), F.ceil(F.col("n") / BLOCK)))
              .groupBy("mask", "key", "block").agg(F.collect_list("fp").alias("fps")))
    blocks = saved(blocks)
    pairs = blocks.alias("x").join(
        blocks.alias("y"), (F.col("x.mask") == F.col("y.mask")) & (F.col("x.key") == F.col("y.key"))
        & (F.col("x.block") <= F.col("y.block"))).select(
        F.col("x.fps").alias("left"), F.when(F.col("x.block") < F.col("y.block"),
                                             F.col("y.fps")).alias("right"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                both = np.asarray(left if right is None else np.concatenate([left, right]), "i8")
                root = linked_groups(both.view("u8"), max_bits)
                moved = root != np.arange(len(both))
                yield pd.DataFrame({"a": both[moved], "b": both[root[moved]]})

    return pairs.mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked if their :func:`simhash` fingerprints differ in
    ``max_bits`` or fewer bits; groups are what links connect. Returns one row
    for each row of ``docs``: the id, fingerprint (long) and component_id, the
    smallest id in the group. Null and empty texts have fingerprint 0 and are
    linked like any other; rows with a null id get a component_id if a member of
    their group has an id. Equal fingerprints are compared once, however many
    documents share them.
    """
    marked = saved(docs.select(F.col(id_column).alias("doc_id"),
                               simhash_column(F.col(text_column), shingle_words).alias("fp")))
    first = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(fingerprint_links(first.select("fp"), max_bits))
    first = first.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    lowest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = first.join(lowest, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        F.col("doc_id").alias(id_column), F.col("fp").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates.

    The document with the smallest id stays. Rows that share an id stay or go
    together, and rows without an id stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits, id_column, text_column)
    others = groups.where(F.col(id_column) != F.col("component_id")).select(
        F.col(id_column).alias("_other")).distinct()
    return docs.join(others, docs[id_column] == others["_other"], "left_anti")
