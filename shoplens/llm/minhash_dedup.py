"""Near-duplicate documents by MinHash, with table keys made of pairs of shorter keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import maybe_broadcast, saved
from shoplens.llm.components import components
from shoplens.llm.substring_dedup import FIRST, SECOND, RollingHash, Words, packed, unpacked

U64 = np.uint64
#: MinHash values of a short key, short keys of a collection, and pairs of collections.
#: A table's key is one short key of each collection of a pair, so GROUPS * KEYS ** 2 = 80
#: tables need 120 MinHash values, a quarter of what separate keys would take. Two sets
#: with similarity 0.8 miss each other in all tables with a chance of 2 in 100,000.
VALUES, KEYS, GROUPS = 3, 4, 5
HASHES = 2 * GROUPS * KEYS * VALUES
#: Sets of one bucket, and characters of one group's texts, that a task compares at a time.
BLOCK_SETS, BLOCK_CHARACTERS = 2048, 5_000_000
#: Documents with a likely partner up to which their ids are sent to every task (about 50 MB).
BROADCAST_ROWS = 2_000_000
_ODD, _XOR = np.random.default_rng(11).integers(0, 1 << 64, (2, HASHES), U64)
_ODD |= U64(1)


def shingles(text: str | None, size: int, rolling: RollingHash) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, A-Z in lower case, in order of value.

    A text with fewer words is one run; without words there is none.
    """
    words = Words((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
    return np.unique(rolling.runs(words, min(size, len(words.starts)))) if len(words.starts) else np.zeros(0, U64)


def min_hashes(values: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of :data:`HASHES` random orders."""
    out = np.full(HASHES, ~U64(0))
    for start in range(0, len(values), 4096):
        part = values[start:start + 4096, None]
        np.minimum(out, ((part ^ _XOR) * _ODD).min(axis=0), out=out)
    return out


def set_hash(values: np.ndarray) -> int:
    """64 bits that stand for a whole set."""
    return int((((values ^ U64(FIRST)) * U64(SECOND)) ^ values >> U64(31)).sum(dtype=U64).view(np.int64))


def sketches(text: Column, shingle_words: int) -> Column:
    """For each text n, the size of its set, node, the set's hash, and its short keys and signature.

    The signature holds one byte of each MinHash value; the share of equal bytes estimates
    how similar two sets are. For a text without words n is 0.
    """
    @F.pandas_udf("n long, node long, keys array<long>, signature binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rolling, out = RollingHash(FIRST), []
        for text in texts:
            values = shingles(text, shingle_words, rolling)
            if not len(values):
                out.append((0, 0, None, None))
                continue
            least = min_hashes(values)
            short = least.reshape(-1, VALUES)
            keys = short[:, 0].copy()
            for i in range(1, VALUES):
                keys = (keys ^ keys >> U64(29)) * U64(SECOND) + short[:, i]
            out.append((len(values), set_hash(values), keys.view(np.int64),
                        (least >> U64(40)).astype(np.uint8).tobytes()))
        return pd.DataFrame(out, columns=["n", "node", "keys", "signature"])
    return sketch(text)


def table_keys(keys: Column) -> Column:
    """The bucket of a document in every table: each pair of short keys from two collections."""
    return F.array(*(F.xxhash64(F.lit(group), F.lit(i), F.lit(j), keys[2 * group * KEYS + i],
                                keys[(2 * group + 1) * KEYS + j])
                     for group in range(GROUPS) for i in range(KEYS) for j in range(KEYS)))


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``size`` things one that it is linked to, itself for the first of a group.

    ``near(one, others)`` says which of ``others`` are linked to ``one``. Things already
    reached are not compared again, so a dense group takes few passes.
    """
    to, left = np.arange(size), np.arange(size)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            hit = near(one, left)
            to[left[hit]] = one
            queue.extend(left[hit])
            left = left[~hit]
    return to


def _in_blocks(rows: DataFrame, group: str, key: str, blocks: Column) -> DataFrame:
    """``rows`` once for each pair of blocks (low, high) that their own block takes part in."""
    split = rows.withColumn("blocks", blocks.cast("int")).withColumn(
        "block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
    return split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}).groupBy(group, "low", "high")


def _links(nodes: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Links that connect what belongs together among ``nodes``, as two rows of an array."""
    links = np.stack([nodes, nodes[spanning_links(len(nodes), near)]])
    return links[:, links[0] != links[1]]


def _frame(links: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    if links:
        yield pd.DataFrame(np.concatenate(links, axis=1).T, columns=["a", "b"])


def likely_links(sets: DataFrame, least_share: float) -> DataFrame:
    """Links (a, b) that connect all sets that share a bucket and have like signatures.

    ``sets`` has node, keys and signature. Each comparison returns at most one link a set.
    """
    entries = sets.select("node", F.explode(table_keys(F.col("keys"))).alias("bucket"))
    shared = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("held")).where("n > 1")
    # Buckets that hold the same sets, as close pairs have in many tables, are one.
    members = entries.join(shared, "bucket").select("held", "node", "n").distinct()
    members = members.join(sets.select("node", "signature"), "node")
    blocks = _in_blocks(members, "held", "node", F.ceil(F.col("n") / BLOCK_SETS)).agg(
        F.collect_list("node").alias("nodes"), F.collect_list("signature").alias("signatures"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for nodes, raw in zip(batch["nodes"], batch["signatures"]):
                marks = np.frombuffer(b"".join(raw), np.uint8).reshape(len(nodes), HASHES)

                def near(one: int, others: np.ndarray) -> np.ndarray:
                    return np.count_nonzero(marks[others] == marks[one], axis=1) >= least_share * HASHES
                parts.append(_links(nodes, near))
            yield from _frame(parts)

    return blocks.select("nodes", "signatures").mapInPandas(compare, "a long, b long").distinct()


class Overlaps:
    """Tells which sets of a list are similar to one of them, by their whole contents."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.members = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.held = np.zeros(self.members.max() + 1, bool)

    def near(self, one: int, others: np.ndarray) -> np.ndarray:
        size, sizes = self.sizes[one], self.sizes[others]
        out = 100 * np.minimum(sizes, size) >= self.percent * np.maximum(sizes, size)
        others, sizes = others[out], sizes[out]
        if len(others):
            own = self.members[self.starts[one]:self.starts[one] + size]
            self.held[own] = True
            first = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(self.starts[others] - first, sizes)
            both = np.add.reduceat(self.held[self.members[at]], first, dtype=np.int64)
            self.held[own] = False
            out[out] = 100 * both >= self.percent * (sizes + size - both)
        return out


def confirmed_links(texts: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """Links (a, b) that connect all sets of a group that are similar as a whole.

    ``texts`` has group, packed (a compressed text) and n, its length.
    """
    size = texts.groupBy("group").agg(F.sum("n").alias("total"))
    blocks = _in_blocks(texts.join(size, "group"), "group", "packed", F.ceil(F.col("total") / BLOCK_CHARACTERS)).agg(
        F.collect_list("packed").alias("texts"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash(FIRST)
        for batch in batches:
            parts = []
            for packed_texts in batch["texts"]:
                sets = [shingles(unpacked(t), shingle_words, rolling) for t in packed_texts]
                parts.append(_links(np.array([set_hash(s) for s in sets]),
                                    Overlaps(sets, round(100 * similarity)).near))
            yield from _frame(parts)

    return blocks.select("texts").mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    A document's set holds its distinct runs of ``shingle_words`` words between ASCII white
    space, A-Z in lower case; a text with fewer words is one run. Two documents are linked
    if their sets' intersection is at least ``similarity`` (in whole percent) of their union;
    groups are what links connect. Returns one row for each row of ``docs``: the id,
    n_shingles and component_id, the smallest id in the group.

    Sets that share a bucket of some table and have like signatures form candidate groups,
    in which whole sets are compared. Equal sets are compared once, however many documents
    have them. Null texts and those without words are linked with nothing, and neither are
    rows without an id. Rows that share an id are linked each by its own text.
    """
    marked = saved(docs.select(F.col(id_column).alias("doc"),
                               sketches(F.col(text_column), shingle_words).alias("s")).select("doc", "s.*"))
    linked = "n > 0 and doc is not null"
    sets = saved(marked.where(linked).dropDuplicates(["node"]))
    # Signatures of sets with similarity 0.8 agree in 0.6 of their bytes but for a few in a million.
    likely = components(likely_links(sets, similarity - 0.2))
    grouped = likely.union(likely.select("root", "root").distinct()).join(sets.select("node", "doc"), "node")
    grouped = saved(grouped.select("doc", F.col("root").alias("group")).distinct())
    texts = (docs.select(F.col(id_column).alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"))
             .join(maybe_broadcast(grouped, BROADCAST_ROWS), "doc")
             .select("group", packed("text").alias("packed"), F.length("text").cast("long").alias("n")))
    roots = components(confirmed_links(texts, similarity, shingle_words))
    first = marked.where(linked).groupBy("node").agg(F.min("doc").alias("first"))
    first = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = first.join(lowest, "root").select("node", "component_id")
    return marked.where(linked).join(groups, "node").select("doc", "n", "component_id").union(
        marked.where(f"not ({linked})").select("doc", "n", "doc")).toDF(id_column, "n_shingles", "component_id")
