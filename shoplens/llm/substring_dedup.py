"""Removing long passages that an earlier document has too, found by difference-cover anchors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shoplens.llm.common import maybe_broadcast, saved

#: Every distance between two positions, modulo PERIOD, is a difference of two members of COVER.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
#: Odd multipliers of the rolling hashes.
FIRST, SECOND = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
U64 = np.uint64
#: Ids of whole copies up to which they are sent to every task (about 50 MB).
BROADCAST_ROWS = 2_000_000


class RollingHash:
    """64-bit hashes of runs of consecutive words.

    Each byte value has a random number; a run's hash is the polynomial over its bytes,
    taken from sums that start at the beginning of the text.
    """

    def __init__(self, multiplier: int):
        self.values = np.random.default_rng(multiplier).integers(0, 1 << 64, 256, U64)
        self.multiplier, self.powers, self.inverse = multiplier, np.ones(1, U64), np.ones(1, U64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            steps = np.full((2, 2 * size), self.multiplier, U64)
            steps[1] = pow(self.multiplier, -1, 1 << 64)
            steps[:, 0] = 1
            self.powers, self.inverse = np.cumprod(steps, axis=1, dtype=U64)

    def runs(self, words: Words, size: int) -> np.ndarray:
        """The hash of each run of ``size`` words."""
        n = max(len(words.starts) - size + 1, 0)
        raw = words.raw
        self._grow(len(raw) + 1)
        total = np.zeros(len(raw) + 1, U64)
        np.cumsum(self.values[raw] * self.powers[:len(raw)], out=total[1:])
        first, last = words.starts[:n], words.ends[len(words.ends) - n:]
        out = (total[last] - total[first]) * self.inverse[first]
        return (out ^ out >> U64(32)) * U64(SECOND)


class Words:
    """The words of a text, those between ASCII white space, as one array of bytes."""

    def __init__(self, text: str):
        flat = b" ".join(text.encode("utf-8", "surrogatepass").split())
        self.raw = np.frombuffer(flat, np.uint8)
        gaps = np.flatnonzero(self.raw == ord(" "))
        some = int(bool(flat))
        self.starts = np.concatenate([np.zeros(some, np.int64), gaps + 1])
        self.ends = np.concatenate([gaps, np.full(some, len(flat))])


def _frames(parts: list[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    if parts:
        yield pd.DataFrame({c: np.concatenate([p[c] for p in parts]) for c in parts[0]})


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts compressed, for joins that move all of them."""
    zip_ = zstandard.ZstdCompressor(level=1)
    return pd.Series([zip_.compress(t.encode("utf-8", "surrogatepass")) for t in texts], dtype=object)


def unpacked(raw: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(raw).decode("utf-8", "surrogatepass")


def _documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """doc_id, text and text_key, which tells apart rows that share an id."""
    return docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                       F.coalesce(text_column, F.lit("")).alias("text"))


def repeated_windows(docs: DataFrame, window: int = 50, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Windows of ``window`` words that also start in a document with a smaller id.

    Returns doc_id, text_key (xxhash64 of the text) and starts, the first words (from 0)
    of its windows, or null for all windows: so for whole copies of an earlier text, which
    aren't looked at any closer.

    Shorter runs are hashed only where their position modulo :data:`PERIOD` is in
    :data:`COVER`. Whatever the distance between two equal windows, some such position
    lies in both at the same place, so both have that anchor. Around anchors that occur
    more than once the whole windows are compared, by 96 bits of two hashes.
    """
    if window < PERIOD:
        raise ValueError(f"a window must have at least {PERIOD} words")
    run = window - PERIOD + 1
    docs = _documents(docs.where(F.col(id_column).isNotNull()), id_column, text_column)
    texts = docs.select("doc_id", "text_key", F.hash("text").alias("more"))
    first = texts.groupBy("text_key", "more").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    copies = saved(texts.join(first.where("low < high"), ["text_key", "more"]).where("doc_id > low")
                   .select("doc_id", "text_key").distinct())
    # Without them a large group of copies never meets in one task.
    docs = docs.join(maybe_broadcast(copies, BROADCAST_ROWS), ["doc_id", "text_key"], "left_anti")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash(FIRST)
        for batch in batches:
            parts = []
            for doc, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
                words = Words(text)
                if len(words.starts) < window:
                    continue
                hashes = rolling.runs(words, run)
                at = np.concatenate([np.arange(c, len(hashes), PERIOD) for c in COVER])
                parts.append({"anchor": hashes[at].view(np.int64), "doc_id": np.full(len(at), doc),
                              "text_key": np.full(len(at), key), "at": at.astype(np.int32)})
            yield from _frames(parts)

    found = docs.mapInPandas(anchors, "anchor long, doc_id long, text_key long, at int")
    shared = found.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
    near = saved(shared.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("anchors")))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one, two = RollingHash(FIRST), RollingHash(SECOND)
        for batch in batches:
            parts = []
            for doc, key, raw, at in zip(*(batch[c] for c in ("doc_id", "text_key", "packed", "anchors"))):
                words = Words(unpacked(raw))
                # A window holds an anchor if it starts at most PERIOD - 1 words before it.
                edge = np.zeros(len(words.starts) + 2, np.int32)
                np.add.at(edge, np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(edge, at + 1, -1)
                start = np.flatnonzero(np.cumsum(edge)[:len(words.starts) - window + 1] > 0)
                parts.append({
                    "one": one.runs(words, window)[start].view(np.int64),
                    "two": (two.runs(words, window)[start] >> U64(32)).astype(np.uint32).view(np.int32),
                    "doc_id": np.full(len(start), doc), "text_key": np.full(len(start), key),
                    "start": start.astype(np.int32)})
            yield from _frames(parts)

    whole = docs.select("doc_id", "text_key", packed("text").alias("packed")).join(
        near, ["doc_id", "text_key"]).mapInPandas(
        windows, "one long, two int, doc_id long, text_key long, start int")
    # One shuffle finds the first document and marks the others; a join would hash and move the windows twice.
    first = F.min("doc_id").over(Window.partitionBy("one", "two"))
    return whole.withColumn("low", first).where("doc_id > low").groupBy("doc_id", "text_key").agg(
        F.collect_set("start").alias("starts")).unionByName(
        copies.select("doc_id", "text_key", F.lit(None).cast("array<int>").alias("starts")))


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """Each document without the words that a repeated window covers.

    Words lie between ASCII white space and are compared as they are. Returns one row
    for each row of ``docs``: the id, n_words, n_removed and text, the kept words with
    one space between them. Windows are judged on the input: a passage that is removed
    here still counts for later documents. Null texts have no words. Rows with a null
    id neither lose words nor make others lose any; rows that share an id aren't
    compared with each other.
    """
    gone = saved(repeated_windows(docs, window, id_column, text_column)).withColumn("hit", F.lit(True))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def keep(texts: pd.Series, starts: pd.Series, hits: pd.Series) -> pd.DataFrame:
        out = []
        for raw, start, hit in zip(texts, starts, hits):
            words = unpacked(raw).encode("utf-8", "surrogatepass").split()
            n = len(words)
            if hit and n >= window:
                start = np.arange(n - window + 1) if start is None else np.asarray(start)
                edge = np.zeros(n + 1, np.int64)
                edge[start] += 1
                edge[start + window] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:n] == 0)]
            out.append((n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "text"])

    rows = _documents(docs, id_column, text_column).select("doc_id", "text_key", packed("text").alias("packed"))
    return rows.join(gone, ["doc_id", "text_key"], "left").select(
        "doc_id", keep("packed", "starts", F.coalesce("hit", F.lit(False))).alias("kept")).select(
        F.col("doc_id").alias(id_column), "kept.*")
