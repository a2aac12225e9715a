"""Text quality by how well dictionaries of good and of bad text compress a document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved

#: Texts are compressed in pieces of so many bytes, each with a fresh
#: dictionary, so that a long text is judged like a short one.
PIECE_BYTES = 2000
LEVEL = 3
#: Bytes that a compressed piece takes beside its content.
FRAME_BYTES = 9


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and the curve from sizes to a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self):
        """A function from a text to its probability of being good; a half for all if nothing was learned."""
        if self == UNTRAINED:
            return lambda text: 0.5
        measure = size_measure(self.good, self.bad)
        weights = np.array(self.weights)

        def score(text: str | None) -> float:
            return float(1 / (1 + np.exp(-np.clip(measure(text) @ weights, -30, 30))))
        return score


#: What is learned from no labelled text at all.
UNTRAINED = QualityModel(b"", b"", ())


def size_measure(good: bytes, bad: bytes):
    """A function from a text to what the curve reads: 1, the normalised difference
    of its compressed sizes under both dictionaries, and by how much it is more
    compressible than prose is (text that repeats itself compresses to little
    under either dictionary)."""
    good_zip, bad_zip = (zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
        write_checksum=False, write_dict_id=False) for d in (good, bad))

    def measure(text: str | None) -> np.ndarray:
        raw = (text or "").encode("utf-8", "surrogatepass")
        a = b = 0
        for start in range(0, len(raw), PIECE_BYTES):
            piece = raw[start:start + PIECE_BYTES]
            a += max(len(good_zip.compress(piece)) - FRAME_BYTES, 1)
            b += max(len(bad_zip.compress(piece)) - FRAME_BYTES, 1)
        if not raw:
            return np.array([1.0, 0.0, 0.0])
        return np.array([1.0, 10 * (b - a) / (max(a, b) + 20),
                         10 * max(0.0, 0.3 - (min(a, b) + 10) / (len(raw) + 10))])
    return measure


def fit_curve(measures: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a small penalty on large weights."""
    w = np.zeros(measures.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(measures @ w, -30, 30)))
        slope = measures.T @ (p - labels) + 0.1 * w
        bend = (measures * (p * (1 - p))[:, None]).T @ measures + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return tuple(map(float, w))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_docs: int = 3000,
                      sample_pieces: int = 3000, dictionary_bytes: int = 112_640) -> QualityModel:
    """Learns from a bounded sample of labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad; other rows are left out).
    Of each class the ``sample_docs`` labelled ids lowest by hash are taken: half
    of them give up to ``sample_pieces`` pieces of text for the class's
    dictionary, the other half fits the curve. Without any labelled text (empty tables,
    say) the model is :data:`UNTRAINED`. Raises ValueError if only one class has
    enough text for a dictionary.
    """
    marked = (labels.where("quality in (0, 1)").where("doc_id is not null")
              .select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_good"),
                      F.xxhash64("doc_id", F.lit(7)).alias("_at")))
    picked = marked.where("_good = 1").orderBy("_at", "_id").limit(sample_docs).unionByName(
        marked.where("_good = 0").orderBy("_at", "_id").limit(sample_docs))
    # At most 2 * sample_docs ids, so this side is small whatever the input.
    texts = saved(docs.select("doc_id", "text").join(
        F.broadcast(picked), F.col("doc_id") == F.col("_id"))
        .select("_good", "_at", F.coalesce("text", F.lit("")).alias("text")))
    if texts.where("text != ''").isEmpty():
        return UNTRAINED

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for good, at, text in zip(batch["_good"], batch["_at"], batch["text"]):
                raw = text.encode("utf-8", "surrogatepass")
                pieces = [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
                yield pd.DataFrame({"good": good, "piece": pieces})

    pieces = texts.where("pmod(_at, 2) = 0").mapInPandas(cut, "good int, piece binary")
    dictionaries = []
    for good in (1, 0):
        rows = (pieces.where(F.col("good") == good).orderBy(F.xxhash64("piece"), "piece")
                .limit(sample_pieces).collect())
        try:
            made = zstandard.train_dictionary(dictionary_bytes, [bytes(r["piece"]) for r in rows])
        except zstandard.ZstdError:
            made = small_dictionary([bytes(r["piece"]) for r in rows], dictionary_bytes)
        dictionaries.append(made.as_bytes())

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        measure = size_measure(*dictionaries)
        for batch in batches:
            yield pd.DataFrame({"good": batch["_good"],
                                "measure": [measure(t).tolist() for t in batch["text"]]})

    rows = texts.where("pmod(_at, 2) = 1").mapInPandas(
        measured, "good int, measure array<double>").collect()
    if len({r["good"] for r in rows}) < 2:
        raise ValueError("the labelled documents don't hold both good and bad texts")
    return QualityModel(*dictionaries, fit_curve(np.array([r["measure"] for r in rows]),
                                                 np.array([r["good"] for r in rows])))


def small_dictionary(pieces: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A dictionary of the pieces themselves, where they are too few to train one."""
    content = b"".join(pieces)[-size:]
    if len(content) < 8:
        raise ValueError("a class of labelled documents has no text to build a dictionary from")
    return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def score_column(text: Column, model: QualityModel) -> Column:
    """The model's score of a text column, 0 to 1; null and empty texts get the score
    that the curve gives to no evidence."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")
    return score(text)


def quality_scores(docs: DataFrame, model: QualityModel, threshold: float = 0.3,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores the whole text of every row: the id, score (higher is better) and
    predicted (1 if the score is at least ``threshold``)."""
    return docs.select(id_column, score_column(F.col(text_column), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3,
              text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""
    return docs.where(score_column(F.col(text_column), model) >= threshold)
