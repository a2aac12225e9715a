"""Exact search for the vectors with the highest inner products, by MaxScore."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import saved

#: Vectors of a shard and queries of a block, at most: what one task holds at a time.
SHARD_ROWS, BLOCK_ROWS = 8192, 8192
#: Shards are smaller, down to this, where there would be fewer than three for each core.
LEAST_ROWS = 1024
#: Terms that are looked up before candidates are thinned out again.
TERMS_AT_A_TIME = 8


class Shard:
    """Postings of some vectors: for each component the vectors in which it is positive, and
    those in which it is negative, with the largest absolute value on each side."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.columns = np.ascontiguousarray(vectors.T)
        self.signs = np.sign(self.columns).astype(np.int8)
        self.highest = np.maximum(vectors.max(axis=0, initial=0), 0)
        self.lowest = np.minimum(vectors.min(axis=0, initial=0), 0)

    def top(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best k vectors but ``own``; of equal scores the smaller ids.

        A component of the query is a term; it adds to the scores of vectors whose
        component has its sign. Terms are taken by the most they can add. Once k
        scores are known, terms that can't reach the k-th together are
        non-essential: only vectors in the postings of the others are candidates, and
        each is dropped as soon as the terms left can't lift it to the k-th score.
        """
        most = np.maximum(query * self.highest, query * self.lowest)
        terms = np.argsort(-most, kind="stable")
        left = np.append(np.cumsum(most[terms][::-1])[::-1], 0)  # what terms[i:] add at most
        alive = self.ids != own
        if alive.sum() <= k:
            rows = np.flatnonzero(alive)
            return self.ids[rows], self.vectors[rows] @ query
        first = terms[:TERMS_AT_A_TIME]
        hint = np.where(alive, query[first] @ self.columns[first], np.iinfo(np.int64).min)
        probes = np.argpartition(-hint, k - 1)[:k]
        bar = (self.vectors[probes] @ query).min()  # k vectors score at least this much
        essential = int(np.argmax(left < bar)) if (left < bar).any() else len(terms)
        head = terms[:essential]
        if bar > 0:
            alive &= (self.signs[head] == np.sign(query[head])[:, None]).any(axis=0)
        rows = np.flatnonzero(alive)
        scores = np.zeros(len(rows), np.int64)
        for start in range(0, len(terms), TERMS_AT_A_TIME):
            part = terms[start:start + TERMS_AT_A_TIME]
            scores += query[part] @ self.columns[np.ix_(part, rows)]
            kept = scores + left[min(start + TERMS_AT_A_TIME, len(terms))] >= bar
            rows, scores = rows[kept], scores[kept]
        if len(rows) > k:
            kept = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[kept], scores[kept]
            best = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
        return self.ids[rows], scores


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner products.

    Components are made whole numbers, floor(scale * x), so scores are exact.
    ``is_query`` picks the queries among the rows. Returns query_id, rank (from 1),
    the id of the vector found, and score; ties go to the smaller id, and with fewer
    than k other vectors all are returned.

    Rows whose id or vector is null, or whose vector holds a null or non-finite
    component, take no part. Of rows that share an id the one with the smallest vector
    counts. Shorter vectors are filled up with zeros.

    Vectors are dealt into shards, queries into blocks, both of bounded size, and each
    block meets each shard in one group of rows: a task holds one of either at a time.
    """
    whole = F.transform(vector_column, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    usable = ~F.exists(vector_column, lambda x: x.isNull() | F.isnan(x)
                       | (F.abs(x.cast("double")) == float("inf")))
    rows = saved(vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & usable)
                 .select(F.col(id_column).alias("id"), whole.alias("vector"), is_query.alias("asks"))
                 .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(-(-n // SHARD_ROWS), min(3 * cores, -(-n // LEAST_ROWS)), 1)
    n_blocks = -(-asking // BLOCK_ROWS) or 1
    filled = F.transform(F.sequence(F.lit(0), F.lit(max(width or 0, 1) - 1)),
                         lambda i: F.coalesce(F.get("vector", i), F.lit(0))).alias("vector")

    def numbers(end: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(end - 1).cast("long")))
    tasks = n_shards * n_blocks
    shards = rows.select("id", filled, F.pmod(F.xxhash64("id"), F.lit(n_shards)).alias("shard"),
                         numbers(n_blocks).alias("block"))
    blocks = rows.where("asks").select("id", filled, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks)).alias("block"),
                                       numbers(n_shards).alias("shard"))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="i8")
        shard = Shard(candidates["id"].to_numpy(), np.stack(candidates["vector"].to_numpy()))
        best = [shard.top(query, k, own) for own, query in zip(queries["id"], queries["vector"])]
        return pd.DataFrame({
            "query_id": np.repeat(queries["id"].to_numpy(), [len(found) for found, _ in best]),
            "id": np.concatenate([found for found, _ in best]),
            "score": np.concatenate([scores for _, scores in best])})

    # Both sides are shuffled: joined by Spark's choice, the queries of all shards could be
    # taken for as small as those of one, and be collected for a broadcast.
    found = shards.repartition(tasks, "shard", "block").groupBy("shard", "block").cogroup(
        blocks.repartition(tasks, "shard", "block").groupBy("shard", "block")).applyInPandas(
        search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
