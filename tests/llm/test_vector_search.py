from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import vector_search


def plain_search(rows, k):
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole = [math.floor(1024 * x) for x in v]
            usable[i] = min(usable.get(i, whole), whole)
    out = []
    for q in usable:
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def found(df, k=10):
    return sorted(map(tuple, vector_search.top_products(df, F.col("vec_id") % 100 == 0, k).collect()))


def test_equals_brute_force(spark, sf0001, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 2)
    df = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    assert found(df) == plain_search([(r["vec_id"], r["embedding"]) for r in df.collect()], 10)


def test_ties_and_odd_vectors(spark):
    draw = random.Random(2)
    rows = [(i, [draw.choice([-1.0, 0.0, 0.5, 1.0]) for _ in range(3)]) for i in range(90, 320)]
    rows += [(1, None), (2, [1.0, None, 1.0]), (3, [math.nan, 1.0, 1.0]), (4, [math.inf, 0.0, 0.0]),
             (None, [1.0, 1.0, 1.0]), (100, rows[10][1]), (5, [1.0]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("extra"))
    assert found(df) == plain_search(rows, 10)
    assert found(df.limit(0)) == []
    few = df.where("vec_id in (100, 101)")
    assert len(found(few)) == 1


def test_queries_are_never_collected_for_a_broadcast(spark):
    draw = random.Random(5)
    df = spark.createDataFrame([(i, [draw.random() for _ in range(4)]) for i in range(3000)],
                               "vec_id long, embedding array<double>")
    got = vector_search.top_products(df, F.col("vec_id") % 100 == 0, 3)
    assert len(got.collect()) == 90
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def test_shard_keeps_exact_top_scores():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-500, 500, (400, 24))
    shard = vector_search.Shard(np.arange(400), vectors)
    for query in vectors[:20]:
        ids, scores = shard.top(query, 5, own=-1)
        full = vectors @ query
        assert sorted(scores)[-5:] == sorted(full)[-5:] and (full[ids] == scores).all()
