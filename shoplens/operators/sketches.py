"""Approximate traffic answers from mergeable sketches, for logs too large to
count exactly in one pass.

Distinct counts use HyperLogLog sketches (Spark's DataSketches-based
``hll_sketch_agg``); a sketch is a fixed few kilobytes per group whatever
the group's size, and partial sketches merge across tasks. Quantiles use
Spark's Greenwald-Khanna ``percentile_approx``. Heavy paths use its
frequent-items sketch ``approx_top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import logs as log_ops
from shoplens.operators import traffic

# log2 of the HLL sketch size: 2^16 buckets, about 0.4% relative standard
# error. Small groups stay in the sketch's exact list/set modes.
HLL_LG_K = 16


def approx_distinct(col) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_unique_visitors_by_product(records: DataFrame) -> DataFrame:
    """Route-form product views (exact) and estimated distinct clients per name."""
    prod = log_ops.routed_product_lines(log_ops.log_lines(records), fields=["client"]).where(~F.col("cart"))
    return prod.groupBy("product_name").agg(F.count(F.lit(1)).alias("views"),
                                            approx_distinct("client").alias("visitors"))


def approx_distinct_clients_per_hour(records: DataFrame) -> DataFrame:
    """Requests (exact) and estimated distinct clients per wall date and hour."""
    p = traffic.wall_clock_requests(records)
    return p.groupBy("wall_date", "hour").agg(F.count(F.lit(1)).alias("requests"),
                                              approx_distinct("client").alias("clients"))


def approx_bytes_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and approximate p50, p90 and p99 of bytes per page kind.

    ``percentile_approx`` returns values of the data whose rank error is at
    most n / ``accuracy``.
    """
    p = traffic.parsed_requests(records).where(F.col("bytes").isNotNull()).select(
        traffic.page_kind("path").alias("kind"), "bytes")
    q = p.groupBy("kind").agg(F.count(F.lit(1)).alias("n"),
                              F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("kind", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"))


def approx_top_paths(records: DataFrame, share: float = 0.001, tracked: int = 1 << 15) -> DataFrame:
    """Paths holding at least ``share`` of parsed lines, with estimated hits.

    One pass with a frequent-items sketch of ``tracked`` counters, whose estimates are
    never below the true count and at most 3.5 / ``tracked`` of all lines above it. So
    no path above the share is missed. The share must be well above that error.
    """
    held = int(2 / share)
    found = traffic.parsed_requests(records).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(path, {held}, {tracked})").alias("top"))
    top = found.select("n", F.explode("top").alias("t"))
    return top.where(F.col("t.count") >= share * F.col("n")).select(
        F.col("t.item").alias("path"), F.col("t.count").alias("hits"))
