"""Navigation graph jobs: PageRank of site pages over in-site moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


def page_rank(edges: DataFrame, damping: float = DAMPING, tolerance: float = 2e-5,
              max_iterations: int = 1000, check_every: int = 5,
              partitions: int | None = None) -> DataFrame:
    """PageRank of a weighted directed graph by power iteration.

    ``edges`` has (src, dst, weight). Nodes are all src and dst values. Each
    node's rank is (1 - d)/V + d * (rank flowing in along its in-edges, in
    proportion to edge weight over the source's out-weight, plus the rank of
    nodes without out-edges spread evenly over all V nodes). Ranks sum to 1.

    Teleport and the rank of dangling nodes are both spread evenly, so the
    ranks are proportional to the fixed point of y = 1/V + d * M y, where M
    moves rank along out-edges only; that iteration needs no global sum per
    step, and y is scaled to sum 1 at the end. Iterates are persisted, and
    every ``check_every`` iterations one is checkpointed (cutting the
    lineage) and the largest relative change of its last step is read; the
    loop stops when it is below ``tolerance``, which leaves an error below
    about tolerance * d / (1 - d).

    The normalised edge table is partitioned by source once and checkpointed;
    each iteration shuffles only the rank vector and per-target partial sums,
    so a page with a huge in-degree is no hot spot.
    """
    spark = edges.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    # Checkpoint first (cutting the lineage back to the logs), then partition
    # by source once and keep it cached: a cached table keeps its hash
    # partitioning, so the per-iteration join reuses it and only the rank
    # vector is shuffled. A checkpointed table alone would be re-shuffled on
    # every iteration.
    norm = (edges.join(out_w, "src")
            .select("src", "dst", (F.col("weight") / F.col("_out")).alias("w"))
            .checkpoint().repartition(n_parts, "src").persist())
    nodes = (edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
             .checkpoint().repartition(n_parts, "node").persist())
    v = nodes.count()
    y = nodes.select("node", F.lit(1.0 / v).alias("y"))
    held = []
    for i in range(1, max_iterations + 1):
        flow = (norm.join(y.withColumnRenamed("node", "src"), "src")
                .groupBy("dst").agg(F.sum(F.col("w") * F.col("y")).alias("_in")))
        new = (y.join(flow.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", (1.0 / v + damping * F.coalesce("_in", F.lit(0.0))).alias("y"),
                       F.col("y").alias("_prev")))
        if i % check_every:
            new = new.persist()
            held.append(new)
            y = new.select("node", "y")
            continue
        new = new.checkpoint()
        for df in held:
            df.unpersist()
        held = []
        y = new.select("node", "y")
        stats = new.agg(F.max(F.abs(F.col("y") - F.col("_prev")) / F.col("y")).alias("d"),
                        F.sum("y").alias("total")).first()
        if stats["d"] is None or stats["d"] < tolerance:
            norm.unpersist()
            nodes.unpersist()
            return y.select(F.col("node").alias("path"), (F.col("y") / stats["total"]).alias("rank"))
    raise RuntimeError(f"PageRank did not converge in {max_iterations} iterations")


def navigation_page_rank(transitions: DataFrame, **kwargs) -> DataFrame:
    """PageRank over navigation transitions (from_path, to_path, moves): path, rank."""
    edges = transitions.select(F.col("from_path").alias("src"), F.col("to_path").alias("dst"),
                               F.col("moves").cast("double").alias("weight"))
    return page_rank(edges, **kwargs)
