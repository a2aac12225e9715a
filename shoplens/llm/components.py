"""Connected components of a graph given by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved


def _spread(links: DataFrame, smaller: bool) -> DataFrame:
    """Links every node's neighbours to the smallest node among them.

    With ``smaller`` only neighbours below the node take part (and the node
    itself is linked too), otherwise only those above it. Alternating the two
    keeps all components and turns each into a star around its smallest node.
    """
    if smaller:
        near = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    else:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("to")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("to")))
    low = near.groupBy("node").agg(F.min("to").alias("low"))
    low = low.select("node", F.least("node", "low").alias("low"))
    moved = near.join(low, "node")
    if smaller:
        out = moved.select(F.col("to").alias("a"), F.col("low").alias("b")).unionByName(
            low.select(F.col("node").alias("a"), F.col("low").alias("b")))
    else:
        out = moved.where(F.col("to") > F.col("node")).select(
            F.col("to").alias("a"), F.col("low").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns a and b (any ordered type, no nulls); direction,
    repeats and links of a node with itself don't matter. Returns node, root
    for every node that has a link to another one. The number of rounds grows
    with the logarithm of the longest chain; each round is a few joins on the
    links, saved in the shared checkpoint folder.
    """
    links = saved(links.where(F.col("a") != F.col("b")).distinct())
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(mark) == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = tuple(mark)
        links = saved(_spread(_spread(links, smaller=False), smaller=True))
