"""Choosing documents so that domains, languages and sources reach target shares of tokens."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import free_name, maybe_broadcast, saved

#: Documents that are put into order together, on average.
SLICE_ROWS = 10_000
#: Leaves up to which the table of budgets is sent to every task.
BROADCAST_LEAVES = 100_000


def count_tokens(text: Column) -> Column:
    """Words between ASCII white space; null: none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")


def share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Splits the budget of each parent among its nodes by weight, none above its capacity.

    ``nodes`` has budget (that of the parent), weight and capacity; the result has
    the node's own budget instead. What a full node leaves over goes to its
    siblings by weight. With the nodes in order of capacity over weight, the level
    (budget for a weight of one) that would hold if all nodes before were full is
    highest at the first node that isn't full, and that is the level for all.
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.col("capacity") / F.col("weight"))
    full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.withColumn("_level", (F.col("budget") - full) / open_weight)
            .withColumn("_level", F.greatest(F.max("_level").over(siblings), F.lit(0.0)))
            .withColumn("budget", F.least("capacity", F.col("_level") * F.col("weight")))
            .drop("_level"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: float, max_epochs: float) -> DataFrame:
    """The tokens to take from each leaf of the tree that ``levels`` span.

    ``leaves`` has the level columns and tokens. ``weights`` gives the weights of a
    level's values; a weight must be positive. A value that isn't among them (null, say)
    weighs as much as the lightest that is, and all values of a level without
    weights weigh the same. A node can give the tokens below it ``max_epochs`` times. Going down from the root, a node
    that lacks tokens leaves its rest to its siblings; only what all of them
    together can't give was left to the siblings of their parent, one level up.
    """
    leaves = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    above = leaves.agg(F.lit(float(budget)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, column = list(levels[:depth]), levels[depth - 1]
        given = weights.get(column, {})
        weight = reduce(lambda rest, kv: F.when(F.col(column) == kv[0], F.lit(float(kv[1])))
                        .otherwise(rest), given.items(), F.lit(float(min(given.values(), default=1))))
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn(
            "weight", weight)
        joined = nodes.alias("n").join(above.alias("p"), reduce(
            lambda x, y: x & y, (F.col(f"n.{c}").eqNullSafe(F.col(f"p.{c}")) for c in path[:-1]),
            F.lit(True))).select("n.*", "p.budget")
        above = saved(share_out(joined, path[:-1]).select(*path, "budget"))
    return above


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
                budget_share: float = 1.0, max_epochs: float = 4, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text",
                epoch_column: str = "epoch") -> DataFrame:
    """Documents whose tokens are shared out over a tree of, say, domains, languages and sources.

    ``levels`` names the tree's levels from the top, each with the expression that
    gives a document's value (null is a value like any other). The result holds
    ``budget_share`` times the tokens of ``docs``, shared out by
    :func:`leaf_budgets`. Each leaf reads its documents in epochs, every epoch in a
    new order drawn from ``seed``: whole epochs as often as its budget holds them,
    then a prefix of the next. The last document of the prefix is taken if at least
    half of it fits, so a leaf misses its budget by half a document at most.

    Returns the chosen rows with all their columns, once for each epoch that they are
    taken in, and the number of that epoch (from 0), in a column whose name gets an
    underscore if ``docs`` has one of that name. Repeated rows are taken together.
    Documents without tokens take no part. Texts never move between tasks.
    """
    names = list(levels)
    inner = [f"_level{i}" for i in range(len(names))]
    marked = docs.select("*", *(c.cast("string").alias(i) for i, c in zip(inner, levels.values())),
                         F.xxhash64(id_column, text_column).alias("_row"))
    rows = saved(marked.select(*inner, "_row", count_tokens(F.col(text_column)).alias("tokens"))
                 .where("tokens > 0"))
    leaves = saved(rows.groupBy(*inner).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, inner, {i: weights.get(n, {}) for i, n in zip(inner, names)},
                           total * budget_share, max_epochs)

    def on_leaf(left: DataFrame, right: DataFrame, *more: str, how: str = "inner") -> DataFrame:
        """left joined with right on the leaf (and more columns), once."""
        keys = [*inner, *more]
        other = right.select(*(F.col(c).alias(f"{c}_") for c in keys),
                             *(c for c in right.columns if c not in keys))
        return left.join(other, reduce(lambda x, y: x & y, (
            F.col(c).eqNullSafe(F.col(f"{c}_")) for c in keys)), how).drop(*(f"{c}_" for c in keys))

    plan = on_leaf(leaves, budgets).select(
        *inner, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("_epochs"),
        F.ceil(F.col("n") / SLICE_ROWS).alias("_slices"), F.col("budget"), F.col("tokens").alias("_all"))
    # A budget of whole epochs may be rounded to a hair less than them.
    rest = F.greatest(F.col("budget") - F.col("_epochs") * F.col("_all"), F.lit(0.0))
    plan = maybe_broadcast(saved(plan.select(*inner, "_epochs", "_slices", rest.alias("_rest"))), BROADCAST_LEAVES)

    # The order of an epoch is that of a hash. A leaf's order is cut into slices, so that only
    # the slice in which the prefix ends has to be sorted.
    at = F.xxhash64(F.lit(seed), "_epochs", "_row")
    ordered = on_leaf(rows, plan).withColumn("_at", at).withColumn("_slice", F.floor(
        (F.col("_at") / 2.0 ** 64 + 0.5) * F.col("_slices")))
    slices = ordered.groupBy(*inner, "_slice", "_rest").agg(F.sum("tokens").alias("_held"))
    ends = slices.withColumn("_before", F.sum("_held").over(
        Window.partitionBy(*inner).orderBy("_slice")) - F.col("_held")).where(
        (F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_held")))
    last = on_leaf(ordered.drop("_rest"), ends.drop("_held"), "_slice").withColumn(
        "_end", F.col("_before") + F.sum("tokens").over(
            Window.partitionBy(*inner, "_slice").orderBy("_at")))
    # Up to _until a leaf's documents are in the prefix; without any, the slice's start is the end.
    until = last.groupBy(*inner).agg(
        F.max(F.when(F.col("_end") - F.col("tokens") / 2 <= F.col("_rest"), F.col("_at"))).alias("_in"),
        F.min("_at").alias("_first"))
    until = saved(until.select(*inner, F.coalesce("_in", F.col("_first") - 1).alias("_until")))
    chosen = on_leaf(marked, plan)
    # Whole epochs are taken whether or not a prefix follows them.
    in_prefix = F.coalesce(at <= F.col("_until"), F.lit(False))
    chosen = on_leaf(chosen, maybe_broadcast(until, BROADCAST_LEAVES), how="left").withColumn(
        "_times", (F.col("_epochs") + in_prefix.cast("int")).cast("int"))
    return (chosen.where((F.col("_times") > 0) & (count_tokens(F.col(text_column)) > 0))
            .select(*docs.columns, F.explode(F.sequence(F.lit(0), F.col("_times") - 1))
                    .alias(free_name(epoch_column, docs.columns))))
