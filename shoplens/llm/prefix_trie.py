"""The trie of turns that conversations begin with, built from whole sequences of turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import saved

#: Neighbouring ids that one row of an end list can hold, as a power of two.
LIST_BITS = 10


def _ordered(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), bytes of the text, and two hashes of the turn and its depth."""
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *said)
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    return rows.withColumn("depth", at).select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("depth", "role", "text").alias("one"),
        F.xxhash64("depth", F.lit(1), F.length("role"), F.concat("role", "text")).alias("two"))


def collapse(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every conversation with the one that stands for its whole sequence of turns.

    ``turns`` has conv_id, turn, role and text; ``ids`` may name further conversations, which
    have no turns. Returns conv_id, n_turns, one and two (hashes of the sequence) and
    sequence, the smallest conv_id with the same turns. See :func:`weighted_prefixes`.
    """
    rows = _ordered(turns).select("conv_id", "one", "two", F.lit(1).alias("n"))
    if ids is not None:
        rows = rows.union(ids.where("conv_id is not null").select("conv_id", F.lit(0), F.lit(0), F.lit(0)))
    whole = saved(rows.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")))
    key = ["n_turns", "one", "two"]
    return whole.join(whole.groupBy(*key).agg(F.min("conv_id").alias("sequence")), key)


def end_lists(collapsed: DataFrame) -> DataFrame:
    """Which conversations have a sequence: sequence, part, conv_ids.

    A list comes in parts with ascending ids, each of bounded length however many
    conversations share the sequence. ``collapsed`` is what :func:`collapse` returns.
    """
    return collapsed.groupBy("sequence", F.shiftright("conv_id", LIST_BITS).alias("part")).agg(
        F.array_sort(F.collect_list("conv_id")).alias("conv_ids"))


def weighted_prefixes(turns: DataFrame, collapsed: DataFrame) -> DataFrame:
    """The nodes of the trie of conversations, which share a node as long as their turns are the same.

    ``turns`` has conv_id, turn, role and text, and ``collapsed`` is :func:`collapse` of it.
    Conversations are ordered by turn (nulls first, then by role and text); a null role or
    text is empty, rows without conv_id are left out, and repeated rows are repeated turns.
    Without conversations there are no nodes. Returns one row a node:

    - conv_id and depth: the smallest conversation through it, and how many turns lead to
      it (the root has none), which name its last turn; parent_conv_id, null for the root
    - n_convs, n_children, and n_leaves, the childless nodes at or below it
    - saved_bytes: what storing shared turns once saves at or below it, in UTF-8 bytes
    - sequence: which of the :func:`end_lists` ends here, or null

    Identical conversations are collapsed into one weighted sequence first. A sequence that
    begins another one is no leaf. Sums over a subtree run along the sequences: each node
    counts on the sequence of its smallest conversation only.
    """
    weights = saved(collapsed.groupBy("sequence", "n_turns", "one", "two").agg(F.count("*").alias("n_convs")))
    start = Window.partitionBy("sequence").orderBy("depth")
    steps = _ordered(turns).join(weights.select(F.col("sequence").alias("conv_id")), "conv_id").select(
        F.col("conv_id").alias("sequence"), "depth", "bytes", "one", "two")
    steps = steps.union(weights.select("sequence", F.lit(0), F.lit(0), F.lit(0), F.lit(0)))
    node = ["depth", "one", "two"]
    path = saved(steps.select("sequence", "depth", "bytes", *(F.bit_xor(c).over(start).alias(c) for c in node[1:])))

    whole = weights.withColumn("depth", F.col("n_turns").cast("int"))
    begun = path.join(whole.select("sequence", "n_turns"), "sequence").where("depth < n_turns").select(*node).distinct()
    leaves = whole.join(begun, node, "left_anti").select("sequence", F.lit(1).alias("leaf"))
    known = whole.select("sequence", "n_turns", "n_convs").join(leaves, "sequence", "left")
    path = path.join(known, "sequence")
    nodes = path.groupBy(*node).agg(F.min("sequence").alias("conv_id"), F.sum("n_convs").alias("members"),
                                    F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"))

    own = F.col("sequence") == F.col("conv_id")
    below = Window.partitionBy("sequence").orderBy(F.desc("depth"))
    rows = path.join(nodes, node).select(
        *node, "conv_id", "members", "n_leaves",
        F.when(F.col("depth") == F.col("n_turns"), F.col("sequence")).alias("ends"),
        F.when(own, F.lag("conv_id").over(start)).alias("parent"),
        _number(F.lead(own).over(start)).alias("child"),
        F.sum(_number(own) * (F.col("members") - 1) * F.col("bytes")).over(below).alias("saved"))
    return rows.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent_conv_id"), F.max("members").alias("n_convs"),
        F.sum("child").alias("n_children"), F.max("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"),
        F.max("ends").alias("sequence")).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_bytes", "sequence")


def _number(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
