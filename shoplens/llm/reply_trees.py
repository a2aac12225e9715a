"""Turning reply trees into chat texts for training, one for each chosen branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import saved

#: What marks a turn: START role MIDDLE text END.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Where a control string of this or of another common chat format goes on after its first
#: character: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside every control string; backslashes are doubled. Null: empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    """What :func:`escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branches(nodes: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best root-to-leaf paths of reply trees: root, leaf, node, depth (from 1).

    ``nodes`` has node, parent (null, or no node of the table: a root) and score (null:
    0). The branches of a tree are ranked by the mean score of their nodes, then by
    length, then by the smallest leaf. Self-joins double the stretch that each node
    sees upwards, so their number grows with the logarithm of the depth. Rows with a
    null node are left out, and so are nodes in or below a circle: they have no root.
    """
    nodes = saved(nodes.where("node is not null").select(
        "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")))
    known = nodes.select(F.col("node").alias("parent")).distinct()
    inner = nodes.join(known, "parent").select("node", F.col("parent").alias("up"))
    paths = saved(nodes.join(inner, "node", "left").select(
        "node", "up", F.col("node").alias("root"), F.lit(1).cast("long").alias("depth"), "score"))
    leaves = nodes.select("node").join(nodes.select(F.col("parent").alias("node")), "node", "left_anti")
    jumps, limit = [], paths.count()
    while 2 ** len(jumps) <= 2 * limit and not paths.where("up is not null").isEmpty():
        jumps.append(paths.where("up is not null").select("node", "up"))
        above = paths.select(F.col("node").alias("up"), F.col("up").alias("up2"),
                             F.col("root").alias("root2"), F.col("depth").alias("depth2"),
                             F.col("score").alias("score2"))
        # Nodes that see their root already stay as they are.
        paths = saved(paths.where("up is null").unionByName(paths.join(above, "up").select(
            "node", F.col("up2").alias("up"), F.col("root2").alias("root"),
            (F.col("depth") + F.col("depth2")).alias("depth"),
            (F.col("score") + F.col("score2")).alias("score"))))
    paths = paths.where("up is null")
    rank = F.row_number().over(Window.partitionBy("root").orderBy(
        F.desc(F.col("score") / F.col("depth")), F.desc("depth"), "node"))
    chosen = paths.join(leaves, "node").withColumn("rank", rank).where(F.col("rank") <= per_tree)
    members = chosen.select("root", F.col("node").alias("leaf"), "node")
    for jump in jumps:
        # Saved, as each step reads the one before it twice.
        members = saved(members.unionByName(members.join(jump, "node").select(
            "root", "leaf", F.col("up").alias("node"))))
    return members.join(paths.select("node", "depth"), "node").select("root", "leaf", "node", "depth")


def format_trees(nodes: DataFrame, per_tree: int = 1, learn_role: str = "assistant") -> DataFrame:
    """Formats the best branches of reply trees, each as one conversation.

    ``nodes`` has node (unique), parent, role, text and score, see :func:`branches`.
    Turns are marked by control strings; such strings inside a role or a text are
    escaped, and :func:`turns` reads everything back. Returns root, leaf, n_turns,
    formatted, and loss_spans: the start (from 0) and length, in characters, of the
    texts to learn from, those of ``learn_role``. Null roles and texts are empty.
    """
    turn = branches(nodes, per_tree).join(nodes.select(
        "node", escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"),
        F.col("role").eqNullSafe(learn_role).alias("learn")), "node")
    head = F.concat(F.lit(START), "role", F.lit(MIDDLE))
    so_far = Window.partitionBy("root", "leaf").orderBy("depth")
    placed = (turn.select("root", "leaf", "depth", "learn", F.length(head).alias("head"),
                          F.length("text").alias("length"), F.concat(head, "text", F.lit(END)).alias("turn"))
              .withColumn("start", F.sum(F.length("turn")).over(so_far) - F.length("turn") + F.col("head")))
    row = F.struct("depth", "turn", "learn", F.struct("start", "length").alias("span"))
    return placed.groupBy("root", "leaf").agg(F.array_sort(F.collect_list(row)).alias("rows")).select(
        "root", "leaf", F.size("rows").cast("long").alias("n_turns"),
        F.array_join("rows.turn", "").alias("formatted"),
        F.transform(F.filter("rows", lambda r: r["learn"]), lambda r: r["span"]).alias("loss_spans"))


def turns(formatted: Column) -> Column:
    """The turns in a formatted text: an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.struct(
        unescaped(F.substring_index(F.substr(t, F.lit(len(START) + 1)), MIDDLE, 1)).alias("role"),
        unescaped(F.substring_index(t, MIDDLE, -1)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans as it was before formatting, nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substr(
        formatted, (s["start"] + 1).cast("int"), s["length"]))), "")
