"""Removing lines that recur across documents, apart from their variable fields."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import BLANKS, computed, maybe_broadcast, saved

#: Stands for a token that holds a digit: a number, a date, an address, a key.
FIELD = "<*>"
#: Nodes of the tree up to which they are sent to every task (about 50 MB).
BROADCAST_NODES = 2_000_000


def masked(line: Column) -> Column:
    """A line with a field for each token that holds a digit."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^ \t-\r]*[0-9][^ \t-\r]*", FIELD)
                  ).otherwise(line)


def recurring_lines(docs: DataFrame, leading_tokens: int = 3, field_share: float = 0.4,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines of which an earlier document has the like: doc_id, line (from 0).

    A tree of fixed depth sorts the lines: by their number of tokens, then by their first
    ``leading_tokens`` tokens. Tokens with digits are variable fields, unless they are more
    than half of a line's tokens: such a line is compared as it is. Below each node, lines form
    templates (:func:`template_members`): of the tokens after the leading ones up to
    ``field_share`` may be fields too, such as names, however long the line. Of a template, and of equal
    lines whatever they hold, those in the document with the smallest id stay.

    Lines end at line feeds. Blank lines and null texts are like no other; rows
    with a null id never recur, and rows that share an id count as one document.
    """
    trimmed = F.btrim("raw", F.lit(" \t\x0b\f\r"))
    fields = (F.length("text") - F.length(F.replace("text", F.lit(FIELD), F.lit("")))) / len(FIELD)
    lines = (docs.where(F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("doc_id"),
                     F.posexplode(F.split(F.coalesce(text_column, F.lit("")), "\n")).alias("line", "raw"))
             .transform(computed, F.col("doc_id"), F.col("line"), trimmed.alias("raw"), masked(trimmed).alias("text"))
             .where("raw != ''")
             .transform(computed, F.col("doc_id"), F.col("line"), F.col("raw"), F.col("text"),
                        F.split("text", BLANKS).alias("tokens"))
             .select("doc_id", "line", F.when(2 * fields <= F.size("tokens"), F.col("text")).otherwise(F.col("raw")).alias("text"),
                     F.xxhash64(F.size("tokens"), F.slice("tokens", 1, leading_tokens)).alias("node"))
             .withColumn("key", F.struct(F.xxhash64("text"), F.hash("text"))))
    marks = saved(lines.select("doc_id", "line", "key", "node"))
    busy = saved(marks.groupBy("node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                 .where("low < high").select("node"))
    # Only text below nodes that several documents share moves between tasks, and copies of
    # a line, however many, meet as one.
    distinct = saved(lines.select("doc_id", "text", "key", "node")
                     .join(maybe_broadcast(busy, BROADCAST_NODES), "node")
                     .groupBy("text", "key", "node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")))
    # Whole documents with copies have nodes of their own, with one line each.
    wordy = distinct.where(~F.col("text").rlike("[0-9]"))
    crowded = saved(wordy.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node"))
    members = template_members(saved(wordy.join(maybe_broadcast(crowded, BROADCAST_NODES), "node")),
                               leading_tokens, field_share)
    first = members.groupBy("template").agg(F.min("low").alias("first"))
    later = members.join(first, "template").where("low > first").select(
        "key", F.lit(None).cast(docs.schema[id_column].dataType).alias("first")).distinct()
    copied = distinct.where("low < high").select("key", F.col("low").alias("first"))
    gone = saved(copied.join(later, "key", "left_anti").union(later))
    return (marks.join(gone, "key").where("first is null or doc_id > first")
            .select(F.col("doc_id").alias(id_column), "line"))


def _stand_ins(waiting: DataFrame, choice: Column, most: int) -> DataFrame:
    """Of the lines with one piece that several documents share, ``most`` that stand for templates: piece, template."""
    shared = waiting.groupBy("piece").agg(F.min(choice).alias("template"), F.min("low").alias("low"),
                                          F.max("low").alias("high")).where("low < high")
    if most == 1:
        return shared.select("piece", "template")
    place = F.row_number().over(Window.partitionBy("piece").orderBy("template"))
    return (waiting.join(shared.select("piece"), "piece").select("piece", choice.alias("template"))
            .withColumn("place", place).where(F.col("place") <= most).select("piece", "template"))


def template_members(lines: DataFrame, leading_tokens: int, field_share: float) -> DataFrame:
    """Which of ``lines`` (text, key, node, low) belong to which template: template, key, low.

    The tokens after the leading ones are cut into one piece more than may be fields, so lines
    of one template have a piece in common. Of the lines with one piece, one stands for its
    template, and all that agree with it but for the fields belong to it. The others choose
    anew, until none is left that shares a piece with a line of another document. Once a round
    leaves more than a quarter, the lines left are mostly unlike all others. Then ever more lines
    stand for templates at a time, eight times as many in each round, so that rounds stay few.
    """
    later = F.greatest(F.size("tokens") - leading_tokens, F.lit(0))
    differ = F.floor(field_share * later + 1e-9).cast("int")

    def piece(i: Column) -> Column:
        start, end = (F.floor(at * later / (differ + 1)).cast("int") for at in (i, i + 1))
        return F.xxhash64("node", i, F.slice("tokens", start + leading_tokens + 1, end - start))
    # Pieces hold eight bytes of a line's key; the whole key comes back with its text.
    lines = lines.select(F.xxhash64("key").alias("id"), "key", "node", "low", "text")
    waiting = (lines.transform(computed, F.col("id"), F.col("node"), F.col("low"), F.split("text", BLANKS).alias("tokens"))
               .where(differ > 0)
               .select("id", "low", F.explode(F.transform(F.sequence(F.lit(0), differ), piece)).alias("piece")))
    found, most = None, 1
    for number in count():
        # The smallest of the lines' hashes, so that groups with the same lines make the same choice.
        choice = F.xxhash64("id", F.lit(number))
        tried = saved(waiting.join(_stand_ins(waiting, choice, most), "piece"))
        both = (tried.select("template", "id").distinct()
                .join(lines.select("id", "key", "low", "text"), "id")
                .join(lines.select(choice.alias("template"), F.col("text").alias("other")), "template")
                .transform(computed, F.col("template"), F.col("id"), F.col("key"), F.col("low"),
                           F.split("text", BLANKS).alias("tokens"), F.split("other", BLANKS).alias("others")))
        unlike = F.size(F.filter(F.zip_with("tokens", "others", lambda x, y: x != y), lambda d: d))
        compared = saved(both.select("template", "id", "key", "low", (
            (F.size("tokens") == F.size("others")) & (unlike <= differ)).alias("alike")))
        members = compared.where("alike").select("template", "key", "low")
        # Later rounds place few lines: their parts are read together with those of the first.
        found = members if found is None else found.union(members).coalesce(found.rdd.getNumPartitions())
        others = compared.where("not alike").select("template", "id")
        waiting = tried.join(maybe_broadcast(others, BROADCAST_NODES), ["template", "id"]).select("id", "low", "piece")
        if most > 1:
            placed = tried.join(compared.where("alike"), ["template", "id"], "left_semi").select("piece", "id")
            waiting = waiting.distinct().join(placed, ["piece", "id"], "left_anti")
        waiting = saved(waiting)
        left = waiting.count()
        if not left:
            break
        if most > 1 or 4 * left > tried.count():
            most *= 8
        lines = saved(lines.join(maybe_broadcast(waiting.select("id").distinct(), BROADCAST_NODES), "id"))
    return found


def drop_recurring_lines(docs: DataFrame, leading_tokens: int = 3, field_share: float = 0.4,
                         id_column: str = "doc_id", text_column: str = "text",
                         count_column: str | None = None) -> DataFrame:
    """``docs`` without the lines that :func:`recurring_lines` finds.

    All rows and columns stay; a text may become empty. Texts that lose nothing,
    null ones included, are unchanged. With ``count_column`` a column of that name
    says how many lines went.
    """
    gone = recurring_lines(docs, leading_tokens, field_share, id_column, text_column)
    gone = gone.groupBy(F.col(id_column).alias("_id")).agg(F.collect_set("line").alias("_gone"))
    text = F.when(F.col("_gone").isNull(), docs[text_column]).otherwise(
        without_lines(docs[text_column], F.col("_gone")))
    count = [F.greatest(F.size("_gone"), F.lit(0)).alias(count_column)] if count_column else []
    return docs.join(gone, docs[id_column] == gone["_id"], "left").select(
        *(text.alias(c) if c == text_column else docs[c] for c in docs.columns), *count)


def without_lines(text: Column, gone: Column) -> Column:
    """``text`` without the lines whose numbers (from 0) are in the array ``gone``."""
    def join_kept(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    # As an element of an array the lines are split once, not once for each line.
    return F.transform(F.array(F.split(text, "\n")), join_kept)[0]
