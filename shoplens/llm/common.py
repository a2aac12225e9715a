"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of ASCII white space (space and \t \n \v \f \r), as a Java pattern.
BLANKS = r"[ \t-\r]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged; null: empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The non-empty pieces of ``text`` between ``separators``; null: no pieces."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later reads survive the loss of executors, and the plan starts anew here.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def maybe_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast if it has at most ``max_rows`` rows; else Spark shuffles it.

    Counts the rows, so ``df`` should be saved or cheap.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def hash_of_run(words: Column, at: Column, size: int) -> Column:
    """64 bits that stand for ``size`` words from position ``at``; null where they run out."""
    return F.when(at + size <= F.size(words),
                  F.xxhash64(F.lit(size), *(F.get(words, at + i) for i in range(size))))


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with as many underscores behind it as it takes to differ from the names ``taken``."""
    lowered = {t.lower() for t in taken}
    while name.lower() in lowered:
        name += "_"
    return name


def computed(df: DataFrame, *columns: Column) -> DataFrame:
    """Selects the columns, each computed once for each row of ``df``.

    A plain select leaves it to the steps after it when, and how often, an expression is
    evaluated: below an explode that can be once for every element. Elements of an
    array of structs are values already.
    """
    return df.select(F.inline_outer(F.array(F.struct(*columns))))
