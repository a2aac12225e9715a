"""Tab-delimited retail extracts: one row per line, ``\\N`` for null, no
header and no quoting.

Lines are read as text and split on tabs, so empty strings stay empty and
leading or trailing spaces are kept; every field is then cast to the
table's type. A line with the wrong number of fields, or a field that does
not fit its type, is rejected rather than loaded half-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"


def parse_extract(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns of ``schema`` plus ``_line`` and ``_rejected`` (bool)."""
    parts = F.split(F.col("value"), "\t", -1)
    typed, bad = [], []
    for i, field in enumerate(schema.fields):
        raw = F.when(parts[i] != NULL_TOKEN, parts[i])
        val = raw if isinstance(field.dataType, T.StringType) else raw.try_cast(field.dataType)
        typed.append(F.when(F.size(parts) == len(schema.fields), val).alias(field.name))
        bad.append(raw.isNotNull() & val.isNull())
    wrong_width = F.size(parts) != len(schema.fields)
    rejected = wrong_width
    for b in bad:
        rejected = rejected | F.coalesce(b, F.lit(False))
    return lines.select(*typed, F.col("value").alias("_line"), rejected.alias("_rejected"))


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One extract parsed against ``schema`` (see :func:`parse_extract`)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_extract(lines, schema)


def write_extract(df: DataFrame, folder: str) -> None:
    """Write a table as an extract: tab-joined fields in column order, ``\\N``
    for null, floats in round-trip text and dates as yyyy-mm-dd."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in df.columns]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("errorifexists") \
        .option("lineSep", "\n").text(folder)
