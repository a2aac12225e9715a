"""Versioned folders: publish a new version of a small table without ever
deleting the previous one.

Each version is written to its own new folder; a commit record appended to
``<root>/_commits`` afterwards makes it current. A write that dies before
its commit record leaves a folder nobody reads, so a replayed batch cannot
expose half-written data, and nothing is removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/_commits")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_commit(spark: SparkSession, root: str):
    """The newest commit row (seq, tag, version) or None."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    return commits.orderBy(F.col("seq").desc()).limit(1).first()


def has_tag(spark: SparkSession, root: str, tag: str) -> bool:
    commits = _commits(spark, root)
    return commits is not None and commits.where(F.col("tag") == tag).limit(1).count() > 0


def publish_version(df: DataFrame, root: str, tag: str, seq: int | None = None) -> str:
    """Write ``df`` as a new version and commit it under ``tag``; returns its folder."""
    spark = df.sparkSession
    if seq is None:
        last = latest_commit(spark, root)
        seq = (last["seq"] + 1) if last is not None else 1
    version = f"{root}/v{seq:010d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    spark.createDataFrame([(seq, tag, version)], "seq long, tag string, version string") \
        .write.mode("append").parquet(f"{root}/_commits")
    return version


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version's rows, or None before the first commit."""
    last = latest_commit(spark, root)
    return None if last is None else spark.read.parquet(last["version"])
