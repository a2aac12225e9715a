"""Live counts: product views per name and requests per hour of day, kept up
to date as record files land.

Counts are Structured Streaming aggregations whose state lives in the
checkpoint, so a restart resumes from the last committed batch. After each
batch the complete, current counts are published as a new committed version
(``foreachBatch``), so readers never see a half-written table. Lines a count leaves out are appended to a set-aside folder by a
second query with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import logs as L
from shoplens.operators import logs as log_ops
from shoplens.sources import versioned
from shoplens.streaming.sources import stream_record_spool


def _publish(target_dir: str):
    """Publish each batch's complete counts as a new committed version.

    A replayed batch commits again under the same epoch tag; readers take
    the newest commit, so either copy gives the same counts."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        versioned.publish_version(batch, target_dir, f"epoch-{epoch_id}")
    return write


def read_published(spark: SparkSession, published_dir: str) -> DataFrame:
    """The counts of the newest published batch."""
    return versioned.read_latest(spark, published_dir)


def _start(df: DataFrame, mode: str, checkpoint: str, available_now: bool, sink=None,
           path: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    if sink is not None:
        return w.foreachBatch(sink).start()
    return w.format(fmt).start(path)


def product_view_stream(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(running product counts, undecodable compat views) of a record stream."""
    lines = log_ops.log_lines(records, "spool_file", "line_no")
    named = log_ops.compat_product_names(lines, "spool_file", "line_no", "line")
    views = named.where(F.col("kind") == "view")
    counts = views.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("product_count"))
    undecodable = views.where(F.col("product_name").isNull()).select(
        "spool_file", "line_no", "line", F.lit("undecodable_name").alias("reason"))
    return counts, undecodable


def hourly_stream(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(running requests per wall hour, hourless lines) of a record stream."""
    lines = log_ops.log_lines(records, "spool_file", "line_no")
    hours = lines.select("spool_file", "line_no", "line", L.line_wall_hour("line").alias("hour"))
    counts = hours.where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.count(F.lit(1)).alias("amount"))
    hourless = hours.where(F.col("hour").isNull()).select(
        "spool_file", "line_no", "line", F.lit("no_hour").alias("reason"))
    return counts, hourless


def run_live_counts(spark: SparkSession, spool_dir: str, kind: str, published_dir: str,
                    set_aside_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> list[StreamingQuery]:
    """Start the count query and its set-aside query; ``kind`` is 'products'
    or 'hours'. Returns both queries (call ``awaitTermination`` on each)."""
    records = stream_record_spool(spark, spool_dir)
    counts, aside = (product_view_stream if kind == "products" else hourly_stream)(records)
    q1 = _start(counts, "complete", f"{checkpoint_dir}/counts", available_now,
                sink=_publish(published_dir))
    q2 = _start(aside, "append", f"{checkpoint_dir}/set_aside", available_now,
                path=set_aside_dir)
    return [q1, q2]
