"""Event-time jobs on landing logs: hourly request windows and client visits,
each closed once the watermark passes it, so state stays bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import logs as L
from shoplens.operators import logs as log_ops
from shoplens.operators.traffic import page_kind
from shoplens.streaming.sources import stream_record_spool


def _timed_requests(records: DataFrame) -> DataFrame:
    lines = log_ops.log_lines(records)
    typed = log_ops.parse_lines(lines, [])
    return typed.where(F.col("event_time").isNotNull())


def hourly_window_stream(records: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Requests per one-hour event-time window; lines later than ``lateness``
    behind the newest request seen are dropped."""
    t = _timed_requests(records).withWatermark("event_time", lateness)
    w = t.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("client").alias("clients"))
    return w.select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "requests", "clients")


def session_stream(records: DataFrame, gap: str = "30 minutes",
                   lateness: str = "4 days") -> DataFrame:
    """Client visits (a new visit after ``gap`` of silence), emitted once closed.

    A visit closes ``lateness`` after its end, so that files which land up to
    three days late still count.
    """
    t = _timed_requests(records).withWatermark("event_time", lateness)
    kind = page_kind("path")
    s = t.groupBy("client", F.session_window("event_time", gap)).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count_if(kind == "product").alias("product_views"),
        F.count_if(kind == "cart").alias("cart_adds"))
    return s.select("client", "session_start", "session_end", "requests", "product_views",
                    "cart_adds")


def run_event_stream(spark: SparkSession, spool_dir: str, kind: str, out_dir: str,
                     checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start 'windows' or 'sessions' in append mode to a Parquet folder."""
    records = stream_record_spool(spark, spool_dir)
    df = hourly_window_stream(records) if kind == "windows" else session_stream(records)
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(out_dir)


def utc_hour(ts) -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(L.col_(ts)) / 3600) * 3600)
