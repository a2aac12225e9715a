"""Typed requests as files land: parsed lines to a date-partitioned request
table, unparsable lines to a quarantine; both sinks are exactly-once file
sinks with their own checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import logs as L
from shoplens.operators import logs as log_ops
from shoplens.streaming.sources import stream_record_spool

OPEN_DATES = 32


def typed_request_stream(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed requests with ``request_date``, quarantined lines) of a record stream."""
    lines = log_ops.log_lines(records, "spool_file", "line_no")
    typed = log_ops.parse_lines(lines, ["spool_file", "line_no"])
    typed = typed.withColumn("request_date", L.utc_date("event_time"))
    bad = lines.where(~F.col("line").rlike(L.COMBINED_LOG_PATTERN)).select(
        "spool_file", "line_no", "line",
        F.when(F.col("line").rlike(r"^\s*$"), "empty").otherwise("unparsed").alias("reason"))
    return typed, bad


def run_typed_requests(spark: SparkSession, spool_dir: str, requests_dir: str,
                       quarantine_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Start the query of the request table and that of the quarantine.

    They run in a session of their own, in which a task keeps a file open for each of up to
    ``OPEN_DATES`` request dates. Only rows of further dates are sorted by date first, which takes
    memory for all of them.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_DATES))
    records = stream_record_spool(own, spool_dir)
    typed, bad = typed_request_stream(records)
    queries = []
    for df, path, name, parts in ((typed, requests_dir, "requests", ["request_date"]),
                                  (bad, quarantine_dir, "quarantine", [])):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        if parts:
            w = w.partitionBy(*parts)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start(path))
    return queries


def read_typed_requests(spark: SparkSession, requests_dir: str) -> DataFrame:
    """The landed request table without its partition column."""
    return spark.read.parquet(requests_dir).drop("request_date")
