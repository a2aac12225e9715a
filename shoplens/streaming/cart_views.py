"""Match cart adds with the product views that led to them, as log files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import logs as L
from shoplens.operators import logs as log_ops
from shoplens.operators import sessions
from shoplens.streaming.sources import stream_record_spool

MATCHES = "client string, product_name string, cart_time timestamp, view_time timestamp"
PATH_PARTS = {"product_view": "/product/", "cart_add": "/add_to_cart"}


def view_requests(records: DataFrame, kind: str) -> DataFrame:
    """client, event_time and product_name of the product views or cart adds (``kind``).

    Records without the path part that such a request must have are not parsed. The name is decoded
    behind a generator, so that no filter runs the path's regex again.
    """
    timed = sessions.timed_requests(records.where(F.col("value").contains(PATH_PARTS[kind])))
    return log_ops.keep_non_null(timed, F.when(F.col(kind), L.percent_decode("product_raw")), "product_name",
                                 ["client", "event_time"])


def view_to_cart_stream(records: DataFrame, within: str = "30 minutes", lateness: str = "14 days") -> DataFrame:
    """Each cart add with every view of the same product by the same client up to ``within`` before it.

    Either may land first. A view or cart add is forgotten once nothing that isn't more than
    ``lateness`` older than the newest line can match it any more.
    """
    views = view_requests(records, "product_view").withColumnRenamed("event_time", "view_time")
    carts = view_requests(records, "cart_add").withColumnRenamed("event_time", "cart_time")
    views = views.withWatermark("view_time", lateness).alias("v")
    carts = carts.withWatermark("cart_time", lateness).alias("c")
    return carts.join(views, F.expr(
        "c.client = v.client and c.product_name = v.product_name "
        f"and view_time <= cart_time and view_time >= cart_time - interval {within}")).select(
        "c.client", "c.product_name", "cart_time", "view_time")


def run_view_to_cart(spark: SparkSession, spool_dir: str, matches_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append new matches to a Parquet folder, each once even if the job is stopped and restarted."""
    matches = view_to_cart_stream(stream_record_spool(spark, spool_dir))
    w = matches.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(matches_dir)


def read_view_to_cart(spark: SparkSession, matches_dir: str) -> DataFrame:
    """The last view before each cart add, as far as log files have landed.

    Returns client, product_name, cart_time, view_time and the seconds between the two. A view
    that lands late can still move view_time forward.
    """
    matches = spark.read.schema(MATCHES).parquet(matches_dir)
    last = matches.groupBy("client", "product_name", "cart_time").agg(F.max("view_time").alias("view_time"))
    return last.withColumn("seconds", F.unix_seconds("cart_time") - F.unix_seconds("view_time"))
