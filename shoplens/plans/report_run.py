"""One reporting run: land new log files, count them, refresh both result
tables and produce the four reports, stopping at the first failing stage.

The run keeps its landed files and landing checkpoint in a work folder, so
a second run lands only files that are new since the first and produces
the same reports when nothing new arrived.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import reports, sales
from shoplens.plans import publish
from shoplens.sources.tables import ShopTables
from shoplens.streaming.landing import land_logs

REPORT_COLUMNS = ["report", "rank", "item", "amount"]


class StageFailed(RuntimeError):
    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def _ranked(top: DataFrame, measure: str, key: str, report: str, item) -> DataFrame:
    numbered = reports.number_top_list(top, measure, key)
    return numbered.select(F.lit(report).alias("report"), "rank", item.alias("item"),
                           F.col(measure).cast("bigint").alias("amount"))


def build_reports(retail: ShopTables, browsing: DataFrame, browsing_hours: DataFrame,
                  k: int = 10) -> DataFrame:
    """The four reports from the retail tables and the two result tables."""
    selling = sales.top_selling_products(retail.products, retail.order_items,
                                         retail.shop_orders, k)
    browsed = sales.top_k(browsing.select("product_name", "product_count"), "product_count",
                          "product_name", k)
    hours = browsing_hours.orderBy(F.col("amount").desc(), F.col("hour").asc()).limit(k)
    anomalies = reports.sales_browse_anomalies(selling, browsed)
    return (_ranked(selling, "orders", "product_name", "top_selling", F.col("product_name"))
            .unionByName(_ranked(browsed, "product_count", "product_name", "top_browsed",
                                 F.col("product_name")))
            .unionByName(_ranked(hours, "amount", "hour", "top_hours",
                                 F.col("hour").cast("string")))
            .unionByName(anomalies.select(F.col("side").alias("report"), "rank",
                                          F.col("product_name").alias("item"), "amount")))


def run_shop_reports(spark: SparkSession, spool_dir: str, retail_folder: str, work_dir: str,
                     browsing_target, hours_target, report_out: str | None = None) -> DataFrame:
    """Run every stage in order and return the report rows.

    ``browsing_target`` and ``hours_target`` are result tables (catalog or
    JDBC); a JDBC target takes its credentials from the caller. Raises
    :class:`StageFailed` naming the first stage that failed.
    """
    run_id = uuid.uuid4().hex[:12]
    landed = f"{work_dir}/landed"
    counts = f"{work_dir}/counts/{run_id}"

    def stage(name, fn):
        try:
            return fn()
        except Exception as exc:
            raise StageFailed(name, exc) from exc

    def land():
        q = land_logs(spark, spool_dir, landed, f"{work_dir}/landing_checkpoint")
        q.awaitTermination()
        if q.exception():
            raise q.exception()

    stage("land", land)
    stage("analyze", lambda: publish.analyze_logs(
        publish.read_landed(spark, landed), f"{counts}/products", f"{counts}/hours",
        f"{counts}/set_aside"))
    browsing = stage("refresh_browsing", lambda: publish.refresh_browsing(
        spark, f"{counts}/products", browsing_target, f"{counts}/browsing_rejects"))
    hours = stage("refresh_browsing_hours", lambda: publish.refresh_browsing_hours(
        spark, f"{counts}/hours", hours_target))
    out = stage("reports", lambda: build_reports(ShopTables(spark, retail_folder), browsing,
                                                 hours))
    if report_out:
        stage("write_reports", lambda: out.write.mode("errorifexists").parquet(report_out))
        return spark.read.parquet(report_out)
    return out


def main(argv: list[str] | None = None) -> int:
    """Command line: ``report_run <spool> <retail_folder> <work_dir>``; exits
    nonzero naming the failed stage."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 3:
        print("usage: report_run <spool_dir> <retail_folder> <work_dir>", file=sys.stderr)
        return 2
    from shoplens.session import build_session
    spark = build_session()
    spool, retail, work = args
    try:
        rows = run_shop_reports(
            spark, spool, retail, work,
            publish.browsing_table("browsing", f"{work}/tables/browsing"),
            publish.browsing_hours_table("browsinghours", f"{work}/tables/browsinghours"),
            report_out=f"{work}/reports/{uuid.uuid4().hex[:12]}")
        rows.orderBy("report", "rank").show(60, truncate=False)
    except StageFailed as exc:
        print(str(exc), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
