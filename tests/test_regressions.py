"""Cases in which results must not depend on partitioning, sizes or order of arrival."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from shoplens.operators import quality, reports
from shoplens.streaming import dedupe

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Made-up requests: a plain product, and two whose names decode to a tab and to a line feed.
LINE = ('10.0.0.{0} - - [01/Jun/2026:21:05:09 -0400] "GET /department/a/category/b/product/{1} HTTP/1.1"'
        ' 200 812 "-" "ua"')


def test_global_ranks_have_no_gaps_with_extra_columns(spark):
    rows = spark.range(0, 200_000, 1, 8).select("id", F.xxhash64("id").alias("at"), F.lit("x").alias("more"))
    ranked = reports.global_row_number(rows, [F.col("at")])
    got = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (200_000, 1, 200_000)


def test_copies_are_found_when_numbered_from_another_line(spark):
    rows = [("a.log", i, "line %d" % i) for i in (1, 2, 3)] + [("b.log", i + 1, "line %d" % i) for i in (1, 2, 3)]
    records = spark.createDataFrame(rows, "spool_file string, line_no int, value string").withColumn(
        "arrived_at", F.expr("timestamp_ntz'2026-06-01 00:00:00'"))
    kept = quality.dedupe_log_records(records).select("spool_file").distinct().collect()
    assert [r[0] for r in kept] == ["a.log"]


def test_stream_dedupe_keeps_files_that_arrive_out_of_order(spark, tmp_path):
    def batch(name, day):
        return spark.createDataFrame([(name, 1, "v")], "spool_file string, line_no int, value string").withColumn(
            "arrived_at", F.expr(f"timestamp_ntz'2026-06-{day} 00:00:00'"))
    clean = str(tmp_path / "clean")
    for records in (batch("new.log", 20), batch("old.log", 10), batch("new.log", 20)):
        dedupe.pass_new_records(records, clean)
    assert sorted(r[0] for r in spark.read.parquet(clean).select("spool_file").collect()) == ["new.log", "old.log"]


def test_count_command_sets_unusable_names_aside(spark, tmp_path):
    log = tmp_path / "access.log"
    log.write_text("\n".join(LINE.format(i, name) for i, name in enumerate(("tent", "x%09y", "x%0Ay"))) + "\n")
    command = [sys.executable, "-m", "shoplens.plans.publish"]
    assert subprocess.run([*command, "only", "two"], cwd=ROOT, capture_output=True).returncode == 2
    done = subprocess.run([*command, str(log), str(tmp_path / "products"), str(tmp_path / "hours")], cwd=ROOT,
                          capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
    assert [r[0] for r in spark.read.text(str(tmp_path / "products")).collect()] == ["tent\t1"]
    assert [r[0] for r in spark.read.text(str(tmp_path / "hours")).collect()] == ["21\t3"]
    aside = spark.read.parquet(str(tmp_path / "products.set_aside"))
    assert [tuple(r) for r in aside.select("spool_file", "reason").collect()] == [("access.log", "unwritable_name")] * 2
