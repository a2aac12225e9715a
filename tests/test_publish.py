"""Count folders, result-table refreshes, extracts and running totals:
round trips, refusals and idempotent reruns, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from shoplens.operators import traffic
from shoplens.sources.tables import ShopTables


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="shoplens-test-")


def test_timestamps_do_not_depend_on_session_zone(spark, sf0001):
    from shoplens.operators import quality
    rec = ShopTables(spark, sf0001).access_log
    before = sorted(map(tuple, quality.late_log_files(rec).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(tuple, quality.late_log_files(rec).collect()))
        day = traffic.daily_unique_clients(rec).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in before] == [r[0] for r in after]
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(before, after))
    assert sorted(map(tuple, day)) == sorted(map(tuple, traffic.daily_unique_clients(rec).collect()))
    assert isinstance(day[0][0], dt.date)


def test_command_lines_reject_bad_usage():
    from shoplens.__main__ import job_names, main as run_main
    from shoplens.plans import report_run
    assert run_main(["no_such_job", "x"]) == 2
    assert run_main([]) == 2
    assert "top_selling_products" in job_names()
    assert report_run.main(["only-one"]) == 2


def _spool_from_table(spark, folder, spool):
    """Write the table's records as plain-text spool files, one file per
    landed file, each record ending with one line break."""
    os.makedirs(spool, exist_ok=True)
    rows = ShopTables(spark, folder).access_log.orderBy("spool_file", "line_no").collect()
    files = {}
    for r in rows:
        v = r["value"]
        files.setdefault(r["spool_file"], []).append(v if v.endswith("\n") else v + "\n")
    for name, parts in files.items():
        with open(os.path.join(spool, name), "w", encoding="utf-8") as fh:
            fh.write("".join(parts))


def test_report_run_command_runs_all_stages(spark, sf0001, work):
    from shoplens.plans import report_run
    _spool_from_table(spark, sf0001, f"{work}/spool")
    assert report_run.main([f"{work}/spool", sf0001, f"{work}/run"]) == 0
    reports = os.listdir(f"{work}/run/reports")
    assert len(reports) == 1
    rows = spark.read.parquet(f"{work}/run/reports/{reports[0]}").collect()
    assert {r["report"] for r in rows} >= {"top_selling", "top_browsed", "top_hours"}
