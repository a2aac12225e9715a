"""Physical plans keep the work in the JVM and read only what they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from shoplens.operators import patterns, quality, sessions
from shoplens.plans import jobs
from shoplens.sources.tables import read_table
from shoplens.streaming import cart_views, typed

LOG_JOBS = ["product_view_counts", "hourly_request_counts", "request_line_counts",
            "catalog_path_counts", "product_view_counts_routed", "traffic_by_date_hour",
            "client_sessions", "unique_visitors_by_product", "bytes_by_page_kind"]
SALES_JOBS = ["units_sold_by_product", "revenue_by_product", "daily_sales",
              "customer_order_summary", "sales_by_category_rollup"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LOG_JOBS + SALES_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", LOG_JOBS)
def test_log_scans_read_only_the_value_column(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "ReadSchema: struct<value:string>" in text


@pytest.mark.parametrize("name", ["top_selling_products", "top_browsed_products",
                                  "top_browsing_hours"])
def test_top_k_is_a_bounded_sort(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_status_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.top_selling_products(spark, sf0001))
    assert "PushedFilters: [In(order_status, [CLOSED,COMPLETE])" in text


@pytest.mark.parametrize("name", LOG_JOBS + ["hour_of_day_by_department", "daily_product_views"])
def test_each_line_is_matched_once(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert max(plan.count(start) for start in ('] "GET /department/', r"^(\S+) (\S+) (\S+) \[([^", "^/department/(")) <= 1


def test_only_repeated_records_are_shuffled_whole(spark, sf0001):
    text = plan_text(quality.dedupe_log_records(read_table(spark, sf0001, "access_log")))
    assert len([x for x in text.splitlines() if "hashpartitioning" in x and "value#" in x]) == 1


@pytest.mark.parametrize("kind, part", [("product_view", "/product/"), ("cart_add", "/add_to_cart")])
def test_paths_of_cart_views_are_matched_once(spark, sf0001, kind, part):
    text = plan_text(cart_views.view_requests(read_table(spark, sf0001, "access_log"), kind))
    assert f"StringContains(value,{part})" in text
    assert text.count("^/department/") == 1


def test_sequences_cut_visits_from_parsed_requests(spark, sf0001, monkeypatch):
    plans, assign = [], sessions.assign_sessions
    monkeypatch.setattr(sessions, "assign_sessions", lambda requests: plans.append(plan_text(requests)) or assign(requests))
    patterns.visit_sequences(read_table(spark, sf0001, "access_log"))
    assert len(plans) == 1 and "regexp_replace" not in plans[0]


def test_typed_requests_are_not_sorted_by_date(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "access_log").write.parquet(f"{tmp_path}/spool")
    queries = typed.run_typed_requests(spark, *(f"{tmp_path}/{x}" for x in ("spool", "requests", "aside", "ckpt")))
    for query in queries:
        query.awaitTermination()
    assert int(queries[0]._jsq.sparkSession().conf().get("spark.sql.maxConcurrentOutputFileWriters")) > 14
    assert typed.read_typed_requests(spark, f"{tmp_path}/requests").count() == jobs.parse_access_log(spark, sf0001).count()
