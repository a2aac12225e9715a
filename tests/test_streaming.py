"""Streaming jobs over small made-up spool folders: restarts neither lose nor
repeat a file, and the live results equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shoplens.operators import traffic
from shoplens.operators import logs as ops
from shoplens.streaming import cart_views, dedupe, live_counts, typed

LINE = ('10.0.0.{n} - - [01/Jan/2024:{h:02d}:03:52 -0400] "GET /department/a/category/b/product/'
        '{p} HTTP/1.1" 200 201 "-" "test/1.0"')


def _run(queries):
    for q in (queries if isinstance(queries, list) else [queries]):
        q.awaitTermination()
        assert q.exception() is None


def _drop_text(spool, name, lines):
    os.makedirs(spool, exist_ok=True)
    tmp = os.path.join(spool, "." + name)
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write("".join(ln + "\n" for ln in lines))
    os.rename(tmp, os.path.join(spool, name))


def _drop_records(spark, spool, rows):
    df = spark.createDataFrame(rows, "spool_file string, line_no int, arrived_at timestamp_ntz, "
                                     "value string")
    df.coalesce(1).write.mode("append").parquet(spool)
    return df


def test_live_counts_and_typed_requests_equal_batch(spark):
    work = tempfile.mkdtemp(prefix="shoplens-live-")
    spool = f"{work}/spool"
    t = dt.datetime(2024, 1, 2)
    first = [("f1", i + 1, t, LINE.format(n=i, h=i % 24, p="Cap" if i % 3 else "Bad%zz"))
             for i in range(30)]
    second = [("f2", 1, t, LINE.format(n=1, h=5, p="Cap") + "\n" + "junk"), ("f2", 2, t, "")]
    frames = []
    for rows in (first, second):
        frames.append(_drop_records(spark, spool, rows))
        _run(live_counts.run_live_counts(spark, spool, "products", f"{work}/pub",
                                         f"{work}/aside", f"{work}/ckpt-p"))
        _run(live_counts.run_live_counts(spark, spool, "hours", f"{work}/pubh",
                                         f"{work}/asideh", f"{work}/ckpt-h"))
        _run(typed.run_typed_requests(spark, spool, f"{work}/req", f"{work}/q", f"{work}/ckpt-t"))
    _run(live_counts.run_live_counts(spark, spool, "products", f"{work}/pub", f"{work}/aside",
                                     f"{work}/ckpt-p"))
    whole = frames[0].unionByName(frames[1])
    assert sorted(map(tuple, live_counts.read_published(spark, f"{work}/pub").collect())) == sorted(
        map(tuple, traffic.product_view_counts(whole).collect()))
    assert sorted(map(tuple, live_counts.read_published(spark, f"{work}/pubh").collect())) == sorted(
        map(tuple, traffic.hourly_request_counts(whole).collect()))
    assert spark.read.parquet(f"{work}/aside").count() == 10
    got = typed.read_typed_requests(spark, f"{work}/req")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        map(tuple, ops.parse_access_log(whole).collect()), key=str)
    assert spark.read.parquet(f"{work}/q").count() == 2


def test_stream_dedupe_drops_repeated_records(spark):
    work = tempfile.mkdtemp(prefix="shoplens-dedupe-")
    spool = f"{work}/spool"
    t = dt.datetime(2024, 1, 2)
    _drop_records(spark, spool, [("a", 1, t, "x"), ("a", 2, t, "y")])
    _run(dedupe.run_dedupe(spark, spool, f"{work}/clean", f"{work}/ckpt"))
    _drop_records(spark, spool, [("a", 1, t, "x"), ("b", 1, t, "x")])
    _run(dedupe.run_dedupe(spark, spool, f"{work}/clean", f"{work}/ckpt"))
    got = sorted((r[0], r[1]) for r in spark.read.parquet(f"{work}/clean").collect())
    assert got == [("a", 1), ("a", 2), ("b", 1)]
    assert spark.read.parquet(f"{work}/clean").where(F.col("spool_file") == "a").count() == 2


def test_views_that_lead_to_the_cart(spark):
    # Made-up requests of one product: (client, minute of the day, whether it goes into the cart).
    work = tempfile.mkdtemp(prefix="shoplens-carts-")
    line = '10.0.0.{} - - [01/Jan/2024:{:02d}:{:02d}:00 +0000] "GET /department/a/category/b/product/Cap%20x{} HTTP/1.1" 200 1 "-" "ua"'
    drops = [[(1, 100, False), (1, 131, True), (2, 100, False), (2, 130, True), (3, 50, True)],
             [(1, 105, False), (1, 131, True), (2, 131, False), (3, 49, False), (3, 51, False), (4, 10, True)], []]
    seen = []
    for number, requests in enumerate(drops):
        if requests:
            _drop_records(spark, f"{work}/spool", [
                (f"f{number}", i, dt.datetime(2024, 1, 2), line.format(c, m // 60, m % 60, "/add_to_cart" if cart else ""))
                for i, (c, m, cart) in enumerate(requests)])
        _run(cart_views.run_view_to_cart(spark, f"{work}/spool", f"{work}/matches", f"{work}/ckpt"))
        got = cart_views.read_view_to_cart(spark, f"{work}/matches").collect()
        assert all(r["product_name"] == "Cap x" for r in got)
        seen.append({(r["client"][-1], r["cart_time"].hour * 60 + r["cart_time"].minute): r["seconds"] for r in got})
    assert seen == [{("2", 130): 1800}, {("1", 131): 26 * 60, ("2", 130): 1800, ("3", 50): 60},
                    {("1", 131): 26 * 60, ("2", 130): 1800, ("3", 50): 60}]
