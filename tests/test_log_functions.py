"""Line splitting, parsing, catalog rules, URL decoding and hours on small
hand-made log lines (all made up for the tests), including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.functions import logs as L
from shoplens.operators import logs as ops
from shoplens.operators import reports, traffic

VALID = ('10.0.0.46 - - [01/Jan/2024:00:03:52 -0400] "GET /department/standard/category/'
         'brand%2023/product/cold%20gizmo HTTP/1.1" 200 201 "-" "fixture/1.0"')
PRODUCT_BASE = "/department/d/category/c/product"


def line_with(path=None, **kw):
    client = kw.get("client", "10.0.0.46")
    ts = kw.get("ts", "01/Jan/2024:00:03:52 -0400")
    method = kw.get("method", "GET")
    proto = kw.get("proto", "HTTP/1.1")
    status = kw.get("status", "200")
    size = kw.get("bytes", "201")
    ref = kw.get("referer", "-")
    tail = kw.get("tail", "")
    path = path or "/department/standard/category/brand%2023/product/cold%20gizmo"
    return (f'{client} - - [{ts}] "{method} {path} {proto}" {status} {size} "{ref}" '
            f'"fixture/1.0"{tail}')


def records(spark, values):
    rows = [("f.log", i + 1, dt.datetime(2024, 1, 2), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "spool_file string, line_no int, "
                                       "arrived_at timestamp_ntz, value string")


def product_counts(spark, values):
    return {r[0]: r[1] for r in traffic.product_view_counts(records(spark, values)).collect()}


def test_record_lines_split_and_trailing_break(spark):
    vals = ["a\nb\n", "", "x", "\n", "a\n\n", "a\r\nb"]
    got = sorted((r["line_no"], r["line"]) for r in ops.read_log_lines(records(spark, vals)).collect())
    assert got == [(1, "a"), (1, "b"), (2, ""), (3, "x"), (4, ""), (5, ""), (5, "a"),
                   (6, "a\r"), (6, "b")]


@pytest.mark.parametrize("path,name", [
    (PRODUCT_BASE + "/Blue%20Cap", "Blue Cap"),
    ("/department/a/b/c/d/e", "e"),
    (PRODUCT_BASE + "/V2+%20Cap", "V2  Cap"),
    (PRODUCT_BASE + "/V2%2B", "V2+"),
    (PRODUCT_BASE + "/Cap//", "Cap"),
    (PRODUCT_BASE + "/Red%2FBlue", "Red/Blue"),
    (PRODUCT_BASE + "/Caf%C3%A9", "Café"),
    (PRODUCT_BASE + "/Cap?x=1", "Cap?x=1"),
])
def test_compat_product_names(spark, path, name):
    assert product_counts(spark, [line_with(path)]) == {name: 1}


@pytest.mark.parametrize("path", [
    PRODUCT_BASE + "/Cap/add_to_cart", "/department/d", "/department/d/category/c", "/home",
    PRODUCT_BASE + "/Red/Blue", "/department/d/category/in/out/product/Cap",
    PRODUCT_BASE + "/", PRODUCT_BASE + "/Cap%zz/add_to_cart",
    PRODUCT_BASE + "/Cap%zz", PRODUCT_BASE + "/Bad%FF", PRODUCT_BASE + "/Bad%C3",
])
def test_compat_non_views(spark, path):
    assert product_counts(spark, [line_with(path)]) == {}


@pytest.mark.parametrize("kw,counted", [
    ({"status": "404"}, True), ({"tail": " extra text"}, True),
    ({"method": "POST"}, False), ({"proto": "HTTP/1.0"}, False), ({"bytes": "-"}, False),
    ({"referer": ""}, False), ({"client": "2001:db8::1"}, False),
    ({"client": "host.example"}, False),
])
def test_strict_rule_syntax(spark, kw, counted):
    got = product_counts(spark, [line_with(PRODUCT_BASE + "/Cap", **kw)])
    assert got == ({"Cap": 1} if counted else {})


def test_blank_line_is_not_counted(spark):
    assert product_counts(spark, [""]) == {}


def hours(spark, values):
    return {r[0]: r[1] for r in traffic.hourly_request_counts(records(spark, values)).collect()}


def test_hours_fold_dates_and_ignore_offset(spark):
    vals = [line_with(ts="01/Jan/2024:21:05:09 -0400"), line_with(ts="05/Feb/2023:21:05:09 +0900"),
            line_with(ts="01/Jan/2024:07:00:00 -0400", method="POST", path="/home")]
    assert hours(spark, vals) == {21: 2, 7: 1}


def test_hours_two_lines_in_one_record(spark):
    v = line_with(ts="01/Jan/2024:10:00:00 -0400") + "\n" + line_with(
        ts="01/Jan/2024:11:00:00 -0400") + "\n"
    assert hours(spark, [v]) == {10: 1, 11: 1}


@pytest.mark.parametrize("value,expected", [
    ("", {}), ('10.0.0.1 - - 01/Jan/2024:10:00:00 -0400] "GET / HTTP/1.1" 200 1 "-" "a"', {}),
    ("x ] y [ 10:11:12", {}), ("no colon [here]", {}),
    ('2001:db8::1 - - [01/Jan/2024:10:00:00 -0400] "GET / HTTP/1.1" 200 1 "-" "a"', {}),
    ('2001:12::1 - - [01/Jan/2024:10:00:00 -0400] "GET / HTTP/1.1" 200 1 "-" "a"', {12: 1}),
])
def test_hours_malformed_lines(spark, value, expected):
    assert hours(spark, [value]) == expected


def test_hour_text_keeps_leading_zero(spark):
    got = traffic.hour_counts_text(records(spark, [line_with(ts="01/Jan/2024:07:00:00 -0400")]))
    assert got.collect()[0].asDict() == {"key": "07", "n": 1}


def test_parse_fields_and_quarantine_partition_lines(spark):
    vals = [VALID, line_with(bytes="-", referer=""), "", "   ", "garbage line",
            VALID + "\n" + "junk\n"]
    rec = records(spark, vals)
    parsed = ops.parse_access_log(rec).orderBy("line_no").collect()
    bad = ops.quarantine_malformed_lines(rec).orderBy("line_no", "line").collect()
    assert len(parsed) + len(bad) == ops.read_log_lines(rec).count()
    first = parsed[0].asDict()
    assert first["client"] == "10.0.0.46" and first["status"] == 200 and first["bytes"] == 201
    assert first["event_time"] == dt.datetime(2024, 1, 1, 4, 3, 52)
    assert parsed[1]["bytes"] is None and parsed[1]["referer"] == ""
    assert [(r["line"], r["reason"]) for r in bad] == [
        ("", "empty"), ("   ", "empty"), ("garbage line", "unparsed"), ("junk", "unparsed")]


def test_invalid_time_gives_null_event_time(spark):
    rec = records(spark, [line_with(ts="31/Feb/2024:10:00:00 -0400"),
                          line_with(ts="01/Jan/2024:25:00:00 -0400")])
    assert [r["event_time"] for r in ops.parse_access_log(rec).collect()] == [None, None]


@pytest.mark.parametrize("text,form,percent", [
    ("a+b%20c", "a b c", "a+b c"), ("%zz", None, None), ("50%", None, None),
    ("%C3%A9", "é", "é"), ("%C3", None, None), ("%ED%A0%80", None, None),
    ("%F0%9F%98%80", "😀", "😀"), ("%e2%82%ac", "€", "€"), ("é%80", None, None),
])
def test_decoding(spark, text, form, percent):
    row = spark.createDataFrame([(text,)], "t string").select(
        L.form_decode("t").alias("f"), L.percent_decode("t").alias("p")).first()
    assert (row["f"], row["p"]) == (form, percent)


@pytest.mark.parametrize("path,parts", [
    ("/department/camp/cook/category/pots/product/Big%20Pot", ("camp/cook", "pots", "Big%20Pot", False)),
    ("/department/a/category/b/product/c/add_to_cart", ("a", "b", "c", True)),
    ("/department/a/category/in/out/product/c///", ("a", "in/out", "c", False)),
    ("/department/a", ("a", None, None, False)),
    ("/department/a/category/b", ("a", "b", None, False)),
])
def test_route_parts(spark, path, parts):
    r = spark.createDataFrame([(path,)], "p string").select(L.route_parts("p").alias("r")).first()
    assert tuple(r["r"]) == parts


def test_top_browsed_ties_and_limit(spark):
    vals = []
    for i, name in enumerate(["k", "j", "i", "h", "g", "f", "e", "d", "c", "b", "a"]):
        vals += [line_with(f"{PRODUCT_BASE}/{name}")] * (1 if i < 11 else 2)
    top = reports.top_browsed_products(records(spark, vals)).collect()
    assert [r[0] for r in top] == list("abcdefghij")
