"""Jobs without a plain SQL statement, checked against brute-force Python
over the same collected rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import graph, quality, reports, sales, sessions, sketches, traffic
from shoplens.operators import logs as ops
from shoplens.sources.tables import ShopTables

ROUTE = re.compile(r"^/department/(.+?)(?:/category/(.+?)(?:/product/(.+?)(/add_to_cart)?)?)?/*$",
                   re.S)


def pct(text):
    try:
        return unquote_to_bytes(text).decode("utf-8")
    except UnicodeDecodeError:
        return None


def valid_pct(text):
    return re.search(r"%(?![0-9A-Fa-f]{2})", text) is None and pct(text) is not None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} table folder")
    return ShopTables(spark, folder)


@pytest.fixture(scope="module")
def timed(spark, tables):
    rows = ops.parse_access_log(tables.access_log).where(F.col("event_time").isNotNull()).select(
        "client", "event_time", "path").collect()
    return [(r[0], r[1], r[2]) for r in rows]


def brute_sessions(timed):
    by_client = defaultdict(list)
    for c, t, p in timed:
        by_client[c].append((t, p))
    out = {}
    for c, reqs in by_client.items():
        reqs.sort(key=lambda x: x[0])
        start, prev, members = None, None, []
        for t, p in reqs:
            if prev is None or (t - prev) > dt.timedelta(minutes=30):
                start = t
            out.setdefault((c, start), []).append((t, p))
            prev = t
    return out


def route_flags(path):
    m = ROUTE.match(path) if path.startswith("/department/") else None
    if not m or not m.group(3):
        return False, False, None
    return not m.group(4), bool(m.group(4)), m.group(3)


def test_client_sessions(spark, tables, timed):
    want = {}
    for (c, s), reqs in brute_sessions(timed).items():
        flags = [route_flags(p) for _, p in reqs]
        want[(c, s)] = (max(t for t, _ in reqs), len(reqs), sum(f[0] for f in flags),
                        sum(f[1] for f in flags))
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5])
           for r in sessions.client_sessions(tables.access_log).collect()}
    assert got == want


def test_session_summary_matches_sessions(spark, tables):
    s = sessions.client_sessions(tables.access_log)
    summary = {r["session_date"]: r for r in sessions.session_summary(s).collect()}
    rows = s.collect()
    assert sum(r["sessions"] for r in summary.values()) == len(rows)
    day = dt.date(2026, 6, 3)
    mine = [r for r in rows if r["session_start"].date() == day]
    assert summary[day]["bounces"] == sum(r["requests"] == 1 for r in mine)
    assert summary[day]["avg_requests"] == pytest.approx(
        sum(r["requests"] for r in mine) / len(mine))


def test_co_view_components(spark, tables, timed):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for reqs in brute_sessions(timed).values():
        names = set()
        for _, p in reqs:
            view, _, raw = route_flags(p)
            if view and valid_pct(raw):
                names.add(pct(raw))
        names = sorted(names, key=lambda n: n.encode())
        for n in names:
            parent.setdefault(n, n)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b, key=lambda x: x.encode())] = min(a, b, key=lambda x: x.encode())
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want = {}
    for members in groups.values():
        root = min(members, key=lambda x: x.encode())
        for m in members:
            want[m] = (root, len(members))
    got = {r[0]: (r[1], r[2]) for r in sessions.co_view_components(tables.access_log).collect()}
    assert got == want


def test_page_rank_matches_power_iteration(spark, tables):
    trans = traffic.navigation_transitions(tables.access_log)
    edges = trans.collect()
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    v = len(nodes)
    m = np.zeros((v, v))
    for f, t, w in edges:
        m[idx[t], idx[f]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(v, 1.0 / v)
    for _ in range(1000):
        nr = 0.15 / v + 0.85 * (m @ r + r[dangling].sum() / v)
        if np.abs(nr - r).max() < 1e-15:
            break
        r = nr
    got = {row[0]: row[1] for row in graph.navigation_page_rank(trans).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-6)
    for n in nodes:
        assert got[n] == pytest.approx(r[idx[n]], rel=1e-3)


def test_page_rank_small_graph(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("b", "a", 1.0),
                                   ("c", "c", 1.0), ("d", "a", 1.0)], "src string, dst string, weight double")
    got = {r[0]: r[1] for r in graph.page_rank(edges).collect()}
    assert sum(got.values()) == pytest.approx(1.0)
    assert got["c"] > got["a"] > got["d"]


def test_sketch_estimates_within_bounds(spark, tables):
    exact = {r[0]: (r[1], r[2]) for r in traffic.unique_visitors_by_product(tables.access_log).collect()}
    approx = {r[0]: (r[1], r[2]) for r in
              sketches.approx_unique_visitors_by_product(tables.access_log).collect()}
    assert set(exact) == set(approx)
    for name, (views, visitors) in exact.items():
        assert approx[name][0] == views
        est = approx[name][1]
        assert est == visitors if visitors <= 20 else abs(est - visitors) <= 0.05 * visitors
    exact_h = {(r[0], r[1]): (r[2], r[3]) for r in traffic.traffic_by_date_hour(tables.access_log).collect()}
    approx_h = {(r[0], r[1]): (r[2], r[3]) for r in
                sketches.approx_distinct_clients_per_hour(tables.access_log).collect()}
    assert set(exact_h) == set(approx_h)
    for k, (req, clients) in exact_h.items():
        est = approx_h[k][1]
        assert approx_h[k][0] == req
        assert est == clients if clients <= 20 else abs(est - clients) <= 0.05 * clients


def test_top_paths_and_quantiles(spark, tables):
    paths = [r[0] for r in ops.parse_access_log(tables.access_log).select("path").collect()]
    n = len(paths)
    true = Counter(paths)
    got = {r[0]: r[1] for r in sketches.approx_top_paths(tables.access_log).collect()}
    for p, h in true.items():
        if h >= 0.001 * n:
            assert p in got
    for p, est in got.items():
        assert true[p] >= 0.0005 * n
        assert abs(est - true[p]) <= 0.0005 * n
    rows = ops.parse_access_log(tables.access_log).where(F.col("bytes").isNotNull()).select(
        traffic.page_kind("path").alias("kind"), "bytes").collect()
    by_kind = defaultdict(list)
    for k, b in rows:
        by_kind[k].append(b)
    for r in sketches.approx_bytes_quantiles(tables.access_log).collect():
        vals = np.array(by_kind[r["kind"]])
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in set(vals.tolist())
            assert (vals < v).sum() <= q * len(vals) + 0.01 * len(vals)
            assert (vals <= v).sum() >= q * len(vals) - 0.01 * len(vals)


def test_dedupe_log_records(spark, tables):
    rows = tables.access_log.collect()
    uniq = {}
    for r in rows:
        uniq[(r["spool_file"], r["line_no"])] = r
    files = defaultdict(list)
    for (f, ln), r in uniq.items():
        files[f].append((ln, r["value"], r["arrived_at"]))
    groups = defaultdict(list)
    for f, recs in files.items():
        recs.sort()
        groups[tuple(v for _, v, _ in recs)].append((min(a for _, _, a in recs), f.encode(), f))
    keep = {min(g)[2] for g in groups.values()}
    want = sorted((f, ln) for (f, ln) in uniq if f in keep)
    got = sorted((r[0], r[1]) for r in quality.dedupe_log_records(tables.access_log).collect())
    assert got == want


def test_dedupe_hand_made_copies(spark):
    # Made-up landed files: b.log repeats a record, a.log is a later copy of
    # b.log, c.log holds the same values in another order, d.log is a copy
    # with the same arrival as b.log but a larger name.
    t0, t1 = dt.datetime(2026, 6, 2), dt.datetime(2026, 6, 3)
    rows = [("b.log", 1, t0, "x"), ("b.log", 2, t0, "y"), ("b.log", 2, t0, "y"),
            ("a.log", 1, t1, "x"), ("a.log", 2, t1, "y"),
            ("c.log", 1, t0, "y"), ("c.log", 2, t0, "x"),
            ("d.log", 1, t0, "x"), ("d.log", 2, t0, "y")]
    df = spark.createDataFrame(rows, "spool_file string, line_no int, arrived_at timestamp_ntz, value string")
    got = sorted((r[0], r[1]) for r in quality.dedupe_log_records(df).collect())
    assert got == [("b.log", 1), ("b.log", 2), ("c.log", 1), ("c.log", 2)]


def brute_pairs(spark, orders, items, min_orders=2):
    status = {}
    for r in orders.collect():
        if r["order_status"] in ("COMPLETE", "CLOSED"):
            status[r["order_id"]] = True
    baskets = defaultdict(set)
    for r in items.collect():
        if r["order_item_order_id"] in status and r["order_item_product_id"] is not None:
            baskets[r["order_item_order_id"]].add(r["order_item_product_id"])
    c = Counter()
    for b in baskets.values():
        for a, b2 in itertools.combinations(sorted(b), 2):
            c[(a, b2)] += 1
    return {k: v for k, v in c.items() if v >= min_orders}


def test_basket_pairs(spark, tables):
    got = {(r[0], r[1]): r[2] for r in sales.basket_pair_counts(tables.shop_orders, tables.order_items).collect()}
    assert got == brute_pairs(spark, tables.shop_orders, tables.order_items)


def test_basket_pairs_with_large_baskets(spark):
    # Made-up orders: two larger baskets share four products,
    # smaller ones overlap them, order 6 repeats a line, order 7 is pending.
    orders = spark.createDataFrame([(i, "COMPLETE") for i in range(1, 7)] + [(7, "PENDING")],
                                   "order_id bigint, order_status string")
    items = [(1, p) for p in (1, 2, 3, 4, 5)] + [(2, p) for p in (1, 2, 3, 4, 6)] + \
            [(3, 1), (3, 2), (4, 5), (4, 6), (5, 3), (5, 4), (6, 7), (6, 7), (7, 1), (7, 2)]
    items_df = spark.createDataFrame(items, "order_item_order_id bigint, order_item_product_id bigint")
    got = {(r[0], r[1]): r[2] for r in
           sales.basket_pair_counts(orders, items_df).collect()}
    assert got == brute_pairs(spark, orders, items_df)


def test_rank_comparison_and_global_ranks(spark, tables):
    df = reports.browse_sell_rank_comparison(tables.access_log, tables.products,
                                             tables.order_items, tables.shop_orders).collect()
    browsed = traffic.product_view_counts(tables.access_log).collect()
    order = sorted(browsed, key=lambda r: (-r[1], r[0].encode()))
    want_b = {r[0]: i + 1 for i, r in enumerate(order)}
    got_b = {r[0]: r[1] for r in df if r[1] is not None}
    assert got_b == want_b
    sold = [r for r in sales.units_sold_by_product(tables.products, tables.order_items,
                                                   tables.shop_orders).collect() if r[0] is not None]
    order_s = sorted(sold, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0].encode()))
    want_s = {r[0]: i + 1 for i, r in enumerate(order_s)}
    assert {r[0]: r[2] for r in df if r[2] is not None} == want_s
    for r in df:
        assert r[3] == (None if r[1] is None or r[2] is None else r[2] - r[1])
