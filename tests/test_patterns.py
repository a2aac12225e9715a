"""Frequent baskets and page sequences, against trying every candidate."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.operators import patterns, sales, sessions
from shoplens.sources.tables import ShopTables


def expected_baskets(baskets: list[set[int]]) -> dict[str, tuple[int, int, float]]:
    """Every subset of every basket counted."""
    sets = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    n = len(baskets)
    return {",".join(map(str, s)): (len(s), c, c / n / math.prod(sets[i,] / n for i in s))
            for s, c in sets.items() if len(s) > 1 and c >= 2 and 1000 * c >= n}


def check_baskets(df, baskets):
    got = df.collect()
    want = expected_baskets(baskets)
    assert {r["products"]: (r["size"], r["orders"], pytest.approx(r["lift"])) for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_baskets_of_the_shop(spark, data_root, name):
    t = ShopTables(spark, f"{data_root}/{name}")
    baskets = defaultdict(set)
    for order, product in sales.fulfilled_baskets(t.shop_orders, t.order_items).collect():
        baskets[order].add(product)
    check_baskets(patterns.frequent_baskets(t.shop_orders, t.order_items), list(baskets.values()))


def test_one_in_a_thousand_baskets_is_enough(spark):
    # Made-up orders: of 2,001 baskets three hold 9 and 10, two hold 1 and 2.
    baskets = [{9, 10, 100}] * 3 + [{1, 2}] * 2 + [{5}] * 1996
    orders = spark.createDataFrame([(i, "CLOSED") for i in range(len(baskets))], "order_id long, order_status string")
    items = spark.createDataFrame([(i, p) for i, b in enumerate(baskets) for p in b],
                                  "order_item_order_id long, order_item_product_id long")
    got = patterns.frequent_baskets(orders, items)
    assert {r["products"] for r in got.collect()} == {"9,10", "9,100", "10,100", "9,10,100"}
    check_baskets(got, baskets)
    assert patterns.frequent_baskets(orders, items.limit(0)).count() == 0


def follows(visit: list[tuple[int, str]], sequence: tuple[str, ...]) -> bool:
    at = None
    for path in sequence:
        at = min((t for t, p in visit if p == path and (at is None or t > at)), default=None)
        if at is None:
            return False
    return True


def expected_sequences(visits: list[list[tuple[int, str]]]) -> dict[str, int]:
    """Every extension of every frequent sequence looked for in every visit."""
    enough = max(3, math.ceil(len(visits) / 100))
    pages = sorted({p for v in visits for _, p in v})
    pages = [p for p in pages if sum(follows(v, (p,)) for v in visits) >= enough]
    level, found = {(p,): [v for v in visits if follows(v, (p,))] for p in pages}, {}
    while level:
        longer = {}
        for sequence, followers in level.items():
            for page in pages:
                still = [v for v in followers if follows(v, (*sequence, page))]
                if len(still) >= enough:
                    longer[(*sequence, page)] = still
                    found["\n".join((*sequence, page))] = len(still)
        level = longer
    return found


def test_sequences_of_the_shop(spark, sf0001):
    log = ShopTables(spark, sf0001).access_log
    visits = defaultdict(list)
    for r in sessions.assign_sessions(sessions.timed_requests(log)).select(
            "client", "session_start", F.unix_seconds("event_time").alias("at"), "path").collect():
        visits[r[0], r[1]].append((r["at"], r["path"]))
    want = expected_sequences(list(visits.values()))
    got = patterns.visit_sequences(log).collect()
    assert {r["sequence"]: r["visits"] for r in got} == want and len(got) == len(want)
    assert all(r["length"] == r["sequence"].count("\n") + 1 and r["share"] == r["visits"] / len(visits) for r in got)


def test_requests_of_one_second_have_no_order(spark):
    # Made-up log lines: three clients request /a and /b in one second, then /a again.
    line = '10.0.0.{} - - [01/Jun/2026:10:00:{:02d} +0000] "GET {} HTTP/1.1" 200 1 "-" "ua"'
    steps = [(0, "/a"), (0, "/b"), (5, "/a"), (5, "/a")]
    rows = [("f", i, line.format(client, second, path))
            for i, (client, (second, path)) in enumerate(itertools.product((1, 2, 3), steps))]
    log = spark.createDataFrame(rows, "spool_file string, line_no int, value string")
    log = log.withColumn("arrived_at", F.current_timestamp())
    got = {r["sequence"]: (r["length"], r["visits"], r["share"]) for r in patterns.visit_sequences(log).collect()}
    assert got == {"/a\n/a": (2, 3, 1.0), "/b\n/a": (2, 3, 1.0)}
    assert patterns.visit_sequences(log.limit(0)).count() == 0
