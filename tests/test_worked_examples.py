"""Small made-up inputs whose answers can be worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import customers, quality


def test_planted_spike_and_outage(spark):
    # Ten requests in each hour of fifteen days, but 60 in one hour and none in another.
    start = dt.datetime(2026, 6, 1)
    rows = []
    for hour in range(15 * 24):
        at = start + dt.timedelta(hours=hour)
        for _ in range({100: 60, 200: 0}.get(hour, 10)):
            rows.append(("f", len(rows), start, f'10.0.0.1 - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET /home HTTP/1.1" 200 1 "-" "ua"'))
    log = spark.createDataFrame(rows, "spool_file string, line_no int, arrived_at timestamp, value string")
    got = quality.traffic_anomalies(log).collect()
    assert len(got) == 15 * 24 and all(r["expected"] == 10 and r["spread"] == 0 for r in got)
    odd = {(r["hour_start"].replace(tzinfo=None) - start) // dt.timedelta(hours=1): (r["requests"], r["anomaly"])
           for r in got if r["anomaly"]}
    assert odd == {100: (60, "high"), 200: (0, "low")}
    only = quality.traffic_anomalies(log.where("line_no = 0")).collect()
    assert [tuple(r)[1:] for r in only] == [(1, None, None, None)]
    assert quality.traffic_anomalies(log.limit(0)).count() == 0


def test_waits_for_the_next_order(spark):
    # Customer 1 waits 2 and 5 days, then 3 without an order; customer 2 waits 5 without one.
    day = dt.date(2026, 1, 1)
    rows = [(1, 1, 0), (2, 1, 2), (2, 1, 2), (3, 1, 7), (4, 2, 5), (5, None, 9), (6, 3, 10)]
    orders = spark.createDataFrame([(i, c, day + dt.timedelta(d), "CLOSED") for i, c, d in rows],
                                   "order_id long, order_customer_id long, order_date date, order_status string")
    got = {r["days"]: tuple(r)[1:] for r in customers.time_to_next_order(orders).collect()}
    assert got == {0: (5, 0, 1, 1.0), 2: (4, 1, 0, 0.75), 3: (3, 0, 1, 0.75), 5: (2, 1, 1, pytest.approx(0.375))}
    assert customers.time_to_next_order(orders.limit(0)).count() == 0
