"""Each job that has a plain SQL statement must return the same rows as it."""

from __future__ import annotations

import pytest

from shoplens.operators.sql_statements import STATEMENTS
from shoplens.plans import jobs
from tests.conftest import duck, norm_rows

CLOSE = {"retention", "not_yet", "abandoned_share", "revenue", "avg_bytes", "share", "cart_rate", "unit_rate", "expected", "difference",
         "view_share", "unit_share", "score", "gap", "conversion", "rate", "late_share", "avg_requests", "avg_minutes", "delay_hours"}


def _compare(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    con = duck(folder)
    want = con.execute(STATEMENTS[name]).fetchall()
    cols = df.columns
    close_idx = [i for i, c in enumerate(cols) if c in CLOSE]
    g = norm_rows(got)
    w = norm_rows(want)
    assert len(g) == len(w), f"{name}: {len(g)} rows, expected {len(w)}"
    if not close_idx:
        assert g == w
        return
    def keyed(rows):
        return sorted(rows, key=lambda r: tuple(
            (x is None, str(x)) for i, x in enumerate(r) if i not in close_idx))

    for a, b in zip(keyed(g), keyed(w)):
        for i, (x, y) in enumerate(zip(a, b)):
            if i in close_idx and x is not None and y is not None:
                assert x == pytest.approx(y, rel=1e-6, abs=1e-6), (name, a, b)
            else:
                assert x == y, (name, a, b)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_sf001(spark, sf001, name):
    _compare(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_odd_rows(spark, odd_dir, name):
    _compare(spark, odd_dir, name)
