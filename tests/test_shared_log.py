from __future__ import annotations

import hashlib
import hmac

import pytest

from shoplens.operators import logs
from shoplens.plans import jobs

# Made-up request lines.
REST = '[01/Jun/2026:21:05:09 -0400] "GET /a b HTTP/1.1" 200 007 "-" "ua"'


def test_aliases_hide_visitors_and_keep_the_rest(spark):
    clients = ["10.0.0.1", "10.0.0.1", "10.0.0.2", "host.example.test", "-"]
    rows = [("f", i, f"{c} - {'-' if i else 'ann'} {REST} more") for i, c in enumerate(clients)] + [("f", 9, "junk")]
    records = spark.createDataFrame(rows, "spool_file string, line_no int, value string")
    out = sorted(logs.anonymise_access_log(records, "made-up secret").collect(), key=lambda r: r["line_no"])
    assert [r["rest"] for r in out] == [REST] * 5
    a = [r["client"] for r in out]
    assert a[0] == a[1] and len(set(a)) == 4 and a[4] == "-" and not set(a[:4]) & set(clients)
    assert set(a[0] + a[2]) <= set("0123456789.") and not set(a[3]) <= set("0123456789.")
    digest = hmac.new(b"auth_user:made-up secret", b"ann", hashlib.sha256).hexdigest()
    assert out[0]["auth_user"] == f"auth_user-{digest[:32]}" and out[1]["auth_user"] == "-"
    with pytest.raises(ValueError):
        logs.anonymise_access_log(records, "")


def test_refuses_to_run_without_a_secret(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.anonymise_access_log(spark, sf0001)
