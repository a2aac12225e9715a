"""Credit for checkouts, against following the journeys and removing channels one by one."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from shoplens.operators import attribution, sessions
from shoplens.sources.tables import ShopTables


def chance(moves: Counter, gone: str | None) -> float:
    """The chance to get from the start to a purchase if one place leads to nothing, by iteration."""
    total = Counter()
    for (a, _), n in moves.items():
        total[a] += n
    at, bought = {"start": 1.0}, 0.0
    for _ in range(20000):
        ahead = defaultdict(float)
        for (a, b), n in moves.items():
            if a in at and a != gone:
                ahead[b] += at[a] * n / total[a]
        bought += ahead.pop("bought", 0.0)
        ahead.pop("lost", None)
        at = ahead
        if sum(at.values()) < 1e-13:
            break
    return bought


def expected(visits: list[tuple]) -> dict:
    """channel: visits, effect, checkouts; ``visits`` are (client, number, channel, bought)."""
    moves, counts, last = Counter(), Counter(), {}
    for client, _, channel, bought in sorted(visits, key=lambda v: v[:2]):
        counts[channel] += 1
        moves[last.get(client, "start"), f"at {channel}"] += 1
        last[client] = f"at {channel}"
        if bought:
            moves[last.pop(client), "bought"] += 1
    for place in last.values():
        moves[place, "lost"] += 1
    whole = chance(moves, None)
    effects = {c: 1 - chance(moves, f"at {c}") / whole if whole else 0.0 for c in counts}
    total, sold = sum(effects.values()), sum(n for (_, b), n in moves.items() if b == "bought")
    return {c: (counts[c], pytest.approx(effects[c], abs=1e-7),
                pytest.approx(sold * effects[c] / total if total else 0.0, abs=1e-6)) for c in counts}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equals_removing_each_channel(spark, data_root, name):
    log = ShopTables(spark, f"{data_root}/{name}").access_log
    lines = sessions.assign_sessions(sessions.timed_requests(log, "referer")).collect()
    visits = defaultdict(list)
    for r in lines:
        host = r["referer"].split("/")[2].split("?")[0] if r["referer"].startswith(("http://", "https://")) else None
        visits[r["client"], r["session_start"]].append((r["event_time"], host is None, host, r["path"]))
    rows = [(client, start, min(v)[2], any(p == "/checkout" for *_, p in v)) for (client, start), v in visits.items()]
    got = attribution.referer_attribution(log).collect()
    assert {r["channel"]: (r["visits"], r["effect"], r["checkouts"]) for r in got} == expected(rows)
    journeys = sum(bought for *_, bought in rows)
    assert journeys and sum(r["checkouts"] for r in got) == pytest.approx(journeys)


def test_nobody_buys_and_no_visits(spark):
    # A made-up log line: one visit without a checkout, from a site named like a place of the chain.
    line = '10.0.0.1 - - [01/Jun/2026:10:00:00 +0000] "GET /home HTTP/1.1" 200 1 "http://start/" "ua"'
    log = spark.createDataFrame([("f", 1, line)], "spool_file string, line_no int, value string")
    assert [tuple(r) for r in attribution.referer_attribution(log).collect()] == [("start", 1, 0.0, 0.0)]
    assert attribution.referer_attribution(log.limit(0)).count() == 0
