"""Approximate aggregates against exact answers, and the analytics jobs' properties."""

import datetime as dt

import pytest

from loglens.operators import parse, sketches, traffic
from loglens.sources import tables


def _records(spark, d):
    return parse.valid_records(parse.parse_access_log(tables.scan_log_lines(spark, d)))


def test_approx_unique_hosts_within_five_percent(spark, sf01):
    rec = _records(spark, sf01)
    exact = traffic.unique_hosts(rec).first()["hosts"]
    est = sketches.approx_unique_hosts(rec).first()["hosts_estimate"]
    assert abs(est - exact) <= 0.05 * exact
    per_date = {r["date"]: r["hosts"] for r in traffic.unique_hosts_per_date(rec).collect()}
    approx = {r["date"]: r["hosts_estimate"] for r in sketches.approx_unique_hosts_per_date(rec).collect()}
    assert approx.keys() == per_date.keys()
    assert all(abs(approx[d] - per_date[d]) <= 0.05 * per_date[d] for d in per_date)


def test_percentiles_have_small_rank_error(spark, sf01):
    rec = _records(spark, sf01)
    sizes = sorted(r["content_size"] for r in rec.select("content_size").collect())
    n = len(sizes)
    row = sketches.content_size_percentiles(rec).first()
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        assert v in sizes
        below = sum(1 for s in sizes if s < v)
        at_or_below = sum(1 for s in sizes if s <= v)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_hitters_bounds(spark, sf01):
    rec = _records(spark, sf01)
    n = rec.count()
    exact = {r["endpoint"]: r["count"] for r in rec.groupBy("endpoint").count().collect()}
    got = {r["endpoint"]: r["requests_estimate"] for r in sketches.approx_top_endpoints(rec).collect()}
    assert {e for e, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[e] >= 0.005 * n and abs(got[e] - exact[e]) <= 0.005 * n for e in got)


def test_sessions_cross_hour_boundaries(spark):
    from loglens.operators import sessions

    # made-up requests: host a is active every 20 minutes for 5 hours (one visit),
    # host b has two visits split by a 31-minute gap, host c a single request
    base = dt.datetime(2026, 3, 1, 0, 50)
    rows = [("a", base + dt.timedelta(minutes=20 * i)) for i in range(16)]
    rows += [("b", base), ("b", base + dt.timedelta(minutes=30)), ("b", base + dt.timedelta(minutes=61))]
    rows += [("c", base), ("c", base)]
    df = spark.createDataFrame(rows, "host string, ts timestamp")
    out = sorted(tuple(r) for r in sessions.host_sessions(df).collect())
    assert out == [
        ("a", base, base + dt.timedelta(minutes=300), 16, 18000),
        ("b", base, base + dt.timedelta(minutes=30), 2, 1800),
        ("b", base + dt.timedelta(minutes=61), base + dt.timedelta(minutes=61), 1, 0),
        ("c", base, base, 2, 0),
    ]


def test_hosts_in_any_range(spark, sf01, scratch):
    from loglens.operators import sketches
    from loglens.operators.traffic import local_date
    from loglens.plans import jobs

    found = {(r["start_date"], r["end_date"]): r["hosts_estimate"] for r in jobs.hosts_in_any_range(spark, sf01, scratch).collect()}
    hosts = {tuple(r) for r in jobs.records(spark, sf01).select(local_date(), "host").distinct().collect()}
    days = {d for d, _ in hosts}
    assert set(found) == {(d - dt.timedelta(days=n - 1), d) for d in days for n in (7, 30)}
    for (start, end), estimate in found.items():
        exact = len({h for d, h in hosts if start <= d <= end})
        assert abs(estimate - exact) <= 0.05 * exact
    day = dt.date(2026, 3, 3)
    odd = spark.createDataFrame([(day, day), (day, day), (dt.date(1999, 1, 1), dt.date(1999, 1, 2)), (day, dt.date(2026, 3, 1))], "start_date date, end_date date")
    stored = sketches.read_host_sketches(spark, scratch)
    rows = {tuple(r)[:2]: r["hosts_estimate"] for r in sketches.hosts_in_ranges(stored, odd).collect()}
    assert len(rows) == 3 and rows.pop((day, day)) > 0 and set(rows.values()) == {0.0}
