"""Parser edge cases and a ten-line log small enough to check by eye.

All lines below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.operators import parse, topk, traffic
from loglens.plans import report

PREFIX = "h - - [01/Aug/1995:23:30:00 -0400] "

# (rest of line, valid, expected fields)
CASES = [
    ('"GET /a HTTP/1.0" 200 10', True, {"content_size": 10, "protocol": "HTTP/1.0"}),
    ('"GET /a" 200 10', True, {"protocol": ""}),
    ('"GET /a " 200 10', True, {"protocol": ""}),
    ('"GET /a HTTP/1.0  " 200 10', True, {"protocol": "HTTP/1.0"}),
    ('"GET /a b" 200 10', True, {"endpoint": "/a", "protocol": "b"}),
    ('"GET /a"b HTTP/1.0" 200 10', True, {"endpoint": '/a"b'}),
    ('"GET /a HTTP/1.0" 304 -', True, {"content_size": 0}),
    ('"GET /a HTTP/1.0" 200 1.5', True, {"content_size": 0}),
    ('"GET /a HTTP/1.0" 200 2147483648', True, {"content_size": 0}),
    ('"GET /a HTTP/1.0" 200 2147483647', True, {"content_size": 2147483647}),
    ('"GET /a HTTP/1.0" 200 -5', True, {"content_size": -5}),
    ('"GET /a HTTP/1.0" 200 n/a', True, {"content_size": 0}),
    ('"GET /a b HTTP/1.0" 200 10', False, {}),
    ('"GET  /a HTTP/1.0" 200 10', False, {}),
    ('"GET /a HTTP/1.0" 200 10 ', False, {}),
    ('"GET /a HTTP/1.0" 200 10\r', False, {}),
    ('"GET /a HTTP/1.0" 200 10 "-" "UA"', False, {}),
    ('"-" 400 0', False, {}),
    ('"GET /a HTTP/1.0" 20 10', False, {}),
]

BAD_TIMES = [
    "h - - [01/Foo/1995:23:30:00 -0400] \"GET /a HTTP/1.0\" 200 1",
    "h - - [1/Aug/1995:23:30:00 -0400] \"GET /a HTTP/1.0\" 200 1",
    "h - - [31/Feb/1995:23:30:00 -0400] \"GET /a HTTP/1.0\" 200 1",
    "h - - [01/Aug/1995:24:00:00 -0400] \"GET /a HTTP/1.0\" 200 1",
    "h - - [01/Aug/1995:23:59:60 -0400] \"GET /a HTTP/1.0\" 200 1",
    "h - - [01/Aug/1995:23:30:00 +1900] \"GET /a HTTP/1.0\" 200 1",
    "h - - [01/Aug/1995:23:30:00] \"GET /a HTTP/1.0\" 200 1",
    "",
    None,
]


def _parse(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no long, line string")
    return {r["line_no"]: r for r in parse.parse_access_log(df).collect()}


def test_grammar_cases(spark):
    rows = _parse(spark, [PREFIX + rest for rest, _, _ in CASES])
    for i, (rest, valid, fields) in enumerate(CASES):
        r = rows[i]
        assert r["is_valid"] is valid, rest
        for k, v in fields.items():
            assert r[k] == v, (rest, k, r[k])
        if not valid:
            assert all(r[c] is None for c in parse.RECORD_COLUMNS), rest


def test_calendar_fields_use_the_lines_own_offset(spark):
    r = _parse(spark, [PREFIX + '"GET /a HTTP/1.0" 200 10'])[0]
    assert r["ts_local"] == dt.datetime(1995, 8, 1, 23, 30, 0)
    assert r["ts"] == dt.datetime(1995, 8, 2, 3, 30, 0)
    assert r["utc_offset"] == "-0400"


def test_lower_case_month_is_valid(spark):
    r = _parse(spark, ['h - - [01/aug/1995:00:00:00 +0000] "GET /a HTTP/1.0" 200 1'])[0]
    assert r["is_valid"] and r["ts_local"] == dt.datetime(1995, 8, 1)


def test_impossible_times_are_invalid(spark):
    rows = _parse(spark, BAD_TIMES)
    assert not any(r["is_valid"] for r in rows.values())


TEN = [
    'a.example - - [01/Aug/1995:00:00:00 -0400] "GET /a HTTP/1.0" 200 100',
    'a.example - - [01/Aug/1995:23:30:00 -0400] "GET /x HTTP/1.0" 404 -',
    'b.example - bob [01/Aug/1995:23:59:59 -0400] "GET /a HTTP/1.0" 304 0',
    'b.example - - [03/Aug/1995:00:00:00 -0400] "GET /b" 200 51',
    'b.example - - [03/Aug/1995:00:00:01 -0400] "GET /x HTTP/1.0" 404 -',
    'c.example - - [08/Aug/1995:01:00:00 +0530] "POST /b HTTP/1.0" 500 7',
    'c.example - - [08/Aug/1995:12:00:00 -0400] "GET /a?q=1 HTTP/1.0" 200 3',
    'a.example - - [01/Sep/1995:10:00:00 -0400] "GET /a HTTP/1.0" 200 100',
    "not a log line",
    'd.example - - [01/Aug/1995:10:00:00 -0400] "GET /a b HTTP/1.0" 200 5',
]


@pytest.fixture(scope="module", params=["UTC", "America/New_York", "Asia/Tokyo"])
def ten(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    df = spark.createDataFrame(
        [("/f", i + 1, s) for i, s in enumerate(TEN)], "log_file string, line_no long, line string"
    )
    yield parse.parse_access_log(df)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ten_line_log(ten):
    rec = parse.valid_records(ten)
    assert rows(traffic.content_size_stats(rec)) == [(0, 100, 32)]
    assert sorted(rows(traffic.response_code_counts(rec))) == [(200, 4), (304, 1), (404, 2), (500, 1)]
    assert rows(traffic.frequent_hosts(rec)) == []
    assert rows(traffic.requests_per_day(rec)) == [(1, 4), (3, 2), (8, 2)]
    assert rows(traffic.unique_hosts(rec)) == [(3,)]
    assert rows(traffic.unique_hosts_per_day(rec)) == [(1, 2), (3, 1), (8, 1)]
    assert rows(traffic.avg_requests_per_host_per_day(rec)) == [(1, 2), (3, 2), (8, 2)]
    assert rows(traffic.not_found_per_day(rec)) == [(1, 1), (3, 1)]
    assert rows(traffic.not_found_per_hour(rec)) == [(0, 1), (23, 1)]
    assert rows(traffic.avg_requests_per_weekday(rec)) == [(2, "Tuesday", 2), (4, "Thursday", 2), (5, "Friday", 1)]
    assert rows(parse.parse_summary(ten)) == [(10, 8, 2)]
    assert rows(traffic.daily_series(rec)) == [(1, 4, 1, 2), (3, 2, 1, 2), (8, 2, 0, 2)]
    assert rows(topk.top_endpoints(rec)) == [(1, "/a", 3), (2, "/b", 2), (3, "/x", 2), (4, "/a?q=1", 1)]
    assert rows(topk.top_error_endpoints(rec)) == [(1, "/x", 2), (2, "/a", 1), (3, "/b", 1)]
    assert rows(topk.top_not_found_hosts(rec)) == [(1, "a.example", 1), (2, "b.example", 1)]
    preview = [r["line"] for r in parse.failed_lines_preview(ten).orderBy("position").collect()]
    assert preview == [TEN[9], TEN[8]]
    shares = {r["response_code"]: r["share"] for r in report.response_code_shares(rec).collect()}
    assert shares == {200: 0.5, 304: 0.125, 404: 0.25, 500: 0.125}


def test_format_then_parse_returns_the_record(spark, sf01):
    from loglens.sources import tables

    # The round trip holds for records whose text fields are CLF tokens; archived
    # endpoints with a raw space render as four-token requests, which CLF rejects.
    archive = tables.read_access_records(spark, sf01).where(~F.col("endpoint").rlike(r"\s"))
    back = parse.parse_access_log(parse.format_access_log(archive))
    want = archive.select(
        "log_file", "line_no", *[F.col(c).alias("want_" + c) for c in ("host", "ts", "protocol", "content_size")]
    )
    joined = back.join(want, ["log_file", "line_no"])
    bad = joined.where(
        ~F.col("is_valid")
        | (F.col("host") != F.col("want_host"))
        | (F.col("content_size") != F.coalesce(F.col("want_content_size"), F.lit(0)))
        | (F.col("ts") != F.col("want_ts"))
        | (F.col("protocol") != F.col("want_protocol"))
    )
    assert joined.count() >= archive.count()
    assert bad.count() == 0


def test_traffic_report_sections(ten):
    from loglens.plans.report import traffic_report

    lines = ten.select("log_file", "line_no", "line")
    counts = {r["section"]: r["n"] for r in traffic_report(lines).groupBy("section").agg(F.count("*").alias("n")).collect()}
    assert counts == {
        "parse_summary": 2,
        "failed_lines_preview": 2,
        "response_code_counts": 4,
        "requests_per_day": 3,
        "not_found_per_day": 2,
        "avg_requests_per_host_per_day": 3,
        "avg_requests_per_weekday": 3,
    }


def test_prefilters_never_drop_a_matching_valid_line(spark, data_root):
    import os

    from loglens.sources import tables

    for d in ("odd", "sf0.01"):
        lines = tables.scan_log_lines(spark, os.path.join(data_root, d))
        full = parse.valid_records(parse.parse_access_log(lines))
        pre404 = parse.valid_records(parse.parse_access_log(parse.lines_possibly_with_status(lines, 404)))
        assert full.where("response_code = 404").count() == pre404.where("response_code = 404").count()
        host = "cache-gw.proxy.example.net"
        prehost = parse.valid_records(parse.parse_access_log(parse.lines_possibly_from_host(lines, host)))
        assert full.where(F.col("host") == host).count() == prehost.where(F.col("host") == host).count()
