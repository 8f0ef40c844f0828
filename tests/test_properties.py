"""Property tests against small brute-force versions written in plain Python."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.functions import clf
from loglens.operators import parse


def python_size(text: str) -> int:
    if re.fullmatch(r"[+-]?0*[0-9]{1,10}", text) and -(2**31) <= int(text) <= 2**31 - 1:
        return int(text)
    return 0


sizes = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.sampled_from(["-", "n/a", "1.5", "1e3", "+7", "007", "", "٣", "-0"]),
    st.text(alphabet="0123456789+-.x", min_size=1, max_size=12),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(sizes, min_size=1, max_size=40))
def test_size_reading_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(clf.size_to_int("s")).collect()]
    assert got == [python_size(v) for v in values]


latin9_bytes = st.binary(min_size=0, max_size=60).map(lambda b: b.replace(b"\n", b" "))


stamps = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2035, 12, 31)).map(
    lambda d: d.replace(microsecond=0)
)
offsets = st.sampled_from(["-0500", "-0400", "+0100", "+0200", "-0800", "+0530", "+0000", "+0900", "-0000", "+1400"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(stamps, offsets), min_size=1, max_size=30))
def test_instant_and_wall_clock_match_python(spark, items):
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    lines = [
        f'h - - [{d.day:02d}/{months[d.month - 1]}/{d.year}:{d:%H:%M:%S} {o}] "GET /x HTTP/1.1" 200 1' for d, o in items
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no long, line string")
    rows = {r["line_no"]: r for r in parse.parse_access_log(df).collect()}
    for i, (d, o) in enumerate(items):
        sign = -1 if o[0] == "-" else 1
        off = dt.timedelta(hours=int(o[1:3]), minutes=int(o[3:5])) * sign
        r = rows[i]
        assert r["is_valid"]
        assert r["ts_local"] == d
        assert r["ts"] == d - off


def _python_valid(y, m, d):
    try:
        dt.date(y, m, d)
        return True
    except ValueError:
        return False


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9999), st.integers(1, 12), st.integers(1, 31), st.integers(0, 25)),
                min_size=1, max_size=40))
def test_calendar_validity_matches_python(spark, items):
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    lines = [f'h - - [{d:02d}/{months[m - 1]}/{y:04d}:{h:02d}:00:00 +0000] "GET / HTTP/1.1" 200 1' for y, m, d, h in items]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no long, line string")
    parsed = parse.parse_access_log(df).select("line_no", "is_valid", "ts_local")
    rows = {r["line_no"]: r for r in parsed.collect()}
    for i, (y, m, d, h) in enumerate(items):
        ok = _python_valid(y, m, d) and h <= 23
        assert rows[i]["is_valid"] is ok, (y, m, d, h)
        if ok:
            assert rows[i]["ts_local"] == dt.datetime(y, m, d, h)
