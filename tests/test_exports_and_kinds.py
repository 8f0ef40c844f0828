"""Host kinds on held-out hosts, and the log exports."""

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from loglens.operators import combined, host_kinds, parse
from loglens.plans import exports, jobs
from loglens.sources import tables


def test_host_kinds_on_held_out_hosts(spark, sf01):
    found = jobs.host_kinds(spark, sf01)
    accuracy = {r["label"]: (r["hosts"], r["accuracy"]) for r in host_kinds.held_out_accuracy(found).collect()}
    assert set(accuracy) == set(host_kinds.KINDS)
    assert all(share >= 0.6 for _, share in accuracy.values()), accuracy
    assert sum(n * share for n, share in accuracy.values()) >= 0.85 * sum(n for n, _ in accuracy.values()), accuracy


def test_a_single_label_is_never_used_for_its_own_host(spark, sf001):
    parsed = parse.parse_access_log(tables.read_edge_lines(spark, sf001))
    activity = host_kinds.host_activity(parse.valid_records(parsed))
    host = activity.agg(F.min("host")).first()[0]
    one = spark.createDataFrame([(host, "crawler"), ("absent", "proxy"), (None, "person")], "host string, kind string")
    found = {r["host"]: r["predicted_kind"] for r in host_kinds.host_kinds(activity, one).collect()}
    assert found.pop(host) == "person" and set(found.values()) == {"crawler"}
    nothing = host_kinds.host_kinds(activity, one.where("kind = 'other'"))
    assert nothing.where("predicted_kind IS NOT NULL OR label IS NOT NULL").count() == 0


def test_automated_share_respects_the_labels(spark, sf001):
    rows = jobs.crawler_share_per_date(spark, sf001).collect()
    parsed = parse.valid_records(parse.parse_access_log(tables.read_edge_lines(spark, sf001)))
    assert sum(r["requests"] for r in rows) == parsed.count()
    assert all(0 <= r["automated_requests"] <= r["requests"] for r in rows)


def test_quotes_of_combined_lines(spark):
    common = 'h - - [01/Mar/2026:10:00:00 +0100] "GET /a HTTP/1.1" 404 12'
    texts = {
        common: ("common", None, None),
        common + ' "-" ""': ("combined", "-", ""),
        common + r' "a \" b" " c\\"': ("combined", r"a \" b", r" c\\"),
        common + r' "a" "b\"': ("quarantine", None, None),
        common + ' "a"  "b"': ("quarantine", None, None),
        common + ' "a" "b" ': ("quarantine", None, None),
        common + ' "' + r"\x" * 20000 + '" "b"': ("combined", r"\x" * 20000, "b"),
        "": ("quarantine", None, None),
        None: ("quarantine", None, None),
    }
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    rows = combined.parse_combined_log(lines).collect()
    assert {r["line"]: (r["log_format"], r["referrer"], r["user_agent"]) for r in rows} == texts


def test_written_log_is_in_order_of_time(spark, sf001, scratch):
    rows = jobs.chronological_log(spark, sf001, scratch).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    text = b"".join(open(os.path.join(scratch, f), "rb").read() for f in sorted(os.listdir(scratch)) if f.startswith("part-"))
    assert text.decode().split("\n")[:-1] == [r["line"] for r in rows]


def test_pseudonyms(spark, sf001, scratch):
    before = jobs.records(spark, sf001)
    export = jobs.pseudonymised_log_export(spark, sf001, b"made up for this test", scratch)
    counts = lambda df: sorted(r["count"] for r in df.groupBy("host").count().collect())
    assert counts(export) == counts(before)
    host = before.first()["host"]
    want = hmac.new(b"made up for this test", f"host {host}".encode(), hashlib.sha256).hexdigest()
    assert export.where(F.col("host") == want).count() == before.where(F.col("host") == host).count()
    again = parse.parse_access_log(spark.read.text(os.path.join(scratch, "lines")).withColumnRenamed("value", "line"))
    fields = parse.RECORD_COLUMNS
    assert again.where("NOT is_valid").count() == 0
    assert again.select(fields).exceptAll(export.select(fields)).count() == 0
    with pytest.raises(ValueError):
        exports.pseudonymised_log_export(before, b"", scratch)
