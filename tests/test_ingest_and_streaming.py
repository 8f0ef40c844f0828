"""Rerun, restart and idempotency properties of the ingest and streaming jobs."""

import os

from pyspark.sql import functions as F

import oracle
from loglens.operators import parse
from loglens.plans import refresh
from loglens.sources import tables
from loglens.streaming import live


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _land(spark, lines, folder, part):
    lines.write.mode("overwrite").parquet(os.path.join(folder, f"part={part}"))


def test_streaming_ingest_survives_a_restart(spark, sf001, scratch):
    lines = tables.scan_log_lines(spark, sf001)
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    cut = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early = lines.where(F.col("received_at") <= cut)
    late = lines.where(F.col("received_at") > cut)
    early.write.parquet(os.path.join(landing, "a"))

    def stream():
        return live.landed_line_stream(spark, os.path.join(landing, "*"))

    live.streaming_parse_ingest(stream(), out)
    late.write.parquet(os.path.join(landing, "b"))
    records = live.streaming_parse_ingest(stream(), out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert records.count() + quarantine.count() == lines.count()
    want = parse.valid_records(parse.parse_access_log(lines))
    assert records.count() == want.count()

    hourly = live.streaming_requests_per_hour(stream(), os.path.join(scratch, "hourly"))
    on_time = live.on_time(want)
    expected = on_time.groupBy(F.window("ts", "1 hour").start.alias("window_start")).count()
    assert _rows(hourly, ["window_start", "requests"]) == _rows(expected, ["window_start", "count"])


def test_streaming_aggregates_survive_a_restart(spark, sf001, scratch):
    lines = tables.scan_log_lines(spark, sf001)
    landing = os.path.join(scratch, "landing")
    cut = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    lines.where(F.col("received_at") <= cut).write.parquet(os.path.join(landing, "a"))

    def stream():
        return live.landed_line_stream(spark, os.path.join(landing, "*"))

    hosts_out, top_out = os.path.join(scratch, "hosts"), os.path.join(scratch, "top")
    live.streaming_unique_hosts_per_date(stream(), hosts_out)
    live.streaming_top_endpoints(stream(), top_out)
    lines.where(F.col("received_at") > cut).write.parquet(os.path.join(landing, "b"))
    hosts = live.streaming_unique_hosts_per_date(stream(), hosts_out)
    top = live.streaming_top_endpoints(stream(), top_out)

    from loglens.operators import topk, traffic

    records = parse.valid_records(parse.parse_access_log(lines))
    assert _rows(hosts, ["date", "hosts"]) == _rows(traffic.unique_hosts_per_date(records), ["date", "hosts"])
    assert _rows(top, ["rank", "endpoint", "requests"]) == _rows(topk.top_endpoints(records), ["rank", "endpoint", "requests"])


def test_daily_counts_after_a_stop_and_a_repeated_batch(spark, sf001, scratch):
    lines, out = tables.scan_log_lines(spark, sf001), os.path.join(scratch, "counts")
    part = refresh.daily_counts_refresh(lines, out, most_batches=3).agg(F.sum("requests")).first()[0]
    refresh.refresh_files(lines.where("received_at < TIMESTAMP '2026-02-25'"), out)
    assert refresh.daily_counts_refresh(lines, out, most_batches=0).agg(F.sum("requests")).first()[0] == part > 0
    oracle.assert_same(refresh.daily_counts_refresh(lines, out), oracle.duck(sf001), refresh.DAILY_COUNTS_REFRESH_SQL)


def _made_up_lines(spark, files, days):
    """Made up for the test: ``files`` log files with two lines on each of ``days``."""
    line = F.format_string('h%d.example.net - - [%02d/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5', "id", F.col("day") + 1)
    rows = spark.range(files).select("id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day")).withColumn("n", F.explode(F.array(F.lit(1), F.lit(2))))
    landed = F.timestamp_seconds(F.lit(1_772_359_200) + F.col("day") * 86_400)
    return rows.select(F.format_string("/log/%03d", "id").alias("log_file"), (F.col("day") * 2 + F.col("n")).cast("long").alias("line_no"), landed.alias("received_at"), line.alias("line"))


def _count_parses(monkeypatch):
    calls, parsed = [], parse.parse_access_log
    monkeypatch.setattr(parse, "parse_access_log", lambda *a, **k: calls.append(1) or parsed(*a, **k))
    return calls


def test_refresh_work_does_not_grow_with_the_number_of_files(spark, tmp_path, monkeypatch):
    calls = _count_parses(monkeypatch)
    found = refresh.daily_counts_refresh(_made_up_lines(spark, 60, 3), str(tmp_path)).orderBy("date").collect()
    assert [(r["requests"], r["hosts"], r["bytes"]) for r in found] == [(120, 60, 600)] * 3
    assert len(calls) == 1
    assert len(list((tmp_path / "positions").glob("*=*"))) == len(list((tmp_path / "counts").glob("*=*"))) == 1
