"""Jobs over a table that is a folder of files and grows between runs."""

import os
import tempfile

import pytest

import oracle
from loglens.operators import parse
from loglens.plans import jobs
from loglens.sources import tables

STREAMS = [
    "streaming_parse_ingest", "streaming_requests_per_hour", "streaming_not_found_alerts",
    "streaming_unique_hosts_per_date", "streaming_top_endpoints",
]


@pytest.fixture()
def growing(spark, sf001, scratch):
    """A data folder with the first half of the landed lines, and a function that lands the rest."""
    lines = tables.scan_log_lines(spark, sf001)
    path = tables.table_path(scratch, "access_lines")
    lines.where("line_no % 2 = 0").repartition(3).write.parquet(path)
    tables.read_log_files(spark, sf001).write.parquet(tables.table_path(scratch, "log_files"))
    return scratch, lambda: lines.where("line_no % 2 <> 0").repartition(2).write.mode("append").parquet(path)


def test_streams_resume_on_new_files(spark, growing, sf001):
    data_dir, land_rest = growing
    first = {name: getattr(jobs, name)(spark, data_dir).count() for name in STREAMS}
    assert first["streaming_parse_ingest"] > 0
    land_rest()
    for name in STREAMS:
        got = oracle.rows_of_spark(getattr(jobs, name)(spark, data_dir))
        whole = oracle.rows_of_spark(getattr(jobs, name)(spark, sf001, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
        assert oracle.diff(got, whole) == ([], []), name


@pytest.mark.parametrize("explicit", [False, True])
def test_late_rows_of_an_ingested_file_are_added(spark, growing, sf001, explicit):
    data_dir, land_rest = growing
    out = {"out_dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")} if explicit else {}
    half = jobs.incremental_log_ingest(spark, data_dir, **out).count()
    land_rest()
    got = oracle.rows_of_spark(jobs.incremental_log_ingest(spark, data_dir, **out))
    whole = oracle.rows_of_spark(jobs.incremental_log_ingest(spark, sf001, out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    assert 0 < half < len(got) and oracle.diff(got, whole) == ([], [])


def test_unfinished_upsert_is_written_again(spark, sf001, scratch):
    first = oracle.rows_of_spark(jobs.records_upsert(spark, sf001, scratch))
    stopped = os.path.join(scratch, "stopped")  # what a first run leaves that stopped before its end
    os.makedirs(os.path.join(stopped, "merged", "log_file=a"))
    assert oracle.diff(oracle.rows_of_spark(jobs.records_upsert(spark, sf001, stopped)), first) == ([], [])


def test_sizes_with_leading_zeros_and_long_runs_of_spaces(spark):
    # Made-up lines.
    head = '192.0.2.1 - - [01/Mar/2026:10:00:00 +0000] "GET /a'
    lines = [f'{head} HTTP/1.1" 200 00000000005', f'{head} HTTP/1.1" 200 00099999999999', f'{head}{" " * 20000}x y" 200 1']
    parsed = parse.parse_access_log(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [(r.is_valid, r.content_size) for r in parsed] == [(True, 5), (True, 0), (False, None)]


def test_traffic_queries_read_the_persisted_records(spark, sf001):
    jobs.valid_records(spark, sf001).count()
    plan = jobs.unique_hosts(spark, sf001)._jdf.queryExecution().withCachedData().toString()
    spark.catalog.clearCache()
    assert "InMemoryRelation" in plan
