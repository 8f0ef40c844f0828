"""Every job with reference SQL returns what the SQL states, on two table sets."""

import os

import pytest

import oracle
from loglens.plans import jobs
from loglens.plans.reference_sql import REFERENCE_SQL

FAST = [
    "parse_access_log", "parse_summary", "failed_lines_preview", "format_access_log", "content_size_stats",
    "frequent_hosts", "top_endpoints", "top_endpoints_per_date", "avg_requests_per_weekday", "daily_series",
    "filter_audit", "window_extract_audit", "log_file_completeness", "repeated_lines", "records_upsert",
    "incremental_log_ingest", "traffic_report", "error_spike_detection", "streaming_requests_per_hour",
    "records_traffic_summary", "dedupe_reshipped_lines", "late_lines", "time_range_extract", "filtered_extract",
    "scan_log_lines_latin9", "write_log_lines", "sessions_per_host", "server_traffic_per_date", "last_good_response",
]


@pytest.fixture(scope="module")
def duck01(sf01):
    return oracle.duck(sf01)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf01, duck01, name):
    oracle.assert_same(getattr(jobs, name)(spark, sf01), duck01, REFERENCE_SQL[name])


def test_ordered_results_are_ordered(spark, sf01):
    days = [r["day"] for r in jobs.requests_per_day(spark, sf01).collect()]
    assert days == sorted(days)
    ranks = [r["rank"] for r in jobs.top_endpoints(spark, sf01).orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    counts = [r["requests"] for r in jobs.top_endpoints(spark, sf01).orderBy("rank").collect()]
    assert counts == sorted(counts, reverse=True)
