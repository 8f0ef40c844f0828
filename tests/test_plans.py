"""Physical-plan checks: one regex pass, pruned scans, no Python in the hot path,
top-k without a global sort, and results independent of partitioning."""

from loglens.operators import parse, topk, traffic
from loglens.plans import jobs
from loglens.sources import tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_regex_runs_once_and_no_python(spark, sf001):
    df = jobs.not_found_per_day(spark, sf001)
    plan = plan_of(df)
    assert plan.count("regexp_replace") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = traffic.unique_hosts(parse.valid_records(parse.parse_access_log(tables.scan_log_lines(spark, sf001).select("line"))))
    plan = plan_of(df)
    assert "ReadSchema: struct<line:string>" in plan


def test_top_k_uses_take_ordered(spark, sf001):
    recs = parse.valid_records(parse.parse_access_log(tables.scan_log_lines(spark, sf001)))
    plan = plan_of(topk.top_endpoints(recs))
    assert "TakeOrderedAndProject" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = tables.scan_log_lines(spark, sf001)
    one = parse.valid_records(parse.parse_access_log(lines.coalesce(1)))
    many = parse.valid_records(parse.parse_access_log(lines.repartition(7)))
    for f in (topk.top_endpoints, traffic.frequent_hosts, traffic.avg_requests_per_weekday, topk.top_endpoints_per_date):
        assert sorted(map(tuple, f(one).collect())) == sorted(map(tuple, f(many).collect()))
