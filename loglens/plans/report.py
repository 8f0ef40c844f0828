"""The traffic report: chart-ready tables and the whole report as one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import clf
from loglens.operators import parse, traffic
from loglens.operators.parse import FAILED_LINES_PREVIEW_SQL, PARSE_SUMMARY_SQL
from loglens.operators.traffic import (
    AVG_REQUESTS_PER_HOST_PER_DAY_SQL,
    AVG_REQUESTS_PER_WEEKDAY_SQL,
    NOT_FOUND_PER_DAY_SQL,
    REQUESTS_PER_DAY_SQL,
    RESPONSE_CODE_COUNTS_SQL,
)
from loglens.sources import text
from loglens.sources.output import written

PREVIEW_LINES = 10


def response_code_shares(records: DataFrame) -> DataFrame:
    """Requests per status code and each code's share of all valid requests (for a pie chart).

    The share's window runs over the aggregated codes only (at most 1,000 rows).
    """
    counts = traffic.response_code_counts(records)
    total = F.sum("requests").over(Window.partitionBy())
    return counts.select("response_code", "requests", (F.col("requests") / total).alias("share"))


def _section(rows: DataFrame, name: str, position: Column, label: Column) -> DataFrame:
    return rows.select(
        F.lit(name).alias("section"),
        position.cast("int").alias("position"),
        label.cast("string").alias("label"),
        F.col("_value").cast("long").alias("value"),
    )


def traffic_report(lines: DataFrame) -> DataFrame:
    """Parse a log once and emit the report's seven sections as one table.

    Sections: parse_summary, failed_lines_preview, response_code_counts,
    requests_per_day, not_found_per_day, avg_requests_per_host_per_day and
    avg_requests_per_weekday. Columns: section, position, label, value. ``lines``
    needs a ``line`` column only, so plain text logs do as well as landed tables.

    The parse is written once, with the text of failed lines only. Valid lines are
    then counted per day, host and status, and the sections add up these counts.
    Failed lines stay where they are: each task offers its first ten.
    """
    places = [c for c in ("line", "log_file", "line_no") if c in lines.columns]
    parsed = written(parse.parse_access_log(lines).select(
        "is_valid", F.col("ts_local").cast("date").alias("date"), "host", "response_code",
        *[F.when(~F.col("is_valid"), F.col(c)).alias(c) for c in places],
    ), "report-lines")
    counts = parsed.groupBy("is_valid", "date", "host", "response_code").agg(F.count(F.lit(1)).alias("_n"))
    counts = written(counts, "report-counts")
    valid = counts.where("is_valid").withColumn("day", F.dayofmonth("date"))

    def per_day(value: Column) -> DataFrame:
        return valid.groupBy("day").agg(value.alias("_value"))

    total = F.sum("_n")
    failed = counts.where("NOT is_valid")
    weekdays = valid.groupBy(clf.iso_weekday(F.col("date")).alias("_weekday")).agg(
        F.expr("sum(_n) div count(DISTINCT day)").alias("_value")
    )
    sections = [
        _section(counts.agg(F.coalesce(F.sum(F.when(F.col("is_valid"), F.col("_n"))), F.lit(0)).alias("_value")),
                 "parse_summary", F.lit(1), F.lit("valid")),
        _section(failed.agg(F.coalesce(total, F.lit(0)).alias("_value")), "parse_summary", F.lit(2), F.lit("failed")),
        _section(parse.failed_lines_preview(parsed, PREVIEW_LINES).withColumn("_value", F.lit(None)),
                 "failed_lines_preview", F.col("position"), F.col("line")),
        _section(valid.groupBy("response_code").agg(total.alias("_value")), "response_code_counts",
                 F.col("response_code"), F.col("response_code")),
        _section(per_day(total), "requests_per_day", F.col("day"), F.col("day")),
        _section(per_day(F.sum(F.when(F.col("response_code") == traffic.NOT_FOUND, F.col("_n")))).where("_value > 0"),
                 "not_found_per_day", F.col("day"), F.col("day")),
        _section(per_day(F.expr("sum(_n) div count(DISTINCT host)")), "avg_requests_per_host_per_day", F.col("day"), F.col("day")),
        _section(weekdays, "avg_requests_per_weekday", F.col("_weekday"), clf.weekday_name(F.col("_weekday"))),
    ]
    return reduce(DataFrame.unionByName, sections)


def text_log_report(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The traffic report of plain text log files (a file, a folder or a pattern)."""
    return traffic_report(text.scan_text_log(spark, path, encoding))


# ---------------------------------------------------------------- reference SQL (DuckDB)

RESPONSE_CODE_SHARES_SQL = f"""
SELECT response_code, requests, requests / sum(requests) OVER () AS share FROM ({RESPONSE_CODE_COUNTS_SQL})"""

TRAFFIC_REPORT_SQL = f"""
SELECT 'parse_summary' AS section, 1 AS position, 'valid' AS label, valid AS value FROM ({PARSE_SUMMARY_SQL})
UNION ALL SELECT 'parse_summary', 2, 'failed', failed FROM ({PARSE_SUMMARY_SQL})
UNION ALL SELECT 'failed_lines_preview', position, line, NULL FROM ({FAILED_LINES_PREVIEW_SQL})
UNION ALL SELECT 'response_code_counts', response_code, CAST(response_code AS VARCHAR), requests FROM ({RESPONSE_CODE_COUNTS_SQL})
UNION ALL SELECT 'requests_per_day', day, CAST(day AS VARCHAR), requests FROM ({REQUESTS_PER_DAY_SQL})
UNION ALL SELECT 'not_found_per_day', day, CAST(day AS VARCHAR), not_found FROM ({NOT_FOUND_PER_DAY_SQL})
UNION ALL SELECT 'avg_requests_per_host_per_day', day, CAST(day AS VARCHAR), avg_requests
  FROM ({AVG_REQUESTS_PER_HOST_PER_DAY_SQL})
UNION ALL SELECT 'avg_requests_per_weekday', weekday_number, weekday, avg_requests FROM ({AVG_REQUESTS_PER_WEEKDAY_SQL})"""
