"""Top-k rankings over valid access records.

Ranks break ties by ascending key (UTF-8 byte order, which is Unicode code point
order), so results are stable across partitionings. A global top-k is a
``groupBy`` followed by ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its k best and only those meet on one
task, so no global sort runs. Per-group top-k uses ``row_number() <= k``, which
Spark splits into a partial group limit before the shuffle and a final one after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.parse import VALID_RECORDS_SQL
from loglens.operators.traffic import NOT_FOUND, OK, local_date


def top_k(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` rows of (key, value) with greatest value, ties by key, ranked 1..k."""
    best = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), key, value)


def _count_by(records: DataFrame, key: str, value: str, where: Column | None = None) -> DataFrame:
    rows = records if where is None else records.where(where)
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias(value))


def top_endpoints(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints (query strings kept, case-sensitive)."""
    return top_k(_count_by(records, "endpoint", "requests"), "endpoint", "requests", k)


def top_error_endpoints(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` endpoints with most responses other than 200 (302 and 304 included)."""
    return top_k(_count_by(records, "endpoint", "errors", F.col("response_code") != OK), "endpoint", "errors", k)


def top_not_found_endpoints(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` endpoints that most often answered 404."""
    counts = _count_by(records, "endpoint", "not_found", F.col("response_code") == NOT_FOUND)
    return top_k(counts, "endpoint", "not_found", k)


def top_hosts(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts that made most requests."""
    return top_k(_count_by(records, "host", "requests"), "host", "requests", k)


def top_not_found_hosts(records: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` hosts that received most 404 responses."""
    counts = _count_by(records, "host", "not_found", F.col("response_code") == NOT_FOUND)
    return top_k(counts, "host", "not_found", k)


def top_endpoints_per_date(records: DataFrame, k: int = 10) -> DataFrame:
    """For each local date, the ``k`` most requested endpoints, ranked 1..k."""
    counts = records.groupBy(local_date().alias("date"), "endpoint").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("date").orderBy(F.col("requests").desc(), F.col("endpoint").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "endpoint", "requests")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_V = f"({VALID_RECORDS_SQL})"


def _top_sql(key: str, value: str, k: int, where: str = "TRUE") -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {value} DESC, {key}) AS INT) AS rank, {key}, {value} FROM (
  SELECT {key}, CAST(count(*) AS BIGINT) AS {value} FROM {_V} WHERE {where} GROUP BY 1)
ORDER BY {value} DESC, {key} LIMIT {k}"""


TOP_ENDPOINTS_SQL = _top_sql("endpoint", "requests", 10)
TOP_ERROR_ENDPOINTS_SQL = _top_sql("endpoint", "errors", 10, "response_code <> 200")
TOP_NOT_FOUND_ENDPOINTS_SQL = _top_sql("endpoint", "not_found", 10, "response_code = 404")
TOP_HOSTS_SQL = _top_sql("host", "requests", 10)
TOP_NOT_FOUND_HOSTS_SQL = _top_sql("host", "not_found", 25, "response_code = 404")
TOP_ENDPOINTS_PER_DATE_SQL = f"""
SELECT date, rank, endpoint, requests FROM (
  SELECT date, endpoint, requests,
         CAST(row_number() OVER (PARTITION BY date ORDER BY requests DESC, endpoint) AS INT) AS rank
  FROM (SELECT CAST(ts_local AS DATE) AS date, endpoint, CAST(count(*) AS BIGINT) AS requests
        FROM {_V} GROUP BY 1, 2))
WHERE rank <= 10"""
