"""Traffic aggregates over valid access records.

Every function takes the valid records (see ``parse.valid_records``) and returns a
lazy DataFrame. Calendar buckets always use ``ts_local``, the wall clock in the
line's own offset: "day" is the day of month (equal day numbers of different
months merge), "date" is the local calendar date. Averages are truncated toward
zero with integer ``div``. Counts are ``bigint``.

All aggregations are plain ``groupBy``/``agg`` so Spark runs them as a map-side
partial aggregate, one shuffle on the (small) group key and a final aggregate.
Distinct host counts are planned as a two-level aggregate on (bucket, host)
first, which also absorbs hot hosts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import clf
from loglens.operators.parse import VALID_RECORDS_SQL

NOT_FOUND = 404
OK = 200


def day_of_month() -> Column:
    return F.dayofmonth("ts_local").cast("int")


def local_date() -> Column:
    # A TIMESTAMP_NTZ -> DATE cast keeps the wall-clock date; no time zone applies.
    return F.col("ts_local").cast("date")


def local_hour() -> Column:
    return F.hour("ts_local").cast("int")


def _n() -> Column:
    return F.count(F.lit(1))


def _tdiv(num: str, den: str) -> Column:
    """num div den, truncated toward zero, NULL when den is 0."""
    return F.when(F.col(den) != 0, F.expr(f"{num} div {den}")).cast("long")


# ---------------------------------------------------------------- scalars


def content_size_stats(records: DataFrame) -> DataFrame:
    """One row: least and greatest size, and the truncated mean size; NULLs when empty."""
    agg = records.agg(
        F.min("content_size").cast("long").alias("min_size"),
        F.max("content_size").cast("long").alias("max_size"),
        F.sum("content_size").cast("long").alias("_sum"),
        _n().alias("_n"),
    )
    return agg.select("min_size", "max_size", _tdiv("_sum", "_n").alias("avg_size"))


def unique_hosts(records: DataFrame) -> DataFrame:
    """One row: the exact number of distinct host texts."""
    return records.agg(F.count_distinct("host").alias("hosts"))


# ---------------------------------------------------------------- by key


def response_code_counts(records: DataFrame) -> DataFrame:
    """Requests per status code."""
    return records.groupBy("response_code").agg(_n().alias("requests"))


def method_counts(records: DataFrame) -> DataFrame:
    """Requests per method token as written (no validation or case folding)."""
    return records.groupBy("method").agg(_n().alias("requests"))


def protocol_counts(records: DataFrame) -> DataFrame:
    """Requests per protocol token; requests without one count under ''."""
    return records.groupBy("protocol").agg(_n().alias("requests"))


def hosts_over_threshold(records: DataFrame, threshold: int = 10) -> DataFrame:
    """Every host with strictly more than ``threshold`` requests, with its count."""
    counts = records.groupBy("host").agg(_n().alias("requests"))
    return counts.where(F.col("requests") > threshold)


def frequent_hosts(records: DataFrame, threshold: int = 10, k: int = 20, seed: int = 42) -> DataFrame:
    """A reproducible sample of up to ``k`` hosts with more than ``threshold`` requests.

    Hosts are ordered by the MD5 of '<seed>:<host>' and then by host, so the choice
    depends on neither partitioning nor row order.
    """
    eligible = hosts_over_threshold(records, threshold)
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("host")))
    return eligible.orderBy(key, F.col("host")).limit(k).select("host")


def endpoint_error_rates(records: DataFrame) -> DataFrame:
    """Per endpoint: requests, non-200 responses, 404s and the share of non-200."""
    agg = records.groupBy("endpoint").agg(
        _n().alias("requests"),
        F.count_if(F.col("response_code") != OK).alias("errors"),
        F.count_if(F.col("response_code") == NOT_FOUND).alias("not_found"),
    )
    return agg.withColumn("error_share", F.col("errors") / F.col("requests"))


def host_profile(records: DataFrame) -> DataFrame:
    """One activity profile per host: requests, bytes, 404s, first/last instant, active local dates."""
    return records.groupBy("host").agg(
        _n().alias("requests"),
        F.coalesce(F.sum("content_size"), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(F.col("response_code") == NOT_FOUND).alias("not_found"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_distinct(local_date()).alias("active_dates"),
    )


# ---------------------------------------------------------------- day of month


def requests_per_day(records: DataFrame) -> DataFrame:
    """Requests per day of month, ascending."""
    return records.groupBy(day_of_month().alias("day")).agg(_n().alias("requests")).orderBy("day")


def unique_hosts_per_day(records: DataFrame) -> DataFrame:
    """Exact distinct hosts per day of month, ascending."""
    return records.groupBy(day_of_month().alias("day")).agg(F.count_distinct("host").alias("hosts")).orderBy("day")


def avg_requests_per_host_per_day(records: DataFrame) -> DataFrame:
    """Per day of month, requests divided by that day's distinct hosts, truncated."""
    agg = records.groupBy(day_of_month().alias("day")).agg(
        _n().alias("_n"), F.count_distinct("host").alias("_hosts")
    )
    return agg.select("day", _tdiv("_n", "_hosts").alias("avg_requests")).orderBy("day")


def not_found_per_day(records: DataFrame) -> DataFrame:
    """404 responses per day of month; days without a 404 have no row."""
    nf = records.where(F.col("response_code") == NOT_FOUND)
    return nf.groupBy(day_of_month().alias("day")).agg(_n().alias("not_found")).orderBy("day")


def daily_series(records: DataFrame) -> DataFrame:
    """Requests, 404s and truncated requests per host, by day of month, in one pass."""
    return _daily_series(records, day_of_month().alias("day"), "day")


def avg_requests_per_weekday(records: DataFrame) -> DataFrame:
    """Mean daily requests per ISO weekday over days with traffic, truncated.

    The divisor is the number of distinct (weekday, day of month) pairs, so two
    Mondays that are both the 23rd count as one day.
    """
    return _weekday_average(records, day_of_month())


# ---------------------------------------------------------------- local date


def requests_per_date(records: DataFrame) -> DataFrame:
    """Requests per local calendar date."""
    return records.groupBy(local_date().alias("date")).agg(_n().alias("requests")).orderBy("date")


def unique_hosts_per_date(records: DataFrame) -> DataFrame:
    """Exact distinct hosts per local calendar date."""
    return records.groupBy(local_date().alias("date")).agg(F.count_distinct("host").alias("hosts")).orderBy("date")


def not_found_per_date(records: DataFrame) -> DataFrame:
    """404 responses per local calendar date; dates without a 404 have no row."""
    nf = records.where(F.col("response_code") == NOT_FOUND)
    return nf.groupBy(local_date().alias("date")).agg(_n().alias("not_found")).orderBy("date")


def avg_requests_per_host_per_date(records: DataFrame) -> DataFrame:
    """Per local date, requests divided by that date's distinct hosts, truncated."""
    agg = records.groupBy(local_date().alias("date")).agg(_n().alias("_n"), F.count_distinct("host").alias("_hosts"))
    return agg.select("date", _tdiv("_n", "_hosts").alias("avg_requests")).orderBy("date")


def daily_series_by_date(records: DataFrame) -> DataFrame:
    """Requests, 404s and truncated requests per host for each local date."""
    return _daily_series(records, local_date().alias("date"), "date")


def avg_requests_per_weekday_by_date(records: DataFrame) -> DataFrame:
    """Mean daily requests per ISO weekday over local dates with traffic, truncated."""
    return _weekday_average(records, local_date())


def bytes_per_date(records: DataFrame) -> DataFrame:
    """Bytes served (sum of sizes as logged) and requests per local date."""
    return (
        records.groupBy(local_date().alias("date"))
        .agg(_n().alias("requests"), F.coalesce(F.sum("content_size"), F.lit(0)).cast("long").alias("bytes"))
        .orderBy("date")
    )


def status_class_per_date(records: DataFrame) -> DataFrame:
    """Requests per local date and status class (status div 100)."""
    cls = F.expr("response_code div 100").cast("int").alias("status_class")
    return records.groupBy(local_date().alias("date"), cls).agg(_n().alias("requests")).orderBy("date", "status_class")


# ---------------------------------------------------------------- hour of day


def requests_per_hour(records: DataFrame) -> DataFrame:
    """Requests per local hour of day over all days."""
    return records.groupBy(local_hour().alias("hour")).agg(_n().alias("requests")).orderBy("hour")


def not_found_per_hour(records: DataFrame) -> DataFrame:
    """404 responses per local hour of day over all days."""
    nf = records.where(F.col("response_code") == NOT_FOUND)
    return nf.groupBy(local_hour().alias("hour")).agg(_n().alias("not_found")).orderBy("hour")


def requests_per_date_hour(records: DataFrame) -> DataFrame:
    """Hourly series: requests per local date and hour."""
    return (
        records.groupBy(local_date().alias("date"), local_hour().alias("hour"))
        .agg(_n().alias("requests"))
        .orderBy("date", "hour")
    )


def weekday_hour_requests(records: DataFrame) -> DataFrame:
    """Requests per ISO weekday and local hour, for a weekly heat map."""
    return (
        records.groupBy(clf.iso_weekday(F.col("ts_local")).alias("weekday_number"), local_hour().alias("hour"))
        .agg(_n().alias("requests"))
        .orderBy("weekday_number", "hour")
    )


# ---------------------------------------------------------------- per server


def server_of_file() -> Column:
    """The server name in a rotated file's path, /var/log/<server>/access.log-YYYYMMDD."""
    return F.regexp_extract(F.col("log_file"), r"^/var/log/([^/]+)/", 1)


def server_traffic_per_date(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Requests, bytes, 404s and distinct hosts per server and local date.

    The server comes from the manifest entry of the record's file, or from the
    file's path when the manifest does not list it. Records are added up per file,
    date and host before they meet the manifest.
    """
    per_file = records.groupBy("log_file", local_date().alias("date"), "host").agg(
        _n().alias("requests"),
        F.sum("content_size").alias("bytes"),
        F.count_if(F.col("response_code") == NOT_FOUND).alias("not_found"),
    )
    servers = manifest.select("log_file", F.col("server").alias("_server"))
    tagged = per_file.join(servers, "log_file", "left").withColumn(
        "server", F.coalesce(F.col("_server"), server_of_file())
    )
    sums = [F.sum(c).alias(c) for c in ("requests", "bytes", "not_found")]
    per_host = tagged.groupBy("server", "date", "host").agg(*sums)
    return per_host.groupBy("server", "date").agg(
        F.sum("requests").alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.sum("not_found").alias("not_found"),
        F.count("host").alias("hosts"),
    )


# ---------------------------------------------------------------- archived records


def records_traffic_summary(archive: DataFrame) -> DataFrame:
    """Daily traffic of archived typed records, copies of one (log_file, line_no) counted once.

    The local date is ts shifted by the stored utc_offset. bytes ignores NULL sizes.
    """
    from loglens.functions.clf import offset_seconds

    once = archive.dropDuplicates(["log_file", "line_no"])
    secs = F.unix_seconds("ts") + offset_seconds("utc_offset")
    date = F.date_from_unix_date(F.floor(secs / 86400).cast("int")).alias("date")
    return once.groupBy(date).agg(
        _n().alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.count_if(F.col("response_code") == NOT_FOUND).alias("not_found"),
        F.sum("content_size").cast("long").alias("bytes"),
    )


# ---------------------------------------------------------------- helpers


def _daily_series(records: DataFrame, bucket: Column, name: str) -> DataFrame:
    agg = records.groupBy(bucket).agg(
        _n().alias("requests"),
        F.count_if(F.col("response_code") == NOT_FOUND).alias("not_found"),
        F.count_distinct("host").alias("_hosts"),
    )
    return agg.select(name, "requests", "not_found", _tdiv("requests", "_hosts").alias("avg_requests")).orderBy(name)


def _weekday_average(records: DataFrame, day_key: Column) -> DataFrame:
    wd = clf.iso_weekday(F.col("ts_local")).alias("weekday_number")
    agg = records.groupBy(wd).agg(_n().alias("_n"), F.count_distinct(day_key).alias("_days"))
    return agg.select(
        "weekday_number",
        clf.weekday_name(F.col("weekday_number")).alias("weekday"),
        _tdiv("_n", "_days").alias("avg_requests"),
    ).orderBy("weekday_number")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states one query over a view named access_lines; they are the
# oracles the tests compare the Spark queries with.

_V = f"({VALID_RECORDS_SQL})"
_WEEKDAY_NAMES = "['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']"

CONTENT_SIZE_STATS_SQL = f"""
SELECT CAST(min(content_size) AS BIGINT) AS min_size, CAST(max(content_size) AS BIGINT) AS max_size,
       CAST(CASE WHEN sum(content_size) >= 0 THEN sum(content_size) // count(*)
                 ELSE -((-sum(content_size)) // count(*)) END AS BIGINT) AS avg_size
FROM {_V}"""
UNIQUE_HOSTS_SQL = f"SELECT CAST(count(DISTINCT host) AS BIGINT) AS hosts FROM {_V}"
RESPONSE_CODE_COUNTS_SQL = f"SELECT response_code, CAST(count(*) AS BIGINT) AS requests FROM {_V} GROUP BY 1"
METHOD_COUNTS_SQL = f"SELECT method, CAST(count(*) AS BIGINT) AS requests FROM {_V} GROUP BY 1"
PROTOCOL_COUNTS_SQL = f"SELECT protocol, CAST(count(*) AS BIGINT) AS requests FROM {_V} GROUP BY 1"
HOSTS_OVER_THRESHOLD_SQL = (
    f"SELECT host, CAST(count(*) AS BIGINT) AS requests FROM {_V} GROUP BY 1 HAVING count(*) > 10"
)
FREQUENT_HOSTS_SQL = f"""
SELECT host FROM (SELECT host FROM {_V} GROUP BY 1 HAVING count(*) > 10)
ORDER BY md5('42:' || host), host LIMIT 20"""
ENDPOINT_ERROR_RATES_SQL = f"""
SELECT endpoint, CAST(count(*) AS BIGINT) AS requests,
       CAST(count_if(response_code <> 200) AS BIGINT) AS errors,
       CAST(count_if(response_code = 404) AS BIGINT) AS not_found,
       count_if(response_code <> 200) / count(*) AS error_share
FROM {_V} GROUP BY 1"""
HOST_PROFILE_SQL = f"""
SELECT host, CAST(count(*) AS BIGINT) AS requests, CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes,
       CAST(count_if(response_code = 404) AS BIGINT) AS not_found, min(ts) AS first_seen, max(ts) AS last_seen,
       CAST(count(DISTINCT CAST(ts_local AS DATE)) AS BIGINT) AS active_dates
FROM {_V} GROUP BY 1"""
REQUESTS_PER_DAY_SQL = (
    f"SELECT CAST(day(ts_local) AS INT) AS day, CAST(count(*) AS BIGINT) AS requests FROM {_V} GROUP BY 1"
)
UNIQUE_HOSTS_PER_DAY_SQL = (
    f"SELECT CAST(day(ts_local) AS INT) AS day, CAST(count(DISTINCT host) AS BIGINT) AS hosts FROM {_V} GROUP BY 1"
)
AVG_REQUESTS_PER_HOST_PER_DAY_SQL = f"""
SELECT CAST(day(ts_local) AS INT) AS day, CAST(count(*) // count(DISTINCT host) AS BIGINT) AS avg_requests
FROM {_V} GROUP BY 1"""
NOT_FOUND_PER_DAY_SQL = f"""
SELECT CAST(day(ts_local) AS INT) AS day, CAST(count(*) AS BIGINT) AS not_found
FROM {_V} WHERE response_code = 404 GROUP BY 1"""
DAILY_SERIES_SQL = f"""
SELECT CAST(day(ts_local) AS INT) AS day, CAST(count(*) AS BIGINT) AS requests,
       CAST(count_if(response_code = 404) AS BIGINT) AS not_found,
       CAST(count(*) // count(DISTINCT host) AS BIGINT) AS avg_requests
FROM {_V} GROUP BY 1"""
AVG_REQUESTS_PER_WEEKDAY_SQL = f"""
SELECT CAST(isodow(ts_local) AS INT) AS weekday_number, {_WEEKDAY_NAMES}[isodow(ts_local)] AS weekday,
       CAST(count(*) // count(DISTINCT day(ts_local)) AS BIGINT) AS avg_requests
FROM {_V} GROUP BY isodow(ts_local)"""
REQUESTS_PER_DATE_SQL = (
    f"SELECT CAST(ts_local AS DATE) AS date, CAST(count(*) AS BIGINT) AS requests FROM {_V} GROUP BY 1"
)
UNIQUE_HOSTS_PER_DATE_SQL = (
    f"SELECT CAST(ts_local AS DATE) AS date, CAST(count(DISTINCT host) AS BIGINT) AS hosts FROM {_V} GROUP BY 1"
)
NOT_FOUND_PER_DATE_SQL = f"""
SELECT CAST(ts_local AS DATE) AS date, CAST(count(*) AS BIGINT) AS not_found
FROM {_V} WHERE response_code = 404 GROUP BY 1"""
AVG_REQUESTS_PER_HOST_PER_DATE_SQL = f"""
SELECT CAST(ts_local AS DATE) AS date, CAST(count(*) // count(DISTINCT host) AS BIGINT) AS avg_requests
FROM {_V} GROUP BY 1"""
DAILY_SERIES_BY_DATE_SQL = f"""
SELECT CAST(ts_local AS DATE) AS date, CAST(count(*) AS BIGINT) AS requests,
       CAST(count_if(response_code = 404) AS BIGINT) AS not_found,
       CAST(count(*) // count(DISTINCT host) AS BIGINT) AS avg_requests
FROM {_V} GROUP BY 1"""
AVG_REQUESTS_PER_WEEKDAY_BY_DATE_SQL = f"""
SELECT CAST(isodow(ts_local) AS INT) AS weekday_number, {_WEEKDAY_NAMES}[isodow(ts_local)] AS weekday,
       CAST(count(*) // count(DISTINCT CAST(ts_local AS DATE)) AS BIGINT) AS avg_requests
FROM {_V} GROUP BY isodow(ts_local)"""
BYTES_PER_DATE_SQL = f"""
SELECT CAST(ts_local AS DATE) AS date, CAST(count(*) AS BIGINT) AS requests,
       CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes
FROM {_V} GROUP BY 1"""
STATUS_CLASS_PER_DATE_SQL = f"""
SELECT CAST(ts_local AS DATE) AS date, CAST(response_code // 100 AS INT) AS status_class,
       CAST(count(*) AS BIGINT) AS requests
FROM {_V} GROUP BY 1, 2"""
REQUESTS_PER_HOUR_SQL = (
    f"SELECT CAST(hour(ts_local) AS INT) AS hour, CAST(count(*) AS BIGINT) AS requests FROM {_V} GROUP BY 1"
)
NOT_FOUND_PER_HOUR_SQL = f"""
SELECT CAST(hour(ts_local) AS INT) AS hour, CAST(count(*) AS BIGINT) AS not_found
FROM {_V} WHERE response_code = 404 GROUP BY 1"""
REQUESTS_PER_DATE_HOUR_SQL = f"""
SELECT CAST(ts_local AS DATE) AS date, CAST(hour(ts_local) AS INT) AS hour, CAST(count(*) AS BIGINT) AS requests
FROM {_V} GROUP BY 1, 2"""
WEEKDAY_HOUR_REQUESTS_SQL = f"""
SELECT CAST(isodow(ts_local) AS INT) AS weekday_number, CAST(hour(ts_local) AS INT) AS hour,
       CAST(count(*) AS BIGINT) AS requests
FROM {_V} GROUP BY 1, 2"""
RECORDS_TRAFFIC_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM access_records),
d AS (
  SELECT *, CAST(timezone('UTC', ts) + to_seconds((CASE WHEN substr(utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(utc_offset, 2, 2) AS INT) * 3600 + CAST(substr(utc_offset, 4, 2) AS INT) * 60)) AS DATE) AS date
  FROM r)
SELECT date, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT host) AS BIGINT) AS hosts,
       CAST(count_if(response_code = 404) AS BIGINT) AS not_found, CAST(sum(content_size) AS BIGINT) AS bytes
FROM d GROUP BY 1"""
SERVER_TRAFFIC_PER_DATE_SQL = f"""
SELECT coalesce(f.server, regexp_extract(v.log_file, '^/var/log/([^/]+)/', 1)) AS server,
       CAST(v.ts_local AS DATE) AS date, CAST(count(*) AS BIGINT) AS requests,
       CAST(coalesce(sum(v.content_size), 0) AS BIGINT) AS bytes,
       CAST(count_if(v.response_code = 404) AS BIGINT) AS not_found,
       CAST(count(DISTINCT v.host) AS BIGINT) AS hosts
FROM {_V} v LEFT JOIN log_files f ON f.log_file = v.log_file
GROUP BY 1, 2"""
