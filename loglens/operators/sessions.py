"""Visits (sessions) per client host: runs of requests with no gap over 30 minutes.

Sessionizing needs each host's requests in time order, and one proxy host may
make a large share of all requests, so ordering a host's rows in one task would
not scale. The work is split by hour instead:

1. Requests of a host in the same instant are counted, so an hour holds at most
   3,600 rows per host. Within each (host, UTC hour) these are ordered and cut
   where the gap exceeds the limit, giving segments (start, end, requests).
2. Segments, far fewer than rows, are ordered per host and joined into sessions
   wherever the gap between one segment's end and the next one's start is within
   the limit. This is exact: a session never has a gap over the limit inside it,
   and an hour boundary alone never ends one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.parse import VALID_RECORDS_SQL

GAP_SECONDS = 30 * 60
CHUNK_SECONDS = 3600


def chunk_of(us: Column) -> Column:
    """The number of the hour that an instant (in microseconds) lies in."""
    return F.floor(us / (CHUNK_SECONDS * 1_000_000))


def visit_segments(records: DataFrame, gap_us: int) -> DataFrame:
    """The parts of visits in each hour: ``host, _chunk, _start, _end, _n`` and the visit's number, ``_session``.

    A visit ends where no request follows within ``gap_us`` microseconds.
    """
    rows = records.groupBy("host", F.unix_micros("ts").alias("_us")).agg(F.count(F.lit(1)).alias("_requests"))
    rows = rows.withColumn("_chunk", chunk_of(F.col("_us")))

    in_chunk = Window.partitionBy("host", "_chunk").orderBy("_us")
    cut = F.coalesce(F.col("_us") - F.lag("_us").over(in_chunk) > gap_us, F.lit(True))
    rows = rows.withColumn("_cut", cut.cast("int"))
    rows = rows.withColumn("_seg", F.sum("_cut").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    segments = rows.groupBy("host", "_chunk", "_seg").agg(
        F.min("_us").alias("_start"), F.max("_us").alias("_end"), F.sum("_requests").alias("_n")
    )

    per_host = Window.partitionBy("host").orderBy("_start", "_chunk", "_seg")
    new_session = F.coalesce(F.col("_start") - F.lag("_end").over(per_host) > gap_us, F.lit(True))
    segments = segments.withColumn("_new", new_session.cast("int"))
    return segments.withColumn("_session", F.sum("_new").over(per_host.rowsBetween(Window.unboundedPreceding, 0)))


def host_sessions(records: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per visit: host, session_start, session_end, requests, duration_seconds."""
    sessions = visit_segments(records, gap_seconds * 1_000_000).groupBy("host", "_session").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").cast("long").alias("requests")
    )
    return sessions.select(
        "host",
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "requests",
        F.expr("(_end - _start) div 1000000").cast("long").alias("duration_seconds"),
    )


# Reference SQL (DuckDB): the same visits by a plain ordered scan per host.
SESSIONS_PER_HOST_SQL = f"""
WITH r AS (SELECT host, ts FROM ({VALID_RECORDS_SQL})),
f AS (
  SELECT host, ts,
         CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts) IS NULL
                OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY host ORDER BY ts)) > {GAP_SECONDS} * 1000000
              THEN 1 ELSE 0 END AS cut
  FROM r),
s AS (
  SELECT host, ts, sum(cut) OVER (PARTITION BY host ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM f)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS requests,
       CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS BIGINT) AS duration_seconds
FROM s GROUP BY host, sid"""
