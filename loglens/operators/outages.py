"""When missing endpoints last worked: an as-of match of 404s with earlier good responses.

One endpoint may draw a large share of all requests, so its responses are not put
in order in one task. They are matched within stretches of ten minutes; what a
stretch can't tell, because its good responses come too late or too early, is
taken from the nearest stretch that has any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.parse import VALID_RECORDS_SQL
from loglens.operators.traffic import NOT_FOUND, OK
from loglens.sources.output import written

STRETCH_SECONDS = 600


def last_good_response(records: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """One row per endpoint and outage: ``endpoint, last_good, first_missing, last_missing, not_found, hosts, back_at``.

    An outage is all 404s of an endpoint after the same 200 response, or before
    any (``last_good`` is NULL then). A 200 in the same instant counts as earlier.
    ``back_at`` is the first 200 after the outage. Other statuses have no effect.
    """
    missing = F.col("response_code") == NOT_FOUND
    # One row per instant and, for 404s, per host. As a table, so that lines are parsed once.
    responses = written(
        records.where(F.col("response_code").isin(OK, NOT_FOUND))
        .groupBy("endpoint", F.unix_micros("ts").alias("us"), missing.alias("missing"), F.when(missing, F.col("host")).alias("host"))
        .agg(F.count(F.lit(1)).alias("n")),
        "responses",
    )
    # Most endpoints never go missing.
    responses = responses.join(responses.where("missing").select("endpoint").distinct(), "endpoint", "left_semi")
    responses = responses.withColumn("stretch", F.floor(F.col("us") / (stretch_seconds * 1_000_000)))
    good = F.when(~F.col("missing"), F.col("us"))

    stretches = responses.groupBy("endpoint", "stretch").agg(F.min(good).alias("first"), F.max(good).alias("last"))
    near = Window.partitionBy("endpoint")
    stretches = stretches.select(
        "endpoint", "stretch",
        F.max("last").over(near.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("first").over(near.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)).alias("after"),
    )
    inside = Window.partitionBy("endpoint", "stretch")
    matched = responses.select(
        "*",
        F.max(good).over(inside.orderBy("us").rangeBetween(Window.unboundedPreceding, 0)).alias("good_before"),
        F.min(good).over(inside.orderBy(F.desc("us")).rangeBetween(Window.unboundedPreceding, -1)).alias("good_after"),
    ).where("missing")
    matched = matched.join(stretches, ["endpoint", "stretch"])
    # Per host first, so that a long outage reaches its last task as one row per host.
    per_host = matched.groupBy(
        "endpoint", F.coalesce("good_before", "before").alias("last_good"), F.coalesce("good_after", "after").alias("back_at"), "host"
    ).agg(F.min("us").alias("first_missing"), F.max("us").alias("last_missing"), F.sum("n").alias("n"))
    outages = per_host.groupBy("endpoint", "last_good", "back_at").agg(
        F.min("first_missing").alias("first_missing"), F.max("last_missing").alias("last_missing"),
        F.sum("n").alias("not_found"), F.count(F.lit(1)).alias("hosts"),
    )
    instants = {c: F.timestamp_micros(c).alias(c) for c in ("last_good", "first_missing", "last_missing", "back_at")}
    return outages.select(
        "endpoint", instants["last_good"], instants["first_missing"], instants["last_missing"], "not_found", "hosts", instants["back_at"]
    )


# Reference SQL (DuckDB): each 404 looks up its last 200, each outage its next one.
LAST_GOOD_RESPONSE_SQL = f"""
WITH r AS MATERIALIZED (SELECT endpoint, host, ts, response_code FROM ({VALID_RECORDS_SQL})),
good AS (SELECT DISTINCT endpoint, ts FROM r WHERE response_code = 200),
o AS (
  SELECT m.endpoint, g.ts AS last_good, min(m.ts) AS first_missing, max(m.ts) AS last_missing,
         CAST(count(*) AS BIGINT) AS not_found, CAST(count(DISTINCT m.host) AS BIGINT) AS hosts
  FROM (SELECT * FROM r WHERE response_code = 404) m ASOF LEFT JOIN good g ON m.endpoint = g.endpoint AND m.ts >= g.ts
  GROUP BY 1, 2)
SELECT o.*, g.ts AS back_at FROM o ASOF LEFT JOIN good g ON o.endpoint = g.endpoint AND o.last_missing < g.ts"""
