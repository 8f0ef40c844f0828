"""Approximate aggregates: distinct hosts, size percentiles and heavy-hitter endpoints.

Each keeps a small, fixed-size state per task and per group (a HyperLogLog++
sketch, a quantile summary, a frequent-items map), merged after the shuffle, so
memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.traffic import local_date

# Relative standard deviation of the HyperLogLog++ sketches; 1% keeps the
# estimate well inside a 5% error bound.
HOSTS_RSD = 0.01
# log2 of the buckets of stored sketches: a standard error below 1%.
SKETCH_BITS = 14
# Quantile summary accuracy: rank error at most 1 / accuracy of the row count.
PERCENTILE_ACCURACY = 10_000
# Counters of the frequent-items sketch behind the heavy-hitter endpoints.
HEAVY_HITTER_ITEMS = 10_000


def approx_unique_hosts(records: DataFrame, rsd: float = HOSTS_RSD) -> DataFrame:
    """One row: the estimated number of distinct hosts."""
    return records.agg(F.approx_count_distinct("host", rsd).cast("double").alias("hosts_estimate"))


def approx_unique_hosts_per_date(records: DataFrame, rsd: float = HOSTS_RSD) -> DataFrame:
    """The estimated number of distinct hosts per local date."""
    return records.groupBy(local_date().alias("date")).agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("hosts_estimate")
    )


def write_host_sketches(records: DataFrame, path: str) -> None:
    """Store one mergeable sketch of distinct hosts per local date (at most 16 KB each)."""
    daily = records.groupBy(local_date().alias("date")).agg(F.hll_sketch_agg("host", SKETCH_BITS).alias("hosts"))
    daily.write.mode("overwrite").parquet(path)


def read_host_sketches(spark: SparkSession, path: str) -> DataFrame:
    """``date, hosts`` as stored by ``write_host_sketches``."""
    return spark.read.schema("date date, hosts binary").parquet(path)


def trailing_ranges(sketches: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For every stored date, the ranges of so many dates that end on it."""
    days = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days")
    return sketches.select("date", days).select(F.date_sub("date", F.col("days") - 1).alias("start_date"), F.col("date").alias("end_date"))


def hosts_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """``start_date, end_date, hosts_estimate`` of each different range, both ends included; 0 without records."""
    ranges = ranges.select("start_date", "end_date").distinct()
    dates = ranges.where("start_date <= end_date").withColumn("date", F.explode(F.sequence("start_date", "end_date")))
    merged = dates.join(sketches, "date").groupBy("start_date", "end_date").agg(F.hll_union_agg("hosts").alias("hosts"))
    estimate = F.coalesce(F.hll_sketch_estimate("hosts"), F.lit(0)).cast("double")
    return ranges.join(merged, ["start_date", "end_date"], "left").select("start_date", "end_date", estimate.alias("hosts_estimate"))


def content_size_percentiles(records: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """One row: approximate 50th, 90th and 99th percentile of content_size (values of the data)."""
    q = F.percentile_approx("content_size", [0.5, 0.9, 0.99], accuracy)
    return records.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_top_endpoints(records: DataFrame, min_share: float = 0.01, max_items: int = HEAVY_HITTER_ITEMS) -> DataFrame:
    """Endpoints with at least ``min_share`` of all valid requests, with estimated counts.

    One pass with a frequent-items sketch (``approx_top_k``): each task keeps a
    map of at most ``max_items`` counters, and the partial sketches merge in one
    small final step, so nothing proportional to the number of distinct
    endpoints is shuffled. The sketch's count error is at most about
    3.5 n / ``max_items`` (0.035% of all rows at the default), so keeping the
    endpoints whose estimate reaches three quarters of ``min_share`` returns
    every endpoint at or above ``min_share`` and none below half of it.
    """
    k = int(round(2 / min_share))
    agg = records.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(endpoint, {k}, {max_items})").alias("_top"),
    )
    items = agg.select("_n", F.explode("_top").alias("_it"))
    return items.where(F.col("_it.count") >= F.col("_n") * F.lit(0.75 * min_share)).select(
        F.col("_it.item").alias("endpoint"), F.col("_it.count").cast("double").alias("requests_estimate")
    )
