"""Daily traffic figures that stay current while lines land and files land again.

The figures are kept by group of files: who asked for how much on which date. A
group holds the files whose first lines landed on the same day. Lines that land
replace earlier ones at the same position, so only the groups that they belong to
are counted anew, from the stored positions of these groups; all others keep their
counts. A batch is marked as done at its end, and running one twice changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators import parse
from loglens.operators.traffic import NOT_FOUND, local_date
from loglens.plans.ingest import read_or_empty
from loglens.sources.output import written

DAY_SECONDS = 86_400

_POSITION = "log_file string, line_no bigint, received_at timestamp, date date, host string, response_code int, content_size int"
_COUNTS = "date date, host string, requests bigint, not_found bigint, bytes bigint"


def _day() -> Column:
    """The UTC day on which a line landed, as a number."""
    return F.floor(F.unix_seconds("received_at") / DAY_SECONDS)


def _positions(lines: DataFrame) -> DataFrame:
    """What the figures need of each landed line. Lines that aren't valid have no date."""
    return parse.parse_access_log(lines).select("log_file", "line_no", "received_at", local_date().alias("date"), "host", "response_code", "content_size")


def _replace_groups(rows: DataFrame, path: str) -> None:
    """Write the partitions of the groups in ``rows``, leaving those of other groups as they are."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("first_day").parquet(path)


def _in_groups(fresh: DataFrame, out_path: str) -> DataFrame:
    """``fresh`` with ``first_day``, the group of each file. A file keeps its group for good."""
    spark, path, schema = fresh.sparkSession, os.path.join(out_path, "files"), "log_file string, first_day bigint"
    landed = fresh.groupBy("log_file").agg(F.min(_day()).alias("first_day"))
    landed.join(read_or_empty(spark, path, schema), "log_file", "left_anti").write.mode("append").parquet(path)
    return fresh.join(read_or_empty(spark, path, schema), "log_file")


def _merge(fresh: DataFrame, groups: list[int], out_path: str) -> None:
    """Bring the stored figures of ``groups`` up to date with the positions in ``fresh``."""
    spark = fresh.sparkSession
    positions, schema = os.path.join(out_path, "positions"), _POSITION + ", first_day bigint"
    touched = F.col("first_day").isin(groups)
    fields = [c for c in fresh.columns if c not in ("log_file", "line_no", "received_at", "first_day")]
    merged = fresh.unionByName(read_or_empty(spark, positions, schema).where(touched)).groupBy("first_day", "log_file", "line_no").agg(
        F.max("received_at").alias("received_at"), F.max_by(F.struct(*fields), "received_at").alias("latest")
    )
    # Spark moves the new partitions into place only after the old ones have been read.
    _replace_groups(merged.select("log_file", "line_no", "received_at", "latest.*", "first_day"), positions)
    # Rows without a date also stand for groups without any valid line.
    counts = read_or_empty(spark, positions, schema).where(touched).groupBy("first_day", "date", "host").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("response_code") == NOT_FOUND).alias("not_found"),
        F.sum(F.col("content_size").cast("long")).alias("bytes"),
    )
    _replace_groups(counts, os.path.join(out_path, "counts"))


def refresh_files(batch: DataFrame, out_path: str) -> None:
    """Bring the stored figures up to date with lines that have landed."""
    fresh = written(_in_groups(written(_positions(batch), "landed-positions"), out_path), "grouped-positions")
    _merge(fresh, [r["first_day"] for r in fresh.select("first_day").distinct().collect()], out_path)


def daily_counts_refresh(lines: DataFrame, out_path: str, most_batches: int | None = None) -> DataFrame:
    """``date, requests, hosts, not_found, bytes`` per local date, refreshed batch by batch.

    A batch is the lines that landed on one UTC date; dates are taken in order, and
    again if more of their lines have landed since. Of several rows at one position
    the one that landed last counts, valid or not. ``most_batches`` stops early;
    the next run goes on from there. The lines of all batches to do are read and
    parsed once, into a table with a partition for each date.
    """
    spark = lines.sparkSession
    done_path = os.path.join(out_path, "done")
    done = read_or_empty(spark, done_path, "day bigint, landed bigint").groupBy("day").agg(F.max("landed").alias("done"))
    landed = lines.groupBy(_day().alias("day")).agg(F.count(F.lit(1)).alias("landed"))
    todo = landed.join(done, "day", "left").where("done IS NULL OR landed > done").orderBy("day").collect()[:most_batches]
    if todo:
        parsed = written(_positions(lines.where(_day().isin([r["day"] for r in todo]))), "landed-positions")
        parsed = written(_in_groups(parsed, out_path).withColumn("day", _day()), "grouped-positions", partition_by=["day"])
        groups = {r["day"]: r["groups"] for r in parsed.groupBy("day").agg(F.collect_set("first_day").alias("groups")).collect()}
    for row in todo:
        _merge(parsed.where(F.col("day") == row["day"]).drop("day"), groups[row["day"]], out_path)
        mark = spark.range(0, 1, 1, 1).select(F.lit(row["day"]).cast("long").alias("day"), F.lit(row["landed"]).cast("long").alias("landed"))
        mark.write.mode("append").parquet(done_path)
    counts = read_or_empty(spark, os.path.join(out_path, "counts"), _COUNTS + ", first_day bigint").where("date IS NOT NULL")
    per_host = counts.groupBy("date", "host").agg(*[F.sum(c).alias(c) for c in ("requests", "not_found", "bytes")])
    return per_host.groupBy("date").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("hosts"), F.sum("not_found").alias("not_found"), F.sum("bytes").alias("bytes")
    )


# Reference SQL (DuckDB): one count over the latest row of every position.
DAILY_COUNTS_REFRESH_SQL = f"""
SELECT CAST(ts_local AS DATE) AS date, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT host) AS BIGINT) AS hosts,
       CAST(count_if(response_code = 404) AS BIGINT) AS not_found, CAST(sum(content_size) AS BIGINT) AS bytes
FROM ({parse.parse_sql('''(SELECT log_file, line_no, max(received_at) AS received_at, arg_max(line, received_at) AS line
  FROM (SELECT log_file, line_no, received_at, line FROM access_lines) GROUP BY 1, 2)''')})
WHERE is_valid GROUP BY 1"""
