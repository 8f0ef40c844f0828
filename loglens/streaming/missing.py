"""Live alerts for rotated log files of which lines are missing an hour later.

The manifest of rotated files and the landed lines are read as one stream. Each
micro-batch stores the positions that landed, by file, and judges the files whose
time is up, as soon as lines that landed later show that it is. A file is judged
once; only its own positions are read for that. Everything is stored under the
number of the micro-batch, so one that is repeated after a stop replaces itself.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import LOG_FILES_SCHEMA
from loglens.streaming.live import run_batches, write_batch

BLOCK_LINES = 1_000_000  # of a file that one task stores

_LANDED = "line_no bigint, received_at timestamp, batch_id bigint, log_file string"
_WATCH = "first timestamp, last timestamp, batch_id bigint"
_JUDGED = "log_file string, server string, due_at timestamp, declared_lines bigint, arrived bigint, batch_id bigint"
_FILES = "log_file string, server string, declared_lines bigint, rotated_at timestamp, batch_id bigint"


def manifest_stream(spark: SparkSession, manifest_path: str) -> DataFrame:
    """A stream of manifest rows from Parquet files."""
    return spark.readStream.schema(LOG_FILES_SCHEMA).parquet(manifest_path)


class _Watch:
    """The tables that the alerts are kept in, below one folder."""

    def __init__(self, spark: SparkSession, out_path: str, grace: Column) -> None:
        self.spark, self.out_path, self.grace = spark, out_path, grace

    def path(self, name: str) -> str:
        return os.path.join(self.out_path, name)

    def table(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        table = self.spark.read.schema(schema).parquet(self.path(name))
        return table if before is None else table.where(F.col("batch_id") < before)

    def judge(self, files: DataFrame) -> DataFrame:
        """``files`` with ``due_at`` and the number of their declared positions that arrived by then."""
        landed = self.table("landed", _LANDED).join(files.select("log_file", "due_at", "declared_lines"), "log_file")
        landed = landed.where("received_at <= due_at AND line_no BETWEEN 1 AND declared_lines").select("log_file", "line_no").distinct()
        arrived = landed.groupBy("log_file").agg(F.count(F.lit(1)).alias("arrived"))
        return files.join(arrived, "log_file", "left").select(
            "log_file", "server", "due_at", "declared_lines", F.coalesce("arrived", F.lit(0)).cast("long").alias("arrived")
        )

    def open_files(self, judged: DataFrame) -> DataFrame:
        """Files rotated since the watch began that haven't been judged."""
        began = self.table("watch", _WATCH).agg(F.min("first").alias("began"))
        files = self.table("files", _FILES).drop("batch_id").distinct().join(F.broadcast(began), F.col("rotated_at") >= F.col("began"))
        return files.withColumn("due_at", F.col("rotated_at") + self.grace).join(judged.select("log_file"), "log_file", "left_anti")

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and judge the files that are due."""
        lines, files = batch.where("line_no IS NOT NULL"), batch.where("declared_lines IS NOT NULL")
        landed = lines.select("log_file", "line_no", "received_at").repartition("log_file", F.floor(F.col("line_no") / BLOCK_LINES))
        write_batch(landed, self.path("landed"), batch_id, "log_file")
        write_batch(files.select("log_file", "server", "declared_lines", "rotated_at"), self.path("files"), batch_id)
        write_batch(lines.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")), self.path("watch"), batch_id)
        now = self.table("watch", _WATCH).agg(F.max("last")).first()[0]
        judged = self.table("judged", _JUDGED, before=batch_id) if batch_id else self.spark.createDataFrame([], _JUDGED)
        write_batch(self.judge(self.open_files(judged).where(F.col("due_at") < F.lit(now))), self.path("judged"), batch_id)


def live_missing_lines(lines: DataFrame, manifest: DataFrame, out_path: str, encoding: str = "UTF-8", grace_minutes: int = 60) -> DataFrame:
    """One row per file with missing lines: ``log_file, server, due_at, declared_lines, arrived, missing``.

    Judges the files of ``encoding`` that declare their number of lines and were
    rotated after the first line landed. ``arrived`` counts the declared positions that
    landed up to ``grace_minutes`` after rotation; later ones never change an alert.
    Files whose time isn't up when the input ends are shown as they stand, and
    judged when the job goes on.
    """
    spark = lines.sparkSession
    watch = _Watch(spark, out_path, F.make_dt_interval(mins=F.lit(grace_minutes)))
    files = manifest.where((F.col("encoding") == encoding) & F.col("declared_lines").isNotNull())
    both = lines.select("log_file", "line_no", "received_at").unionByName(
        files.select("log_file", "server", "declared_lines", "rotated_at"), allowMissingColumns=True
    )
    run_batches(both, watch.take, os.path.join(out_path, "_checkpoint"), "append")
    judged = watch.table("judged", _JUDGED).drop("batch_id")
    found = judged.unionByName(watch.judge(watch.open_files(judged))).where("arrived < declared_lines")
    return found.withColumn("missing", F.col("declared_lines") - F.col("arrived"))


# Reference SQL (DuckDB): all files judged at once.
LIVE_MISSING_LINES_SQL = """
WITH judged AS (
  SELECT log_file, server, timezone('UTC', rotated_at) + INTERVAL 1 hour AS due_at, declared_lines FROM log_files
  WHERE encoding = 'UTF-8' AND declared_lines IS NOT NULL AND rotated_at >= (SELECT min(received_at) FROM access_lines)),
counted AS (
  SELECT j.*, (SELECT count(DISTINCT l.line_no) FROM access_lines l WHERE l.log_file = j.log_file
               AND l.line_no BETWEEN 1 AND j.declared_lines AND timezone('UTC', l.received_at) <= j.due_at) AS arrived
  FROM judged j)
SELECT *, declared_lines - arrived AS missing FROM counted WHERE arrived < declared_lines"""
