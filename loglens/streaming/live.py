"""Structured Streaming jobs over landed log lines.

Lines arrive as Parquet files in a landing folder (``readStream``). Every job
keeps its progress in a checkpoint folder, so a stopped job resumes where it
stopped, and writes each micro-batch under its batch id with overwrite, so a
micro-batch replayed after a failure replaces its own output instead of adding
to it. Aggregates run in update mode; the final value of a key is the one from
the last micro-batch that updated it.

Lateness is a property of a row, not of batch timing: a row counts only if it
landed at most ``max_delay`` after its request instant. The rule is applied as
a filter, so results do not depend on how arrivals are cut into micro-batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import parse, topk
from loglens.operators.traffic import NOT_FOUND, local_date
from loglens.sources.tables import ACCESS_LINES_SCHEMA

SIX_HOURS_US = 6 * 3600 * 1_000_000


def landed_line_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int = 500) -> DataFrame:
    """A stream of landed lines (log_file, line_no, received_at, line) from Parquet files.

    A backlog is read in micro-batches of at most ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(ACCESS_LINES_SCHEMA).option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)


def on_time(records: DataFrame, max_delay_us: int = SIX_HOURS_US) -> DataFrame:
    """Valid records that landed at most ``max_delay_us`` after their instant."""
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return records.where(delay <= F.lit(max_delay_us))


def write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write the rows of a micro-batch, replacing what an earlier try of it has left."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partitions)
        .parquet(path)
    )


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str) -> None:
    """Give all available input of a stream to ``handler``, batch by batch, and stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_values(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The last update of every key from an update-mode aggregate's batch log."""
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    return updates.groupBy(*keys).agg(
        *[F.max_by(c, "batch_id").alias(c) for c in values]
    )


def run_update_aggregate(agg: DataFrame, keys: list[str], out_path: str) -> DataFrame:
    """Run a streaming aggregate to the end of the available input; return its final table."""
    spark = agg.sparkSession
    updates_path = os.path.join(out_path, "updates")
    run_batches(agg, lambda df, bid: write_batch(df, updates_path, bid), os.path.join(out_path, "_checkpoint"), "update")
    return latest_values(spark.read.parquet(updates_path), keys)


# ---------------------------------------------------------------- jobs


def streaming_parse_ingest(lines: DataFrame, out_path: str) -> DataFrame:
    """Parse a stream of landed lines into ``records`` and ``quarantine`` sinks.

    Each micro-batch is parsed once and written to both sinks under its batch id.
    Returns the records sink: one row per valid input row, repeats kept.
    """
    spark = lines.sparkSession
    records_path = os.path.join(out_path, "records")
    quarantine_path = os.path.join(out_path, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse.parse_access_log(batch).persist()
        try:
            write_batch(
                parse.valid_records(parsed).select("log_file", "line_no", "received_at", *parse.RECORD_COLUMNS),
                records_path,
                batch_id,
            )
            write_batch(parse.failed_lines(parsed, ["log_file", "line_no", "received_at", "line"]),
                         quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    run_batches(lines, handle, os.path.join(out_path, "_checkpoint"), "append")
    return spark.read.parquet(records_path).drop("batch_id")


def streaming_requests_per_hour(lines: DataFrame, out_path: str) -> DataFrame:
    """Live request counts per UTC hour window of the request instant, late rows dropped."""
    records = on_time(parse.valid_records(parse.parse_access_log(lines)))
    agg = records.groupBy(F.window("ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("requests"))
    agg = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests")
    return run_update_aggregate(agg, ["window_start", "window_end"], out_path)


def streaming_not_found_alerts(lines: DataFrame, out_path: str, min_not_found: int = 5,
                               min_share: float = 0.1) -> DataFrame:
    """Five-minute UTC windows where 404s are frequent: at least ``min_not_found`` and at
    least ``min_share`` of the window's counted requests. Late rows are dropped."""
    records = on_time(parse.valid_records(parse.parse_access_log(lines)))
    agg = records.groupBy(F.window("ts", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("response_code") == NOT_FOUND).alias("not_found"),
    )
    agg = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "requests", "not_found")
    final = run_update_aggregate(agg, ["window_start", "window_end"], out_path)
    return final.where(
        (F.col("not_found") >= min_not_found) & (F.col("not_found") >= F.col("requests") * F.lit(min_share))
    )


def streaming_unique_hosts_per_date(lines: DataFrame, out_path: str) -> DataFrame:
    """Live exact distinct hosts per local date.

    A streaming ``dropDuplicates`` emits each (date, host) pair once to a file
    sink; the final count per date reads that sink. No row is dropped as late.
    """
    spark = lines.sparkSession
    records = parse.valid_records(parse.parse_access_log(lines))
    pairs = records.select(local_date().alias("date"), "host").dropDuplicates(["date", "host"])
    pairs_path = os.path.join(out_path, "pairs")
    query = (
        pairs.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", os.path.join(out_path, "_checkpoint"))
        .option("path", pairs_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("date date, host string").parquet(pairs_path).groupBy("date").agg(
        F.count(F.lit(1)).alias("hosts")
    )


def streaming_top_endpoints(lines: DataFrame, out_path: str, k: int = 10) -> DataFrame:
    """Live ranking of the ``k`` most requested endpoints; no row is dropped as late."""
    records = parse.valid_records(parse.parse_access_log(lines))
    agg = records.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    final = run_update_aggregate(agg, ["endpoint"], out_path)
    return topk.top_k(final, "endpoint", "requests", k)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Final results once the whole landed table has arrived.

_ON_TIME = f"(SELECT * FROM ({parse.VALID_RECORDS_SQL}) WHERE received_at - ts <= INTERVAL 6 hours)"

STREAMING_REQUESTS_PER_HOUR_SQL = f"""
SELECT time_bucket(INTERVAL 1 hour, ts) AS window_start, time_bucket(INTERVAL 1 hour, ts) + INTERVAL 1 hour AS window_end,
       CAST(count(*) AS BIGINT) AS requests
FROM {_ON_TIME} GROUP BY 1"""
STREAMING_NOT_FOUND_ALERTS_SQL = f"""
SELECT window_start, window_end, requests, not_found FROM (
  SELECT time_bucket(INTERVAL 5 minute, ts) AS window_start,
         time_bucket(INTERVAL 5 minute, ts) + INTERVAL 5 minute AS window_end,
         CAST(count(*) AS BIGINT) AS requests, CAST(count_if(response_code = 404) AS BIGINT) AS not_found
  FROM {_ON_TIME} GROUP BY 1)
WHERE not_found >= 5 AND not_found * 10 >= requests"""
