"""Whole-log exports: typed records of mixed formats, one log in order of time, and
a log without client identities. Each writes its result once and returns that table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators import combined, parse, quality
from loglens.sources.output import written

IDENTITIES = ("host", "client_identd", "user_id")


def combined_log_ingest(lines: DataFrame, out_path: str) -> DataFrame:
    """Write Common and Combined Log Format records, and all other rows with their text unchanged.

    The table under ``out_path`` is partitioned by ``log_format``; its partition
    'quarantine' holds the rows that are neither. Returns the records.
    """
    parsed = combined.parse_combined_log(lines)
    kept_text = F.when(F.col("log_format") == "quarantine", F.col("line"))
    parsed = parsed.withColumn("line", kept_text)
    parsed.write.mode("overwrite").partitionBy("log_format").parquet(out_path)
    table = lines.sparkSession.read.schema(parsed.schema).parquet(out_path)
    return table.where(F.col("log_format") != "quarantine").select(
        "log_file", "line_no", "log_format", *parse.RECORD_COLUMNS, "referrer", "user_agent"
    )


def chronological_log(lines: DataFrame, out_path: str) -> DataFrame:
    """Merge the valid lines of all files into one log in order of time, re-shipped copies left out.

    Returns position (from 1), log_file, line_no, ts and line; ties in time go by
    file and line. ``out_path`` gets the lines as text files whose names are in
    order of time (for up to 100,000 files). Positions are counted within each
    sorted part and shifted by the parts before it, so no task sees the whole log.
    """
    order = ["ts", "log_file", "line_no"]
    single = quality.dedupe_reshipped_lines(lines)
    valid = written(parse.valid_records(parse.parse_access_log(single)).select(*order, "line"), "valid-lines")
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    parts = written(valid.orderBy(*order).select("*", F.spark_partition_id().alias("_part"), row.alias("_row")), "sorted-lines")
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    # One row per part, as many as the sort had tasks.
    starts = F.broadcast(sizes.select("_part", before.alias("_before")))
    numbered = parts.join(starts, "_part").select((F.col("_before") + F.col("_row") + 1).alias("position"), "log_file", "line_no", "ts", "line")
    numbered.orderBy("position").select("line").write.mode("overwrite").option("lineSep", "\n").text(out_path)
    return numbered


def keyed_digest(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text as lower-case hex, in built-in expressions."""
    key = secret.ljust(64, b"\0")
    inner = F.sha2(F.concat(F.lit(bytes(b ^ 0x36 for b in key)), value.cast("binary")), 256)
    return F.sha2(F.concat(F.lit(bytes(b ^ 0x5C for b in key)), F.unhex(inner)), 256)


def pseudonymised_log_export(records: DataFrame, secret: bytes, out_path: str) -> DataFrame:
    """Valid records with hosts, identities and user names replaced, also written as log lines.

    A pseudonym is a keyed digest of column and value: the same in every file and
    run with the same ``secret`` (1 to 64 bytes), and not to be guessed without it.
    '-' in identity and user stays. ``out_path`` gets ``records`` (typed) and
    ``lines`` (Common Log Format text). Query plans and event logs show the key,
    so keep them from those who get the export.
    """
    if not 1 <= len(secret) <= 64:
        raise ValueError("the secret must have 1 to 64 bytes")
    hidden = {c: keyed_digest(F.concat(F.lit(c + " "), F.col(c)), secret) for c in IDENTITIES}
    for c in IDENTITIES[1:]:
        hidden[c] = F.when(F.col(c) == "-", "-").otherwise(hidden[c])
    table = os.path.join(out_path, "records")
    records.select("log_file", "line_no", *parse.RECORD_COLUMNS).withColumns(hidden).write.mode("overwrite").parquet(table)
    export = records.sparkSession.read.parquet(table)
    rendered = parse.format_access_log(export).select("line")
    rendered.write.mode("overwrite").option("lineSep", "\n").text(os.path.join(out_path, "lines"))
    return export


# Reference SQL (DuckDB)
CHRONOLOGICAL_LOG_SQL = f"""
WITH first AS (SELECT log_file, line_no, ts, line, is_valid,
                      row_number() OVER (PARTITION BY log_file, line_no ORDER BY received_at) AS landing
               FROM ({parse.PARSED_LINES_SQL}))
SELECT row_number() OVER (ORDER BY ts, log_file, line_no) AS position, log_file, line_no, ts, line
FROM first WHERE landing = 1 AND is_valid"""
