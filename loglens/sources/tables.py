"""Readers for the landed log tables, always with their declared schemas.

Every job starts from one of these. Parquet readers get the schema up front, so
Spark never infers it, and only the columns a query selects are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES_SCHEMA = "log_file string, line_no bigint, received_at timestamp, line string"
LEGACY_LINES_SCHEMA = "log_file string, line_no bigint, raw binary"
ACCESS_RECORDS_SCHEMA = (
    "log_file string, line_no bigint, host string, client_identd string, user_id string, ts timestamp, "
    "utc_offset string, method string, endpoint string, protocol string, response_code int, content_size int"
)
LOG_FILES_SCHEMA = (
    "log_file string, server string, log_date date, encoding string, declared_lines bigint, rotated_at timestamp"
)
EXTRACT_WINDOWS_SCHEMA = "window_id bigint, label string, start_text string, end_text string"
HOST_LABELS_SCHEMA = "host string, kind string"

SCHEMAS = {
    "access_lines": ACCESS_LINES_SCHEMA,
    "legacy_lines": LEGACY_LINES_SCHEMA,
    "access_records": ACCESS_RECORDS_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
    "extract_windows": EXTRACT_WINDOWS_SCHEMA,
    "edge_lines": ACCESS_LINES_SCHEMA,
    "host_labels": HOST_LABELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Text that changes whenever one of the named tables is rewritten (size and time).

    Jobs with state (streaming checkpoints, ingest progress, table versions) key
    their output folder by it, so state kept for one version of the input is
    never applied to another.
    """
    parts = [data_dir]
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path):
            status = fs.getFileStatus(path)
            parts.append(f"{name}:{fs.getContentSummary(path).getLength()}:{status.getModificationTime()}")
        else:
            parts.append(f"{name}:absent")
    return "|".join(parts)


def scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed UTF-8 lines, unchanged: log_file, line_no, received_at, line."""
    return read_table(spark, data_dir, "access_lines")


def read_legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ISO-8859-15 lines of the older server: log_file, line_no, raw."""
    return read_table(spark, data_dir, "legacy_lines")


def read_access_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed records of the older collector (archive)."""
    return read_table(spark, data_dir, "access_records")


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of rotated files, one row per file."""
    return read_table(spark, data_dir, "log_files")


def read_extract_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved windows for log extracts."""
    return read_table(spark, data_dir, "extract_windows")


def read_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines of the edge servers, in the columns of ``scan_log_lines``."""
    return read_table(spark, data_dir, "edge_lines")


def read_host_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that someone has looked up, with their kind."""
    return read_table(spark, data_dir, "host_labels")
