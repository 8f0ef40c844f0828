"""Helpers that compare a Spark result with a DuckDB reference query.

Both sides are reduced to multisets of normalised Python tuples, so row order
does not matter; ordering is asserted separately where it is part of a result.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["access_lines", "legacy_lines", "access_records", "log_files", "extract_windows"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def diff(a: list[tuple], b: list[tuple]) -> tuple[list, list]:
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements())[:5], list((cb - ca).elements())[:5]


def assert_same(spark_df, con, sql: str) -> None:
    got = rows_of_spark(spark_df)
    want = rows_of_sql(con, sql)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"spark-only {only_spark}\nsql-only {only_sql}"
    assert len(got) == len(want)
