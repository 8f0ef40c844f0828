"""Combined Log Format: Common Log Format followed by a quoted referrer and user agent.

Inside quotes a backslash escapes the character after it, so quoted text ends at
the first double quote without one. Texts are kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import clf
from loglens.operators.parse import parse_access_log, parse_sql
from loglens.operators.traffic import NOT_FOUND

# No quantifier gives characters back, so long or unclosed quotes are read once.
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_COMBINED = rf"(?s)\A({clf.CLF_GRAMMAR}) {_QUOTED} {_QUOTED}\z"
_REFERRER_AND_AGENT = rf"(?s)\A {_QUOTED} {_QUOTED}\z"


def parse_combined_log(lines: DataFrame) -> DataFrame:
    """One row per input row, with ``log_format``, the typed fields, ``referrer`` and ``user_agent``.

    ``log_format`` is 'common', 'combined' or, for lines that are neither,
    'quarantine'; those have no typed fields. Referrer and user agent are NULL
    for all but combined lines.
    """
    head = F.when(F.col("line").endswith('"'), F.regexp_extract("line", _COMBINED, 1))
    split = lines.withColumn("_common", F.coalesce(F.nullif(head, F.lit("")), F.col("line")))
    parsed = parse_access_log(split, line_col="_common")
    longer = F.col("is_valid") & (F.length("line") > F.length("_common"))
    rest = F.expr("substring(line, length(_common) + 1)")
    return parsed.withColumns({
        "log_format": F.when(longer, "combined").when(F.col("is_valid"), "common").otherwise("quarantine"),
        "referrer": F.when(longer, F.regexp_extract(rest, _REFERRER_AND_AGENT, 1)),
        "user_agent": F.when(longer, F.regexp_extract(rest, _REFERRER_AND_AGENT, 2)),
    }).drop("_common", "is_valid")


def broken_links(parsed: DataFrame) -> DataFrame:
    """Per missing endpoint and page that links to it: requests, distinct hosts and the latest instant.

    Requests without a referrer ('' or '-') name no page and do not count.
    """
    followed = parsed.where((F.col("response_code") == NOT_FOUND) & ~F.col("referrer").isin("", "-"))
    return followed.groupBy("endpoint", "referrer").agg(
        F.count(F.lit(1)).alias("not_found"), F.count_distinct("host").alias("hosts"), F.max("ts").alias("last_seen")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SPLIT_SQL = r"""
SELECT log_file, line_no, received_at, coalesce(nullif(q.head, ''), line) AS line,
       CASE WHEN q.head <> '' THEN q.referrer END AS referrer, CASE WHEN q.head <> '' THEN q.user_agent END AS user_agent
FROM (SELECT *, regexp_extract(line, '^((?s:.*[^"])) "((?s:[^"\\]|\\.)*)" "((?s:[^"\\]|\\.)*)"$',
                               ['head', 'referrer', 'user_agent']) AS q FROM access_lines)"""
# The parser keeps log_file, line_no, received_at and line, so the two texts travel in log_file.
COMBINED_LOG_INGEST_SQL = f"""
SELECT log_file.f AS log_file, line_no, CASE WHEN log_file.r IS NULL THEN 'common' ELSE 'combined' END AS log_format,
       host, client_identd, user_id, ts, ts_local, utc_offset, method, endpoint, protocol, response_code, content_size,
       log_file.r AS referrer, log_file.a AS user_agent
FROM ({parse_sql(f"(SELECT * REPLACE ({{'f': log_file, 'r': referrer, 'a': user_agent}} AS log_file) FROM ({_SPLIT_SQL}))")})
WHERE is_valid"""
BROKEN_LINKS_SQL = f"""
SELECT endpoint, referrer, count(*) AS not_found, count(DISTINCT host) AS hosts, max(ts) AS last_seen
FROM ({COMBINED_LOG_INGEST_SQL}) WHERE response_code = 404 AND referrer NOT IN ('', '-') GROUP BY 1, 2"""
