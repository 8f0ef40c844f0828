"""Parsing landed lines into typed access records, and the quarantine of failed lines.

``parse_access_log`` keeps every input row and adds ``is_valid`` plus the typed
fields (NULL when the line is not valid CLF). ``valid_records`` and
``failed_lines`` split that table; together they hold every input row once.

The regex runs once per line: the fields are computed in one projection and then
passed through ``inline(array(struct(...)))``. The generator is a barrier for
predicate push-down, so filters of later queries (``response_code = 404``,
``is_valid``) are evaluated on the parsed columns instead of copying the regex
into each filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import clf

# The typed fields of an access record, in order, with their Spark types.
RECORD_FIELDS = [
    ("host", "string"),
    ("client_identd", "string"),
    ("user_id", "string"),
    ("ts", "timestamp"),
    ("ts_local", "timestamp_ntz"),
    ("utc_offset", "string"),
    ("method", "string"),
    ("endpoint", "string"),
    ("protocol", "string"),
    ("response_code", "int"),
    ("content_size", "int"),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass rows through a generator so later filters cannot be pushed below it.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the filter, which would evaluate an expensive parse twice.
    ``inline(array(struct(...)))`` returns the same rows but is opaque to that rewrite.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _part(name: str) -> str:
    return f"_parts[{clf.FIELD_INDEX[name]}]"


def _num(name: str) -> str:
    return f"try_cast({_part(name)} AS INT)"


def _number_sql() -> list[str]:
    """SQL of the numeric date, time and offset fields, each read once."""
    return [
        f"{_num('year')} AS _y",
        f"{clf.month_number_sql(_part('month_name'))} AS _mo",
        f"{_num('day')} AS _d",
        f"{_num('hour')} AS _h",
        f"{_num('minute')} AS _mi",
        f"{_num('second')} AS _s",
        f"{clf.offset_seconds_sql(_part('utc_offset'))} AS _offset_secs",
    ]


def _timing_sql() -> list[str]:
    """SQL of the day number of a real date (NULL otherwise) and of the seconds of the day."""
    ok = f"coalesce({clf.valid_date_sql('_y', '_mo', '_d')} AND {clf.valid_time_sql('_h', '_mi', '_s')}, false)"
    return [
        f"CASE WHEN {ok} THEN {clf.epoch_day_sql('_y', '_mo', '_d')} END AS _epoch_day",
        f"{clf.seconds_of_day_sql('_h', '_mi', '_s')} AS _secs_of_day",
    ]


def _record_struct_sql(keep_size_text: bool) -> str:
    """SQL of the struct of is_valid and the typed fields, NULL for invalid lines."""

    def valid(expr: str, name: str) -> str:
        return f"'{name}', CASE WHEN _ok THEN {expr} END"

    fields = [
        "'is_valid', _ok",
        valid(_part("host"), "host"),
        valid(_part("client_identd"), "client_identd"),
        valid(_part("user_id"), "user_id"),
        valid(clf.instant_sql("_epoch_day", "_secs_of_day", "_offset_secs"), "ts"),
        valid(clf.local_timestamp_sql("_epoch_day", "_secs_of_day"), "ts_local"),
        valid(_part("utc_offset"), "utc_offset"),
        valid(_part("method"), "method"),
        valid(_part("endpoint"), "endpoint"),
        valid(_part("protocol"), "protocol"),
        valid(_num("response_code"), "response_code"),
        valid(clf.size_to_int_sql(_part("content_size")), "content_size"),
    ]
    if keep_size_text:
        fields.append(valid(_part("content_size"), "size_text"))
    return f"named_struct({', '.join(fields)})"


def parse_access_log(lines: DataFrame, line_col: str = "line", keep_size_text: bool = False) -> DataFrame:
    """One row per input row: the input columns, ``is_valid`` and the typed fields.

    A line is valid when the whole line reads as CLF with a real date and time and
    an offset of at most 18 hours. Nothing is trimmed, case-folded or decoded; the
    protocol is '' when absent, and a size that is not a 32-bit integer reads as 0.
    With ``keep_size_text`` the size token is kept as written in ``size_text``.
    """
    keep = [F.col(c) for c in lines.columns]
    # Step 1: one regex pass per line.
    with_parts = lines.select(*keep, clf.clf_parts(F.col(line_col)).alias("_parts"))
    # Step 2: the numeric fields, then the day and second they name and the
    # offset, which decide validity. Each step reads the previous one's columns,
    # so every field is converted once.
    numbers = with_parts.select(*keep, F.col("_parts"), *[F.expr(e) for e in _number_sql()])
    timed = numbers.select(*keep, F.col("_parts"), F.col("_offset_secs"), *[F.expr(e) for e in _timing_sql()])
    flagged = timed.select("*", F.expr("_epoch_day IS NOT NULL AND _offset_secs IS NOT NULL").alias("_ok"))
    # Step 3: typed fields, NULL for invalid lines, behind a generator so that
    # later filters do not re-evaluate the parse. Input columns pass beside the
    # generator, not inside it, so a query that does not use them (most
    # aggregates) lets the scan skip reading them.
    return flagged.select(*keep, F.expr(f"inline(array({_record_struct_sql(keep_size_text)}))"))


def lines_possibly_with_status(lines: DataFrame, code: int, line_col: str = "line") -> DataFrame:
    """Drop lines that cannot be valid with status ``code``, before the costly parse.

    In a valid line the status follows the request's closing quote and one space
    and is followed by one space, so ``" 404 `` must occur in every valid 404
    line. A cheap substring test then spares the regex most lines of a query
    that only counts one status.
    """
    return lines.where(F.col(line_col).contains(f'" {code:03d} '))


def lines_possibly_from_host(lines: DataFrame, host: str, line_col: str = "line") -> DataFrame:
    """Drop lines that cannot be valid requests of ``host``, before the costly parse.

    A valid line starts with its host and one space; Parquet can also use the
    prefix to skip row groups.
    """
    return lines.where(F.col(line_col).startswith(host + " "))


def valid_records(parsed: DataFrame) -> DataFrame:
    """The parsed rows of valid lines, repeats kept, without the ``is_valid`` flag."""
    return parsed.where(F.col("is_valid")).drop("is_valid")


def failed_lines(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The rows whose line did not parse, verbatim and with duplicates."""
    cols = keep if keep is not None else [c for c in ("log_file", "line_no", "line") if c in parsed.columns]
    return parsed.where(~F.col("is_valid")).select(*cols)


def parse_summary(parsed: DataFrame) -> DataFrame:
    """One row: total, valid and failed line counts (valid + failed = total)."""
    return parsed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_if(~F.col("is_valid")).alias("failed"),
    )


def failed_lines_by_file(parsed: DataFrame) -> DataFrame:
    """Per log_file: its rows and the rows that failed to parse."""
    return parsed.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_valid")).alias("failed"),
    )


def failed_lines_preview(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` failed rows by line text (NULL first), then by log_file and line_no where there are any.

    Strings compare by UTF-8 bytes, which orders them by Unicode code point. The
    limit is the feature here: Spark plans it as a per-partition top-n followed by
    a merge, without a global sort.
    """
    failed = failed_lines(parsed)
    order = [F.col(c).asc_nulls_first() for c in ("line", "log_file", "line_no") if c in failed.columns]
    top = failed.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *failed.columns)


def format_access_log(records: DataFrame) -> DataFrame:
    """Render typed records as CLF lines for export.

    The local time is ``ts`` shifted by ``utc_offset``; a NULL size is written 0 and
    an empty protocol leaves a space before the closing quote. Parsing a rendered
    line gives back the record's fields.
    """
    # A timestamp -> timestamp_ntz cast goes through the session zone, so the
    # wall clock is computed from epoch seconds instead.
    offset = clf.offset_seconds("utc_offset")
    local = _utc_wall_clock(F.unix_seconds(F.col("ts")) + offset)
    line = F.concat(
        F.col("host"),
        F.lit(" "),
        F.col("client_identd"),
        F.lit(" "),
        F.col("user_id"),
        F.lit(" ["),
        clf.format_clf_time(local),
        F.lit(" "),
        F.col("utc_offset"),
        F.lit('] "'),
        F.col("method"),
        F.lit(" "),
        F.col("endpoint"),
        F.lit(" "),
        F.col("protocol"),
        F.lit('" '),
        F.col("response_code").cast("string"),
        F.lit(" "),
        F.coalesce(F.col("content_size"), F.lit(0)).cast("string"),
    )
    return records.select("log_file", "line_no", line.alias("line"))


def _utc_wall_clock(epoch_seconds: Column) -> Column:
    """TIMESTAMP_NTZ whose fields are the UTC calendar fields of an epoch second."""
    days = F.floor(epoch_seconds / 86400)
    secs = epoch_seconds - days * 86400
    date = F.date_from_unix_date(days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )


# Reference SQL (DuckDB) of the parse over a view of landed lines. It has its own
# pattern and builds times from their parts, so it shares no code with the Spark
# parser above. Timestamps come out as naive UTC values.
_SQL_GRAMMAR = (
    r"([^\s\x0B]+) ([^\s\x0B]+) ([^\s\x0B]+) "
    r"\[(\d\d)/([[:alpha:]]{3})/(\d{4}):(\d\d):(\d\d):(\d\d) ([-+]\d{4})\] "
    r'"([^\s\x0B]+) ([^\s\x0B]+)(?:[\s\x0B]+([^\s\x0B]*))? *" (\d{3}) ([^\s\x0B]+)'
)

_PARSE_SQL_TEMPLATE = """
WITH m AS (
  SELECT *,
    coalesce(regexp_full_match(line, '@P@'), false) AS matched,
    regexp_extract(line, '@P@',
      ['host','identd','usr','dd','mon','yyyy','hh','mi','ss','off','method','endpoint','protocol','status','size']) AS g
  FROM @SOURCE@),
t AS (
  SELECT *,
    coalesce(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(g.mon)), 0) AS mon_no,
    CASE WHEN matched AND TRY_CAST(substr(g.off, 4, 2) AS INT) <= 59
          AND TRY_CAST(substr(g.off, 2, 2) AS INT) * 60 + TRY_CAST(substr(g.off, 4, 2) AS INT) <= 1080
      THEN (CASE WHEN substr(g.off, 1, 1) = '-' THEN -1 ELSE 1 END)
           * (TRY_CAST(substr(g.off, 2, 2) AS INT) * 3600 + TRY_CAST(substr(g.off, 4, 2) AS INT) * 60)
    END AS off_s
  FROM m),
u AS (
  SELECT *,
    CASE WHEN matched AND mon_no > 0 AND TRY_CAST(g.hh AS INT) <= 23 AND TRY_CAST(g.mi AS INT) <= 59
          AND TRY_CAST(g.ss AS INT) <= 59
      THEN TRY_CAST(g.yyyy || '-' || lpad(CAST(mon_no AS VARCHAR), 2, '0') || '-' || g.dd || ' '
                    || g.hh || ':' || g.mi || ':' || g.ss AS TIMESTAMP)
    END AS local_ts
  FROM t),
v AS (
  SELECT *, coalesce(local_ts IS NOT NULL AND off_s IS NOT NULL, false) AS ok FROM u)
SELECT log_file, line_no, timezone('UTC', received_at) AS received_at, line, ok AS is_valid,
  CASE WHEN ok THEN g.host END AS host,
  CASE WHEN ok THEN g.identd END AS client_identd,
  CASE WHEN ok THEN g.usr END AS user_id,
  CASE WHEN ok THEN local_ts - to_seconds(off_s) END AS ts,
  CASE WHEN ok THEN local_ts END AS ts_local,
  CASE WHEN ok THEN g.off END AS utc_offset,
  CASE WHEN ok THEN g.method END AS method,
  CASE WHEN ok THEN g.endpoint END AS endpoint,
  CASE WHEN ok THEN g.protocol END AS protocol,
  CASE WHEN ok THEN TRY_CAST(g.status AS INT) END AS response_code,
  CASE WHEN ok THEN
    CASE WHEN regexp_full_match(g.size, '[+-]?0*[0-9]{1,10}')
          AND TRY_CAST(g.size AS BIGINT) BETWEEN -2147483648 AND 2147483647
      THEN CAST(TRY_CAST(g.size AS BIGINT) AS INT) ELSE 0 END
  END AS content_size,
  CASE WHEN ok THEN g.size END AS size_text
FROM v
"""


def parse_sql(source: str) -> str:
    """DuckDB SQL parsing the landed lines of ``source`` (a view or a parenthesised query)."""
    return _PARSE_SQL_TEMPLATE.replace("@P@", _SQL_GRAMMAR).replace("@SOURCE@", source)


_TYPED = "host, client_identd, user_id, ts, ts_local, utc_offset, method, endpoint, protocol, response_code, content_size"

# Every landed line, parsed (with received_at and the size token as written).
PARSED_LINES_SQL = parse_sql("access_lines")
# The valid records, the input of every traffic query.
VALID_RECORDS_SQL = f"SELECT * EXCLUDE (is_valid) FROM ({PARSED_LINES_SQL}) WHERE is_valid"

SCAN_LOG_LINES_SQL = "SELECT log_file, line_no, timezone('UTC', received_at) AS received_at, line FROM access_lines"
PARSE_ACCESS_LOG_SQL = f"SELECT log_file, line_no, line, is_valid, {_TYPED} FROM ({PARSED_LINES_SQL})"
VALID_RECORDS_OUTPUT_SQL = f"SELECT log_file, line_no, line, {_TYPED} FROM ({VALID_RECORDS_SQL})"
FAILED_LINES_SQL = f"SELECT log_file, line_no, line FROM ({PARSED_LINES_SQL}) WHERE NOT is_valid"
PARSE_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(is_valid) AS BIGINT) AS valid,
       CAST(count_if(NOT is_valid) AS BIGINT) AS failed
FROM ({PARSED_LINES_SQL})"""
FAILED_LINES_BY_FILE_SQL = f"""
SELECT log_file, CAST(count(*) AS BIGINT) AS lines, CAST(count_if(NOT is_valid) AS BIGINT) AS failed
FROM ({PARSED_LINES_SQL}) GROUP BY 1"""
FAILED_LINES_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line NULLS FIRST, log_file NULLS FIRST, line_no NULLS FIRST) AS INT) AS position,
       log_file, line_no, line
FROM ({PARSED_LINES_SQL}) WHERE NOT is_valid
ORDER BY line NULLS FIRST, log_file NULLS FIRST, line_no NULLS FIRST LIMIT 10"""
FORMAT_ACCESS_LOG_SQL = """
WITH r AS (
  SELECT *, (CASE WHEN substr(utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(utc_offset, 2, 2) AS INT) * 3600 + CAST(substr(utc_offset, 4, 2) AS INT) * 60) AS off_s
  FROM access_records)
SELECT log_file, line_no,
  host || ' ' || client_identd || ' ' || user_id || ' ['
  || strftime(timezone('UTC', ts) + to_seconds(off_s), '%d/%b/%Y:%H:%M:%S') || ' ' || utc_offset || '] "'
  || method || ' ' || endpoint || ' ' || protocol || '" ' || CAST(response_code AS VARCHAR) || ' '
  || CAST(coalesce(content_size, 0) AS VARCHAR) AS line
FROM r"""
