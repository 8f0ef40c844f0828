"""Column expressions for Common Log Format (CLF) lines.

A CLF line reads::

    host identd user [dd/MMM/yyyy:HH:mm:ss +hhmm] "method endpoint protocol" status size

Everything here is a built-in Spark SQL expression, so parsing runs inside
whole-stage code generation on the executors; no Python runs per row.

The whole line is matched by one anchored regular expression whose capture
groups are joined with tabs by ``regexp_replace`` and split again. No group can
hold a tab (every group is a run of non-white-space characters or digits), so
the split is exact. A second alternative of the pattern matches any line the
grammar rejects and leaves every group empty, which makes one regex pass decide
validity and extract the fields at the same time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the grammar understands it: space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"

# The grammar, with 15 capture groups:
#  1 host, 2 identd, 3 user,
#  4 day, 5 month name, 6 year, 7 hour, 8 minute, 9 second, 10 offset (+hhmm),
#  11 method, 12 endpoint, 13 protocol (optional, after white space),
#  14 status, 15 size.
# The white space before the protocol never gives characters back, so a long run
# of spaces in an invalid line is read once.
CLF_GRAMMAR = (
    rf"({_NWS}+) ({_NWS}+) ({_NWS}+) "
    r"\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] "
    rf'"({_NWS}+) ({_NWS}+)(?:{_WS}++({_NWS}*))? *" '
    rf"([0-9]{{3}}) ({_NWS}+)"
)

_GROUPS = 15
FIELD_INDEX = {
    "host": 0,
    "client_identd": 1,
    "user_id": 2,
    "day": 3,
    "month_name": 4,
    "year": 5,
    "hour": 6,
    "minute": 7,
    "second": 8,
    "utc_offset": 9,
    "method": 10,
    "endpoint": 11,
    "protocol": 12,
    "response_code": 13,
    "content_size": 14,
}

# Whole-line match or, failing that, a match of anything with all groups empty.
_MATCH_OR_EMPTY = r"(?s)\A(?:" + CLF_GRAMMAR + r"\z|.*)"
_JOINED_GROUPS = "\t".join(f"${i}" for i in range(1, _GROUPS + 1))

# English month abbreviations, January first, compared in lower case.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# English month abbreviations in title case, for rendering.
MONTHS_TITLE = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# ISO weekday names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def clf_parts(line: Column) -> Column:
    """array<string> of the 15 groups; element 0 is '' when the line is not CLF."""
    # The limit equals the number of groups; it also lets the split stop early.
    return F.split(F.regexp_replace(line, F.lit(_MATCH_OR_EMPTY), F.lit(_JOINED_GROUPS)), "\t", _GROUPS)


# The typed-field rules below are built as SQL expression text over column or
# element references (such as ``_parts[4]``). One ``F.expr`` call then hands the
# whole expression to Spark's parser, which is much cheaper than assembling it
# from hundreds of Column calls; the rules themselves are plain Spark SQL.

_MONTH_ARRAY = "array(" + ", ".join(f"'{m}'" for m in MONTHS) + ")"


def month_number_sql(name: str) -> str:
    """1-12 for an English month abbreviation in any case, else 0."""
    return f"CAST(array_position({_MONTH_ARRAY}, lower({name})) AS INT)"


def offset_seconds_sql(offset: str) -> str:
    """Signed seconds east of UTC for '+hhmm' text, NULL beyond +-18:00 or for minutes over 59."""
    hh = f"try_cast(substring({offset}, 2, 2) AS INT)"
    mm = f"try_cast(substring({offset}, 4, 2) AS INT)"
    magnitude = f"({hh} * 3600 + {mm} * 60)"
    sign = f"(CASE WHEN substring({offset}, 1, 1) = '-' THEN -1 ELSE 1 END)"
    return f"(CASE WHEN {mm} <= 59 AND {magnitude} <= {18 * 3600} THEN {sign} * {magnitude} END)"


def epoch_day_sql(year: str, month: str, day: str) -> str:
    """Days since 1970-01-01 of a proleptic Gregorian date (year >= 1), by integer arithmetic.

    Counts whole 400-year eras, then years, then days from 1 March, so that the
    leap day falls at the end of the counted year.
    """
    yy = f"({year} - CASE WHEN {month} <= 2 THEN 1 ELSE 0 END)"
    era = f"({yy} div 400)"
    yoe = f"({yy} - {era} * 400)"
    doy = f"((153 * (({month} + 9) % 12) + 2) div 5 + {day} - 1)"
    doe = f"({yoe} * 365 + {yoe} div 4 - {yoe} div 100 + {doy})"
    return f"(CAST({era} AS BIGINT) * 146097 + {doe} - 719468)"


def valid_date_sql(year: str, month: str, day: str) -> str:
    """Whether year (1-9999), month and day name a real calendar date."""
    leap = f"(({year} % 4 = 0 AND {year} % 100 <> 0) OR {year} % 400 = 0)"
    month_days = (
        f"CASE WHEN {month} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END "
        f"WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    )
    return f"({year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND {month_days})"


def valid_time_sql(hour: str, minute: str, second: str) -> str:
    """Whether hour, minute and second name a time of day (no leap second, no 24:00)."""
    return f"({hour} BETWEEN 0 AND 23 AND {minute} BETWEEN 0 AND 59 AND {second} BETWEEN 0 AND 59)"


def local_timestamp_sql(epoch_day: str, secs_of_day: str) -> str:
    """TIMESTAMP_NTZ of a wall clock given as a day number and seconds of the day.

    Date-to-timestamp casts and second arithmetic on TIMESTAMP_NTZ involve no
    time zone.
    """
    return f"timestampadd(SECOND, {secs_of_day}, CAST(date_from_unix_date(CAST({epoch_day} AS INT)) AS TIMESTAMP_NTZ))"


def seconds_of_day_sql(hour: str, minute: str, second: str) -> str:
    return f"(CAST({hour} AS BIGINT) * 3600 + {minute} * 60 + {second})"


def instant_sql(epoch_day: str, secs_of_day: str, offset_secs: str) -> str:
    """The UTC instant (TIMESTAMP) of a wall clock read at a fixed offset.

    Pure arithmetic (days since the epoch, seconds of the day, minus the offset),
    so the session time zone plays no part.
    """
    return f"timestamp_seconds({epoch_day} * 86400 + {secs_of_day} - {offset_secs})"


def _size_sql(text: str, otherwise: str) -> str:
    as_long = f"(CASE WHEN {text} RLIKE '^[+-]?0*[0-9]{{1,10}}$' THEN try_cast({text} AS BIGINT) END)"
    return f"coalesce(CASE WHEN {as_long} BETWEEN -2147483648 AND 2147483647 THEN CAST({as_long} AS INT) END, {otherwise})"


def size_to_int_sql(text: str) -> str:
    """An integer size within 32-bit signed range, else 0 (for '-', 'n/a', decimals, overflow).

    ``text`` is a size token, which holds no white space.
    """
    return _size_sql(text, "0")


def size_or_null_sql(text: str) -> str:
    """An integer size within 32-bit signed range, else NULL."""
    return _size_sql(text, "CAST(NULL AS INT)")


def offset_seconds(offset_col: str) -> Column:
    """Column of ``offset_seconds_sql`` over a named column."""
    return F.expr(offset_seconds_sql(f"`{offset_col}`"))


def size_or_null(text_col: str) -> Column:
    """Column of ``size_or_null_sql`` over a named column."""
    return F.expr(size_or_null_sql(f"`{text_col}`"))


def size_to_int(text_col: str) -> Column:
    """Column of ``size_to_int_sql`` over a named column."""
    return F.expr(size_to_int_sql(f"`{text_col}`"))


# Bounds such as extract windows are CLF times with offset; the month may be in any case.
CLF_TIME = r"\A([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\z"


_TIME_OR_EMPTY = r"(?s)\A(?:" + CLF_TIME.removeprefix(r"\A").removesuffix(r"\z") + r"\z|.*)"


def clf_time_parts(text: Column) -> Column:
    """array<string> of day, month name, year, hour, minute, second, offset; '' when unreadable."""
    return F.split(F.regexp_replace(text, F.lit(_TIME_OR_EMPTY), F.lit("$1\t$2\t$3\t$4\t$5\t$6\t$7")), "\t", 7)


def instant_of_time_parts(parts_col: str) -> Column:
    """TIMESTAMP instant of a column holding ``clf_time_parts``, NULL when they do not read.

    Apply it to a column that holds the parts (not to the ``clf_time_parts``
    expression itself), so the regex runs once.
    """

    def num(i: int) -> str:
        return f"try_cast(`{parts_col}`[{i}] AS INT)"

    year, month, day = num(2), month_number_sql(f"`{parts_col}`[1]"), num(0)
    hour, minute, second = num(3), num(4), num(5)
    off = offset_seconds_sql(f"`{parts_col}`[6]")
    ok = f"{valid_date_sql(year, month, day)} AND {valid_time_sql(hour, minute, second)} AND {off} IS NOT NULL"
    instant = instant_sql(epoch_day_sql(year, month, day), seconds_of_day_sql(hour, minute, second), off)
    return F.expr(f"CASE WHEN {ok} THEN {instant} END")


def format_clf_time(ts_local: Column) -> Column:
    """'dd/MMM/yyyy:HH:mm:ss' of a wall clock, English title-case month, no time zone involved."""
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS_TITLE]), F.month(ts_local))
    return F.format_string(
        "%02d/%s/%04d:%02d:%02d:%02d",
        F.dayofmonth(ts_local),
        month,
        F.year(ts_local),
        F.hour(ts_local),
        F.minute(ts_local),
        F.second(ts_local),
    )


def iso_weekday(ts_local: Column) -> Column:
    """ISO weekday number, Monday = 1 to Sunday = 7, of a wall clock or date."""
    return (F.weekday(ts_local.cast("date")) + 1).cast("int")


def weekday_name(weekday_number: Column) -> Column:
    """English weekday name of an ISO weekday number."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), weekday_number)
