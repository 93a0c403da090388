"""Parsing of the date and time strings in the extracts.

All times are local and timezone-naive. They are represented as integer epoch seconds, counted from a naive
1970-01-01 00:00:00, so they are unaffected by the session time zone and daylight saving time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.names import quoted

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


@dataclass(frozen=True)
class TimePattern:
    """A Spark datetime pattern and a regex that validates the input before parsing.

    The regex rejects signed or overlong numbers and trailing text, which can make Spark's parser fail the
    job instead of returning null.
    """

    pattern: str
    shape: str


# The three datetime formats used in the extracts. 30/12/1899 is the spreadsheet epoch and is matched literally.
REPORT_TIME = TimePattern(
    "d/M/yyyy h:mm:ss a", r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d \w\w"
)
CLOCK_TIME = TimePattern("30/12/1899 h:mm:ss a", r"30/12/1899 \d\d?:\d\d:\d\d \w\w")
OBSERVATION_TIME = TimePattern(
    "yyyy-MMM-dd HH:mm:ss", r"\d{4}-\w{3}-\d\d \d\d:\d\d:\d\d"
)


def parse_seconds(text: Column | str, time_format: TimePattern) -> Column:
    """Parse a string to epoch seconds, or to seconds since midnight for a time-only value.

    Returns null unless the entire string matches the format (case-insensitively) and is a valid date and time.
    """
    timestamp = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(f"{time_format.pattern}X")
    )
    return F.when(
        F.rlike(text, F.lit(rf"\A{time_format.shape}\z")), F.unix_seconds(timestamp)
    )


def as_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=seconds
    )


def as_seconds(column_name: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch seconds. Inverse of :func:`as_timestamp`."""
    return F.expr(f"bigint({quoted(column_name)} - timestamp_ntz'1970-01-01 00:00:00')")


def as_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a date."""
    return as_timestamp(seconds).cast("date")


def parse_timestamp(text: Column | str, time_format: TimePattern) -> Column:
    """Parse a string to ``timestamp_ntz``, or null if invalid. Time-only values get the date 1970-01-01."""
    return as_timestamp(parse_seconds(text, time_format))


def parse_date(text: Column | str, time_format: TimePattern) -> Column:
    """Parse a datetime string to a date, or null if invalid."""
    return as_date(parse_seconds(text, time_format))


def period_start(seconds_expr: str, period_seconds: int) -> Column:
    """Round the SQL expression ``seconds_expr`` down to a multiple of ``period_seconds``."""
    return F.expr(f"({seconds_expr}) - pmod({seconds_expr}, {period_seconds})")


def month_label(date_col: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``. Avoids ``date_format``, which uses the session time zone."""
    return F.substring_index(date_col.cast("date").cast("string"), "-", 2)


def is_quarter(column_name: str) -> Column:
    """Return whether a value is a quarter in the canonical format, such as ``2023-Q4``."""
    return F.col(column_name).rlike(r"\A[0-9]{4}-Q[1-4]\z")


def quarter_number(column_name: str) -> Column:
    """Convert a quarter in the canonical format to an index that increases by one each quarter."""
    return F.expr(
        f"int(split_part({column_name}, '-Q', 1)) * 4 + int(split_part({column_name}, '-Q', 2))"
    )
