"""Date and ``timestamp_ntz`` helpers. None of them depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofweek,
    expr,
    lit,
    substring,
    to_timestamp_ntz,
    trunc,
    try_to_timestamp,
    when,
    year,
)

LEDGER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_SUNDAY, _SATURDAY = 1, 7


def parse_time(col_name: str, time_format: str = LEDGER_TIME_FORMAT) -> Column:
    """Parse a string column as ``timestamp_ntz``; null if invalid or not in the exact format."""
    column = col(col_name)
    if time_format == LEDGER_TIME_FORMAT:
        return when(
            _matches_ledger_time_format(col_name), column.try_cast("timestamp_ntz")
        )
    # try_to_timestamp shifts times in a daylight-saving gap, so use it only for validation.
    format_lit = lit(time_format)
    is_valid = try_to_timestamp(column, format_lit).isNotNull()
    return when(is_valid, to_timestamp_ntz(column, format_lit))


def to_calendar_date(time_col: str = "event_time") -> Column:
    """Cast a timestamp column to a date."""
    return col(time_col).cast("date")


def truncate_to_month(time_col: str = "event_time") -> Column:
    """Return the first day of the month, a cheaper grouping key than a formatted string."""
    return trunc(to_calendar_date(time_col), "month")


def format_month(month: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    month = col(month) if isinstance(month, str) else month
    return substring(month.cast("string"), 1, 7)


def calendar_months_between(end_col: str, start_col: str) -> Column:
    """Return the number of calendar months between two date columns."""
    return (
        12 * (year(end_col) - year(start_col)) + F.month(end_col) - F.month(start_col)
    )


def epoch_seconds(time_col: str = "event_time") -> Column:
    """Return whole seconds since the epoch, ignoring time zones so that every day has 24 hours."""
    return expr(f"bigint(`{time_col}` - TIMESTAMP_NTZ '1970-01-01 00:00:00')")


def is_weekend_day(time_col: str = "event_time") -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday; null for a null timestamp."""
    return dayofweek(time_col).isin(_SATURDAY, _SUNDAY)


def _matches_ledger_time_format(col_name: str) -> Column:
    """Check for the ledger format, rejecting year 0 and the other formats that a cast accepts.

    The cast is several times faster than a format parser, and validates digits and ranges itself.
    Requiring fixed separator positions and two-digit seconds excludes padding, fractional seconds
    and time zones. Comparing those bytes is much cheaper than matching a regular expression.
    """
    raw_bytes = f"binary(`{col_name}`)"
    separators = ", ".join(
        f"substr({raw_bytes}, {position}, 1)" for position in (5, 8, 11, 14, 17)
    )
    return expr(f"""
        octet_length(`{col_name}`) = 19
        AND concat({separators}) = binary('-- ::')
        AND substr({raw_bytes}, 19, 1) BETWEEN binary('0') AND binary('9')
        AND `{col_name}` >= '0001'
        """)
