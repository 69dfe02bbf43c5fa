"""Date and time expressions in exchange-local time.

Bars store their date and time as strings, which these expressions validate and parse. Malformed
values produce null instead of an error, and no expression depends on the session time zone.
"""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    expr,
    floor,
    hour,
    lit,
    lpad,
    substring,
    when,
)

UNKNOWN_PERIOD = "unknown"

# Valid yyyyMMdd dates from 1900 to 2999. Regex matching is about four times faster than parsing.
_YEAR_PATTERN = r"(?:19|2\d)\d\d"
_LEAP_YEAR_PATTERN = r"(?:(?:19|2\d)(?:0[48]|[2468][048]|[13579][26])|2[048]00)"
_DAYS_TO_28_PATTERN = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])"
_DAYS_29_30_PATTERN = r"(?:0[13-9]|1[0-2])(?:29|30)"
_DAY_31_PATTERN = r"(?:0[13578]|1[02])31"
_DATE_PATTERN = rf"\A(?:{_YEAR_PATTERN}(?:{_DAYS_TO_28_PATTERN}|{_DAYS_29_30_PATTERN}|{_DAY_31_PATTERN})|{_LEAP_YEAR_PATTERN}0229)\z"
_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


class Period(IntEnum):
    """A time granularity, whose value is the length of its ``yyyyMMddHHmm`` prefix."""

    MONTH = 6
    DAY = 8
    HOUR = 10
    MINUTE = 12


def is_valid_date(name: str = "datetrans") -> Column:
    """Return whether the column is a valid ``yyyyMMdd`` calendar date. False for null."""
    return col(name).isNotNull() & col(name).rlike(_DATE_PATTERN)


def is_valid_time(name: str = "timetrans") -> Column:
    """Return whether the column exactly matches ``HH:mm:ss``. False for null."""
    return col(name).isNotNull() & col(name).rlike(_TIME_PATTERN)


def _substring_to_int(name: str, start: int, length: int) -> Column:
    return substring(name, start, length).try_cast("int")


def _format_iso_date(name: str) -> Column:
    year = substring(name, 1, 4)
    month = substring(name, 5, 2)
    day = substring(name, 7, 2)
    return concat_ws("-", year, month, day)


def parse_date(name: str = "datetrans") -> Column:
    """Parse a ``yyyyMMdd`` column as a date, returning null for invalid values."""
    return when(is_valid_date(name), _format_iso_date(name).try_cast("date"))


def days_between(start_col: str, end_col: str) -> Column:
    """Return the number of calendar days from one ``yyyyMMdd`` column to another."""
    return datediff(parse_date(end_col), parse_date(start_col))


def extract_month(name: str = "datetrans") -> Column:
    """Return the ``yyyyMM`` prefix of a date string without validating it."""
    return substring(name, 1, 6)


def derive_partition_period(period: Period) -> Column:
    """Return a bar's month or day partition value, or ``unknown`` if its date is invalid."""
    date_prefix = substring("datetrans", 1, period.value)
    return when(is_valid_date(), date_prefix).otherwise(UNKNOWN_PERIOD)


def minute_of_day(name: str = "timetrans") -> Column:
    """Return whole minutes since midnight. Assumes the time is valid."""
    return _substring_to_int(name, 1, 2) * 60 + _substring_to_int(name, 4, 2)


def second_of_day(name: str = "timetrans") -> Column:
    """Return seconds since midnight. Assumes the time is valid."""
    return minute_of_day(name) * 60 + _substring_to_int(name, 7, 2)


def format_minute_of_day(minute: Column) -> Column:
    """Format minutes since midnight as ``HH:mm:00``."""
    parts = (
        lpad(part.cast("string"), 2, "0") for part in (floor(minute / 60), minute % 60)
    )
    return concat_ws(":", *parts, lit("00"))


def floor_to_multiple(value: Column, step: int | Column) -> Column:
    """Round a non-negative integer down to a multiple of ``step``."""
    return value - value % step


def timestamp_at_second(date: Column, second: Column) -> Column:
    """Return the ``timestamp_ntz`` that is ``second`` seconds after midnight on ``date``."""
    return date.cast("timestamp_ntz") + second * seconds_to_interval(1)


def seconds_to_interval(seconds: int) -> Column:
    """Convert a number of seconds to an interval."""
    return expr(f"INTERVAL {int(seconds)} SECONDS")


def bar_time() -> Column:
    """Combine ``datetrans`` and ``timetrans`` into a ``timestamp_ntz``. Null if either is invalid."""
    timestamp_str = concat_ws(" ", _format_iso_date("datetrans"), "timetrans")
    return when(
        is_valid_date() & is_valid_time(), timestamp_str.try_cast("timestamp_ntz")
    )


def timestamp_at_minute(minute: Column) -> Column:
    """Return the timestamp for a minute of the day on ``datetrans``. Assumes the date is valid."""
    return timestamp_at_second(
        _format_iso_date("datetrans").try_cast("date"), minute * 60
    )


def window_start(timestamp: Column, window_minutes: int) -> Column:
    """Return the start of the midnight-aligned tumbling window that contains ``timestamp``."""
    start_minute = floor_to_multiple(
        hour(timestamp) * 60 + F.minute(timestamp), window_minutes
    )
    return timestamp_at_second(timestamp.cast("date"), start_minute * 60)


def format_period(timestamp: Column, period: Period) -> Column:
    """Format a timestamp as a period key, such as ``201507`` for a month."""
    date_key = F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.day(timestamp)
    minute_key = (
        date_key.cast("long") * 10_000 + hour(timestamp) * 100 + F.minute(timestamp)
    )
    return substring(
        lpad(minute_key.cast("string"), Period.MINUTE.value, "0"), 1, period.value
    )
