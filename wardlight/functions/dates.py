"""UTC date arithmetic. Uses epoch seconds so that results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    get,
    lit,
    make_date,
    month,
    substring,
    timestamp_add,
    unix_seconds,
    weekday,
    year,
)

SECONDS_PER_DAY = 86_400

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Length of the yyyyMMdd key prefix that identifies a period at each grain.
PERIOD_DIGITS = {"day": 8, "month": 6, "year": 4}


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def date_key(day: Column) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return (year(day) * 10_000 + month(day) * 100 + dayofmonth(day)).cast("long")


def date_from_key(key: Column) -> Column:
    """Convert a ``yyyyMMdd`` key to a date. Inverse of :func:`date_key`."""
    return make_date(floor(key / 10_000), floor(key / 100) % 100, key % 100)


def period_from_key(key: Column, grain: str) -> Column:
    """Return the day (``yyyyMMdd``), month (``yyyyMM``) or year (``yyyy``) of a date key as a string."""
    return substring(key.cast("string"), 1, PERIOD_DIGITS[grain])


def year_month(day: Column) -> Column:
    """Format a date as ``yyyyMM``."""
    return (year(day) * 100 + month(day)).cast("string")


def weekday_name(day: Column) -> Column:
    """Return the full English name of a date's weekday."""
    return get(lit(list(WEEKDAYS)), weekday(day))
