"""Time bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
MICROS_PER_SECOND = 1_000_000


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_index(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)
