"""UTC date and time helpers, independent of the session time zone. Periods are in microseconds."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    timestamp_micros,
    unix_micros,
)

from wirewatch.functions.numbers import floor_div

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return duration_micros(dt.replace(tzinfo=dt.tzinfo or UTC) - _EPOCH)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from the Unix epoch."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(index: Column, period_micros: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index * period_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return period_start(period_index(timestamp, HOUR), HOUR)
