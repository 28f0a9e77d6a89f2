"""UTC time arithmetic that is independent of the session time zone. Durations are in seconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    try_multiply,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp. Return null on overflow."""
    return timestamp_micros(try_multiply(seconds, lit(MICROS_PER_SECOND).cast("long")))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def floor_time(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its bucket."""
    return timestamp_seconds(time_bucket(timestamp, bucket_seconds) * bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in integer seconds, for timestamps with no fractional part."""
    return unix_seconds(end) - unix_seconds(start)
