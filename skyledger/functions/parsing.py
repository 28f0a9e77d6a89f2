"""Parse the schedule feed's string fields into typed values.

Input must match the documented format and be a valid date or time. Invalid input returns
null and never raises, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    rlike,
    startswith,
    substring,
    timestamp_seconds,
    try_to_date,
    try_to_timestamp,
    unix_date,
    when,
)

from skyledger.functions.times import DAY, HOUR, MINUTE

# Accepted formats. Spark's casts are more lenient, allowing e.g. signs, tabs and longer years.
DATE_PATTERN = r"\A *(?!0000)\d{4}((-\d\d?)? *\z|-\d\d?-\d\d?([ T]|\z))"
TIME_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
VARIATION_PATTERN = r"\A-?\d\d:[0-5]\d:[0-5]\d\z"


def _when_matches(text: Column | str, pattern: str, value: Column) -> Column:
    return when(rlike(text, lit(pattern)), value)


def _parse_two_digits(text: Column | str, position: int) -> Column:
    return substring(text, position, 2).try_cast("long")


def parse_date(text: Column | str) -> Column:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` as a date, ignoring surrounding spaces and a trailing time."""
    return _when_matches(text, DATE_PATTERN, try_to_date(text))


def parse_clock(text: Column | str) -> Column:
    """Convert ``HH:mm`` to an ``HH:mm:00`` string compatible with the SQL TIME type."""
    return _when_matches(text, TIME_PATTERN, concat(text, lit(":00")))


def parse_hour(text: Column | str) -> Column:
    """Extract the hour (0-23) from ``HH:mm``."""
    return _when_matches(text, TIME_PATTERN, _parse_two_digits(text, 1).cast("int"))


def parse_date_and_time(date_text: Column | str, time_text: Column | str) -> Column:
    """Combine a date and an ``HH:mm`` time into a timestamp, interpreting both as UTC."""
    seconds_since_midnight = (
        _parse_two_digits(time_text, 1) * HOUR
        + _parse_two_digits(time_text, 4) * MINUTE
    )
    midnight_epoch = unix_date(parse_date(date_text)).cast("long") * DAY
    return _when_matches(
        time_text,
        TIME_PATTERN,
        timestamp_seconds(midnight_epoch + seconds_since_midnight),
    )


def parse_instant(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as a timestamp."""
    return _when_matches(text, TIMESTAMP_PATTERN, try_to_timestamp(text))


def parse_variation(text: Column | str) -> Column:
    """Parse ``[-]HH:mm:ss`` as signed seconds, where negative means early."""
    seconds = (
        _parse_two_digits(text, -8) * HOUR
        + _parse_two_digits(text, -5) * MINUTE
        + _parse_two_digits(text, -2)
    )
    sign = when(startswith(text, lit("-")), -1).otherwise(1)
    return _when_matches(text, VARIATION_PATTERN, sign * seconds)
