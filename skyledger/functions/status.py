"""Column expressions over a flight record's array of status updates.

Each operates on an array of leaf values, such as every update's ``state``, rather than the array of
structs. This enables nested schema pruning on Parquet reads and avoids exploding rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    transform,
    unix_seconds,
    when,
)

from skyledger.functions.parsing import parse_instant

# The only timeliness value that indicates a delay. Matching is case- and whitespace-sensitive.
DELAYED = "Delayed"

STATES = "statusDetails.state"
UPDATE_TIMES = "statusDetails.updatedAt"
REGISTRATIONS = "statusDetails.equipment.aircraftRegistrationNumber"
DEPARTURES = "statusDetails.departure.actualTime"
ARRIVALS = "statusDetails.arrival.actualTime"
DEPARTURE_FLAGS = f"{DEPARTURES}.outGateTimeliness"
ARRIVAL_FLAGS = f"{ARRIVALS}.inGateTimeliness"

# Exceeds the number of updates a Spark row can hold, but won't overflow when multiplied by epoch seconds
# up to the year 9999.
_INDEX_RANGE = 1 << 25


def count_delayed_updates(flags: str) -> Column:
    """Count the updates flagged as delayed. Return 0 for a null array."""
    non_delayed = array_remove(flags, DELAYED)
    return coalesce(array_size(flags) - array_size(non_delayed), lit(0))


def ever_delayed(flags: str) -> Column:
    """Check whether any update is flagged as delayed. The result is never null."""
    return coalesce(array_contains(flags, DELAYED), lit(False))


def timed_updates(values: Column | str) -> Column:
    """Return time-sortable ``(at, index, value)`` structs for updates with a valid timestamp and non-null value."""

    def to_update_struct(update: Column, index: Column) -> Column:
        updated_at = when(update["value"].isNotNull(), parse_instant(update["text"]))
        return struct(
            updated_at.alias("at"), index.alias("index"), update["value"].alias("value")
        )

    values = col(values) if isinstance(values, str) else values
    updates = transform(
        arrays_zip(col(UPDATE_TIMES).alias("text"), values.alias("value")),
        to_update_struct,
    )
    return F.filter(updates, lambda update: update["at"].isNotNull())


def last_update_index() -> Column:
    """Return the zero-based index of the latest update (highest index on ties), or null if no timestamp is valid."""
    # Pack the timestamp and index into one long, which is much cheaper to compare than a struct.
    sort_keys = transform(
        UPDATE_TIMES,
        lambda text, index: unix_seconds(parse_instant(text)) * _INDEX_RANGE + index,
    )
    return pmod(array_max(sort_keys), lit(_INDEX_RANGE)).cast("int")
