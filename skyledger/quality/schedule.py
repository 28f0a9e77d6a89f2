"""Data quality checks on the dates and times in flight records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from skyledger.functions.parsing import parse_clock, parse_date
from skyledger.functions.times import MINUTE, whole_seconds_between
from skyledger.plans.flights import scheduled_time

# Valid time zone offsets range from UTC-12 to UTC+14.
MIN_OFFSET_MINUTES = -720
MAX_OFFSET_MINUTES = 840

_FLIGHT_ENDPOINTS = ("departure", "arrival")
_ZONES = ("local", "utc")


def find_unparseable_values(records: DataFrame) -> DataFrame:
    """Return the date and time strings that parse to null, with occurrence counts per field."""
    unparseable = {
        path: when(parse(path).isNull(), col(path))
        for part, parse in (("date", parse_date), ("time", parse_clock))
        for path in (
            f"{endpoint}.{part}.{zone}"
            for endpoint in _FLIGHT_ENDPOINTS
            for zone in _ZONES
        )
    }
    fields = [
        struct(lit(path).alias("field_path"), raw_value.alias("raw_value"))
        for path, raw_value in unparseable.items()
    ]
    return (
        records.select("record_id", inline(array(*fields)))
        .filter("raw_value IS NOT NULL")
        .groupBy("field_path", "raw_value")
        .agg(
            count("*").alias("occurrences"), F.min("record_id").alias("first_record_id")
        )
    )


def find_time_mismatches(records: DataFrame) -> DataFrame:
    """Return records with arrival at or before departure, a duration mismatch or an out-of-range UTC offset."""

    def minutes_between(start: str, end: str) -> Column:
        return (whole_seconds_between(start, end) / MINUTE).cast("long")

    timestamps = [
        scheduled_time(endpoint, zone).alias(f"{endpoint}_{zone}")
        for endpoint in _FLIGHT_ENDPOINTS
        for zone in _ZONES
    ]
    time_diffs = records.select("record_id", "elapsedTime", *timestamps).select(
        "record_id",
        minutes_between("departure_utc", "arrival_utc").alias("utc_minutes"),
        col("elapsedTime").alias("elapsed_minutes"),
        *[
            minutes_between(f"{endpoint}_utc", f"{endpoint}_local").alias(
                f"{endpoint}_offset"
            )
            for endpoint in _FLIGHT_ENDPOINTS
        ],
    )
    has_invalid_offset = " OR ".join(
        f"{endpoint}_offset NOT BETWEEN {MIN_OFFSET_MINUTES} AND {MAX_OFFSET_MINUTES}"
        for endpoint in _FLIGHT_ENDPOINTS
    )
    flagged = time_diffs.selectExpr(
        "*",
        "(utc_minutes <= 0) IS TRUE AS bad_order",
        "(utc_minutes <> elapsed_minutes) IS TRUE AS bad_duration",
        f"({has_invalid_offset}) IS TRUE AS bad_offset",
    )
    return flagged.filter("bad_order OR bad_duration OR bad_offset").distinct()
