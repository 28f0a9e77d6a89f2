"""Match position reports to scheduled flights by flight designator and time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    col,
    explode,
    expr,
    lit,
    nullif,
    struct,
    transform,
    unix_micros,
)

from skyledger.functions.codes import normalize_flight_designator
from skyledger.functions.times import HOUR, add_seconds
from skyledger.operators.temporal import with_matching_intervals
from skyledger.plans.flights import current_flights
from skyledger.workspace import checkpoint_dataframe

# How far the match window extends before scheduled departure and after scheduled arrival.
MATCH_WINDOW_LEAD = 1 * HOUR
MATCH_WINDOW_GRACE = 6 * HOUR


def match_reports_to_flights(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per report with the matched ``record_id`` and ``candidates`` count (null and 0 if unmatched).

    A designator is the carrier's IATA or ICAO code followed by the flight number. Candidates are
    flights with the same designator whose match window contains the report time. They are ranked by
    matching origin, then nearest scheduled departure, then latest record. A designator has one flight
    per airport per day, so each report has few candidates regardless of feed size.
    """
    keyed_reports = reports.withColumn(
        "name", nullif(normalize_flight_designator("Flight"), lit(""))
    )
    flights = _build_flight_match_windows(records)
    reports_with_candidates = with_matching_intervals(
        keyed_reports,
        flights,
        ["name"],
        "LastUpdate",
        "opens",
        "closes",
        12 * HOUR,
        row_id="report_id",
    )

    def build_rank_key(flight: Column) -> Column:
        time_proximity = -F.abs(
            unix_micros(flight["scheduled_departure"]) - unix_micros("LastUpdate")
        )
        origin_matches = flight["departure_airport_iata"].eqNullSafe(col("Origin"))
        return struct(
            origin_matches, time_proximity, flight["record_id"].alias("record_id")
        )

    return reports_with_candidates.select(
        *reports.columns,
        array_max(transform("intervals", build_rank_key))["record_id"].alias(
            "record_id"
        ),
        array_size("intervals").cast("long").alias("candidates"),
    )


def _build_flight_match_windows(records: DataFrame) -> DataFrame:
    flights = current_flights(
        records, "carrier_icao", "scheduled_departure", "scheduled_arrival"
    )
    designators = [
        normalize_flight_designator(expr(f"{code} || string(flight_number)"))
        for code in ("carrier_iata", "carrier_icao")
    ]
    return checkpoint_dataframe(
        flights.select(
            "record_id",
            "departure_airport_iata",
            "scheduled_departure",
            add_seconds("scheduled_departure", -MATCH_WINDOW_LEAD).alias("opens"),
            add_seconds("scheduled_arrival", MATCH_WINDOW_GRACE).alias("closes"),
            explode(array_distinct(array(*designators))).alias("name"),
        ).dropna()
    )
