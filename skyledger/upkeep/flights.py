"""Stored tables with one row per flight, or per version of a flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, unix_date

from skyledger.loads.targets import FLIGHTS
from skyledger.operators.ordered import Ordering
from skyledger.plans.flights import (
    FLIGHT_KEY,
    current_flights,
    flatten_records,
    has_flight_key,
    select_keyed_records,
)
from skyledger.plans.registers import join_reference_table
from skyledger.sinks.batches import AppendTable, MergeTable
from skyledger.workspace import checkpoint_dataframe

# A change in any of these string fields creates a new version of a flight.
TRACKED_FIELDS = {
    "departure_time_local": "departure.time.local",
    "departure_terminal": "departure.terminal",
    "arrival_airport_iata": "arrival.airport.iata",
    "aircraft_type_iata": "aircraftType.iata",
}


class CurrentFlights:
    """Table holding the latest record for each flight. Merges are idempotent and independent of batch order."""

    def __init__(self, spark: SparkSession, path: str):
        schema_ddl = FLIGHTS.schema(with_id=False)
        self.table = MergeTable(
            spark,
            f"{path}/flights",
            f"{schema_ddl}, first_record_id BIGINT, last_record_id BIGINT",
            combine=_merge_flight_records,
            section=unix_date("departure_date_local"),
        )
        self.set_aside = AppendTable(
            spark, f"{path}/set_aside", f"record_id BIGINT, {schema_ddl}"
        )

    def merge(self, records: DataFrame, batch_id: str) -> None:
        """Upsert flights and quarantine records with an incomplete flight key."""
        flattened = flatten_records(records, "record_id", *FLIGHTS.columns).persist()
        try:
            self.set_aside.append(
                flattened.filter(~has_flight_key()).distinct(), batch_id
            )
            keyed_records = flattened.filter(has_flight_key())
            self.table.merge(
                keyed_records.selectExpr(
                    "*", "record_id first_record_id", "record_id last_record_id"
                ),
                batch_id,
            )
        finally:
            flattened.unpersist()


def _merge_flight_records(rows: DataFrame) -> DataFrame:
    value_columns = [name for name in FLIGHTS.columns if name not in FLIGHT_KEY]
    return rows.groupBy(*FLIGHT_KEY).agg(
        *[max_by(name, "last_record_id").alias(name) for name in value_columns],
        F.min("first_record_id").alias("first_record_id"),
        F.max("last_record_id").alias("last_record_id"),
    )


def build_change_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each flight's scheduled time, terminal, destination and aircraft type.

    A version starts with each record that differs from the previous one, and ends when the next
    version is received. The current version of a flight has a null ``valid_to``.
    """
    ordering = Ordering(FLIGHT_KEY, ["record_id"])
    tracked_columns = {name: col(path) for name, path in TRACKED_FIELDS.items()}
    keyed_records = select_keyed_records(
        records, "received_at", **tracked_columns
    ).distinct()
    keyed_records = keyed_records.select(
        *FLIGHT_KEY, "record_id", "received_at", struct(*tracked_columns).alias("plan")
    )
    with_previous = ordering.with_neighbours(
        ordering.in_even_slices(keyed_records), previous=["plan"]
    )
    versions = checkpoint_dataframe(
        with_previous.filter("plan IS DISTINCT FROM previous_plan").drop(
            "previous_plan"
        )
    )
    numbered = ordering.with_preceding(versions, earlier_versions=(F.sum, lit(1)))
    return ordering.with_neighbours(numbered, following=["received_at"]).selectExpr(
        *FLIGHT_KEY,
        "int(earlier_versions + 1) AS version_number",
        "plan.*",
        "received_at AS valid_from",
        "next_received_at AS valid_to",
    )


def build_flight_fact_table(
    records: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Build a fact table with one row per flight and foreign keys to its airline and both airports.

    Airlines can share an IATA code, so a match on both IATA and ICAO codes takes precedence.
    """
    flights = current_flights(records, "carrier_icao", "arrival_airport_iata")
    airlines = airlines.withColumn(
        "airline", expr("struct(airline_id, name AS airline_name)")
    )
    iata_join_key = {"carrier_iata": "iata_code"}
    flights = join_reference_table(
        flights,
        airlines,
        "airline_id",
        iata_join_key | {"carrier_icao": "icao_code"},
        by_both="airline",
    )
    flights = join_reference_table(
        flights, airlines, "airline_id", iata_join_key, by_iata="airline"
    )
    airport_columns = []
    for prefix in ("departure", "arrival"):
        lookup_columns = {
            f"{prefix}_airport_id": "airport_id",
            f"{prefix}_country": "country",
        }
        flights = join_reference_table(
            flights,
            airports,
            "airport_id",
            {f"{prefix}_airport_iata": "iata_code"},
            **lookup_columns,
        )
        airport_columns += lookup_columns
    return flights.withColumn("airline", coalesce("by_both", "by_iata")).selectExpr(
        "record_id",
        "airline.*",
        *airport_columns,
        "departure_country <> arrival_country AS international",
    )
