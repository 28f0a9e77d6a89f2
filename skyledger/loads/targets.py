"""Schemas of the five target tables and the transformations that populate them from the feeds."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from skyledger.functions import status
from skyledger.functions.parsing import parse_date
from skyledger.plans import flights, positions

# Source fields required by the four schedule tables.
SCHEDULE_FIELDS = (
    "carrier",
    "flightNumber",
    "departure.airport",
    "departure.date",
    "departure.time.local",
    "arrival.airport.iata",
    "arrival.date.local",
    "arrival.time.local",
    status.DEPARTURE_FLAGS,
    status.ARRIVAL_FLAGS,
)

# Code columns of the two dimension tables, mapped to their source columns in the schedule extract.
AIRPORT_CODES = {
    f"{code}_code": f"departure_airport_{code}" for code in ("iata", "icao", "faa")
}
AIRLINE_CODES = {f"{code}_code": f"carrier_{code}" for code in ("iata", "icao")}

# SQL types that map to a different type name in Spark.
_SPARK_TYPES = {"VARCHAR": "STRING", "TIME": "STRING", "DOUBLE PRECISION": "DOUBLE"}


@dataclass(frozen=True)
class TargetTable:
    """A target table definition: an optional serial id, other columns with SQL types, and a transformation.

    ``rows`` takes position reports for the position table, and a schedule extract for the others.
    """

    name: str
    id_column: str | None
    columns: Mapping[str, str]
    rows: Callable[[DataFrame], DataFrame]

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each VARCHAR column, in characters."""
        matches = {
            name: re.fullmatch(r"VARCHAR\((\d+)\)", sql_type)
            for name, sql_type in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    def schema(self, with_id: bool = True) -> str:
        """Return the schema as a Spark DDL string."""
        columns = (
            {self.id_column: "BIGINT", **self.columns}
            if with_id and self.id_column
            else self.columns
        )
        return ", ".join(
            f"{name} {_SPARK_TYPES.get(sql_type.partition('(')[0], sql_type)}"
            for name, sql_type in columns.items()
        )

    def too_wide(self, df: DataFrame) -> Column:
        """Return a predicate, never null, that matches rows of ``df`` exceeding a VARCHAR length limit."""
        checks = [
            f"length({name}) > {max_length}"
            for name, max_length in self.widths.items()
            if name in df.columns
        ]
        return expr(f"({' OR '.join(['false', *checks])}) IS TRUE")


def flatten_schedule(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each record into one row with the columns needed by the four schedule tables."""
    return flights.flatten_records(
        records,
        *extra_columns,
        *FLIGHTS.columns,
        "carrier_icao",
        "departure_delay_count",
        "arrival_delay_count",
        departure_airport_icao=col("departure.airport.icao"),
        departure_airport_faa=col("departure.airport.faa"),
        departure_date_text=col("departure.date.utc"),
    )


def delay_rows(extract: DataFrame) -> DataFrame:
    """Count status updates that report a delay, grouped by the raw UTC departure date string.

    Dates are parsed after aggregation, so different formats of one date produce separate rows.
    Records without a date produce one row per delay type, because null dates do not match each
    other. This is equivalent to a full outer join of the two counts, in a single aggregation.
    """
    counts = (
        extract.filter("departure_delay_count > 0 OR arrival_delay_count > 0")
        .groupBy("departure_date_text")
        .agg(
            F.sum("departure_delay_count").alias("departures"),
            F.sum("arrival_delay_count").alias("arrivals"),
        )
    )
    count_pairs = expr(
        "IF(departure_date_text IS NULL,"
        " array(array(departures, 0), array(0, arrivals)), array(array(departures, arrivals)))"
    )
    return (
        counts.select(
            parse_date("departure_date_text").alias("departure_date"),
            explode(count_pairs).alias("pair"),
        )
        .filter("array_max(pair) > 0")
        .selectExpr(
            "departure_date",
            "pair[0] AS departure_delay_count",
            "pair[1] AS arrival_delay_count",
        )
    )


def _select_distinct_codes(
    extract: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    return extract.select(*column_mapping.values()).toDF(*column_mapping).distinct()


DELAYED_FLIGHTS = TargetTable(
    "delayed_flights",
    None,
    {
        "departure_date": "DATE",
        "departure_delay_count": "BIGINT",
        "arrival_delay_count": "BIGINT",
    },
    delay_rows,
)
AIRPORTS = TargetTable(
    "airports",
    "airport_id",
    {
        "iata_code": "VARCHAR(16)",
        "icao_code": "VARCHAR(16)",
        "faa_code": "VARCHAR(16)",
        "name": "VARCHAR(100)",
        "city": "VARCHAR(100)",
        "country": "VARCHAR(100)",
        "latitude": "DOUBLE PRECISION",
        "longitude": "DOUBLE PRECISION",
    },
    lambda extract: _select_distinct_codes(extract, AIRPORT_CODES),
)
AIRLINES = TargetTable(
    "airlines",
    "airline_id",
    {"iata_code": "VARCHAR(16)", "icao_code": "VARCHAR(16)", "name": "VARCHAR(100)"},
    lambda extract: _select_distinct_codes(extract, AIRLINE_CODES),
)
FLIGHTS = TargetTable(
    "flights",
    "id",
    {
        "carrier_iata": "VARCHAR(10)",
        "flight_number": "INT",
        "departure_airport_iata": "VARCHAR(10)",
        "departure_date_local": "DATE",
        "departure_time_local": "TIME",
        "arrival_airport_iata": "VARCHAR(10)",
        "arrival_date_local": "DATE",
        "arrival_time_local": "TIME",
    },
    lambda extract: extract.select(*FLIGHTS.columns),
)
AIRCRAFT_POSITIONS = TargetTable(
    "aircraft_positions",
    "id",
    {
        "aircraft_id": "VARCHAR(50)",
        "latitude": "DOUBLE PRECISION",
        "longitude": "DOUBLE PRECISION",
        "altitude": "INT",
        "speed": "INT",
        "track": "INT",
        "squawk": "INT",
        "type": "VARCHAR(10)",
        "registration": "VARCHAR(20)",
        "last_update": "TIMESTAMP",
        "origin": "VARCHAR(10)",
        "destination": "VARCHAR(10)",
        "flight": "VARCHAR(10)",
        "onground": "BOOLEAN",
        "vspeed": "INT",
        "callsign": "VARCHAR(20)",
    },
    lambda reports: positions.select_report_columns(
        reports, *AIRCRAFT_POSITIONS.columns
    ),
)

SCHEDULE_TARGETS = (DELAYED_FLIGHTS, AIRPORTS, AIRLINES, FLIGHTS)
# Tables are written in this order.
TARGETS = (*SCHEDULE_TARGETS, AIRCRAFT_POSITIONS)
