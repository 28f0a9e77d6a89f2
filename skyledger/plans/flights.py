"""Build flight DataFrames from schedule feed records.

The feed resends a flight whenever it changes. A flight is identified by its carrier, number,
departure airport and local departure date, and its current record is the one with the highest
``record_id``. Within a record, the last update is the status update with the latest parseable
timestamp, with ties broken by the highest array index.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, get, lit

from skyledger.functions import status
from skyledger.functions.codes import cleaned_mark, all_not_null
from skyledger.functions.parsing import (
    parse_clock,
    parse_date,
    parse_date_and_time,
    parse_instant,
    parse_variation,
)
from skyledger.operators.picking import get_last_per_key

FLIGHT_KEY = [
    "carrier_iata",
    "flight_number",
    "departure_airport_iata",
    "departure_date_local",
]


def scheduled_time(endpoint: str, zone: str = "utc") -> Column:
    """Return the scheduled ``departure`` or ``arrival`` timestamp in ``utc`` or ``local`` time."""
    return parse_date_and_time(f"{endpoint}.date.{zone}", f"{endpoint}.time.{zone}")


# Record-level attributes: name -> column expression builder.
ATTRIBUTES: dict[str, Callable[[], Column]] = {
    # Schedule fields
    "carrier_iata": lambda: col("carrier.iata"),
    "carrier_icao": lambda: col("carrier.icao"),
    "flight_number": lambda: col("flightNumber"),
    "aircraft_type_iata": lambda: col("aircraftType.iata"),
    "departure_airport_iata": lambda: col("departure.airport.iata"),
    "departure_date": lambda: parse_date("departure.date.utc"),
    "departure_date_local": lambda: parse_date("departure.date.local"),
    "departure_time_local": lambda: parse_clock("departure.time.local"),
    "arrival_airport_iata": lambda: col("arrival.airport.iata"),
    "arrival_date_local": lambda: parse_date("arrival.date.local"),
    "arrival_time_local": lambda: parse_clock("arrival.time.local"),
    "scheduled_departure": lambda: scheduled_time("departure"),
    "scheduled_arrival": lambda: scheduled_time("arrival"),
    # Aggregates over all status updates
    "updates": lambda: coalesce(array_size(status.UPDATE_TIMES), lit(0)),
    "departure_delay_count": lambda: status.count_delayed_updates(
        status.DEPARTURE_FLAGS
    ),
    "arrival_delay_count": lambda: status.count_delayed_updates(status.ARRIVAL_FLAGS),
    "departure_delayed": lambda: status.ever_delayed(status.DEPARTURE_FLAGS),
    "arrival_delayed": lambda: status.ever_delayed(status.ARRIVAL_FLAGS),
}
# Attributes of a record's last status update: name -> (leaf field path, optional parser).
LAST_UPDATE_ATTRIBUTES: dict[str, tuple[str, Callable[[Column], Column] | None]] = {
    "updated_at": (status.UPDATE_TIMES, parse_instant),
    "state": (status.STATES, None),
    "registration": (status.REGISTRATIONS, None),
    "tail": (status.REGISTRATIONS, cleaned_mark),
    "out_gate_timeliness": (status.DEPARTURE_FLAGS, None),
    "in_gate_timeliness": (status.ARRIVAL_FLAGS, None),
    "out_gate_seconds": (f"{status.DEPARTURES}.outGateVariation", parse_variation),
    "in_gate_seconds": (f"{status.ARRIVALS}.inGateVariation", parse_variation),
    "out_gate": (f"{status.DEPARTURES}.outGate.utc", parse_instant),
    "off_ground": (f"{status.DEPARTURES}.offGround.utc", parse_instant),
    "on_ground": (f"{status.ARRIVALS}.onGround.utc", parse_instant),
    "in_gate": (f"{status.ARRIVALS}.inGate.utc", parse_instant),
}


def flatten_records(
    records: DataFrame, *names: str, **extra_columns: Column
) -> DataFrame:
    """Flatten each record to the named attributes or columns, followed by ``extra_columns``.

    All nested fields are selected in the first projection. Spark only prunes a Parquet scan to
    those leaf fields if no whole struct is passed to a second projection.
    """
    last_update_attrs = {
        name: LAST_UPDATE_ATTRIBUTES[name]
        for name in names
        if name in LAST_UPDATE_ATTRIBUTES
    }

    def resolve_column(name: str) -> Column:
        if name in last_update_attrs:
            return col(last_update_attrs[name][0])
        return ATTRIBUTES[name]() if name in ATTRIBUTES else col(name)

    columns = [
        expr.alias(name)
        for name, expr in (
            {name: resolve_column(name) for name in names} | extra_columns
        ).items()
    ]
    if not last_update_attrs:
        return records.select(columns)
    return (
        records.select(*columns, status.last_update_index().alias("last_index"))
        .withColumns({name: get(name, "last_index") for name in last_update_attrs})
        .withColumns(
            {
                name: parse(col(name))
                for name, (_, parse) in last_update_attrs.items()
                if parse
            }
        )
        .drop("last_index")
    )


def has_flight_key() -> Column:
    """Return whether all flight key columns of a flattened record are non-null."""
    return all_not_null(*FLIGHT_KEY)


def select_keyed_records(
    records: DataFrame, *names: str, **extra_columns: Column
) -> DataFrame:
    """Select the flight key, ``record_id`` and the given attributes from records with a complete key."""
    return flatten_records(
        records, *FLIGHT_KEY, "record_id", *names, **extra_columns
    ).filter(has_flight_key())


def get_latest_per_flight(keyed_records: DataFrame) -> DataFrame:
    """Return the latest record for each flight from the output of ``select_keyed_records``."""
    return get_last_per_key(keyed_records, FLIGHT_KEY, "record_id")


def current_flights(
    records: DataFrame, *names: str, **extra_columns: Column
) -> DataFrame:
    """Return the flight key, ``record_id`` and the given attributes of each flight's latest record.

    Records are flattened first to avoid shuffling the nested status arrays.
    """
    return get_latest_per_flight(select_keyed_records(records, *names, **extra_columns))
