"""Aircraft assignment and delay propagation.

An aircraft is identified by its tail number: the registration in upper case, with hyphens and
spaces removed. Its rotation is its sequence of flights ordered by actual gate departure time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, transform

from skyledger.functions import status
from skyledger.functions.codes import cleaned_mark
from skyledger.operators.ordered import SPLIT_FLAG_COLUMN, SLICE_COLUMN, Ordering
from skyledger.plans.flights import (
    current_flights,
    select_keyed_records,
    get_latest_per_flight,
)
from skyledger.workspace import checkpoint_dataframe

ROTATION_ORDERING = Ordering(["tail"], ["out_gate", "record_id"])


def equipment_swaps(records: DataFrame) -> DataFrame:
    """Count equipment swaps (first and last tail numbers differ) and delayed departures per carrier and planned type."""
    tail_updates = status.timed_updates(
        transform(status.REGISTRATIONS, lambda registration: cleaned_mark(registration))
    )
    is_swapped = expr(
        "IF(size(tails) >= 2, array_min(tails).value <> array_max(tails).value, NULL)"
    )
    keyed_records = select_keyed_records(
        records, "aircraft_type_iata", "departure_delayed", tails=tail_updates
    )
    return (
        get_latest_per_flight(
            keyed_records.withColumn("swapped", is_swapped).drop("tails")
        )
        .filter("swapped IS NOT NULL")
        .groupBy("carrier_iata", col("aircraft_type_iata").alias("planned_type"))
        .agg(
            count("*").alias("comparable_flights"),
            count_if("swapped").alias("swapped_flights"),
            expr("count_if(departure_delayed AND swapped) AS delayed_swapped"),
            expr("count_if(departure_delayed AND NOT swapped) AS delayed_kept"),
        )
    )


def compute_turnarounds(records: DataFrame) -> DataFrame:
    """Return each turnaround between an aircraft's consecutive flights, with its inbound and outbound delays."""
    flights = _build_rotations(
        records, "in_gate", "in_gate_seconds", "out_gate_seconds"
    )
    return (
        ROTATION_ORDERING.with_neighbours(
            flights,
            previous=[
                "record_id",
                "arrival_airport_iata",
                "in_gate",
                "in_gate_seconds",
            ],
        )
        .filter(
            "previous_arrival_airport_iata = departure_airport_iata AND previous_in_gate <= out_gate"
        )
        .selectExpr(
            "record_id AS outbound_record_id",
            "previous_record_id AS inbound_record_id",
            "tail",
            "departure_airport_iata AS airport_iata",
            "unix_seconds(out_gate) - unix_seconds(previous_in_gate) AS ground_seconds",
            "previous_in_gate_seconds AS inbound_delay_seconds",
            "out_gate_seconds AS outbound_delay_seconds",
        )
    )


def trace_delay_chains(records: DataFrame) -> DataFrame:
    """Return each delayed departure with the root flight of its delay chain and its depth in that chain.

    A delayed departure inherits its delay if the aircraft's previous flight arrived late at the same
    airport. The root is the most recent flight with no inherited delay, which may have departed on
    time. A running maximum finds it in a single pass, regardless of chain length.
    """
    flights = _build_rotations(records, "out_gate_timeliness", "in_gate_timeliness")
    departed_late, arrived_late, previous_arrived_late = (
        col(name) == status.DELAYED
        for name in (
            "out_gate_timeliness",
            "in_gate_timeliness",
            "previous_in_gate_timeliness",
        )
    )
    inherits_delay = (
        departed_late
        & previous_arrived_late
        & expr("previous_arrival_airport_iata = departure_airport_iata")
    )
    delayed_flights = checkpoint_dataframe(
        ROTATION_ORDERING.with_neighbours(
            flights, previous=["arrival_airport_iata", "in_gate_timeliness"]
        )
        .filter(departed_late | arrived_late)
        .withColumns({"left_late": departed_late, "inherits": inherits_delay})
        .select(
            "tail",
            SLICE_COLUMN,
            SPLIT_FLAG_COLUMN,
            *ROTATION_ORDERING.order,
            "departure_airport_iata",
            "left_late",
            "inherits"
        )
    )
    numbered_flights = ROTATION_ORDERING.with_preceding(
        delayed_flights, number=(F.sum, lit(1))
    ).withColumn(
        "own_root",
        expr("IF(inherits, NULL, struct(number, record_id, departure_airport_iata))"),
    )
    return (
        ROTATION_ORDERING.with_preceding(
            numbered_flights, earlier_root=(F.max, "own_root")
        )
        .filter("left_late")
        .withColumn("root", coalesce("own_root", "earlier_root"))
        .selectExpr(
            "record_id",
            "tail",
            "root.record_id AS root_record_id",
            "root.departure_airport_iata AS root_airport_iata",
            "int(number - root.number) AS depth",
        )
    )


def _build_rotations(records: DataFrame, *extra_columns: str) -> DataFrame:
    columns = ["tail", "out_gate", "arrival_airport_iata", *extra_columns]
    flights = current_flights(records, *columns).dropna(subset=["tail", "out_gate"])
    return ROTATION_ORDERING.in_even_slices(
        flights.select("record_id", "departure_airport_iata", *columns)
    )
