"""Reports on flight status history, outcomes and state transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    trunc,
    unix_seconds,
)

from skyledger.functions import status
from skyledger.functions.parsing import parse_instant, parse_variation
from skyledger.plans.flights import current_flights, flatten_records

# Maps each final outcome to its terminal states.
STATES_BY_OUTCOME = {
    "completed": ("Landed", "AtGate"),
    "cancelled": ("Cancelled",),
    "diverted": ("Diverted",),
}


def explode_status_history(records: DataFrame) -> DataFrame:
    """Explode each record into one flat, typed row per status update."""
    flight_columns = ["carrier_iata", "flight_number", "departure_date"]
    field_paths = {
        "state": status.STATES,
        "updated_at": status.UPDATE_TIMES,
        "registration": status.REGISTRATIONS,
        "out_gate_timeliness": status.DEPARTURE_FLAGS,
        "in_gate_timeliness": status.ARRIVAL_FLAGS,
        "out_gate_seconds": f"{status.DEPARTURES}.outGateVariation",
        "in_gate_seconds": f"{status.ARRIVALS}.inGateVariation",
    }
    parsers = {
        "updated_at": parse_instant,
        "out_gate_seconds": parse_variation,
        "in_gate_seconds": parse_variation,
    }
    return (
        flatten_records(
            records,
            "record_id",
            *flight_columns,
            **{name: col(path) for name, path in field_paths.items()},
        )
        .select(
            "record_id",
            *flight_columns,
            posexplode(arrays_zip(*field_paths)).alias("update_index", "update"),
        )
        .select("record_id", "update_index", *flight_columns, "update.*")
        .withColumns({name: parse(name) for name, parse in parsers.items()})
    )


def get_latest_status(records: DataFrame) -> DataFrame:
    """Return each flight's state, aircraft and actual times from its latest update."""
    return current_flights(
        records,
        "updates",
        "state",
        "updated_at",
        "registration",
        "out_gate_timeliness",
        "in_gate_timeliness",
        "out_gate",
        "off_ground",
        "on_ground",
        "in_gate",
    )


def count_weekly_outcomes(records: DataFrame) -> DataFrame:
    """Count flights per carrier and local week by the outcome in their latest update."""
    outcome_conditions = {
        outcome: col("state").isin(*states)
        for outcome, states in STATES_BY_OUTCOME.items()
    }
    is_unfinished = isnotnull("updated_at") & ~greatest(
        lit(False), *outcome_conditions.values()
    )
    return (
        current_flights(records, "state", "updated_at")
        .groupBy(
            "carrier_iata", trunc("departure_date_local", "week").alias("week_start")
        )
        .agg(
            count("*").alias("flights"),
            *[
                count_if(condition).alias(outcome)
                for outcome, condition in outcome_conditions.items()
            ],
            count_if(is_unfinished).alias("unfinished"),
            count_if(isnull("updated_at")).alias("no_status"),
        )
    )


def transitions(records: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of each state transition.

    A flight's updates are stored in one array, so they are sorted and paired within the row, without a window.
    """

    def build_transition(update: Column, index: Column) -> Column:
        next_update = get("timeline", index + 1)
        seconds = unix_seconds(next_update["at"]) - unix_seconds(update["at"])
        states = update["value"].alias("from_state"), next_update["value"].alias(
            "to_state"
        )
        return struct(*states, seconds.alias("seconds"))

    return (
        current_flights(
            records, timeline=sort_array(status.timed_updates(status.STATES))
        )
        .select("record_id", inline(transform("timeline", build_transition)))
        .filter("to_state IS NOT NULL")
        .groupBy("from_state", "to_state")
        .agg(
            count("*").alias("transitions"),
            count_distinct("record_id").alias("flights"),
            avg("seconds").alias("mean_seconds"),
        )
        .withColumn(
            "share",
            col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_state")),
        )
    )
