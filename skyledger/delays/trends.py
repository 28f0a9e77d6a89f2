"""Delay trends. Each flight is counted once, and is delayed if any update in its current record is flagged delayed.

Flights are pre-aggregated by day or hour, so window functions run over time buckets rather than individual flights.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    row_number,
    unix_date,
    weekday,
)

from skyledger.functions.parsing import parse_hour
from skyledger.plans.flights import current_flights


def count_daily_delayed_flights(records: DataFrame) -> DataFrame:
    """Count flights delayed on departure, on arrival, or on either, per UTC departure date."""
    return (
        current_flights(
            records, "departure_date", "departure_delayed", "arrival_delayed"
        )
        .groupBy("departure_date")
        .agg(
            count("*").alias("flights"),
            count_if("departure_delayed").alias("delayed_departures"),
            count_if("arrival_delayed").alias("delayed_arrivals"),
            expr("count_if(departure_delayed OR arrival_delayed) AS delayed_either"),
        )
        .withColumn("delayed_share", expr("delayed_either / flights"))
    )


def compute_delay_rate_by_local_hour(records: DataFrame) -> DataFrame:
    """Compute each airport's departure delay rate, overall and by local weekday (Monday = 1) and hour."""
    hourly_counts = count_departures(
        current_flights(
            records, "departure_delayed", local_hour=parse_hour("departure.time.local")
        ),
        col("departure_airport_iata").alias("airport_iata"),
        (weekday("departure_date_local") + 1).alias("weekday"),
        "local_hour",
    )
    airport_window = Window.partitionBy("airport_iata")
    return hourly_counts.withColumns(
        {
            "delayed_share": expr("delayed_flights / flights"),
            "airport_share": F.sum("delayed_flights").over(airport_window)
            / F.sum("flights").over(airport_window),
        }
    )


def compute_rolling_delay_rate(records: DataFrame) -> DataFrame:
    """Compute each carrier's departure delay rate over the trailing seven UTC days and the previous seven."""
    flights = current_flights(records, "departure_date", "departure_delayed").filter(
        "departure_date IS NOT NULL"
    )
    carrier_window = Window.partitionBy("carrier_iata").orderBy(
        unix_date("departure_date")
    )
    current_week = carrier_window.rangeBetween(-6, 0)
    previous_week = carrier_window.rangeBetween(-13, -7)
    return count_departures(flights, "carrier_iata", "departure_date").select(
        "carrier_iata",
        "departure_date",
        "flights",
        F.sum("flights").over(current_week).alias("flights_7d"),
        F.sum("delayed_flights").over(current_week).alias("delayed_7d"),
        *[
            (
                F.sum("delayed_flights").over(window) / F.sum("flights").over(window)
            ).alias(name)
            for name, window in (
                ("share_7d", current_week),
                ("previous_share_7d", previous_week),
            )
        ],
    )


def count_daily_airport_departures(records: DataFrame) -> DataFrame:
    """Count ``flights`` and ``delayed_flights`` per departure ``airport_iata`` and local ``day``."""
    return count_departures(
        current_flights(records, "departure_delayed"),
        col("departure_airport_iata").alias("airport_iata"),
        col("departure_date_local").alias("day"),
    )


def find_disruption_periods(records: DataFrame) -> DataFrame:
    """Find periods of consecutive local days on which at least half of an airport's departures were delayed."""
    # Gaps and islands: epoch day minus row number is constant across consecutive days.
    period_id = unix_date("day") - row_number().over(
        Window.partitionBy("airport_iata").orderBy("day")
    )
    return (
        count_daily_airport_departures(records)
        .filter("2 * delayed_flights >= flights")
        .withColumn("spell", period_id)
        .groupBy("airport_iata", "spell")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").cast("int").alias("days"),
            F.sum("flights").alias("flights"),
            F.sum("delayed_flights").alias("delayed_flights"),
        )
        .drop("spell")
    )


def count_departures(flights: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``flights`` and ``delayed_flights``, grouped by ``keys``."""
    return flights.groupBy(*keys).agg(
        count("*").alias("flights"),
        count_if("departure_delayed").alias("delayed_flights"),
    )
