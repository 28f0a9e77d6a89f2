"""Airport traffic and taxi time statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, unix_seconds

from skyledger.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    time_bucket,
    whole_seconds_between,
)
from skyledger.operators.quantiles import median, build_cumulative_histogram
from skyledger.plans.flights import current_flights


def compute_taxi_time_stats(records: DataFrame) -> DataFrame:
    """Compute mean, median and maximum taxi time per airport: gate to take-off (``out``) and touchdown to gate (``in``)."""
    flights = current_flights(
        records,
        "arrival_airport_iata",
        "out_gate",
        "off_ground",
        "on_ground",
        "in_gate",
    )
    taxi_times = (
        flights.withColumn("outbound", whole_seconds_between("out_gate", "off_ground"))
        .withColumn("inbound", whole_seconds_between("on_ground", "in_gate"))
        .selectExpr(
            "stack(2, departure_airport_iata, 'out', outbound, arrival_airport_iata, 'in', inbound)"
            " AS (airport_iata, direction, seconds)"
        )
        .filter("airport_iata IS NOT NULL AND seconds >= 0")
    )
    return (
        build_cumulative_histogram(taxi_times, ["airport_iata", "direction"], "seconds")
        .groupBy("airport_iata", "direction")
        .agg(
            F.max("total").alias("flights"),
            expr("sum(double(seconds) * occurrences) / max(total) AS mean_seconds"),
            median("seconds").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def peak_movements(records: DataFrame) -> DataFrame:
    """Count scheduled departures and arrivals per airport and UTC day, with the peak 60-minute window starting that day.

    Movements are pre-aggregated per minute. Each daily window partition also includes the first
    hour of the next day, so the rolling sum processes at most 1,500 rows per partition.
    """
    minute_counts = (
        current_flights(
            records, "arrival_airport_iata", "scheduled_departure", "scheduled_arrival"
        )
        .selectExpr(
            """stack(2, departure_airport_iata, scheduled_departure, true,
                        arrival_airport_iata, scheduled_arrival, false) AS (airport_iata, time, leaves)"""
        )
        .dropna()
        .groupBy("airport_iata", "time")
        .agg(
            expr("count_if(leaves) AS departures"),
            expr("count_if(NOT leaves) AS arrivals"),
        )
    )
    movement_day = time_bucket("time", DAY)
    next_hour_window = (
        Window.partitionBy("airport_iata", "day")
        .orderBy(unix_seconds("time"))
        .rangeBetween(0, HOUR - 1)
    )
    return (
        minute_counts.withColumn(
            "day",
            explode(
                sequence(time_bucket(add_seconds("time", -HOUR), DAY), movement_day)
            ),
        )
        .withColumn("load", expr("sum(departures + arrivals)").over(next_hour_window))
        .filter(col("day") == movement_day)
        .groupBy("airport_iata", "day")
        .agg(
            expr("date_from_unix_date(int(day)) AS movement_date"),
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            F.max("load").alias("peak_movements"),
            expr("min_by(time, struct(-load, time)) AS peak_start"),
        )
        .drop("day")
    )
