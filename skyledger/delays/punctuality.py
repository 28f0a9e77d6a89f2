"""Punctuality by carrier, airport, route and service. Each flight is counted once, using its current record."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    rank,
    row_number,
    when,
    zeroifnull,
)

from skyledger.functions.status import DELAYED
from skyledger.operators.quantiles import percentile, build_cumulative_histogram
from skyledger.plans.flights import current_flights
from skyledger.plans.registers import join_reference_table


def rank_carriers(records: DataFrame, airlines: DataFrame) -> DataFrame:
    """Rank carriers by late arrival rate, over flights whose latest update has an arrival timeliness flag."""
    carrier_stats = (
        current_flights(records, "in_gate_timeliness", "in_gate_seconds")
        .filter("in_gate_timeliness IS NOT NULL")
        .groupBy("carrier_iata")
        .agg(
            count("*").alias("rated_flights"),
            count_if(col("in_gate_timeliness") == DELAYED).alias("late_flights"),
            avg("in_gate_seconds").alias("mean_delay_seconds"),
        )
        .withColumn("late_share", expr("late_flights / rated_flights"))
    )
    # The unpartitioned window is safe: its input has one row per carrier, regardless of flight volume.
    return join_reference_table(
        carrier_stats,
        airlines,
        "airline_id",
        {"carrier_iata": "iata_code"},
        carrier_name="name",
    ).select(
        "carrier_iata",
        "carrier_name",
        "rated_flights",
        "late_flights",
        "late_share",
        "mean_delay_seconds",
        rank().over(Window.orderBy("late_share")).alias("punctuality_rank"),
    )


def roll_up_airport_delays(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Count flights and delays per departure airport, with country subtotals and a grand total."""
    airport_carrier_counts = (
        current_flights(records, "departure_delayed", "arrival_delayed")
        .groupBy(col("departure_airport_iata").alias("airport_iata"), "carrier_iata")
        .agg(
            count("*").alias("flights"),
            count_if("departure_delayed").alias("delayed_departures"),
            count_if("arrival_delayed").alias("delayed_arrivals"),
        )
    )
    count_cols = ["flights", "delayed_departures", "delayed_arrivals"]
    # Spark's rollup omits the grand total on empty input. An all-null row forces one without affecting counts.
    placeholder_row = records.sparkSession.range(1).select()
    return (
        join_reference_table(
            airport_carrier_counts,
            airports,
            "airport_id",
            {"airport_iata": "iata_code"},
            country="country",
        )
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("country", "airport_iata")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'airport' WHEN 1 THEN 'country' ELSE 'total' END AS scope"
            ),
            *[zeroifnull(F.sum(name)).alias(name) for name in count_cols],
            count_distinct("carrier_iata").alias("carriers"),
        )
        .filter("flights > 0 OR scope = 'total'")
        .select("scope", "country", "airport_iata", *count_cols, "carriers")
    )


def compute_route_delay_percentiles(records: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum arrival delay per route."""
    delays = (
        current_flights(records, "arrival_airport_iata", "in_gate_seconds")
        .select("departure_airport_iata", "arrival_airport_iata", "in_gate_seconds")
        .toDF("origin", "destination", "delay")
        .dropna()
    )
    return (
        build_cumulative_histogram(delays, ["origin", "destination"], "delay")
        .groupBy("origin", "destination")
        .agg(
            F.max("total").alias("flights"),
            *[
                percentile("delay", percent).alias(f"p{percent}_seconds")
                for percent in (50, 90, 99)
            ],
            F.max("delay").alias("max_seconds"),
        )
    )


def get_most_delayed_services(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` flight numbers by total departure delay at each airport."""
    is_delayed = col("out_gate_timeliness") == DELAYED
    service_stats = (
        current_flights(records, "out_gate_timeliness", "out_gate_seconds")
        .groupBy(
            col("departure_airport_iata").alias("airport_iata"),
            "carrier_iata",
            "flight_number",
        )
        .agg(
            count("*").alias("flights"),
            count_if(is_delayed).alias("late_flights"),
            F.sum(when(is_delayed, greatest("out_gate_seconds", lit(0)))).alias(
                "lost_seconds"
            ),
        )
    )
    rank_window = Window.partitionBy("airport_iata").orderBy(
        desc("lost_seconds"), "carrier_iata", "flight_number"
    )
    return (
        service_stats.filter("lost_seconds > 0")
        .select(
            "airport_iata",
            row_number().over(rank_window).alias("place"),
            *service_stats.columns[1:],
        )
        .filter(col("place") <= top_n)
    )


def count_delay_flag_combinations(records: DataFrame) -> DataFrame:
    """Count flights by direction and combination of record-level, latest-update and ever-delayed flags."""
    flights = current_flights(
        records,
        "out_gate_timeliness",
        "in_gate_timeliness",
        "departure_delayed",
        "arrival_delayed",
        own_departure=col("departure.actualTime.outGateTimeliness"),
        own_arrival=col("arrival.actualTime.inGateTimeliness"),
    )
    unpivoted_flags = flights.selectExpr(
        """stack(2, 'departure', own_departure, out_gate_timeliness, departure_delayed,
                    'arrival', own_arrival, in_gate_timeliness, arrival_delayed)
           AS (direction, record_flag, last_flag, ever_delayed)"""
    )
    return unpivoted_flags.groupBy(*unpivoted_flags.columns).agg(
        count("*").alias("flights")
    )
