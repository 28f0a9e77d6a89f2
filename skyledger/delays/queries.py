"""Delay report queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.delays import punctuality, trends
from skyledger.sources.tables import (
    airline_register,
    airport_register,
    schedule_flights,
)


def distinct_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed flights per day, deduplicated across records and status updates."""
    return trends.count_daily_delayed_flights(schedule_flights(spark, data_dir))


def delays_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's departure delay rate by local weekday and hour."""
    return trends.compute_delay_rate_by_local_hour(schedule_flights(spark, data_dir))


def rolling_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's rolling seven-day delay rate with the previous seven days."""
    return trends.compute_rolling_delay_rate(schedule_flights(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days on which at least half of an airport's departures were delayed."""
    return trends.find_disruption_periods(schedule_flights(spark, data_dir))


def carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by late arrival rate."""
    return punctuality.rank_carriers(
        schedule_flights(spark, data_dir), airline_register(spark, data_dir)
    )


def airport_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed flights per departure airport, per country and in total."""
    return punctuality.roll_up_airport_delays(
        schedule_flights(spark, data_dir), airport_register(spark, data_dir)
    )


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles per route."""
    return punctuality.compute_route_delay_percentiles(
        schedule_flights(spark, data_dir)
    )


def most_delayed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five flight numbers by total departure delay at each airport."""
    return punctuality.get_most_delayed_services(schedule_flights(spark, data_dir))


def timeliness_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the record-level, latest-update and ever-delayed flags."""
    return punctuality.count_delay_flag_combinations(schedule_flights(spark, data_dir))
