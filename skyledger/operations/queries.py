"""Airport and fleet operations queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operations import airports, connections, fleet, statuses
from skyledger.sources.tables import schedule_flights


def explode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested status updates into a flat, typed history."""
    return statuses.explode_status_history(schedule_flights(spark, data_dir))


def latest_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state, aircraft and actual times for each flight."""
    return statuses.get_latest_status(schedule_flights(spark, data_dir))


def flight_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights that were completed, cancelled, diverted or have no final status, per carrier and week."""
    return statuses.count_weekly_outcomes(schedule_flights(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each flight status transition."""
    return statuses.transitions(schedule_flights(spark, data_dir))


def airport_taxi_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taxi-out and taxi-in time statistics per airport."""
    return airports.compute_taxi_time_stats(schedule_flights(spark, data_dir))


def airport_peak_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled movements per airport and day, with the peak rolling hour."""
    return airports.peak_movements(schedule_flights(spark, data_dir))


def equipment_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's equipment swaps and how many of the affected flights departed late."""
    return fleet.equipment_swaps(schedule_flights(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the turnaround time between an aircraft's consecutive flights, with inbound and outbound delays."""
    return fleet.compute_turnarounds(schedule_flights(spark, data_dir))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delayed departure back to the flight where the aircraft's delay originated."""
    return fleet.trace_delay_chains(schedule_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections per hub, carrier and day."""
    return connections.count_connections(schedule_flights(spark, data_dir))
