"""Graph queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.network import identities, routes
from skyledger.sources.tables import position_reports, schedule_flights


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by their PageRank in the route network."""
    return routes.compute_airport_importance(schedule_flights(spark, data_dir))


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of flights between each connected pair of airports."""
    return routes.fewest_legs(schedule_flights(spark, data_dir))


def earliest_arrivals(
    spark: SparkSession, data_dir: str, start: str = "2024-02-12T00:00:00Z"
) -> DataFrame:
    """Return the earliest scheduled arrival at each airport reachable from the busiest airport."""
    return routes.earliest_arrivals(schedule_flights(spark, data_dir), start)


def aircraft_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft ids linked by shared registrations to detect aliases and misassigned ids."""
    return identities.resolve_identity_groups(position_reports(spark, data_dir))
