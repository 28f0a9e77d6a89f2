"""Entry points that run the traffic views over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sinks.parquet import write_table
from skyledger.sources.tables import airport_register, position_reports
from skyledger.traffic import airports, places, reception, routes
from skyledger.workspace import checkpoint_dataframe, new_scratch_path


def latest_aircraft_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position and state of each aircraft."""
    return places.get_latest_positions(position_reports(spark, data_dir))


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report to the nearest reference airport within 100 km."""
    return places.find_nearest_airports(
        position_reports(spark, data_dir), airport_register(spark, data_dir)
    )


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a density grid of airborne traffic at three zoom levels."""
    return places.build_density_grid(position_reports(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft that were close in time, altitude and distance."""
    return places.close_encounters(position_reports(spark, data_dir))


def receiver_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's total and exclusive contribution to the feed."""
    return reception.compute_receiver_contribution(position_reports(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate report delivery lag per source type and day."""
    return reception.estimate_delivery_lag(position_reports(spark, data_dir))


def approx_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per origin airport for each day and trailing week, using stored daily sketches."""
    sketches = routes.build_daily_aircraft_sketches(position_reports(spark, data_dir))
    return routes.estimate_active_aircraft(
        write_table(sketches, new_scratch_path(spark, "aircraft-sketches"))
    )


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.5% of the position reports with a route."""
    return routes.frequent_routes(position_reports(spark, data_dir))


def locate_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airport's location from take-offs and landings, with its distance from the reference location.

    Also writes a copy of the airport reference table with missing coordinates filled from the estimates.
    """
    reference_airports = airport_register(spark, data_dir)
    estimates = checkpoint_dataframe(
        airports.estimate_airport_locations(position_reports(spark, data_dir))
    )
    write_table(
        airports.fill_missing_coordinates(reference_airports, estimates),
        new_scratch_path(spark, "airports"),
    )
    return airports.compare_with_reference(estimates, reference_airports)
