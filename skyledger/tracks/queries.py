"""Entry points that run the track analyses on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import airport_register, position_reports
from skyledger.tracks import faults, legs, repair, resampling, thinning
from skyledger.workspace import stored


def flown_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's flight legs with start and end times, distance and maximum altitude."""
    return legs.flown_legs(position_reports(spark, data_dir))


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect take-offs and landings in the position feed and match each to its nearest airport."""
    return legs.takeoffs_and_landings(
        position_reports(spark, data_dir), airport_register(spark, data_dir)
    )


def aircraft_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed airborne and ground time per aircraft and day."""
    return legs.compute_daily_usage(position_reports(spark, data_dir))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect aircraft flying full circles, which indicates an airborne delay."""
    return legs.holding_patterns(position_reports(spark, data_dir))


def impossible_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find track segments that imply an impossible speed."""
    return faults.find_impossible_jumps(position_reports(spark, data_dir))


def conflicting_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps where an aircraft is reported at more than one position."""
    return faults.conflicting_positions(position_reports(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track at five-minute intervals without interpolating across long gaps."""
    return resampling.resample(position_reports(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for storage and maps, staying within 2 km of every reported position."""
    return thinning.simplify(position_reports(spark, data_dir))


def repair_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, smoothed track per physical aircraft, with the repairs applied to each point.

    The stored table also contains the reports that could not be repaired, each with its rejection reason.
    """
    return repair.drop_rejected_points(
        stored(
            repair.repair_with_rejects(position_reports(spark, data_dir)),
            "repaired-tracks",
        )
    )
