"""Run data quality checks on the tables in ``data_dir``, quarantining to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.quality import deliveries, limits, positions, schedule
from skyledger.sources import tables
from skyledger.workspace import new_scratch_path


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed values that exceed the column length limits of the target tables."""
    return limits.find_oversized_values(
        tables.position_reports(spark, data_dir),
        tables.schedule_flights(spark, data_dir),
    )


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict for each feed file and quarantine those that would cause silent data loss."""
    files = tables.position_files(spark, data_dir), tables.schedule_files(
        spark, data_dir
    )
    return deliveries.quarantine_files(
        *files, new_scratch_path(spark, "file-quarantine")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in the raw feeds."""
    return deliveries.detect_schema_drift(
        tables.position_files(spark, data_dir), tables.schedule_files(spark, data_dir)
    )


def unreadable_schedule_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable date and time strings with their occurrence counts."""
    return schedule.find_unparseable_values(tables.schedule_flights(spark, data_dir))


def schedule_time_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose UTC times, local times and scheduled duration are inconsistent."""
    return schedule.find_time_mismatches(tables.schedule_flights(spark, data_dir))


def quarantine_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reports into accepted and quarantine tables and return the rejected IDs with their reasons."""
    reports = tables.position_reports(spark, data_dir)
    _, quarantined = positions.quarantine_reports(
        reports, new_scratch_path(spark, "screened")
    )
    return quarantined.select("report_id", "reasons")


def profile_position_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily completeness and cardinality of each position field to detect source degradation."""
    return positions.compute_daily_profile(tables.position_reports(spark, data_dir))
