"""Queries that join the position and schedule feeds, run over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.linking import by_name, by_tail
from skyledger.sinks.parquet import write_table
from skyledger.sources.tables import position_reports, schedule_flights
from skyledger.workspace import new_scratch_path


def match_positions_to_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report to its scheduled flight, write the result and return the report-to-flight mapping."""
    matched = by_name.match_reports_to_flights(
        position_reports(spark, data_dir), schedule_flights(spark, data_dir)
    )
    return write_table(matched, new_scratch_path(spark, "matched-reports")).select(
        "report_id", "record_id", "candidates"
    )


def flight_tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position feed coverage for each completed flight, including flights with no reports."""
    return by_tail.compute_tracking_coverage(
        schedule_flights(spark, data_dir), position_reports(spark, data_dir)
    )


def position_at_delay_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assigned aircraft's last known position as of each flight's first delay notice."""
    return by_tail.position_at_delay_notice(
        schedule_flights(spark, data_dir), position_reports(spark, data_dir)
    )


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of the position feed's ETAs, grouped by remaining flight time."""
    return by_tail.eta_accuracy(
        position_reports(spark, data_dir), schedule_flights(spark, data_dir)
    )
