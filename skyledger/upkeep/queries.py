"""Table maintenance jobs that run on the tables in ``data_dir``.

Each job writes a new table to shared storage, in batches if the job is incremental, and
reads it back to produce the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp

from skyledger.sinks.database import Database, get_configured_database
from skyledger.sinks.parquet import write_table
from skyledger.sources import tables
from skyledger.sources.replay import split_into_batches
from skyledger.upkeep import flights, positions, registers
from skyledger.workspace import new_scratch_path


def assign_row_ids(
    spark: SparkSession, data_dir: str, second_run_from: str = "2024-03-01T00:00:00Z"
) -> DataFrame:
    """Load all reports with surrogate ids in two runs; the second run's ids are greater than the first's."""
    reports = tables.position_reports(spark, data_dir)
    path = new_scratch_path(spark, "numbered")
    is_first_run = col("received_at") < to_timestamp(lit(second_run_from))
    for batch in (reports.filter(is_first_run), reports.filter(~is_first_run)):
        positions.append_with_surrogate_ids(batch, path)
    return (
        positions.get_positions_table(spark, path)
        .read()
        .select("id", "report_id", "run_number")
    )


def dedupe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate positions incrementally, appending only the new ones from each batch."""
    path = new_scratch_path(spark, "unique-positions")
    for reports in split_into_batches(
        tables.position_reports(spark, data_dir), "report_id"
    ).values():
        positions.append_unique_positions(reports, path)
    return positions.read_unique_positions(spark, path)


def archive_positions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive reports, including late-arriving ones, partitioned by event date, and return a daily summary."""
    path = new_scratch_path(spark, "archive")
    for reports in split_into_batches(
        tables.position_reports(spark, data_dir), "report_id"
    ).values():
        positions.archive_by_day(reports, path)
    return positions.summarize_archive(positions.read_archive(spark, path))


def upsert_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert schedule records in batches and return the current row for each flight."""
    current_flights = flights.CurrentFlights(
        spark, new_scratch_path(spark, "current-flights")
    )
    for batch_id, records in split_into_batches(
        tables.schedule_flights(spark, data_dir), "record_id"
    ).items():
        current_flights.merge(records, batch_id)
    return current_flights.table.read()


def schedule_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each flight's schedule versions with their validity intervals (SCD Type 2)."""
    history = flights.build_change_history(tables.schedule_flights(spark, data_dir))
    return write_table(history, new_scratch_path(spark, "history"))


def link_flights_to_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the flight fact table with airline and airport foreign keys."""
    flight_facts = flights.build_flight_fact_table(
        tables.schedule_flights(spark, data_dir),
        tables.airport_register(spark, data_dir),
        tables.airline_register(spark, data_dir),
    )
    return write_table(flight_facts, new_scratch_path(spark, "linked-flights"))


def merge_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airport register merged with the schedule's airports and return the rows with an IATA code."""
    records = tables.schedule_flights(spark, data_dir)
    register = tables.airport_register(spark, data_dir)
    airports = write_table(
        registers.merge_airports(records, register), new_scratch_path(spark, "airports")
    )
    return airports.filter("iata_code IS NOT NULL").drop(
        "city", "latitude", "longitude"
    )


def merge_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the airline register merged with the schedule's carriers."""
    records = tables.schedule_flights(spark, data_dir)
    register = tables.airline_register(spark, data_dir)
    return write_table(
        registers.merge_airlines(records, register), new_scratch_path(spark, "airlines")
    )
