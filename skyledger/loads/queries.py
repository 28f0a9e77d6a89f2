"""Jobs that run the load and its individual steps on the tables in ``data_dir``.

Jobs that write data create a new store in the shared directory and return the rows read back from it.
"""

from contextlib import closing
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from skyledger.functions.codes import on_ground
from skyledger.functions.times import from_epoch_seconds
from skyledger.loads import runs, targets
from skyledger.loads.incremental import IncrementalScheduleLoad
from skyledger.loads.targets import SCHEDULE_FIELDS, TargetTable, flatten_schedule
from skyledger.plans.flights import flatten_records
from skyledger.sinks.database import Database, get_configured_database
from skyledger.sinks.parquet import write_table
from skyledger.sources import feeds, replay, tables
from skyledger.workspace import checkpoint_dataframe, new_scratch_path


def load_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load on cumulative batches of schedule files and return the ledger."""
    files = tables.schedule_files(spark, data_dir)
    loader = IncrementalScheduleLoad(spark, new_scratch_path(spark, "incremental"))
    has_arrived = lit(False)
    for range_predicate in replay.build_range_predicates(files, "file_id"):
        has_arrived |= range_predicate
        loader.run(files.filter(has_arrived))
    return loader.ledger.read().drop("digest")


def scan_schedule_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw schedule files, write all schema fields and return the main ones."""
    records = feeds.decode_schedule(tables.schedule_files(spark, data_dir))
    return _select_main_fields(write_table(records, new_scratch_path(spark, "records")))


def unwrap_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main fields of each record in the raw schedule files without writing anything."""
    return _select_main_fields(
        feeds.decode_schedule(tables.schedule_files(spark, data_dir))
    )


def scan_positions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every position report, with all fields, from JSON files."""
    landing_dir = replay.write_landing_files(
        tables.position_files(spark, data_dir), new_scratch_path(spark, "positions")
    )
    return feeds.read_positions(spark, landing_dir)


def shared_schedule_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each schedule table's input rows in a dry run that parses the raw files once."""
    with runs.shared_extract(
        feeds.decode_schedule(tables.schedule_files(spark, data_dir), SCHEDULE_FIELDS)
    ) as extract:
        row_counts = [
            target.rows(extract).select(
                lit(target.name).alias("table_name"), count("*").alias("offered_rows")
            )
            for target in targets.SCHEDULE_TARGETS
        ]
        return checkpoint_dataframe(reduce(DataFrame.union, row_counts))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (IATA, ICAO, FAA) departure airport codes in the decoded records."""
    return targets.AIRPORTS.rows(_extract_schedule_from_records(spark, data_dir))


def airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (IATA, ICAO) carrier codes in the decoded records."""
    return targets.AIRLINES.rows(_extract_schedule_from_records(spark, data_dir))


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each decoded record to a row of the flights table."""
    return targets.FLIGHTS.rows(_extract_schedule_from_records(spark, data_dir))


def aircraft_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each decoded report to a row of the positions table."""
    return targets.AIRCRAFT_POSITIONS.rows(tables.position_reports(spark, data_dir))


def preview_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 delay rows for the decoded records, as printed during a load."""
    return runs.get_preview_rows(
        targets.delay_rows(_extract_schedule_from_records(spark, data_dir))
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three dates the load reads from each record. Unparseable values become null."""
    records = tables.schedule_flights(spark, data_dir)
    return flatten_records(
        records,
        "record_id",
        "departure_date",
        "departure_date_local",
        "arrival_date_local",
    )


def parse_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's local departure and arrival times. Unparseable values become null."""
    return flatten_records(
        tables.schedule_flights(spark, data_dir),
        "record_id",
        "departure_time_local",
        "arrival_time_local",
    )


def ground_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's integer ground flag and the boolean it is stored as."""
    reports = tables.position_reports(spark, data_dir)
    return reports.select(
        "report_id", col("Onground").alias("flag"), on_ground().alias("onground")
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw report's epoch seconds and the timestamp they are stored as."""
    reports = feeds.decode_raw_positions(tables.position_files(spark, data_dir))
    seconds = col("LastUpdate")
    return reports.select(
        "file_id",
        seconds.alias("epoch_seconds"),
        from_epoch_seconds(seconds).alias("last_update"),
    )


def _land_feeds(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return (
        replay.write_landing_files(
            tables.position_files(spark, data_dir), new_scratch_path(spark, "positions")
        ),
        replay.write_landing_files(
            tables.schedule_files(spark, data_dir), new_scratch_path(spark, "schedule")
        ),
    )


def _extract_schedule_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_schedule(
        feeds.decode_schedule(tables.schedule_files(spark, data_dir), SCHEDULE_FIELDS)
    )


def _extract_schedule_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_schedule(tables.schedule_flights(spark, data_dir))


def _require_success(result: runs.RunResult) -> None:
    if not result.success:
        raise RuntimeError(f"Run {result.run_id} failed: {result.error}")


def _select_main_fields(records: DataFrame) -> DataFrame:
    endpoint_exprs = [
        f"{endpoint}.{field} AS {endpoint}_{field.replace('.', '_')}"
        for endpoint in ("departure", "arrival")
        for field in ("terminal", "date.utc", "time.utc")
    ]
    return records.selectExpr(
        "file_id",
        "record_index",
        "flightNumber AS flight_number",
        "carrier.iata AS carrier_iata",
        "serviceSuffix AS service_suffix",
        "sequenceNumber AS sequence_number",
        "flightType AS flight_type",
        "elapsedTime AS elapsed_time",
        "aircraftType.iata AS aircraft_type_iata",
        "serviceType.iata AS service_type_iata",
        *endpoint_exprs,
        "array_size(statusDetails.state) AS updates",
    )
