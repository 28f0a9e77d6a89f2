"""Backfill each streaming job from the tables in ``data_dir``, and return its stored result.

Historical data is replayed in batches, in arrival order. After each batch, the job restarts from
its checkpoint and stops once it has processed all available input.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions import status
from skyledger.sources import feeds, replay
from skyledger.sources.tables import position_files, position_reports, schedule_flights
from skyledger.streaming import flights, positions
from skyledger.streaming.backfill import backfill
from skyledger.workspace import new_scratch_path

# Replay only the columns each job reads. These are shared by most jobs.
_REPORT_COLUMNS = ["report_id", "received_at", "AircraftId", "LastUpdate"]
_RECORD_COLUMNS = [
    "record_id",
    "received_at",
    status.DEPARTURE_FLAGS,
    status.ARRIVAL_FLAGS,
]


def stream_position_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each position file exactly once as it arrives, and summarize the stored rows by event hour."""
    files = position_files(spark, data_dir)
    landing_dir = new_scratch_path(spark, "inbox")
    job = positions.PositionLoad(spark, new_scratch_path(spark, "stream"))
    for batch in replay.split_into_batches(files, "file_id").values():
        job.catch_up(
            feeds.stream_positions(
                spark, replay.write_landing_files(batch, landing_dir)
            )
        )
    return job.hourly_summary()


def stream_unique_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the timely positions in the report stream."""
    return backfill(
        positions.UniquePositions, "received_at", position_reports(spark, data_dir)
    ).read()


def stream_inbound_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne aircraft per destination airport over a one-hour sliding window."""
    reports = position_reports(
        spark, data_dir, [*_REPORT_COLUMNS, "Onground", "Destination"]
    )
    return backfill(positions.InboundTraffic, "received_at", reports).read()


def stream_emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports with emergency transponder codes into one alert per episode."""
    reports = position_reports(
        spark, data_dir, [*_REPORT_COLUMNS, "Squawk", "Altitude"]
    )
    return backfill(positions.EmergencyEpisodes, "received_at", reports).read()


def stream_out_of_order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of out-of-order reports and their maximum event-time lag per aircraft."""
    reports = position_reports(spark, data_dir, _REPORT_COLUMNS)
    return backfill(positions.OutOfOrderReports, "report_id", reports).read()


def stream_delay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delay counts incrementally, ignoring replayed records."""
    records = schedule_flights(
        spark, data_dir, [*_RECORD_COLUMNS, "departure.date.utc"]
    )
    return backfill(flights.DelayCounts, "received_at", records).read()


def stream_flight_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's latest status. Late or stale records never overwrite a newer status."""
    key_columns = [
        "carrier.iata",
        "flightNumber",
        "departure.airport.iata",
        "departure.date.local",
    ]
    records = schedule_flights(
        spark,
        data_dir,
        [*_RECORD_COLUMNS, *key_columns, status.UPDATE_TIMES, status.STATES],
    )
    return backfill(flights.FlightBoard, "received_at", records).read()


def stream_delayed_flight_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delayed flight record to its aircraft's position reports received within 30 minutes of it."""
    reports = position_reports(
        spark, data_dir, [*_REPORT_COLUMNS, "Registration", "Latitude", "Longitude"]
    )
    records = schedule_flights(
        spark, data_dir, [*_RECORD_COLUMNS, status.REGISTRATIONS]
    )
    return backfill(
        flights.DelayedFlightPositions, "received_at", records, reports
    ).read()
