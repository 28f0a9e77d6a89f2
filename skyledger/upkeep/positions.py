"""Incrementally loaded position tables.

The two deduplicated tables are partitioned by report date. Duplicates share a date, so a batch is
compared only with the partitions it touches. Only missing rows are appended, so rerunning a
completed or partially written batch is idempotent.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.functions.times import utc_date
from skyledger.loads.targets import AIRCRAFT_POSITIONS
from skyledger.operators.joins import broadcast_if_small, deduplicate_hot_rows
from skyledger.operators.picking import deduplicate_by_key
from skyledger.plans.positions import select_report_columns
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.session import get_shuffle_partitions
from skyledger.sinks import files
from skyledger.sinks.batches import AppendTable
from skyledger.sinks.parquet import append_by_day

_POSITION_COLUMNS = list(AIRCRAFT_POSITIONS.columns)
_POSITION_SCHEMA = f"report_id BIGINT, {AIRCRAFT_POSITIONS.schema(with_id=False)}"
_PARTITION_COLUMN = "report_date"
# Batches are split evenly across tasks, within bounds that avoid small files and keep sorts in memory.
_MIN_TASK_ROWS = 25_000
_MAX_TASK_ROWS = 250_000
_ID_BUCKETS = 64


def get_positions_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table written by ``append_with_surrogate_ids``."""
    return AppendTable(
        spark, path, f"id BIGINT, run_number INT, {_POSITION_SCHEMA}", id_column="id"
    )


def append_with_surrogate_ids(reports: DataFrame, path: str) -> None:
    """Append all reports as the next run, with surrogate ids greater than any previously assigned."""
    table = get_positions_table(reports.sparkSession, path)
    run_number = len(table.batches()) + 1
    positions = select_report_columns(
        reports, "report_id", *_POSITION_COLUMNS
    ).withColumn("run_number", lit(run_number))
    table.append(positions, f"run-{run_number}")


def append_unique_positions(reports: DataFrame, path: str) -> None:
    """Append positions not already in the table, keeping the lowest ``report_id`` for each.

    Deduplication uses all stored position columns, so a report picked up by two receivers is stored once.
    """
    positions = select_report_columns(
        reports, "report_id", *_POSITION_COLUMNS
    ).withColumn("stored", lit(False))
    report_date = utc_date("last_update")
    if files.exists(reports.sparkSession, path):
        epoch_days = [
            epoch_day
            for (epoch_day,) in positions.select(unix_date(report_date))
            .distinct()
            .collect()
        ]
        existing = (
            _read_positions(reports.sparkSession, path)
            .filter(_day_filter(epoch_days))
            .drop(_PARTITION_COLUMN)
        )
        positions = positions.unionByName(existing.withColumn("stored", lit(True)))
    # A single aggregation deduplicates both within the batch and against existing rows.
    deduplicated = positions.groupBy(*_POSITION_COLUMNS).agg(
        F.min("report_id").alias("report_id"), F.max("stored").alias("stored")
    )
    append_by_day(
        deduplicated.filter("NOT stored").select(
            "report_id", *_POSITION_COLUMNS, report_date.alias(_PARTITION_COLUMN)
        ),
        path,
        _PARTITION_COLUMN,
    )


def read_unique_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``append_unique_positions``."""
    return _read_positions(spark, path).drop(_PARTITION_COLUMN)


def archive_by_day(reports: DataFrame, path: str) -> None:
    """Archive raw reports without duplicates, partitioned by UTC event date."""
    reports = reports.withColumn(_PARTITION_COLUMN, utc_date("LastUpdate"))
    daily_stats = _collect_daily_id_stats(reports)
    if files.exists(reports.sparkSession, path):
        if not daily_stats:
            return
        epoch_days, min_ids, max_ids, *_ = zip(*daily_stats)
        # Ids increase with arrival time, so for a new batch min/max file statistics skip nearly all existing data.
        overlap_filter = _day_filter(epoch_days) & col("report_id").between(
            min(min_ids), max(max_ids)
        )
        existing_ids = (
            read_archive(reports.sparkSession, path)
            .filter(overlap_filter)
            .select("report_id")
        )
        reports = reports.join(
            broadcast_if_small(existing_ids), "report_id", "left_anti"
        )
    append_by_day(
        _deduplicate_by_day(reports, daily_stats),
        path,
        _PARTITION_COLUMN,
        rebalance=False,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``archive_by_day``; filtering on ``report_date`` prunes partitions."""
    return spark.read.schema(
        StructType([*TABLE_SCHEMAS["position_reports"]]).add(_PARTITION_COLUMN, "date")
    ).parquet(path)


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return daily counts of reports, aircraft and reports received on a later day, plus the last receipt time."""
    return archive.groupBy(_PARTITION_COLUMN).agg(
        count("*").alias("reports"),
        count_distinct("AircraftId").alias("aircraft"),
        count_if(utc_date("received_at") > col(_PARTITION_COLUMN)).alias(
            "late_reports"
        ),
        F.max("received_at").alias("last_received"),
    )


def _collect_daily_id_stats(reports: DataFrame) -> list[Row]:
    """Collect the min id, max id, row count and estimated max duplicates of any one id for each epoch day."""
    bucket_stats = reports.groupBy(
        unix_date(_PARTITION_COLUMN).alias("day"),
        pmod(F.hash("report_id"), lit(_ID_BUCKETS)),
    ).agg(
        F.min("report_id").alias("lowest"),
        F.max("report_id").alias("highest"),
        count("*").alias("rows"),
    )
    # Distinct ids hash evenly, so the largest bucket's excess over the mean estimates the duplicate count.
    estimated_duplicates = F.max("rows") - F.sum("rows") / _ID_BUCKETS
    daily_stats = bucket_stats.groupBy("day").agg(
        F.min("lowest"), F.max("highest"), F.sum("rows"), estimated_duplicates
    )
    return daily_stats.toDF("day", "lowest", "highest", "size", "copies").collect()


def _deduplicate_by_day(reports: DataFrame, daily_stats: Sequence[Row]) -> DataFrame:
    """Deduplicate reports with a single shuffle that also partitions them for writing.

    Days get consecutive row ranges, which are split into equal-sized tasks, so a large day spans several
    tasks and small days share one. Duplicates have the same day and id, so they go to the same task.
    """
    if not daily_stats:
        return reports
    spark = reports.sparkSession
    row_counts = [stats.size for stats in daily_stats]
    *start_offsets, total_rows = accumulate(row_counts, initial=0)
    rows_per_task = min(
        max(math.ceil(total_rows / get_shuffle_partitions(spark)), _MIN_TASK_ROWS),
        _MAX_TASK_ROWS,
    )
    if any(stats.copies > rows_per_task / 2 for stats in daily_stats):
        reports = deduplicate_hot_rows(reports, "report_id", rows_per_task / 2)
    ranges_table = pa.table(
        {
            "day": [stats.day for stats in daily_stats],
            "start": start_offsets,
            "size": row_counts,
        }
    )
    day_ranges = spark.createDataFrame(
        ranges_table, "day INT, start BIGINT, size BIGINT"
    )
    assigned = reports.join(
        broadcast(day_ranges),
        unix_date(_PARTITION_COLUMN).eqNullSafe(day_ranges["day"]),
        "left",
    )
    row_offset = day_ranges["start"] + pmod(xxhash64("report_id"), day_ranges["size"])
    assigned = assigned.select(
        *reports.columns, (row_offset / rows_per_task).cast("int").alias("task")
    )
    # Put the partition column first so the writer can reuse the deduplication sort.
    dedup_keys = [_PARTITION_COLUMN, "task", *reports.drop(_PARTITION_COLUMN).columns]
    return deduplicate_by_key(
        assigned.repartitionById(math.ceil(total_rows / rows_per_task), "task"),
        dedup_keys,
    ).drop("task")


def _read_positions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_POSITION_SCHEMA}, {_PARTITION_COLUMN} DATE").parquet(
        path
    )


def _day_filter(epoch_days: Sequence[int | None]) -> Column:
    return unix_date(_PARTITION_COLUMN).isin(*epoch_days) | (
        isnull(_PARTITION_COLUMN) & lit(None in epoch_days)
    )
