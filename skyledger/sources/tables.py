"""Readers for the archived tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``.

The feed tables include an ingestion sequence ID and ``received_at``. Files can be redelivered, so
the decoded tables may contain duplicates; rows with the same ID are identical.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TABLE_SCHEMAS, prune_schema


def _read(
    spark: SparkSession, data_dir: str, table_name: str, fields: Sequence[str] = ()
) -> DataFrame:
    schema = (
        prune_schema(TABLE_SCHEMAS[table_name], fields)
        if fields
        else TABLE_SCHEMAS[table_name]
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def position_reports(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Read decoded position reports, one per row, identified by ``report_id`` and optionally pruned to ``fields``."""
    return _read(spark, data_dir, "position_reports", fields)


def shuttle_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a second position feed with the same schema, for unscheduled aircraft flying a few round-trip routes."""
    return spark.read.schema(TABLE_SCHEMAS["position_reports"]).parquet(
        f"{data_dir}/shuttle_reports.parquet"
    )


def schedule_flights(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Read decoded flight records, one per row, identified by ``record_id`` and optionally pruned to dotted ``fields``."""
    return _read(spark, data_dir, "schedule_flights", fields)


def position_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw position files, one per row, with ``file_id`` and the file contents in ``body``."""
    return _read(spark, data_dir, "position_files")


def schedule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw schedule files, one per row, with ``file_id`` and the file contents in ``body``."""
    return _read(spark, data_dir, "schedule_files")


def airport_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained airport reference table."""
    return _read(spark, data_dir, "airport_register")


def airline_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained airline reference table."""
    return _read(spark, data_dir, "airline_register")
