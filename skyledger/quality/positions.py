"""Validation and profiling of position reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, count, expr, get, inline, lit
from pyspark.sql.types import StructField

from skyledger.functions.times import utc_date
from skyledger.schemas import DOUBLE, INSTANT, POSITION_REPORT, TEXT
from skyledger.sinks.parquet import write_table

# Rejection reason -> SQL predicate that a valid report must satisfy.
VALIDATION_RULES = {
    "aircraft": "trim(AircraftId) <> ''",
    "time": "LastUpdate <= received_at",
    "place": "abs(Latitude) <= 90 AND abs(Longitude) <= 180 AND (Latitude <> 0 OR Longitude <> 0)",
    "track": "Track IS NULL OR Track BETWEEN 0 AND 360",
    "speed": "Speed IS NULL OR Speed >= 0",
    "squawk": "Squawk IS NULL OR Squawk BETWEEN 0 AND 7777"
    " AND Squawk % 1000 < 800 AND Squawk % 100 < 80 AND Squawk % 10 < 8",
}


def with_rejection_reasons(reports: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed rules that is empty for valid reports."""
    failed_rules = [
        expr(f"IF({rule}, NULL, '{reason}')")
        for reason, rule in VALIDATION_RULES.items()
    ]
    return reports.withColumn("reasons", concat_ws(",", *failed_rules))


def quarantine_reports(reports: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write each report, unchanged, to one of two new tables and return ``(accepted, quarantined)``.

    The tables are the partitions ``table=accepted`` and ``table=quarantine``, so one scan writes both.
    """
    validated = with_rejection_reasons(reports).withColumn(
        "table", expr("IF(reasons = '', 'accepted', 'quarantine')")
    )
    stored = write_table(validated, path, "table")
    accepted, quarantined = (
        stored.filter(col("table") == name).drop("table")
        for name in ("accepted", "quarantine")
    )
    return accepted.drop("reasons"), quarantined


def compute_daily_profile(reports: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts for each feed field by UTC received date.

    Fields are unpivoted into rows so that a single scan counts the values of all of them.
    """
    field_values = inline(array(*map(_typed_value, POSITION_REPORT)))
    value_counts = (
        reports.select(
            utc_date("received_at").alias("received_date"), *POSITION_REPORT.names
        )
        .select("received_date", field_values)
        .groupBy("received_date", "field", "text", "whole", "real")
        .agg(count("*").alias("n"))
        .withColumn("missing", expr("text IS NULL AND whole IS NULL AND real IS NULL"))
    )
    field_name = get(lit(POSITION_REPORT.names), "field").alias("field_name")
    return value_counts.groupBy("received_date", field_name).agg(
        expr("sum(n) AS total_rows"),
        expr("sum(IF(missing, n, 0)) AS null_values"),
        expr("sum(IF(trim(text) = '', n, 0)) AS blank_values"),
        expr("count_if(NOT missing) AS distinct_values"),
    )


def _typed_value(field: StructField) -> Column:
    """Build a struct of the field's index and its value, stored in the slot for its type.

    Using one slot per type avoids casting numbers to strings.
    """
    slot = {TEXT: "text", DOUBLE: "real"}.get(field.dataType, "whole")
    value = f"unix_micros({field.name})" if field.dataType == INSTANT else field.name
    slot_types = {"text": "string", "whole": "bigint", "real": "double"}
    slots_sql = ", ".join(
        f"{sql_type}({value if name == slot else 'NULL'}) AS {name}"
        for name, sql_type in slot_types.items()
    )
    return expr(
        f"struct({POSITION_REPORT.names.index(field.name)} AS field, {slots_sql})"
    )
