"""Find feed values that exceed the column length limits of the target tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline

from skyledger.loads import targets
from skyledger.plans.positions import select_report_columns


def find_oversized_values(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per oversized value and target table that would reject its row."""
    positions = targets.AIRCRAFT_POSITIONS
    flights = targets.FLIGHTS
    reports = select_report_columns(
        reports.withColumnRenamed("report_id", "source_id"),
        "source_id",
        *positions.widths,
    )
    schedule = targets.flatten_schedule(
        records.withColumnRenamed("record_id", "source_id"), "source_id"
    )
    schedule_mappings = [
        *((flights, name, name) for name in flights.widths),
        *((targets.AIRPORTS, *names) for names in targets.AIRPORT_CODES.items()),
        *((targets.AIRLINES, *names) for names in targets.AIRLINE_CODES.items()),
    ]
    report_mappings = [(positions, name, name) for name in positions.widths]
    return (
        _find_limit_violations(reports, report_mappings)
        .union(_find_limit_violations(schedule, schedule_mappings))
        .distinct()
    )


def _find_limit_violations(
    df: DataFrame, column_mappings: Sequence[tuple[targets.TargetTable, str, str]]
) -> DataFrame:
    """Find oversized values in ``df`` for each (target table, target column, source column) mapping."""
    length_structs = [
        expr(
            f"struct('{target.name}' AS table_name, '{name}' AS column_name, source_id,"
            f" length({source}) AS actual_length, {target.widths[name]} AS max_length)"
        )
        for target, name, source in column_mappings
    ]
    exceeds_any_limit = " OR ".join(
        f"length({source}) > {target.widths[name]}"
        for target, name, source in column_mappings
    )
    return (
        df.filter(exceeds_any_limit)
        .select(inline(array(*length_structs)))
        .filter("actual_length > max_length")
    )
