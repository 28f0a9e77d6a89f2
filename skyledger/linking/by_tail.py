"""Compare the schedule and position feeds by joining on aircraft tail number."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    unix_seconds,
    when,
    zip_with,
)

from skyledger.functions import status
from skyledger.functions.codes import cleaned_mark, all_not_null
from skyledger.functions.geo import is_valid_coordinate, place
from skyledger.functions.times import MINUTE, seconds_between, time_bucket
from skyledger.operators.picking import get_first_per_key
from skyledger.operators.temporal import (
    TIME_BIN_COLUMN,
    as_of_join,
    explode_to_time_bins,
    with_max_interval_value,
)
from skyledger.plans.flights import current_flights
from skyledger.plans.positions import select_report_columns, deduplicate_reports
from skyledger.workspace import checkpoint_dataframe

_POSITION_BUCKET_SECONDS = 15 * MINUTE


def compute_tracking_coverage(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the number of seconds with a report and the longest reporting gap for each completed flight.

    Distinct epoch seconds are collected and summarized per tail and 15-minute bucket (at most 900 values).
    Each flight reuses the summaries of the buckets it spans and only scans the arrays of its first and last.
    """
    flights = _get_airborne_intervals(records).filter("off_ground < on_ground")
    flights = flights.withColumns(
        {"up": unix_seconds("off_ground"), "down": unix_seconds("on_ground")}
    )
    report_times = select_report_columns(reports, "tail", "last_update").filter(
        all_not_null("tail", "last_update")
    )
    report_times = report_times.withColumn(
        TIME_BIN_COLUMN, time_bucket("last_update", _POSITION_BUCKET_SECONDS)
    )
    bucket_summaries = (
        report_times.groupBy(TIME_BIN_COLUMN, "tail")
        .agg(sort_array(collect_set(unix_seconds("last_update"))).alias("seconds"))
        .withColumn("summary", _summarize_timestamps("seconds"))
    )
    flight_segments = (
        explode_to_time_bins(
            flights,
            "off_ground",
            "on_ground",
            _POSITION_BUCKET_SECONDS,
            report_times.select("tail", TIME_BIN_COLUMN),
        )
        .join(bucket_summaries.hint("merge"), [TIME_BIN_COLUMN, "tail"])
        .withColumn("whole", expr("summary.first >= up AND summary.last <= down"))
        .withColumn(
            "seen",
            expr(
                "IF(whole, NULL, filter(seconds, second -> second >= up AND second <= down))"
            ),
        )
        .select(
            *flights.columns,
            when(col("whole"), col("summary"))
            .otherwise(_summarize_timestamps("seen"))
            .alias("stretch"),
        )
    )
    # A sentinel row at touchdown closes the final gap and preserves flights with no reports.
    touchdowns = flights.selectExpr(
        "*", "struct(0 AS fixes, down AS first, down AS last, 0L AS gap)"
    )
    preceding_window = (
        Window.partitionBy("record_id")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flight_segments.union(touchdowns)
        .select("record_id", "tail", "up", "down", "stretch.*")
        .withColumn(
            "gap_before",
            col("first") - coalesce(F.max("last").over(preceding_window), "up"),
        )
        .groupBy("record_id", "tail")
        .agg(
            expr("max(down - up) AS airborne_seconds"),
            F.sum("fixes").alias("fixes"),
            F.max(greatest("gap", "gap_before")).alias("longest_gap_seconds"),
        )
    )


def _summarize_timestamps(seconds_col: str) -> Column:
    """Return the count, first and last values, and longest gap of a sorted array of epoch seconds."""
    gaps_expr = f"transform({seconds_col}, (second, index) -> second - get({seconds_col}, index - 1))"
    return expr(
        f"struct(size({seconds_col}) AS fixes, array_min({seconds_col}) AS first, array_max({seconds_col}) AS last,"
        f" array_max({gaps_expr}) AS gap)"
    )


def position_at_delay_notice(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the time of each flight's first delay notice and the aircraft's last known position at that time."""
    # Default null registrations to an empty string so those delay notices are not filtered out.
    delayed_registrations = zip_with(
        status.DEPARTURE_FLAGS,
        status.REGISTRATIONS,
        lambda flag, registration: when(
            flag == status.DELAYED, coalesce(registration, lit(""))
        ),
    )
    notices = checkpoint_dataframe(
        current_flights(
            records, notice=array_min(status.timed_updates(delayed_registrations))
        )
        .filter("notice IS NOT NULL")
        .select(
            "record_id",
            col("notice.at").alias("notice_at"),
            cleaned_mark("notice.value").alias("tail"),
        )
    )
    report_cols = ["report_id", "last_update", *place(), "onground"]
    valid_positions = select_report_columns(reports, "tail", *report_cols).filter(
        is_valid_coordinate(place())
    )
    deduped_positions = get_first_per_key(
        valid_positions, ["tail", "last_update"], "report_id"
    )
    return as_of_join(
        notices, deduped_positions, ["tail"], "notice_at", "last_update"
    ).select("record_id", "notice_at", *report_cols)


def eta_accuracy(
    reports: DataFrame, records: DataFrame, bucket_minutes: int = 15
) -> DataFrame:
    """Compute ETA error against actual touchdown time, bucketed by remaining flight time.

    Each report is matched to the flight its aircraft was flying. If several overlap, the latest record is used.
    """
    estimates = (
        deduplicate_reports(reports.filter("ETA > 0"), "tail", "last_update", "eta")
        .groupBy("tail", "last_update", "eta")
        .agg(count("*").alias("reports"))
    )
    flights = _get_airborne_intervals(records).withColumn(
        "flight", struct("record_id", "on_ground")
    )
    matched = with_max_interval_value(
        estimates, flights, ["tail"], "last_update", "off_ground", "on_ground", "flight"
    )
    remaining_time_bucket = floor(
        seconds_between("last_update", "flight.on_ground") / (bucket_minutes * MINUTE)
    )
    return (
        matched.withColumn(
            "error", expr("double(eta - unix_seconds(flight.on_ground))")
        )
        .groupBy((remaining_time_bucket * bucket_minutes).alias("minutes_to_go"))
        .agg(
            F.sum("reports").alias("reports"),
            count_distinct("flight.record_id").alias("flights"),
            expr("sum(error * reports) / sum(reports) AS mean_error_seconds"),
            expr("sum(abs(error) * reports) / sum(reports) AS mean_abs_error_seconds"),
            expr(
                f"sum(IF(abs(error) <= {5 * MINUTE}, reports, 0)) AS within_5_minutes"
            ),
        )
    )


def _get_airborne_intervals(records: DataFrame) -> DataFrame:
    interval_cols = ["tail", "off_ground", "on_ground"]
    return checkpoint_dataframe(
        current_flights(records, *interval_cols)
        .select("record_id", *interval_cols)
        .dropna()
    )
