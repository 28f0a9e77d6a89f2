"""Traffic aggregations by reported origin and destination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    xxhash64,
)

from skyledger.functions.codes import is_non_empty, all_not_null
from skyledger.functions.times import utc_date
from skyledger.plans.positions import select_report_columns
from skyledger.workspace import checkpoint_dataframe

# 2**13 registers give a standard error of about 1.2 percent in at most 8 kB.
HLL_LG_CONFIG_K = 13


def build_daily_aircraft_sketches(reports: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of aircraft ids per origin and UTC day.

    Sketches are mergeable, so once stored they can be queried over any date range.
    """
    # Hash the ids first because the sketch ignores empty strings.
    return (
        select_report_columns(reports, "origin", "aircraft_id", "last_update")
        .filter(all_not_null("origin", "aircraft_id", "last_update"))
        .groupBy("origin", utc_date("last_update").alias("report_date"))
        .agg(hll_sketch_agg(xxhash64("aircraft_id"), HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_active_aircraft(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct aircraft per origin for each day and for the trailing window of ``days`` ending on it."""
    trailing_window = (
        Window.partitionBy("origin")
        .orderBy(unix_date("report_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "origin",
        "report_date",
        hll_sketch_estimate("sketch").alias("aircraft_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            f"aircraft_{days}d"
        ),
    )


def frequent_routes(reports: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of the reports with a route.

    Route cardinality is low enough for map-side aggregation, so exact counts are as cheap as a sketch.
    """
    with_route = select_report_columns(reports, "origin", "destination").filter(
        is_non_empty("origin") & is_non_empty("destination")
    )
    route_counts = checkpoint_dataframe(
        with_route.groupBy("origin", "destination").agg(
            count("*").alias("estimated_reports")
        )
    )
    total = route_counts.agg(F.sum("estimated_reports")).first()[0]
    share = col("estimated_reports") / col("total_reports")
    return route_counts.withColumn("total_reports", lit(total).cast("long")).filter(
        share >= min_share
    )
