"""Receiver contribution and delivery lag metrics for the position feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
)

from skyledger.functions.codes import all_not_null
from skyledger.functions.times import seconds_between, utc_date
from skyledger.plans.positions import POINT_KEY, deduplicate_reports

LAG_PERCENTILES = (50, 95, 99)


def compute_receiver_contribution(reports: DataFrame) -> DataFrame:
    """Count each receiver's total, exclusive and first-reported sightings (distinct aircraft and timestamp pairs)."""
    receiver_sightings = (
        deduplicate_reports(reports, *POINT_KEY, "radar_id")
        .filter(all_not_null(*POINT_KEY, "radar_id"))
        .groupBy(*POINT_KEY, "radar_id")
        .agg(count("*").alias("reports"), F.min("report_id").alias("first_id"))
    )
    # After the aggregation above, a sighting has one row per receiver, however often it was reported.
    sighting_window = Window.partitionBy(*POINT_KEY)
    return (
        receiver_sightings.withColumn("sole", count("*").over(sighting_window) == 1)
        .withColumn("first", F.min("first_id").over(sighting_window) == col("first_id"))
        .groupBy("radar_id")
        .agg(
            F.sum("reports").alias("reports"),
            count_distinct("aircraft_id").alias("aircraft"),
            count("*").alias("sightings"),
            count_if("sole").alias("sole_sightings"),
            count_if("first").alias("first_sightings"),
        )
    )


def estimate_delivery_lag(reports: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate percentiles of the lag in seconds from event time to arrival, per source type and day.

    Percentiles come from mergeable sketches, with a relative rank error of at most about ``1 / accuracy``.
    """
    lag = seconds_between("LastUpdate", "received_at")
    lag_percentiles = percentile_approx(
        lag, [percent / 100 for percent in LAG_PERCENTILES], accuracy
    )
    return (
        reports.filter("LastUpdate IS NOT NULL")
        .groupBy(
            col("SourceType").alias("source_type"),
            utc_date("received_at").alias("received_date"),
        )
        .agg(
            count("*").alias("reports"),
            *[
                lag_percentiles[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(LAG_PERCENTILES)
            ],
        )
    )
