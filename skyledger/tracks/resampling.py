"""Resample tracks to a fixed time interval."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from skyledger.functions.geo import place, interpolate_position, wrap_longitude
from skyledger.functions.times import MINUTE, floor_time, seconds_between, time_bucket
from skyledger.plans.positions import get_track_points, with_previous_point
from skyledger.tracks.legs import MAX_OBSERVED_GAP


def resample(
    reports: DataFrame,
    interval_seconds: int = 5 * MINUTE,
    max_gap: int = MAX_OBSERVED_GAP,
) -> DataFrame:
    """Linearly interpolate each aircraft's position and altitude at multiples of ``interval_seconds``.

    Gaps longer than ``max_gap`` are not filled.
    """
    segments = with_previous_point(
        get_track_points(reports, "altitude"), max_gap, [*place(), "altitude"]
    )
    # Each segment generates the grid timestamps in (start, end].
    last_tick = time_bucket("last_update", interval_seconds)
    is_on_grid = floor_time("last_update", interval_seconds) == col("last_update")
    first_tick = coalesce(
        time_bucket("previous_last_update", interval_seconds) + 1,
        when(is_on_grid, last_tick),
    )
    grid = (
        segments.filter(first_tick <= last_tick)
        .withColumn("tick", explode(sequence(first_tick, last_tick)))
        .withColumn("grid_time", timestamp_seconds(col("tick") * interval_seconds))
    )

    is_interpolated = expr("grid_time < last_update")
    elapsed, duration = (
        seconds_between("previous_last_update", end)
        for end in ("grid_time", "last_update")
    )
    fraction = try_divide(elapsed, duration)
    latitude, longitude = interpolate_position(place("previous_"), place(), fraction)
    altitude = (
        col("previous_altitude")
        + expr("double(altitude) - previous_altitude") * fraction
    )
    return grid.select(
        "aircraft_id",
        "grid_time",
        when(is_interpolated, latitude).otherwise(col("latitude")).alias("latitude"),
        when(is_interpolated, longitude)
        .otherwise(wrap_longitude(col("longitude")))
        .alias("longitude"),
        when(is_interpolated, altitude).otherwise(col("altitude")).alias("altitude"),
        is_interpolated.alias("interpolated"),
    )
