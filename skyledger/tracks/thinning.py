"""Simplify tracks to fewer points while preserving position over time."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from skyledger.functions.geo import EARTH_RADIUS_KM
from skyledger.functions.times import DAY, time_bucket
from skyledger.plans.positions import get_track_points

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplify(reports: DataFrame, tolerance_km: float = 2.0) -> DataFrame:
    """Simplify each aircraft's track per UTC day and return the retained points.

    Uses Douglas-Peucker with a time-synchronised distance: every dropped point is within
    ``tolerance_km`` of the position interpolated at its timestamp between the surrounding retained
    points. Partitioning by day caps a track at 86,400 points, however active the aircraft is.
    """
    points = get_track_points(reports)
    daily_window = Window.partitionBy(
        "aircraft_id", time_bucket("last_update", DAY)
    ).orderBy("last_update")
    # The window leaves each track contiguous and sorted within a single partition.
    tracks = points.withColumn("starts_track", row_number().over(daily_window) == 1)
    return tracks.mapInArrow(
        partial(_simplify_batches, tolerance_km=tolerance_km), points.schema
    )


def _simplify_batches(
    batches: Iterable[pa.RecordBatch], tolerance_km: float
) -> Iterator[pa.RecordBatch]:
    """Simplify each batch's complete tracks together, buffering the last track as it may continue in the next batch."""
    buffered = []
    for batch in batches:
        start_indices = np.flatnonzero(batch["starts_track"])
        if start_indices.size:
            yield from _simplify_complete_tracks(
                [*buffered, batch[: start_indices[-1]]], tolerance_km
            )
            buffered, batch = [], batch[start_indices[-1] :]
        buffered.append(batch)
    if buffered:
        yield from _simplify_complete_tracks(buffered, tolerance_km)


def _simplify_complete_tracks(
    batches: list[pa.RecordBatch], tolerance_km: float
) -> list[pa.RecordBatch]:
    points = pa.Table.from_batches(batches)
    time = points["last_update"].cast(pa.int64()).to_numpy()
    latitude, longitude = (
        points[name].to_numpy() for name in ("latitude", "longitude")
    )
    is_track_start = points["starts_track"].to_numpy()
    keep_mask = is_track_start | np.roll(is_track_start, -1)

    # Each iteration splits every segment that still exceeds the tolerance at its point of maximum error.
    pending_idx = np.flatnonzero(~keep_mask)
    while pending_idx.size:
        kept_idx = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(kept_idx, pending_idx)
        error = _interpolation_error_km(
            time,
            latitude,
            longitude,
            pending_idx,
            kept_idx[segment_ids - 1],
            kept_idx[segment_ids],
        )
        max_error = np.zeros(kept_idx.size)
        np.maximum.at(max_error, segment_ids, error)
        needs_split = max_error[segment_ids] > tolerance_km
        is_max_error = needs_split & (error == max_error[segment_ids])
        _, first_max_idx = np.unique(segment_ids[is_max_error], return_index=True)
        keep_mask[pending_idx[is_max_error][first_max_idx]] = True
        pending_idx = pending_idx[needs_split & ~keep_mask[pending_idx]]
    return points.filter(keep_mask).drop_columns("starts_track").to_batches()


def _interpolation_error_km(
    time: np.ndarray,
    latitude: np.ndarray,
    longitude: np.ndarray,
    point_idx: np.ndarray,
    start_idx: np.ndarray,
    end_idx: np.ndarray,
) -> np.ndarray:
    fraction = (time[point_idx] - time[start_idx]) / (time[end_idx] - time[start_idx])
    lon_delta = longitude[end_idx] - longitude[start_idx]
    lon_delta = np.where(
        np.abs(lon_delta) > 180, lon_delta - np.sign(lon_delta) * 360, lon_delta
    )
    expected_lat = np.radians(
        latitude[start_idx] + fraction * (latitude[end_idx] - latitude[start_idx])
    )
    reported_lat = np.radians(latitude[point_idx])
    lon_error = np.radians(
        longitude[start_idx] + fraction * lon_delta - longitude[point_idx]
    )
    haversine = (
        np.sin((expected_lat - reported_lat) / 2) ** 2
        + np.cos(expected_lat) * np.cos(reported_lat) * np.sin(lon_error / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
