"""Distance searches implemented as equi-joins on an Earth-centred voxel grid.

Two points within a given distance differ by at most that distance on each axis, so a search only needs
adjacent voxels. Unlike a latitude/longitude grid, it has no antimeridian seam and does not narrow at the poles.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode_outer,
    floor,
    sequence,
    struct,
    transform,
    when,
)

from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    is_valid_coordinate,
    place,
    to_unit_vector,
)
from skyledger.operators.joins import skew_safe_join
from skyledger.operators.picking import get_first_per_key
from skyledger.workspace import checkpoint_dataframe

VOXEL_COLUMN = "cube"
_EPSILON_KM = 1e-6
_REFINEMENT_FACTOR = 8


def containing_voxel(edge_km: float) -> Column:
    """Return the id of the voxel containing a row's ``latitude`` and ``longitude``."""
    return _voxel_id([floor(axis) for axis in _grid_position(edge_km)], edge_km)


def explode_to_nearby_voxels(
    df: DataFrame, radius_km: float, edge_km: float
) -> DataFrame:
    """Replicate each row for every voxel that may contain a point within ``radius_km`` of it."""
    margin = (radius_km + _EPSILON_KM) / edge_km
    axis_columns = ["cube_x", "cube_y", "cube_z"]
    index_ranges = [
        sequence(floor(axis - margin), floor(axis + margin))
        for axis in _grid_position(edge_km)
    ]
    df = df.withColumns(dict(zip(axis_columns, index_ranges)))
    for name in axis_columns:
        df = df.withColumn(name, explode_outer(name))
    return df.withColumn(
        VOXEL_COLUMN, _voxel_id([col(name) for name in axis_columns], edge_km)
    ).drop(*axis_columns)


def with_nearest_site(
    df: DataFrame, sites: DataFrame, site_id: str, radius_km: float
) -> DataFrame:
    """Add the columns and ``distance_km`` of the nearest site within ``radius_km``, or nulls if there is none.

    Both inputs need ``latitude`` and ``longitude``. Ties are broken by the lowest ``site_id``. ``sites``
    holds fixed locations, such as airports: each row is joined to one array of the few sites near its
    voxel and selects the nearest, which avoids join fan-out and re-aggregation.
    """
    site_columns = [
        site_id,
        *(name for name in sites.columns if name not in (site_id, *place())),
    ]
    sites = get_first_per_key(
        sites.filter(is_valid_coordinate(place())), place(), site_id
    )
    sites_by_voxel = (
        explode_to_nearby_voxels(sites, radius_km, radius_km)
        .groupBy(VOXEL_COLUMN)
        .agg(collect_list(struct(*place(), *site_columns)).alias("sites"))
    )

    def with_distance(site: Column) -> Column:
        distance = distance_km(place(), (site["latitude"], site["longitude"]))
        return struct(
            distance.alias("distance_km"),
            *[site[name].alias(name) for name in site_columns],
        )

    sites_in_radius = F.filter(
        transform("sites", with_distance), lambda site: site["distance_km"] <= radius_km
    )
    indexed = df.withColumn(
        VOXEL_COLUMN, when(is_valid_coordinate(place()), containing_voxel(radius_km))
    )
    return (
        skew_safe_join(
            indexed, checkpoint_dataframe(sites_by_voxel), [VOXEL_COLUMN], "left"
        )
        .withColumn("nearest", array_min(sites_in_radius))
        .select(
            *df.columns, *[f"nearest.{name}" for name in (*site_columns, "distance_km")]
        )
    )


def find_medoids(df: DataFrame, key: str, tolerance_km: float = 0.4) -> DataFrame:
    """Return the row count (``rows``) and medoid per ``key``: its point with the lowest mean distance to all its rows.

    Keys must not be null. The mean distance is within ``tolerance_km`` of the optimum. The search is a
    branch and bound over progressively finer voxels, evaluating one representative point per voxel. No other
    point in a voxel can beat it by more than the diagonal, so voxels that trail the best by more are pruned.
    """
    points = checkpoint_dataframe(
        df.groupBy(key, *place()).agg(count("*").alias("rows"))
    )
    candidates = points
    diagonal_km = tolerance_km * _REFINEMENT_FACTOR ** int(
        math.log(5000 / tolerance_km, _REFINEMENT_FACTOR)
    )
    while True:
        candidates = candidates.withColumn(
            VOXEL_COLUMN, containing_voxel(diagonal_km / math.sqrt(3))
        )
        representatives = candidates.groupBy(key, VOXEL_COLUMN).agg(
            F.max(struct("rows", *place())).alias("tried")
        )
        mean_km = F.sum(col("rows") * distance_km(place(), place("tried."))) / F.sum(
            "rows"
        )
        scored = checkpoint_dataframe(
            skew_safe_join(points, checkpoint_dataframe(representatives), [key])
            .groupBy(key, VOXEL_COLUMN, "tried")
            .agg(F.sum("rows").alias("rows"), mean_km.alias("mean_km"))
        )
        if diagonal_km <= tolerance_km:
            return get_first_per_key(scored, [key], "mean_km", VOXEL_COLUMN).select(
                key, "rows", *place("tried.")
            )
        gap_km = col("mean_km") - F.min("mean_km").over(Window.partitionBy(key))
        candidate_voxels = (
            scored.withColumn("lead_km", gap_km)
            .filter(col("lead_km") <= diagonal_km)
            .select(key, VOXEL_COLUMN)
        )
        candidates = checkpoint_dataframe(
            skew_safe_join(candidates, candidate_voxels, [key, VOXEL_COLUMN])
        )
        diagonal_km /= _REFINEMENT_FACTOR


def _grid_position(edge_km: float) -> list[Column]:
    unit_vector = to_unit_vector(place())
    return [unit_vector[axis] * (EARTH_RADIUS_KM / edge_km) for axis in "xyz"]


def _voxel_id(indexes: Sequence[Column], edge_km: float) -> Column:
    voxels_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / edge_km) + 5
    x, y, z = indexes
    return (x * voxels_per_axis + y) * voxels_per_axis + z
