"""Spatial traffic analyses: latest positions, nearest airports, traffic density and close encounters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    xxhash64,
)

from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    is_valid_coordinate,
    place,
    wrap_longitude,
)
from skyledger.functions.times import add_seconds, time_bucket, utc_date
from skyledger.operators.joins import salted_join
from skyledger.operators.picking import get_last_per_key
from skyledger.operators.spatial import (
    VOXEL_COLUMN,
    explode_to_nearby_voxels,
    containing_voxel,
)
from skyledger.plans.positions import (
    deduplicate_reports,
    select_located_reports,
    get_track_points,
)
from skyledger.plans.registers import with_nearest_airport
from skyledger.workspace import checkpoint_dataframe

FINEST_CELL_DEGREES = 0.25
# Cell size at each zoom level, as a multiple of the finest cell size.
ZOOM_FACTORS = (1, 4, 16)
# Join cost is quadratic in the points per cell, so cells above this size are split across tasks.
AIRCRAFT_PER_TASK = 500


def get_latest_positions(reports: DataFrame) -> DataFrame:
    """Return the latest report per aircraft, breaking ties by earliest arrival and ignoring future-dated reports."""
    located = select_located_reports(
        reports.filter("LastUpdate <= received_at"),
        "altitude",
        "speed",
        "flight",
        "onground",
    )
    ranked = located.withColumn("earliness", bitwise_not("report_id"))
    latest = get_last_per_key(ranked, ["aircraft_id"], "last_update", "earliness")
    return latest.select(
        "aircraft_id", *(name for name in located.columns if name != "aircraft_id")
    )


def find_nearest_airports(
    reports: DataFrame, airports: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Match each report to the nearest reference airport within ``radius_km``, with nulls if there is none."""
    return with_nearest_airport(
        deduplicate_reports(reports, *place()), airports, radius_km
    ).drop(*place())


def build_density_grid(reports: DataFrame) -> DataFrame:
    """Compute the airborne report count, distinct aircraft and mean altitude per grid cell at each zoom level.

    Reports are pre-aggregated by finest cell and aircraft, then rolled up to the coarser levels.
    """
    airborne = reports.filter("Onground = 0").filter(
        is_valid_coordinate(("Latitude", "Longitude"))
    )
    cell_columns = {
        "lat_cell": floor(col("Latitude") / FINEST_CELL_DEGREES).cast("int"),
        "lon_cell": floor(wrap_longitude(col("Longitude")) / FINEST_CELL_DEGREES).cast(
            "int"
        ),
    }
    finest_grid = (
        deduplicate_reports(
            airborne.withColumns(cell_columns), "aircraft_id", "altitude", *cell_columns
        )
        .groupBy(*cell_columns, "aircraft_id")
        .agg(
            count("*").alias("reports"),
            F.sum("altitude").alias("feet"),
            count("altitude").alias("altitudes"),
        )
    )
    return (
        finest_grid.withColumn("factor", explode(lit(list(ZOOM_FACTORS))))
        .groupBy(
            (col("factor") * FINEST_CELL_DEGREES).alias("cell_degrees"),
            *[expr(f"int(floor({name} / factor)) AS {name}") for name in cell_columns],
        )
        .agg(
            F.sum("reports").alias("reports"),
            count_distinct("aircraft_id").alias("aircraft"),
            try_divide(F.sum("feet"), F.sum("altitudes")).alias("mean_altitude"),
        )
    )


def close_pairs(
    reports: DataFrame, max_seconds: int, separation_feet: int, max_km: float
) -> DataFrame:
    """Find pairs of airborne points from different aircraft that are close in time, altitude and distance.

    The later point's columns are prefixed with ``other_``. Points are bucketed into cells by time,
    altitude and position, and the probe side of the self-join is replicated to every cell in range.
    Only points that share a cell are compared, and dense cells are salted to spread them across tasks.
    """
    points = get_track_points(reports, "onground", "altitude").filter(
        "NOT onground AND altitude IS NOT NULL"
    )
    points = checkpoint_dataframe(points.drop("report_id", "onground"))
    # Sizing cells at a few times each threshold keeps both replication and comparisons per point low.
    bucket_seconds = 3 * max_seconds
    layer_feet = 6 * separation_feet
    edge_km = 3 * max_km
    altitude = col("altitude").cast("long")
    time_buckets = sequence(
        time_bucket("last_update", bucket_seconds),
        time_bucket(add_seconds("last_update", max_seconds), bucket_seconds),
    )
    layers = sequence(
        *[
            floor((altitude + offset) / layer_feet)
            for offset in (1 - separation_feet, separation_feet - 1)
        ]
    )
    # A single hashed join key is much cheaper to shuffle and sort than three columns.
    probe_points = (
        explode_to_nearby_voxels(points, max_km, edge_km)
        .withColumn("period", explode(time_buckets))
        .withColumn("layer", explode(layers))
        .select(
            xxhash64(VOXEL_COLUMN, "period", "layer").alias("cell"), *points.columns
        )
    )
    indexed_points = points.select(
        xxhash64(
            containing_voxel(edge_km),
            time_bucket("last_update", bucket_seconds),
            floor(altitude / layer_feet),
        ).alias("cell"),
        *[col(name).alias(f"other_{name}") for name in points.columns],
    )
    return (
        salted_join(
            probe_points,
            indexed_points,
            ["cell"],
            like_rows=indexed_points,
            part_rows=AIRCRAFT_PER_TASK,
        )
        .filter("aircraft_id <> other_aircraft_id")
        .filter(
            "last_update < other_last_update OR last_update = other_last_update AND aircraft_id < other_aircraft_id"
        )
        .filter(col("other_last_update") <= add_seconds("last_update", max_seconds))
        .filter(F.abs(altitude - col("other_altitude")) < separation_feet)
        .filter(
            F.abs(col("latitude") - col("other_latitude"))
            <= math.degrees(max_km / EARTH_RADIUS_KM) + 1e-9
        )
        .withColumn("distance_km", distance_km(place(), place("other_")))
        .filter(col("distance_km") <= max_km)
    )


def close_encounters(
    reports: DataFrame,
    max_seconds: int = 30,
    separation_feet: int = 1000,
    max_km: float = 9.26,
) -> DataFrame:
    """Count airborne point pairs that are close in time, altitude and distance, per aircraft pair and UTC day.

    The default distance is five nautical miles.
    """
    return (
        close_pairs(reports, max_seconds, separation_feet, max_km)
        .groupBy(
            least("aircraft_id", "other_aircraft_id").alias("aircraft_a"),
            greatest("aircraft_id", "other_aircraft_id").alias("aircraft_b"),
            utc_date("last_update").alias("encounter_date"),
        )
        .agg(
            count("*").alias("close_pairs"),
            F.min("last_update").alias("first_time"),
            F.min("distance_km").alias("min_distance_km"),
        )
    )
