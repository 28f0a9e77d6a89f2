"""Data quality checks for implausible readings, position outliers and conflicting reports."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lag,
    min_by,
    sqrt,
    unix_micros,
    when,
)

from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km, place, to_unit_vector
from skyledger.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, seconds_between
from skyledger.operators.joins import skew_safe_join
from skyledger.operators.ordered import assign_time_slices
from skyledger.plans.positions import (
    POINT_KEY,
    TRACK_ORDERING,
    select_located_reports,
    get_track_points,
)
from skyledger.workspace import checkpoint_dataframe

MAX_SPEED_KMH = 1500
# Below this distance, small timestamp or position errors can imply arbitrarily high speeds.
MIN_JUMP_KM = 10
# Readings outside these ranges, in feet and knots, are transmission errors.
PLAUSIBLE_RANGES = {"altitude": (-2000, 60000), "speed": (0, 1000)}

# Neighbours used for outlier detection: the number on each side of a point, and the maximum time gap.
OUTLIER_NEIGHBOURS = 2
MAX_NEIGHBOUR_GAP = 30 * MINUTE


def null_if_implausible(column: str) -> Column:
    """Return the ``altitude`` or ``speed`` column with out-of-range values set to null."""
    return when(col(column).between(*PLAUSIBLE_RANGES[column]), col(column))


def is_impossible_jump(distance: Column, gap_seconds: Column) -> Column:
    """Return whether ``distance`` (km) exceeds ``MIN_JUMP_KM`` and implies a speed above ``MAX_SPEED_KMH``."""
    return (distance > MIN_JUMP_KM) & (distance * HOUR > gap_seconds * MAX_SPEED_KMH)


def with_outlier_flag(points: DataFrame, window: WindowSpec) -> DataFrame:
    """Add a ``stray`` flag for outliers: points an impossible jump away from most neighbours in ``window``."""
    position = to_unit_vector(place()).withField(
        "seconds", unix_micros("last_update") / MICROS_PER_SECOND
    )
    offsets = [
        offset
        for offset in range(-OUTLIER_NEIGHBOURS, OUTLIER_NEIGHBOURS + 1)
        if offset
    ]
    neighbours = {
        f"witness_{index}": lag("fix", offset).over(window)
        for index, offset in enumerate(offsets)
    }

    def score_neighbour(neighbour: str) -> Column:
        # Chord length closely approximates great-circle distance at ranges flyable within MAX_NEIGHBOUR_GAP.
        chord = sqrt(
            expr(
                " + ".join(f"pow(fix.{axis} - {neighbour}.{axis}, 2)" for axis in "xyz")
            )
        )
        gap_seconds = expr(f"abs(fix.seconds - {neighbour}.seconds)")
        is_unreachable = is_impossible_jump(chord * EARTH_RADIUS_KM, gap_seconds)
        return when(
            gap_seconds <= MAX_NEIGHBOUR_GAP, when(is_unreachable, 1).otherwise(-1)
        ).otherwise(0)

    is_outlier = sum(map(score_neighbour, neighbours)) > 0
    return (
        points.withColumn("fix", position)
        .withColumns(neighbours)
        .select(*points.columns, is_outlier.alias("stray"))
    )


def has_conflicting_positions() -> Column:
    """Return an aggregate expression that is true when a group's rows have different coordinates."""
    return expr("min(latitude) < max(latitude) OR min(longitude) < max(longitude)")


def find_impossible_jumps(reports: DataFrame) -> DataFrame:
    """Find track segments that imply an impossible speed. A single outlier yields two: one to it and one from it."""
    points = assign_time_slices(get_track_points(reports), "last_update")
    segments = TRACK_ORDERING.with_neighbours(
        points, previous=["report_id", "last_update", *place()]
    ).select(
        "report_id",
        "previous_report_id",
        "aircraft_id",
        distance_km(place("previous_"), place()).alias("distance_km"),
        seconds_between("previous_last_update", "last_update").alias("gap_seconds"),
    )
    distance = col("distance_km")
    gap_seconds = col("gap_seconds")
    return segments.filter(is_impossible_jump(distance, gap_seconds)).withColumn(
        "speed_kmh", distance / gap_seconds * HOUR
    )


def conflicting_positions(reports: DataFrame) -> DataFrame:
    """Find timestamps where an aircraft has multiple positions, with the maximum distance from the first reported.

    Conflicts are rare, so a cheap first pass finds the affected keys and only their reports are analysed in detail.
    """
    located_reports = select_located_reports(reports)
    point_summary = located_reports.groupBy(*POINT_KEY).agg(
        has_conflicting_positions().alias("disputed"),
        *[min_by(name, "report_id").alias(f"first_{name}") for name in place()],
    )
    return (
        skew_safe_join(
            located_reports,
            checkpoint_dataframe(point_summary.filter("disputed")),
            POINT_KEY,
        )
        .select(
            *located_reports.columns,
            distance_km(place("first_"), place()).alias("away_km"),
        )
        .distinct()
        .groupBy(*POINT_KEY)
        .agg(
            count_distinct(*place()).alias("places"),
            count("*").alias("reports"),
            F.min("report_id").alias("first_report_id"),
            F.max("away_km").alias("spread_km"),
        )
    )
