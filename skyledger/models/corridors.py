"""Cluster each route's legs into corridors, its commonly flown paths."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.geo import EARTH_RADIUS_KM, vector_to_lat_lon
from skyledger.models.leg_profiles import LEG, ROUTE, build_leg_profiles
from skyledger.operators.joins import skew_safe_join
from skyledger.workspace import checkpoint_dataframe

# Lateral offsets are binned into lanes. Lane width is a fraction of the route length, subject to a minimum.
LANE_SHARE = 0.01
MIN_LANE_KM = 2.0
# A peak lane must be the busiest within this many lanes on either side, with at least this share of the busiest lane's legs.
CORRIDOR_SPACING = 2
MIN_CORRIDOR_SHARE = 0.1
# Minimum legs in a peak lane and its adjacent lanes to form a corridor. The route's busiest lane is exempt.
MIN_CORRIDOR_LEGS = 3


def assign_corridors(reports: DataFrame) -> DataFrame:
    """Assign a route and corridor to each flown leg; corridor 1 is the route's busiest.

    A leg's path is summarized as ``bow_km``: the mid-route lateral offset of its best-fit arc from
    the direct line, positive to the left and negative to the right. Corridors are the peaks in the
    route's histogram of offsets, so their number depends on the data. A corridor runs from the origin
    through its ``via_`` point to the destination. A leg with no reported or inferred route has
    ``route_source`` set to ``none`` and no corridor.
    """
    return with_corridors(build_leg_profiles(reports)).select(
        *LEG,
        "end_time",
        "points",
        *ROUTE,
        coalesce("route_source", lit("none")).alias("route_source"),
        "bow_km",
        "corridor",
        "corridor_legs",
        "corridor_share",
        "corridor_bow_km",
        *_via_point(),
    )


def with_corridors(profiles: DataFrame) -> DataFrame:
    """Add ``bow_km``, ``corridor`` and the corridor's leg count, share and mean offset to leg profiles."""
    lane_width_km = greatest(col("length_km") * LANE_SHARE, lit(MIN_LANE_KM))
    legs = profiles.withColumn(
        "bow_km", when(isnotnull("origin"), zeroifnull(_fit_lateral_offset()))
    )
    legs = checkpoint_dataframe(
        legs.withColumn("lane", F.round(col("bow_km") / lane_width_km).cast("int"))
    )
    lanes = legs.groupBy(*ROUTE, "lane").agg(
        count("*").alias("legs"), F.sum("bow_km").alias("bows")
    )
    return skew_safe_join(
        legs,
        checkpoint_dataframe(_assign_lanes_to_corridors(lanes)),
        [*ROUTE, "lane"],
        "left",
    ).drop("lane")


def _fit_lateral_offset() -> Column:
    """Return the least-squares amplitude of a half sine wave fitted to the stage offsets.

    The small regularization term keeps the amplitude near zero for legs observed only near an airport.
    """
    return expr(
        """aggregate(stages, 0D, (total, s) -> total + s.offset_km * sin(pi() * s.progress))
           / aggregate(stages, 0.01D, (total, s) -> total + pow(sin(pi() * s.progress), 2))"""
    )


def _assign_lanes_to_corridors(lanes: DataFrame) -> DataFrame:
    """Assign each lane to the corridor of its nearest peak. Windows run over aggregated lanes, not individual legs."""
    route_window = Window.partitionBy(*ROUTE)
    lane_window = route_window.orderBy("lane")
    # Break ties in leg count by preferring the lane closest to the direct line.
    rank_key = expr("struct(legs, -abs(lane), lane)")
    has_min_legs = (
        F.sum("legs").over(lane_window.rangeBetween(-1, 1)) >= MIN_CORRIDOR_LEGS
    )
    is_peak = (rank_key == F.max(rank_key).over(route_window)) | (
        (
            rank_key
            == F.max(rank_key).over(
                lane_window.rangeBetween(-CORRIDOR_SPACING, CORRIDOR_SPACING)
            )
        )
        & (col("legs") >= MIN_CORRIDOR_SHARE * F.max("legs").over(route_window))
        & has_min_legs
    )
    corridor_window = Window.partitionBy(*ROUTE, "peak")
    return (
        lanes.withColumn("peak", when(is_peak, col("lane")))
        .withColumns(
            {
                "below": F.max("peak").over(lane_window),
                "above": F.min("peak").over(route_window.orderBy(desc("lane"))),
            }
        )
        .withColumn(
            "peak",
            expr("IF(above IS NULL OR lane - below <= above - lane, below, above)"),
        )
        .withColumn("corridor_legs", F.sum("legs").over(corridor_window))
        .select(
            *ROUTE,
            "lane",
            "corridor_legs",
            dense_rank()
            .over(route_window.orderBy(desc("corridor_legs"), F.abs("peak"), "peak"))
            .alias("corridor"),
            (col("corridor_legs") / F.sum("legs").over(route_window)).alias(
                "corridor_share"
            ),
            (F.sum("bows").over(corridor_window) / col("corridor_legs")).alias(
                "corridor_bow_km"
            ),
        )
    )


def _via_point() -> list[Column]:
    midpoint_angle = f"length_km / {2 * EARTH_RADIUS_KM}"
    offset_angle = f"corridor_bow_km / {EARTH_RADIUS_KM}"
    component_exprs = [
        f"(start.{axis} * cos({midpoint_angle}) + ahead.{axis} * sin({midpoint_angle})) * cos({offset_angle}) + left.{axis} * sin({offset_angle}) {axis}"
        for axis in "xyz"
    ]
    return vector_to_lat_lon(struct(*map(expr, component_exprs)), "via_")
