"""Flight leg profiles in route-relative coordinates, for comparing legs without a pairwise join.

A route's axis is the great circle between its airports. Each point is projected to an along-track
fraction and a cross-track offset in kilometres (positive to the left). A leg's profile is its mean
offset, altitude and speed in each of ten stages along the axis. It has at most ten entries
regardless of reporting frequency, and is comparable even if the leg was only partially observed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    asin,
    atan2,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    mode,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from skyledger.functions.codes import cleaned_mark
from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    cross,
    dot,
    normalised,
    place,
    vector_to_lat_lon,
    to_unit_vector,
)
from skyledger.functions.times import seconds_between
from skyledger.operators.joins import salted_join, skew_safe_join
from skyledger.operators.ordered import (
    OVERLAP_FLAG_COLUMN,
    SLICE_COLUMN,
    assign_time_slices,
)
from skyledger.operators.spatial import with_nearest_site
from skyledger.plans.positions import TRACK_ORDERING, get_track_points
from skyledger.tracks.faults import (
    MAX_NEIGHBOUR_GAP,
    null_if_implausible,
    with_outlier_flag,
)
from skyledger.tracks.legs import MAX_LEG_GAP
from skyledger.workspace import checkpoint_dataframe

ROUTE = ["origin", "destination"]
LEG = ["aircraft_id", "start_time"]
STAGES = 10
# A missing route is inferred if both endpoints of the leg are within this distance of an airport.
AIRPORT_REACH_KM = 50.0


def build_leg_profiles(reports: DataFrame) -> DataFrame:
    """Return one row per flown leg with its route, ordered ``stages`` and route axis.

    ``route_source`` is ``named`` for the leg's most frequently reported route, or ``implied`` for a
    route inferred from the airports nearest its endpoints. Otherwise it is null, as are the stages
    and axis. The axis consists of ``length_km`` and three unit vectors: ``start``, ``ahead`` and
    ``left``. ``short_km`` is the distance from the last observed position to the destination, and
    ``landed`` is true if a ground point followed the leg.
    """
    points = checkpoint_dataframe(_assign_points_to_legs(reports))
    legs = checkpoint_dataframe(_aggregate_legs(points))
    airports = checkpoint_dataframe(_estimate_airport_locations(legs))
    legs = checkpoint_dataframe(_with_inferred_routes(legs, airports))
    legs_with_axes = checkpoint_dataframe(
        skew_safe_join(
            legs,
            checkpoint_dataframe(_compute_route_axes(legs, airports)),
            ROUTE,
            "left",
        )
    )
    return (
        legs_with_axes.join(
            _build_stage_profiles(points, legs_with_axes).hint("merge"), LEG, "left"
        )
        .withColumn("last_seen", to_unit_vector(place("arrival.")))
        .withColumn(
            "short_km", when(isnotnull("end"), _great_circle_km("last_seen", "end"))
        )
        .drop("departure", "arrival", "last_seen", "end")
    )


def _assign_points_to_legs(reports: DataFrame) -> DataFrame:
    """Return each airborne point with its leg's ``start_time`` and its adjacent points, including any on the ground."""
    points = get_track_points(reports, *ROUTE, "onground", "altitude", "speed").filter(
        "onground IS NOT NULL"
    )
    window = TRACK_ORDERING.within_slice

    def adjacent_point(offset: int) -> Column:
        gap = F.abs(
            seconds_between(lag("last_update", offset).over(window), "last_update")
        )
        return when(
            gap <= MAX_LEG_GAP,
            lag(struct("onground", "stray", *place()), offset).over(window),
        )

    overlap_seconds = MAX_LEG_GAP + MAX_NEIGHBOUR_GAP
    airborne = (
        with_outlier_flag(
            assign_time_slices(points, "last_update", overlap_seconds, overlap_seconds),
            window,
        )
        .withColumns({"before": adjacent_point(1), "after": adjacent_point(-1)})
        .filter(~col(OVERLAP_FLAG_COLUMN) & ~col("onground"))
        .withColumns({name: cleaned_mark(name) for name in ROUTE})
        .withColumns(
            {name: null_if_implausible(name) for name in ("altitude", "speed")}
        )
        .withColumn(
            "named",
            expr("IF(origin <> destination, struct(origin, destination), NULL)"),
        )
        .withColumn(
            "own_start", expr("IF(before.onground IS FALSE, NULL, last_update)")
        )
    )
    output_columns = [
        "aircraft_id",
        "last_update",
        *place(),
        "altitude",
        "speed",
        "stray",
        "named",
        "before",
        "after",
    ]
    with_leg_starts = TRACK_ORDERING.with_preceding(
        airborne.select(*output_columns, SLICE_COLUMN, "own_start"),
        earlier_start=(F.max, "own_start"),
    )
    return with_leg_starts.selectExpr(
        *output_columns, "coalesce(own_start, earlier_start) AS start_time"
    )


def _aggregate_legs(points: DataFrame) -> DataFrame:
    """Aggregate each leg's reported route and its ``departure`` and ``arrival`` positions, preferring ground points."""

    def select_endpoint(neighbour_column: str, order_sql: str) -> Column:
        is_valid_ground_sql = (
            f"({neighbour_column}.onground AND NOT {neighbour_column}.stray) IS TRUE"
        )
        ground_point_sql = f"struct({neighbour_column}.latitude, {neighbour_column}.longitude, true AS onground)"
        position_sql = f"IF({is_valid_ground_sql}, {ground_point_sql}, struct(latitude, longitude, false AS onground))"
        return expr(
            f"max_by({position_sql}, struct(NOT stray OR {is_valid_ground_sql}, {order_sql}))"
        )

    return (
        points.groupBy(*LEG)
        .agg(
            F.max("last_update").alias("end_time"),
            count("*").alias("points"),
            expr("bool_or(after.onground IS TRUE) AS landed"),
            mode("named", deterministic=True).alias("named"),
            select_endpoint("before", "-unix_micros(last_update)").alias("departure"),
            select_endpoint("after", "last_update").alias("arrival"),
        )
        .select("*", "named.*")
        .drop("named")
    )


def _estimate_airport_locations(legs: DataFrame) -> DataFrame:
    """Estimate each airport's location as the median of its on-ground leg endpoints, falling back to all endpoints."""
    endpoints = legs.selectExpr(
        "stack(2, origin, departure, destination, arrival) AS (airport, end)"
    ).dropna()
    unit_vector = to_unit_vector(place("end."))

    def median_component(axis: str) -> Column:
        ground_values = when(col("end.onground"), unit_vector[axis])
        all_values = unit_vector[axis]
        return coalesce(
            *[
                percentile_approx(values, 0.5, 1000)
                for values in (ground_values, all_values)
            ]
        ).alias(axis)

    medians = endpoints.groupBy("airport").agg(
        struct(*map(median_component, "xyz")).alias("at")
    )
    return medians.select("airport", *vector_to_lat_lon(col("at")))


def _with_inferred_routes(legs: DataFrame, airports: DataFrame) -> DataFrame:
    legs_without_route = legs.filter("origin IS NULL").drop(*ROUTE)
    endpoints = legs_without_route.select(
        *LEG, posexplode(array("departure", "arrival"))
    ).select(*LEG, "pos", *place("col."))
    inferred_routes = (
        with_nearest_site(endpoints, airports, "airport", AIRPORT_REACH_KM)
        .groupBy(*LEG)
        .agg(
            *[
                expr(f"max(IF(pos = {position}, airport, NULL)) AS {name}")
                for position, name in enumerate(ROUTE)
            ]
        )
        .filter("origin <> destination")
        .withColumn("route_source", lit("implied"))
    )
    legs_with_route = legs.filter("origin IS NOT NULL").withColumn(
        "route_source", lit("named")
    )
    return legs_with_route.unionByName(
        legs_without_route.join(inferred_routes.hint("merge"), LEG, "left")
    )


def _compute_route_axes(legs: DataFrame, airports: DataFrame) -> DataFrame:
    airport_vectors = airports.select("airport", to_unit_vector(place()))
    return (
        legs.select(*ROUTE)
        .distinct()
        .join(airport_vectors.toDF("origin", "start"), "origin")
        .join(airport_vectors.toDF("destination", "end"), "destination")
        .withColumn("left", cross("start", "end"))
        .withColumn("left", normalised("left"))
        .withColumns(
            {
                "ahead": cross("left", "start"),
                "length_km": _great_circle_km("start", "end"),
            }
        )
    )


def _build_stage_profiles(points: DataFrame, legs: DataFrame) -> DataFrame:
    """Build each leg's profile, excluding outliers and points that report another route (e.g. from a shared aircraft id)."""
    axes = legs.filter("origin IS NOT NULL").select(
        *LEG, *ROUTE, "start", "ahead", "left", "length_km"
    )
    along_track_km = (
        atan2(dot("vector", "ahead"), dot("vector", "start")) * EARTH_RADIUS_KM
    )
    metric_columns = ["progress", "offset_km", "altitude", "speed"]
    return (
        salted_join(points.filter("NOT stray"), axes, LEG)
        .filter("named IS NULL OR named = struct(origin, destination)")
        .withColumn("vector", to_unit_vector(place()))
        .withColumn(
            "progress", _clamp(try_divide(along_track_km, "length_km"), 0.0, 1.0)
        )
        .withColumn(
            "offset_km",
            asin(_clamp(dot("vector", "left"), -1.0, 1.0)) * EARTH_RADIUS_KM,
        )
        .groupBy(
            *LEG, least(floor(col("progress") * STAGES), lit(STAGES - 1)).alias("stage")
        )
        .agg(*[avg(name).alias(name) for name in metric_columns])
        .groupBy(*LEG)
        .agg(sort_array(collect_list(struct("stage", *metric_columns))).alias("stages"))
    )


def _great_circle_km(from_vector: str, to_vector: str) -> Column:
    return acos(_clamp(dot(from_vector, to_vector), -1.0, 1.0)) * EARTH_RADIUS_KM


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, treating null (e.g. from a zero-length axis) as 0."""
    return greatest(least(zeroifnull(value), lit(high)), lit(low))
