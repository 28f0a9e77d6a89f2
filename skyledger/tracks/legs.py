"""Derive flight legs, take-offs and landings, holding patterns and daily usage from aircraft tracks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    unix_micros,
    when,
)

from skyledger.functions.geo import distance_km, place
from skyledger.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
    time_bucket,
)
from skyledger.operators.ordered import (
    OVERLAP_FLAG_COLUMN,
    SLICE_COLUMN,
    assign_time_slices,
)
from skyledger.plans.positions import (
    TRACK_ORDERING,
    get_track_points,
    with_previous_point,
)
from skyledger.plans.registers import with_nearest_airport

# A reporting gap longer than this ends a leg.
MAX_LEG_GAP = 60 * MINUTE
# Aircraft state is not inferred across reporting gaps longer than this.
MAX_OBSERVED_GAP = 15 * MINUTE
AIRPORT_RADIUS_KM = 10.0


def flown_legs(reports: DataFrame, max_gap: int = MAX_LEG_GAP) -> DataFrame:
    """Group each aircraft's consecutive airborne points into legs, flagging those with an observed landing."""
    segments = with_previous_point(
        _points_with_ground_flag(reports, "altitude"), max_gap, [*place(), "onground"]
    )
    is_airborne = expr("NOT onground")
    was_airborne = expr("previous_onground IS FALSE")
    # The first ground point after a leg is included only to set the landed flag.
    leg_points = segments.filter(is_airborne | was_airborne).withColumns(
        {
            "start_time": when(is_airborne, col("last_update")),
            "end_time": when(is_airborne, col("last_update")),
            "points": is_airborne.cast("long"),
            "max_altitude": when(is_airborne, col("altitude")),
            "distance_km": when(
                is_airborne & was_airborne, distance_km(place("previous_"), place())
            ).otherwise(0.0),
            "landed": col("onground"),
        }
    )
    return TRACK_ORDERING.collapse_runs(
        leg_points,
        starts_run=~was_airborne,
        start_time=F.min,
        end_time=F.max,
        points=F.sum,
        max_altitude=F.max,
        distance_km=F.sum,
        landed=F.max,
    )


def detect_takeoffs_and_landings(
    reports: DataFrame, *extra_columns: str, max_gap: int = MAX_OBSERVED_GAP
) -> DataFrame:
    """Return each ground/air transition with the coordinates and ``extra_columns`` of its ground point."""
    ground_columns = [*place(), *extra_columns]
    segments = with_previous_point(
        _points_with_ground_flag(reports, *extra_columns),
        max_gap,
        [*ground_columns, "onground"],
    )
    return segments.filter("onground <> previous_onground").selectExpr(
        "aircraft_id",
        "last_update AS movement_time",
        "IF(onground, 'landing', 'takeoff') AS kind",
        *[
            f"IF(onground, {name}, previous_{name}) AS {name}"
            for name in ground_columns
        ],
    )


def takeoffs_and_landings(
    reports: DataFrame, airports: DataFrame, max_gap: int = MAX_OBSERVED_GAP
) -> DataFrame:
    """Return take-offs and landings with the nearest airport within ``AIRPORT_RADIUS_KM`` of the ground point, if any."""
    return with_nearest_airport(
        detect_takeoffs_and_landings(reports, max_gap=max_gap),
        airports,
        AIRPORT_RADIUS_KM,
    ).drop(*place())


def compute_daily_usage(
    reports: DataFrame, max_gap: int = MAX_OBSERVED_GAP
) -> DataFrame:
    """Sum observed airborne, ground and unknown-state seconds per aircraft and UTC day.

    Each interval between two points is attributed to the earlier point's state and split at midnight.
    """
    segments = with_previous_point(
        get_track_points(reports, "onground"), max_gap, ["onground"]
    ).dropna(subset="previous_last_update")
    days = sequence(
        time_bucket("previous_last_update", DAY), time_bucket("last_update", DAY)
    )
    day_start_micros = col("day") * (DAY * MICROS_PER_SECOND)
    start_micros = greatest(unix_micros("previous_last_update"), day_start_micros)
    end_micros = least(
        unix_micros("last_update"), day_start_micros + DAY * MICROS_PER_SECOND
    )
    state_predicates = {
        "airborne": "IS FALSE",
        "ground": "IS TRUE",
        "unknown": "IS NULL",
    }
    return (
        segments.withColumn("day", explode(days))
        .withColumn("micros", end_micros - start_micros)
        .filter("micros > 0")
        .groupBy("aircraft_id", expr("date_from_unix_date(int(day)) AS usage_date"))
        .agg(
            *[
                expr(
                    f"sum(IF(previous_onground {predicate}, micros, 0)) / {MICROS_PER_SECOND} AS {state}_seconds"
                )
                for state, predicate in state_predicates.items()
            ]
        )
    )


def holding_patterns(
    reports: DataFrame, max_gap: int = 2 * MINUTE, min_turn: int = 10
) -> DataFrame:
    """Find runs of consecutive airborne segments that turn through at least 360 degrees in total.

    Every segment in a run must turn in the same direction by at least ``min_turn`` degrees.
    """
    points = get_track_points(reports, "track", "onground", "destination").filter(
        "track BETWEEN 0 AND 360"
    )

    def lag(column: str) -> Column:
        return F.lag(column).over(TRACK_ORDERING.within_slice)

    turn_degrees = 180 - pmod(180 - (col("track") - lag("track")), lit(360))
    is_within_gap = seconds_between(lag("last_update"), "last_update") <= max_gap
    is_turning = (
        is_within_gap
        & ~col("onground")
        & ~lag("onground")
        & (F.abs(turn_degrees) >= min_turn)
    )
    # Detecting the start of a run requires the previous segment, so the lookback must cover two points.
    segments = assign_time_slices(points, "last_update", lookback=2 * max_gap).select(
        "aircraft_id",
        SLICE_COLUMN,
        OVERLAP_FLAG_COLUMN,
        "last_update",
        when(is_turning, turn_degrees).alias("turn"),
        struct(
            lag("last_update").alias("time"), lag("destination").alias("destination")
        ).alias("entry"),
    )
    is_same_direction = signum("turn").eqNullSafe(signum(lag("turn")))
    turns = segments.withColumn("continues", is_same_direction).filter(
        ~col(OVERLAP_FLAG_COLUMN) & isnotnull("turn")
    )
    runs = TRACK_ORDERING.collapse_runs(
        turns, starts_run=~col("continues"), entry=F.min, last_update=F.max, turn=F.sum
    )
    return runs.filter("abs(turn) >= 360").selectExpr(
        "aircraft_id",
        "entry.time AS start_time",
        "last_update AS end_time",
        "IF(turn > 0, 'right', 'left') AS direction",
        "abs(turn) AS degrees_turned",
        "entry.destination",
    )


def _points_with_ground_flag(reports: DataFrame, *extra_columns: str) -> DataFrame:
    return get_track_points(reports, "onground", *extra_columns).filter(
        "onground IS NOT NULL"
    )
