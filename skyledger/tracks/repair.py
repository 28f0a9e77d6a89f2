"""Build one plausible track per airframe from reports with shared ids, outliers and conflicting positions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    last,
    lit,
    min_by,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from skyledger.functions.codes import cleaned_mark
from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    is_valid_coordinate,
    place,
    interpolate_position,
    to_unit_vector,
)
from skyledger.functions.times import DAY, MINUTE, seconds_between, time_bucket
from skyledger.operators.joins import skew_safe_join
from skyledger.operators.ordered import (
    OVERLAP_FLAG_COLUMN,
    SLICE_COLUMN,
    Ordering,
    assign_time_slices,
)
from skyledger.operators.picking import get_first_per_key
from skyledger.plans.positions import select_report_columns
from skyledger.tracks.faults import (
    MAX_NEIGHBOUR_GAP,
    has_conflicting_positions,
    is_impossible_jump,
    null_if_implausible,
    with_outlier_flag,
)
from skyledger.workspace import checkpoint_dataframe

# Timestamps in 1970 indicate an unset clock. Otherwise, late-arriving reports are accepted regardless of age.
UNSET_CLOCK_SECONDS = 365 * DAY
# A tail number is a placeholder if no id reaches MIN_DOMINANT_ID_RATIO of its reports, or if more than
# MAX_CONFLICT_RATIO of them fall in time windows where its ids are too far apart to be one aircraft.
MIN_DOMINANT_ID_RATIO = 0.1
MAX_CONFLICT_RATIO = 0.25
CONFLICT_WINDOW = 10 * MINUTE
# A point within this distance of the line between its neighbours is jitter; a larger offset is a real turn.
JITTER_KM = 0.5

_AIRFRAME_ORDERING = Ordering(["airframe"], ["last_update"])
_AIRFRAME_TIME_KEY = ["airframe", "last_update"]
_VALUE_COLUMNS = ["report_id", *place(), "altitude"]


def repair(reports: DataFrame) -> DataFrame:
    """Return one row per ``airframe`` and timestamp, with its position, altitude and the ``treatment`` applied.

    * ``kept``: as reported.
    * ``smoothed``: moved halfway to the line between its neighbours, by at most 250 metres.
    * ``chosen``: the best fit to the track among conflicting positions with the same timestamp.
    * ``interpolated``: an outlier, replaced by interpolating between the surrounding valid points.

    Missing or implausible altitudes are also interpolated. Unrepairable points are dropped; use
    ``repair_with_rejects`` to include them.
    """
    return drop_rejected_points(repair_with_rejects(reports))


def repair_with_rejects(reports: DataFrame) -> DataFrame:
    """Return the output of ``repair`` plus the rows it drops, marked with treatment ``rejected`` and a ``fault``.

    The faults are ``impossible_time``, ``impossible_place``, ``no_identity``, and ``lone_stray`` for
    an outlier without valid points on both sides.
    """
    validated = _with_fault(reports)
    with_airframe = _with_airframe(validated.filter("fault IS NULL"))
    identified = with_airframe.filter("airframe IS NOT NULL")
    points = identified.groupBy(*_AIRFRAME_TIME_KEY).agg(
        *[min_by(name, "report_id").alias(name) for name in _VALUE_COLUMNS],
        has_conflicting_positions().alias("disputed"),
    )
    with_expected = checkpoint_dataframe(_with_expected_position(points))
    repaired = _repair_unambiguous_points(with_expected.filter("NOT disputed"))
    repaired = repaired.unionByName(
        _resolve_conflicting_points(with_expected.filter("disputed"), identified)
    ).selectExpr(
        *_AIRFRAME_TIME_KEY,
        "report_id",
        *place(),
        "coalesce(altitude, expected_altitude) AS altitude",
        "treatment",
        "NULL fault",
    )
    invalid_dfs = [
        validated.filter("fault IS NOT NULL").withColumn("airframe", col("tail")),
        with_airframe.filter("airframe IS NULL").withColumn(
            "fault", lit("no_identity")
        ),
        with_expected.filter("stray AND NOT disputed AND NOT enclosed").withColumn(
            "fault", lit("lone_stray")
        ),
    ]
    rejected_dfs = [
        df.selectExpr(
            *_AIRFRAME_TIME_KEY, *_VALUE_COLUMNS, "'rejected' AS treatment", "fault"
        )
        for df in invalid_dfs
    ]
    return repaired.unionByName(reduce(DataFrame.union, rejected_dfs).distinct())


def drop_rejected_points(points: DataFrame) -> DataFrame:
    """Filter the output of ``repair_with_rejects`` to the repaired tracks."""
    return points.filter("fault IS NULL").drop("fault")


def _with_fault(reports: DataFrame) -> DataFrame:
    has_valid_time = (unix_seconds("last_update") >= UNSET_CLOCK_SECONDS) & expr(
        "last_update <= received_at"
    )
    has_valid_position = is_valid_coordinate(place()) & expr(
        "latitude <> 0 OR longitude <> 0"
    )
    fault = (
        when(has_valid_time & has_valid_position, None)
        .when(has_valid_time, "impossible_place")
        .otherwise("impossible_time")
    )
    return select_report_columns(
        reports, "aircraft_id", "tail", "last_update", "received_at", *_VALUE_COLUMNS
    ).withColumns(
        {
            "fault": fault,
            "aircraft_id": cleaned_mark("aircraft_id"),
            "altitude": null_if_implausible("altitude"),
        }
    )


def _with_airframe(reports: DataFrame) -> DataFrame:
    """Derive ``airframe`` from the tail number, which distinguishes aircraft that share a transponder id.

    A report without a usable tail number falls back to the majority tail number for its id, then to the id.
    """
    with_identifiers = reports.filter("tail IS NOT NULL AND aircraft_id IS NOT NULL")
    id_tail_counts = checkpoint_dataframe(
        with_identifiers.groupBy("aircraft_id", "tail").count()
    )
    placeholders = checkpoint_dataframe(
        _find_placeholder_tails(with_identifiers, id_tail_counts)
    )
    majority_tails = (
        skew_safe_join(id_tail_counts, placeholders, ["tail"], "left")
        .filter("placeholder IS NULL")
        .groupBy("aircraft_id")
        .agg(
            expr(
                "IF(2 * max(count) > sum(count), max_by(tail, count), NULL) AS usual_tail"
            )
        )
    )
    reports = skew_safe_join(reports, placeholders, ["tail"], "left")
    return skew_safe_join(
        reports, checkpoint_dataframe(majority_tails), ["aircraft_id"], "left"
    ).selectExpr(
        "coalesce(IF(placeholder, NULL, tail), usual_tail, 'id:' || aircraft_id) AS airframe",
        "last_update",
        *_VALUE_COLUMNS,
    )


def _find_placeholder_tails(reports: DataFrame, id_tail_counts: DataFrame) -> DataFrame:
    """Find tail numbers shared by many aircraft.

    Both checks use ratios, so occasional bad ids do not trigger them as the archive grows.
    """
    dominant_id_ratios = id_tail_counts.groupBy("tail").agg(
        (F.max("count") / F.sum("count")).alias("share")
    )
    unit_vector = to_unit_vector(place())
    extent_km = (
        greatest(
            *[F.max(unit_vector[axis]) - F.min(unit_vector[axis]) for axis in "xyz"]
        )
        * EARTH_RADIUS_KM
    )
    has_multiple_ids = F.min(xxhash64("aircraft_id")) < F.max(xxhash64("aircraft_id"))
    conflict_stats = (
        reports.groupBy("tail", time_bucket("last_update", CONFLICT_WINDOW))
        .agg(
            count("*").alias("rows"),
            (
                has_multiple_ids & is_impossible_jump(extent_km, lit(CONFLICT_WINDOW))
            ).alias("apart"),
        )
        .groupBy("tail")
        .agg(
            expr("sum(IF(apart, rows, 0)) / sum(rows) AS share"),
            count_if("apart").alias("periods"),
        )
    )
    without_dominant_id = dominant_id_ratios.filter(
        col("share") < MIN_DOMINANT_ID_RATIO
    )
    # Require multiple windows, since an outlier position and a bad id can coincide in a single one.
    conflicting = conflict_stats.filter(
        (col("share") > MAX_CONFLICT_RATIO) & (col("periods") > 1)
    )
    return (
        without_dominant_id.select("tail")
        .union(conflicting.select("tail"))
        .distinct()
        .withColumn("placeholder", lit(True))
    )


def _with_expected_position(points: DataFrame) -> DataFrame:
    """Add the ``stray`` outlier flag and the ``expected_`` position and altitude.

    Expected values are interpolated between the nearest valid points when there is one on each side
    (``enclosed``). Otherwise they fall back to the only valid neighbour, then to the point itself.
    """
    # Overlap slices by two gaps: one to reach a valid neighbour, and one for that neighbour's own outlier check.
    sliced = assign_time_slices(
        points, "last_update", 2 * MAX_NEIGHBOUR_GAP, 2 * MAX_NEIGHBOUR_GAP
    )
    valid_point = expr(
        "IF(stray OR disputed, NULL, struct(last_update, latitude, longitude, altitude))"
    )

    def find_valid_neighbour(order: Column) -> Column:
        window = (
            Window.partitionBy("airframe", SLICE_COLUMN)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        neighbour = last(valid_point, ignorenulls=True).over(window)
        return when(
            F.abs(seconds_between(neighbour["last_update"], "last_update"))
            <= MAX_NEIGHBOUR_GAP,
            neighbour,
        )

    elapsed, duration = (
        seconds_between("before.last_update", end)
        for end in ("last_update", "after.last_update")
    )
    fraction = try_divide(elapsed, duration)
    interpolated = dict(
        zip(place(), interpolate_position(place("before."), place("after."), fraction))
    )
    interpolated["altitude"] = (
        col("before.altitude") + expr("after.altitude - before.altitude") * fraction
    )
    expected_columns = [
        coalesce(interpolated[n], f"before.{n}", f"after.{n}", n).alias(f"expected_{n}")
        for n in interpolated
    ]
    return (
        with_outlier_flag(sliced, _AIRFRAME_ORDERING.within_slice)
        .withColumns(
            {
                "before": find_valid_neighbour(asc("last_update")),
                "after": find_valid_neighbour(desc("last_update")),
            }
        )
        .filter(~col(OVERLAP_FLAG_COLUMN))
        .select(
            *points.columns,
            "stray",
            fraction.isNotNull().alias("enclosed"),
            *expected_columns,
        )
    )


def _repair_unambiguous_points(points: DataFrame) -> DataFrame:
    is_jitter = col("enclosed") & distance_km(place(), place("expected_")).between(
        1e-3, JITTER_KM
    )
    treatment = (
        when(col("stray"), "interpolated").when(is_jitter, "smoothed").otherwise("kept")
    )
    correction_weight = expr(
        "CASE treatment WHEN 'interpolated' THEN 1D WHEN 'smoothed' THEN 0.5D ELSE 0D END"
    )
    return (
        points.filter("enclosed OR NOT stray")
        .withColumn("treatment", treatment)
        .withColumns(
            dict(
                zip(
                    place(),
                    interpolate_position(
                        place(), place("expected_"), correction_weight
                    ),
                )
            )
        )
        .select(*_AIRFRAME_TIME_KEY, *_VALUE_COLUMNS, "expected_altitude", "treatment")
    )


def _resolve_conflicting_points(points: DataFrame, reports: DataFrame) -> DataFrame:
    expected_positions = points.select(
        *_AIRFRAME_TIME_KEY, *place("expected_"), "expected_altitude"
    )
    candidates = skew_safe_join(reports, expected_positions, _AIRFRAME_TIME_KEY).select(
        *_AIRFRAME_TIME_KEY,
        *_VALUE_COLUMNS,
        "expected_altitude",
        distance_km(place(), place("expected_")).alias("misfit"),
    )
    best_matches = get_first_per_key(
        candidates, _AIRFRAME_TIME_KEY, "misfit", "report_id"
    )
    return best_matches.drop("misfit").withColumn("treatment", lit("chosen"))
