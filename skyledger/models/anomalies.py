"""Detect flight legs that deviate from their route's baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    log2,
    percentile_approx,
    struct,
    when,
)

from skyledger.functions.times import HOUR, seconds_between
from skyledger.models.corridors import with_corridors
from skyledger.models.leg_profiles import LEG, ROUTE, build_leg_profiles
from skyledger.operators.joins import skew_safe_join
from skyledger.operators.ordered import Ordering, assign_time_slices
from skyledger.workspace import checkpoint_dataframe

# Deviation from the baseline, in units of spread, at which a leg is anomalous.
ANOMALY_THRESHOLD = 3.0
MIN_POINTS = 3
# Minimum sample sizes for the median and the quartiles to be robust to a single outlier.
MIN_LEGS_FOR_MEDIAN = 3
MIN_LEGS_FOR_SPREAD = 5
# Each score's measure and minimum spread. The minimum is needed because a small sample can have low variance by chance.
# It is smaller on routes with a low cruise altitude or speed.
MEASURES = {
    "path_score": ("offset_km", "greatest(0.025D * length_km, 10)"),
    "height_score": ("altitude", "least(greatest(0.12D * {cruise}, 1000), 3000)"),
    "speed_score": ("speed", "least(greatest(0.1D * {cruise}, 15), 40)"),
}
# Typical distance between a leg's last reported position and its destination.
ARRIVAL_SPREAD_KM = 30
# Longest coverage gap across which two legs are still treated as the same flight.
MAX_COVERAGE_GAP = 8 * HOUR


def score_legs(reports: DataFrame) -> DataFrame:
    """Score each flown leg by its deviation from the baseline of its route's corridor.

    Path, altitude and speed are compared per stage with the corridor median and scaled by the spread.
    Corridors with too few legs fall back to a baseline pooled over routes of similar length and then,
    for the path, to the direct line. If a corridor has exactly two legs, their deviation from each other
    is used when it is smaller. ``arrival_score`` grows with the last position's distance from the
    destination. ``score`` is the maximum of the four scores, and ``finding`` is one of:

    * ``no_route``: the leg has no reported or inferred route, and no score.
    * ``fragment``: too few valid points to assess.
    * ``usual``: the score is below the anomaly threshold.
    * ``detour``, ``height`` or ``speed``: the measure with the largest deviation.
    * ``diversion``: the flight landed away from its destination.
    * ``cut_short``: tracking ended en route and never resumed, as is common for diverted flights.
    """
    legs = checkpoint_dataframe(
        with_corridors(build_leg_profiles(reports)).drop("start", "ahead", "left")
    )
    length_class = floor(log2(col("length_km") + 1)).alias("length_class")
    stages = with_baselines = legs.select(
        *LEG, *ROUTE, "corridor", "length_km", length_class, inline("stages")
    )
    for baseline, keys in {
        "own": [*ROUTE, "corridor"],
        "pooled": ["length_class"],
    }.items():
        with_baselines = skew_safe_join(
            with_baselines, _compute_baselines(stages, keys, baseline), [*keys, "stage"]
        )
    scores = with_baselines.groupBy(*LEG).agg(
        *[
            _rms_deviation(*spec).alias(score_name)
            for score_name, spec in MEASURES.items()
        ]
    )

    finding_sql = f"""CASE WHEN origin IS NULL THEN 'no_route'
                       WHEN points < {MIN_POINTS} OR path_score IS NULL THEN 'fragment'
                       WHEN score < {ANOMALY_THRESHOLD} THEN 'usual'
                       WHEN arrival_score >= {ANOMALY_THRESHOLD} THEN IF(landed, 'diversion', 'cut_short')
                       WHEN score = path_score THEN 'detour'
                       WHEN score = height_score THEN 'height'
                       ELSE 'speed' END"""
    return (
        legs.join(_score_arrivals(legs).hint("merge"), LEG, "left")
        .select(
            *LEG,
            "end_time",
            "points",
            "landed",
            *ROUTE,
            "corridor",
            "corridor_legs",
            "arrival_score",
        )
        .join(scores.hint("merge"), LEG, "left")
        .withColumn("score", greatest(*MEASURES, "arrival_score"))
        .withColumn("finding", expr(finding_sql))
    )


def _score_arrivals(legs: DataFrame) -> DataFrame:
    """Compute ``arrival_score``; null if the next leg continues the flight after a gap or a spurious ground flag."""
    profiled_legs = legs.filter("stages IS NOT NULL").withColumn(
        "entry", expr("stages[0].progress")
    )
    within_max_gap = seconds_between("end_time", "next_start_time") <= MAX_COVERAGE_GAP
    has_continuation = within_max_gap & expr("next_entry >= array_max(stages.progress)")
    return (
        Ordering(["aircraft_id", *ROUTE], ["start_time"])
        .with_neighbours(
            assign_time_slices(profiled_legs, "start_time"),
            following=["start_time", "entry"],
        )
        .select(
            *LEG,
            when(has_continuation, None)
            .otherwise(col("short_km") / ARRIVAL_SPREAD_KM)
            .alias("arrival_score"),
        )
    )


def _compute_baselines(
    stages: DataFrame, keys: Sequence[str], baseline: str
) -> DataFrame:
    """Compute each measure's ``legs``, ``quartiles`` and ``cruise`` (highest stage median) by ``keys`` and stage."""
    measures = [measure for measure, _ in MEASURES.values()]

    def summarize(measure: str) -> Column:
        quartiles = percentile_approx(measure, [0.25, 0.5, 0.75], 1000)
        return struct(count(measure).alias("legs"), quartiles.alias("quartiles")).alias(
            measure
        )

    def with_cruise(measure: str) -> Column:
        cruise = F.max(col(measure)["quartiles"][1]).over(Window.partitionBy(*keys))
        return col(measure).withField("cruise", cruise).alias(measure)

    stage_stats = stages.groupBy(*keys, "stage").agg(*map(summarize, measures))
    return checkpoint_dataframe(
        stage_stats.select(
            *keys, "stage", struct(*map(with_cruise, measures)).alias(baseline)
        )
    )


def _rms_deviation(measure: str, min_spread_template: str) -> Column:
    """Aggregate a leg's stages into the root mean square deviation from the baseline, in units of spread."""

    def min_spread_sql(baseline: str) -> str:
        return min_spread_template.format(cruise=f"{baseline}.{measure}.cruise")

    def iqr_sql(baseline: str) -> str:
        return (
            f"({baseline}.{measure}.quartiles[2] - {baseline}.{measure}.quartiles[0])"
        )

    def deviation_sql(baseline: str) -> str:
        spread = f"greatest(IF({baseline}.{measure}.legs >= {MIN_LEGS_FOR_SPREAD}, {iqr_sql(baseline)} / 2, 0), {min_spread_sql(baseline)})"
        median = f"IF({baseline}.{measure}.legs >= {MIN_LEGS_FOR_MEDIAN}, {baseline}.{measure}.quartiles[1], NULL)"
        return f"abs({measure} - {median}) / {spread}"

    direct_line_deviation = (
        f"abs({measure}) / {min_spread_sql('own')}"
        if measure == "offset_km"
        else "NULL"
    )
    fallback_deviation = f"coalesce({deviation_sql('pooled')}, {direct_line_deviation})"
    pairwise_deviation = f"{iqr_sql('own')} / {min_spread_sql('own')}"
    use_pairwise = (
        f"own.{measure}.legs = 2 AND {pairwise_deviation} < {fallback_deviation}"
    )
    deviation = f"coalesce({deviation_sql('own')}, IF({use_pairwise}, {pairwise_deviation}, {fallback_deviation}))"
    return expr(f"sqrt(avg(pow({deviation}, 2)))")
