"""Temporal joins on a key and a timestamp: as-of joins and point-in-interval range joins.

Time is divided into bins that become part of the join key, so a hot key is spread over many tasks and
rows are only compared with rows that are close in time. Null keys and timestamps never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from skyledger.functions.codes import all_not_null
from skyledger.functions.times import MICROS_PER_SECOND, MINUTE, time_bucket
from skyledger.operators.joins import salted_join, skew_safe_join
from skyledger.operators.ordered import Ordering, assign_time_slices
from skyledger.workspace import checkpoint_dataframe

TIME_BIN_COLUMN = "cell"
MAX_EXPLODED_BINS = 256


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time, with no lookback limit.

    ``right`` must be unique per key and time. Unmatched left rows are kept, with nulls.
    """
    right_columns = [
        right_time,
        *(name for name in right.columns if name not in (*keys, right_time)),
    ]
    right_events = right.select(
        *keys,
        col(right_time).alias(left_time),
        lit(False).alias("asks"),
        struct(*right_columns).alias("answer")
    )
    probes = left.select(*keys, left_time).distinct().withColumn("asks", lit(True))
    timeline = right_events.unionByName(probes, allowMissingColumns=True).filter(
        all_not_null(*keys, left_time)
    )
    matched = (
        Ordering(keys, [left_time, "asks"])
        .with_preceding(
            assign_time_slices(timeline, left_time), latest=(F.max, "answer")
        )
        .filter("asks")
        .select(*keys, left_time, "latest.*")
    )
    return salted_join(left, matched, [*keys, left_time], "left")


def explode_to_time_bins(
    intervals: DataFrame,
    start: str,
    end: str,
    bin_seconds: int,
    occupied_bins: DataFrame,
) -> DataFrame:
    """Replicate each interval for every time bin of width ``bin_seconds`` that it overlaps.

    ``occupied_bins`` holds the key columns and time bin of the rows to be joined. An interval with a
    bad date can span centuries, so very long intervals are expanded only to their key's occupied bins.
    ``intervals`` is read more than once.
    """
    keys = [name for name in occupied_bins.columns if name != TIME_BIN_COLUMN]
    first_bin = time_bucket(start, bin_seconds)
    last_bin = time_bucket(end, bin_seconds)
    intervals = intervals.filter(col(start) <= col(end))
    is_short = last_bin - first_bin < MAX_EXPLODED_BINS
    short_bins = intervals.filter(is_short).withColumn(
        TIME_BIN_COLUMN, explode(sequence(first_bin, last_bin))
    )
    long_intervals = intervals.filter(~is_short)
    if long_intervals.isEmpty():
        return short_bins
    candidate_bins = salted_join(long_intervals, occupied_bins.distinct(), keys)
    return short_bins.unionByName(
        candidate_bins.filter(col(TIME_BIN_COLUMN).between(first_bin, last_bin))
    )


def with_matching_intervals(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_column: str,
    start: str,
    end: str,
    bin_seconds: int,
    like_events: DataFrame | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Add an ``intervals`` array to each event with the intervals of its key that contain it, bounds inclusive.

    This avoids join fan-out and re-aggregation, and works best when few intervals overlap. ``bin_seconds``
    should be close to the typical interval length. ``like_events`` is a cheaper plan with the same keys and times.
    If ``row_id`` is given, ``events`` is deduplicated on it. Events with the same id must be exact duplicates.
    """
    time_bin = time_bucket(time_column, bin_seconds).alias(TIME_BIN_COLUMN)
    occupied_bins = (events if like_events is None else like_events).select(
        *keys, time_bin
    )
    interval_struct = struct(*(name for name in intervals.columns if name not in keys))
    intervals_by_bin = explode_to_time_bins(
        intervals, start, end, bin_seconds, occupied_bins
    ).groupBy(*keys, TIME_BIN_COLUMN)
    intervals_by_bin = checkpoint_dataframe(
        intervals_by_bin.agg(collect_list(interval_struct).alias("intervals"))
    )
    matches = F.filter(
        coalesce("intervals", array()),
        lambda interval: col(time_column).between(interval[start], interval[end]),
    )
    joined = skew_safe_join(
        events.select("*", time_bin),
        intervals_by_bin,
        [TIME_BIN_COLUMN, *keys],
        "left",
        occupied_bins,
        row_id,
    )
    return joined.select(*events.columns, matches.alias("intervals"))


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_column: str,
    start: str,
    end: str,
    bin_seconds: int,
) -> DataFrame:
    """Return one row per distinct event and matching interval. See ``with_matching_intervals``."""
    matched = with_matching_intervals(
        events.distinct(), intervals, keys, time_column, start, end, bin_seconds, events
    )
    return matched.select(*events.columns, inline("intervals"))


def with_max_interval_value(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_column: str,
    start: str,
    end: str,
    value_column: str,
    bin_seconds: int = 20 * MINUTE,
) -> DataFrame:
    """Add to each event the maximum of ``value_column`` over the intervals of its key that contain it.

    Interval bounds are inclusive and must be whole seconds. Events with no matching interval are dropped.

    Events are never joined to intervals, so the cost stays linear however many overlap. Within a bin,
    an interval that extends past the bin's end covers everything from its start, so it uses a forward
    running maximum. One that started before the bin uses a backward running maximum. The few that
    lie entirely within a bin are exploded to one row per tick.
    """
    events = events.filter(all_not_null(*keys, time_column))
    probes = events.withColumns(
        {
            TIME_BIN_COLUMN: time_bucket(time_column, bin_seconds),
            "tick": _time_to_tick(time_column),
            "asks": lit(True),
        }
    )
    fills_forward = col(TIME_BIN_COLUMN) < time_bucket(end, bin_seconds)
    fills_backward = ~fills_forward & (
        col(TIME_BIN_COLUMN) > time_bucket(start, bin_seconds)
    )
    ticks = (
        when(
            fills_forward,
            array(
                greatest(_time_to_tick(start), col(TIME_BIN_COLUMN) * (2 * bin_seconds))
            ),
        )
        .when(fills_backward, array(_time_to_tick(end)))
        .otherwise(sequence(_time_to_tick(start), _time_to_tick(end)))
    )
    max_by_tick = (
        explode_to_time_bins(
            intervals, start, end, bin_seconds, probes.select(*keys, TIME_BIN_COLUMN)
        )
        .withColumn("tick", explode(ticks))
        .groupBy(*keys, TIME_BIN_COLUMN, "tick")
        .agg(
            F.max(when(fills_forward, col(value_column))).alias("from_here"),
            F.max(when(fills_backward, col(value_column))).alias("up_to_here"),
            F.max(value_column).alias("here"),
        )
    )
    bin_window = Window.partitionBy(*keys, TIME_BIN_COLUMN)
    max_value = greatest(
        F.max("from_here").over(bin_window.orderBy("tick")),
        F.max("here").over(bin_window.orderBy("tick").rangeBetween(0, 0)),
        F.max("up_to_here").over(bin_window.orderBy(desc("tick"))),
    )
    return (
        probes.unionByName(max_by_tick, allowMissingColumns=True)
        .withColumn(value_column, max_value)
        .filter(col("asks") & col(value_column).isNotNull())
        .select(*events.columns, value_column)
    )


def _time_to_tick(time_column: str) -> Column:
    """Convert a timestamp to an integer tick: even for a whole second, odd for any time between two."""
    return unix_seconds(time_column) * 2 + (
        unix_micros(time_column) % MICROS_PER_SECOND != 0
    ).cast("long")
