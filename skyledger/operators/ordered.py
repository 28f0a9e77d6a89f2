"""Skew-safe ordered window operations that spread each key over multiple tasks.

A window partitioned by aircraft alone would stall on the busiest aircraft. Instead, each key's rows
are split into numbered slices and the window runs within each slice. A second, small window then
merges the slices using only one or two rows from each. The results are identical to those of a
plain window. Keys must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from skyledger.functions.times import HOUR, add_seconds, time_bucket
from skyledger.session import get_shuffle_partitions
from skyledger.workspace import checkpoint_dataframe

SLICE_COLUMN = "slice"
OVERLAP_FLAG_COLUMN = "borrowed"
# If this column is present and false, the key fits in one slice and needs no cross-slice merge.
SPLIT_FLAG_COLUMN = "cut_up"

# At one row per key per second, a time slice holds at most 21,600 rows.
SLICE_SECONDS = 6 * HOUR
SLICES_PER_PARTITION = 6

# An aggregate that can merge its own partial results: sum, min or max.
MergeableAggregate = Callable[[Column | str], Column]


def assign_time_slices(
    df: DataFrame, time_column: str, lookback: int = 0, lookahead: int = 0
) -> DataFrame:
    """Assign each row to a time slice. Rows must be unique per key and time.

    Rows up to ``lookback`` seconds before a slice and ``lookahead`` seconds after it are replicated
    into it and flagged as overlap. A window frame within those bounds needs no cross-slice merge.
    """
    primary_slice = time_bucket(time_column, SLICE_SECONDS)
    if not lookback and not lookahead:
        # Make the column non-nullable, so that joins cannot infer a null filter that prevents shuffle reuse.
        return df.withColumn(SLICE_COLUMN, coalesce(primary_slice, lit(0)))
    first_slice, last_slice = (
        time_bucket(add_seconds(time_column, offset), SLICE_SECONDS)
        for offset in (-lookahead, lookback)
    )
    return df.withColumn(
        SLICE_COLUMN, explode(sequence(first_slice, last_slice))
    ).withColumn(OVERLAP_FLAG_COLUMN, col(SLICE_COLUMN) != primary_slice)


@dataclass(frozen=True)
class Ordering:
    """Window operations over rows partitioned by ``keys`` and sorted by ``order``.

    All methods except ``in_even_slices`` expect an existing slice column, which must be
    non-decreasing in each key's sort order.
    """

    keys: Sequence[str]
    order: Sequence[str]

    @property
    def within_slice(self) -> WindowSpec:
        """The ordered window over one slice of one key."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def in_even_slices(self, df: DataFrame) -> DataFrame:
        """Assign slices from sampled range boundaries, for data where no time or id range bounds the slice size.

        Most keys fit in one slice, while a hot key is split in proportion to its row count.
        Sampling affects only partitioning, never the result.
        """
        df = checkpoint_dataframe(df)
        target_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        key_hash = xxhash64(*self.keys)
        sort_key = struct(key_hash.alias("key"), *self.order)
        sampled = df.sample(
            min(1.0, target_slices / max(df.count(), 1)), seed=0
        ).select(sort_key.alias("cut"))
        split_keys, boundaries = sampled.selectExpr(
            "collect_set(cut.key)",
            "transform(sort_array(collect_list(cut)), cut -> to_json(cut))",
        ).first()
        boundaries_type = ArrayType(sampled.schema["cut"].dataType)

        # Binary search over the boundaries, unrolled to allow codegen. Each level adds one bit to the slice id.
        df = df.withColumns({"position": sort_key, SLICE_COLUMN: lit(0)})
        for stride in (
            1 << bit for bit in reversed(range(len(boundaries).bit_length()))
        ):
            pivots = from_json(
                lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"),
                boundaries_type,
            )
            slice_bit = when(get(pivots, SLICE_COLUMN) <= col("position"), 1).otherwise(
                0
            )
            df = df.withColumn(SLICE_COLUMN, col(SLICE_COLUMN) * 2 + slice_bit)
        return df.drop("position").withColumn(
            SPLIT_FLAG_COLUMN, key_hash.isin(split_keys)
        )

    def with_neighbours(
        self, df: DataFrame, previous: Sequence[str] = (), following: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``previous_<name>`` (lag) and ``next_<name>`` (lead) columns, including across slice boundaries."""
        slice_window = self.within_slice
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        offset_specs = [
            (f"previous_{name}", lag(name), "opens_slice") for name in previous
        ]
        offset_specs += [
            (f"next_{name}", lead(name), "closes_slice") for name in following
        ]
        windowed = df.withColumns(
            {
                "opens_slice": lag(lit(False), 1, True).over(slice_window),
                "closes_slice": lead(lit(False), 1, True).over(slice_window),
                **{name: value.over(slice_window) for name, value, _ in offset_specs},
            }
        )
        is_boundary = _is_split(df) & expr("opens_slice OR closes_slice")
        boundary_rows = windowed.filter(is_boundary).withColumns(
            {
                name: when(col(flag), value.over(key_window)).otherwise(col(name))
                for name, value, flag in offset_specs
            }
        )
        return (
            windowed.filter(~is_boundary)
            .unionByName(boundary_rows)
            .drop("opens_slice", "closes_slice")
        )

    def with_preceding(
        self, df: DataFrame, **aggregates: tuple[MergeableAggregate, Column | str]
    ) -> DataFrame:
        """Add a running aggregate over the key's preceding rows for each ``name=(aggregate, value)``.

        The aggregate must be ``F.sum``, ``F.min`` or ``F.max``. With no preceding values, the sum is 0
        and the min and max are null.
        """
        combiners = {
            F.sum: lambda a, b: zeroifnull(a) + zeroifnull(b),
            F.min: least,
            F.max: greatest,
        }
        preceding_rows = self.within_slice.rowsBetween(Window.unboundedPreceding, -1)
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            df.filter(_is_split(df))
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *[
                    agg_fn(value).alias(name)
                    for name, (agg_fn, value) in aggregates.items()
                ]
            )
            .withColumns(
                {
                    name: agg_fn(name).over(preceding_slices)
                    for name, (agg_fn, _) in aggregates.items()
                }
            )
        )
        return df.join(
            prefix_aggregates.hint("merge"), [*self.keys, SLICE_COLUMN], "left"
        ).withColumns(
            {
                name: combiners[agg_fn](name, agg_fn(value).over(preceding_rows))
                for name, (agg_fn, value) in aggregates.items()
            }
        )

    def collapse_runs(
        self, df: DataFrame, starts_run: Column, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Aggregate each run of consecutive rows into one row with the keys and each ``column=aggregate``.

        A run starts at a row where ``starts_run`` is true and ends before the next such row.
        """
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
        running_window = self.within_slice.rowsBetween(Window.unboundedPreceding, 0)
        # Segment 0 of a slice continues an earlier run, and its last segment may extend into the next slice.
        segments = (
            df.withColumn("piece", count_if(starts_run).over(running_window))
            .groupBy(*self.keys, SLICE_COLUMN, "piece")
            .agg(*agg_exprs)
            .withColumn(
                "last_piece",
                F.max("piece").over(Window.partitionBy(*self.keys, SLICE_COLUMN)),
            )
        )
        is_complete = expr("piece > 0 AND piece < last_piece")
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN, "piece")
        merged_runs = (
            segments.filter(~is_complete)
            .withColumn("run", count_if(col("piece") > 0).over(key_window))
            .groupBy(*self.keys, "run")
            .agg(*agg_exprs)
            .drop("run")
        )
        return (
            segments.filter(is_complete)
            .select(*self.keys, *aggregates)
            .unionByName(merged_runs)
        )


def _is_split(df: DataFrame) -> Column:
    return col(SPLIT_FLAG_COLUMN) if SPLIT_FLAG_COLUMN in df.columns else lit(True)
