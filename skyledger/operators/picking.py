"""Select one row per key, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct


def get_first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key according to ``order_by``. Tied rows must be exact duplicates."""
    return _select_row_per_key(df, keys, order_by, min_by)


def get_last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key according to ``order_by``. Tied rows must be exact duplicates."""
    return _select_row_per_key(df, keys, order_by, max_by)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key. Rows with the same key must be exact duplicates.

    Input that is already partitioned by a subset of ``keys`` is only sorted, not shuffled again.
    """
    # Spark also applies the row_number limit before the window's shuffle, so duplicates do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(keys[-1]))
    return df.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    # Aggregate each column separately rather than as one struct: unused columns are pruned at the scan,
    # and fixed-width columns use hash aggregation without a sort.
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    agg_exprs = [
        agg_fn(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    # Put string keys last to avoid most string comparisons when Spark falls back to sort aggregation.
    dtypes = dict(df.dtypes)
    grouped = df.groupBy(*sorted(keys, key=lambda name: dtypes[name] == "string")).agg(
        *agg_exprs
    )
    return grouped.select(df.columns)
