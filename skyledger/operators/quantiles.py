"""Exact quantiles computed from a histogram, so that no task has to hold all of a group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per key and value with ``occurrences``, ``at_or_below`` and the key's ``total``.

    Intended for low-cardinality values, such as durations in whole seconds: the window processes
    each distinct value once, regardless of its frequency.
    """
    key_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, value_column)
        .agg(count("*").alias("occurrences"))
        .withColumns(
            {
                "at_or_below": F.sum("occurrences").over(
                    key_window.orderBy(value_column)
                ),
                "total": F.sum("occurrences").over(key_window),
            }
        )
    )


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value with at least ``percent``% of rows at or below it."""
    return F.min(
        when(col("at_or_below") * 100 >= col("total") * percent, col(value_column))
    )


def median(value_column: str) -> Column:
    """Aggregate a cumulative histogram to its median, averaging the two middle values for an even count."""
    upper_median = F.min(when(col("at_or_below") * 2 > col("total"), col(value_column)))
    return (percentile(value_column, 50) + upper_median) / 2
