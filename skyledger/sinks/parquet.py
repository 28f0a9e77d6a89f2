"""Writers for plain Parquet tables."""

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and read it back. Fails if the table already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_by_day(
    df: DataFrame, path: str, day_column: str, rebalance: bool = True
) -> None:
    """Append rows to a table partitioned by ``day_column``, without modifying existing files.

    Disable ``rebalance`` if ``df`` is already evenly partitioned by day.
    """
    if rebalance:
        # Rebalancing avoids small files and splits skewed days across multiple tasks.
        df = df.hint("rebalance", day_column)
    df.write.mode("append").partitionBy(day_column).parquet(path)
