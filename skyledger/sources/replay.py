"""Replay archived rows, unchanged, to jobs that consume files or batches.

Used to backfill incremental and streaming jobs from the archive.
"""

import os
import uuid
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, percentile_approx

from skyledger.sinks.files import mounted_path

DEFAULT_BATCH_COUNT = 2


def compute_batch_boundaries(df: DataFrame, column: str, num_batches: int) -> list[int]:
    """Return upper bounds for all but the last of ``num_batches`` similarly sized batches; times are epoch seconds."""
    percentiles = expr(
        f"array({', '.join(f'{i}D / {num_batches}' for i in range(1, num_batches + 1))})"
    )
    boundaries = df.agg(
        percentile_approx(col(column).cast("long"), percentiles, 50 * num_batches)
    ).first()[0]
    return (boundaries or [0] * num_batches)[:-1]


def build_range_predicates(
    df: DataFrame, column: str, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[Column]:
    """Build predicates that split a non-null ``column`` into ``num_batches`` ascending ranges of similar row count.

    Every possible value matches exactly one predicate. Each is a simple comparison, so it can be
    pushed down to skip files outside its range.
    """
    value = col(column)
    boundaries = [
        lit(bound).cast(df.schema[column].dataType)
        for bound in compute_batch_boundaries(df, column, num_batches)
    ]
    lower_predicates = [lit(True), *(value > bound for bound in boundaries)]
    upper_predicates = [*(value <= bound for bound in boundaries), lit(True)]
    return [lower & upper for lower, upper in zip(lower_predicates, upper_predicates)]


def split_into_batches(
    df: DataFrame, column: str, num_batches: int = DEFAULT_BATCH_COUNT
) -> dict[str, DataFrame]:
    """Split ``df`` into named batches by ascending ranges of ``column``."""
    predicates = build_range_predicates(df, column, num_batches)
    return {
        f"instalment-{batch_number}": df.filter(predicate)
        for batch_number, predicate in enumerate(predicates, 1)
    }


def write_landing_files(files_df: DataFrame, landing_dir: str) -> str:
    """Write each archived ``body`` to its own file in ``landing_dir`` on the executors; return the directory."""
    local_dir = mounted_path(files_df.sparkSession, landing_dir)
    if local_dir is None:
        files_df.select("body").write.mode("append").option(
            "maxRecordsPerFile", 1
        ).text(landing_dir)
        return landing_dir

    # Write directly on mounted file systems, where Hadoop may spawn several processes per file it creates.
    def write_partition(rows: Iterable[Row]) -> None:
        temp_path = Path(local_dir, f".{uuid.uuid4().hex}")
        for file_id, body in rows:
            temp_path.write_bytes(body or b"")
            temp_path.replace(Path(local_dir, f"{file_id}.json"))

    os.makedirs(local_dir, exist_ok=True)
    files_df.selectExpr("file_id", "binary(body)").foreachPartition(write_partition)
    return landing_dir
