"""Backfill a streaming job from archived tables."""

import math
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.arrays import bucket_index
from skyledger.session import get_shuffle_partitions, temporary_settings
from skyledger.sinks import files
from skyledger.sources.feeds import UNLIMITED_FILE_AGE
from skyledger.sources.replay import DEFAULT_BATCH_COUNT, compute_batch_boundaries
from skyledger.streaming.jobs import StreamingJob
from skyledger.workspace import new_scratch_path

Job = TypeVar("Job", bound=StreamingJob)

BATCH_ROWS_SETTING = "spark.skyledger.backfill.rowsPerBatch"
# Default batch size per shuffle partition, used when BATCH_ROWS_SETTING is not configured.
_BATCH_ROWS_PER_PARTITION = 500_000
_MIN_ROWS_PER_PARTITION = 100_000
# With an archive in arrival order, only a few tasks write each batch. Small files keep reads fully parallel.
_ROWS_PER_FILE = 200_000


def backfill(job_class: type[Job], order_column: str, *archive_dfs: DataFrame) -> Job:
    """Run a new job over all rows of ``archive_dfs``, one per input stream, ordered by ``order_column``.

    The archives are read once and split into at least two batches of bounded size, except that rows tied
    on ``order_column`` always share a batch. The watermark advances between batches, so state is limited
    to one batch plus the job's retention window, regardless of archive size.
    """
    spark = archive_dfs[0].sparkSession
    order_values_df = reduce(
        DataFrame.union, (archive_df.select(order_column) for archive_df in archive_dfs)
    )
    total_rows = order_values_df.count()
    shuffle_partitions = get_shuffle_partitions(spark)
    rows_per_batch = int(
        spark.conf.get(
            BATCH_ROWS_SETTING, str(_BATCH_ROWS_PER_PARTITION * shuffle_partitions)
        )
    )
    num_batches = max(DEFAULT_BATCH_COUNT, math.ceil(total_rows / rows_per_batch))
    batch_number = bucket_index(
        col(order_column).cast("long"),
        compute_batch_boundaries(order_values_df, order_column, num_batches),
    )

    archives_by_dir = {
        new_scratch_path(spark, "replay"): archive_df for archive_df in archive_dfs
    }
    for replay_dir, archive_df in archives_by_dir.items():
        writer = archive_df.withColumn("batch", batch_number).write.option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )
        writer.partitionBy("batch").parquet(f"{replay_dir}/waiting")
        files.make_directory(spark, f"{replay_dir}/inbox")

    def read_stream(replay_dir: str) -> DataFrame:
        # Disable the file age limit: a batch may have been written long before the one that precedes it.
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.schema(archives_by_dir[replay_dir].schema).parquet(
            f"{replay_dir}/inbox"
        )

    job = job_class(spark, new_scratch_path(spark, "stream"))
    # Spark never coalesces small state store partitions, and each one writes files in every batch.
    target_partitions = 2 + total_rows // num_batches // _MIN_ROWS_PER_PARTITION
    with temporary_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                min(target_partitions, shuffle_partitions)
            )
        },
    ):
        for batch_dir in (f"batch={i}" for i in range(num_batches)):
            for replay_dir in archives_by_dir:
                if files.exists(spark, f"{replay_dir}/waiting/{batch_dir}"):
                    files.move(
                        spark,
                        f"{replay_dir}/waiting/{batch_dir}",
                        f"{replay_dir}/inbox/{batch_dir}",
                    )
            job.catch_up(*map(read_stream, archives_by_dir))
    return job
