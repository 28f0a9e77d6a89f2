"""The corpus tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
- ``labels``: ``doc_id`` and ``quality`` (0 or 1) for a subset of the documents
- ``benchmark``: ``item_id`` and ``text`` of the test items
- ``pages``: ``page_id``, ``url`` and ``html``
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import get_shuffle_partitions
from skyledger.workspace import stored

# Minimum compressed bytes per partition; anything smaller is not worth a separate task.
_PARTITION_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns.

    Spark cannot split a row group, so a table with a single one, as pandas and PyArrow often write,
    would be processed by one task. Such a table is first repartitioned and written to the shared directory.
    """
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if len(table.inputFiles()) != 1:
        return table
    file_metadata = table.select(table.metadataColumn("_metadata").alias("file"))
    is_single_split, file_size = file_metadata.selectExpr(
        "min(file.file_block_start) = max(file.file_block_start)", "max(file.file_size)"
    ).first()
    n_partitions = (
        min(file_size // _PARTITION_BYTES, get_shuffle_partitions(spark))
        if is_single_split
        else 0
    )
    return stored(table.repartition(n_partitions), name) if n_partitions > 1 else table
