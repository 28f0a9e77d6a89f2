"""Base classes and shared helpers for streaming jobs.

Each job stores its tables and checkpoints under one path. ``start`` runs it on input streams with
any trigger, ``catch_up`` runs it until the backlog is processed, and ``read`` returns the stored
result at any time. A job restarted with the same path resumes from its checkpoints.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.session import get_shuffle_partitions, temporary_settings
from skyledger.sinks.batches import AppendTable, MergeTable

# Keep state on executor disks instead of the JVM heap, and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Catch-up runs checkpoint full state snapshots; otherwise every restart would replay the entire changelog.
_CATCH_UP_STATE_STORE_SETTINGS = {
    **STATE_STORE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


class StreamingJob(ABC):
    """Base class for restartable streaming jobs with exactly-once semantics."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        """Build the job's writers for the given streams without starting them."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job's queries with a trigger such as ``processingTime="1 minute"``.

        If any query fails to start, those already started are stopped.
        """
        settings = (
            _CATCH_UP_STATE_STORE_SETTINGS
            if trigger.get("availableNow")
            else STATE_STORE_SETTINGS
        )
        with temporary_settings(self.spark, settings), ExitStack() as stack:
            queries = []
            for writer in self.writers(*streams):
                queries.append(
                    (writer.trigger(**trigger) if trigger else writer).start()
                )
                stack.callback(queries[-1].stop)
            stack.pop_all()
        return queries

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all currently available input, then stop."""
        with temporary_settings(
            self.spark, _catch_up_settings(self.spark)
        ), ExitStack() as stack:
            queries = self.start(*streams, availableNow=True)
            for query in queries:
                stack.callback(query.stop)
            for query in queries:
                query.awaitTermination()

    def _batch_by_batch(
        self,
        stream: DataFrame,
        table: AppendTable | MergeTable,
        write_batch: Callable[[DataFrame, str], None],
    ) -> DataStreamWriter:
        def write_once(batch: DataFrame, batch_id: int) -> None:
            batch_name = f"micro-batch-{batch_id}"
            if batch_name in table.batches():
                # Already committed before a crash. The batch must still be evaluated to update the state store.
                batch.write.format("noop").mode("append").save()
            else:
                write_batch(batch, batch_name)

        writer = stream.writeStream.outputMode("update").foreachBatch(write_once)
        return writer.option("checkpointLocation", f"{self.path}/progress/table")

    def _appending(self, stream: DataFrame, table_name: str) -> DataStreamWriter:
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.path}/{table_name}"
        )
        return writer.option("checkpointLocation", f"{self.path}/progress/{table_name}")

    def _appended(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table_name}")


class MergingJob(StreamingJob):
    """Base class for jobs that merge each micro-batch into a table, making partial results visible."""

    table: MergeTable

    def read(self) -> DataFrame:
        return self.table.read()

    def _merging(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataStreamWriter:
        def merge_batch(batch: DataFrame, batch_name: str) -> None:
            self.table.merge(transform(batch) if transform else batch, batch_name)

        return self._batch_by_batch(stream, self.table, merge_batch)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Equivalent to ``dropDuplicates``, but uses partial aggregation to collapse duplicates before the
    shuffle. Otherwise, a receiver that keeps resending one report would overload a single task.
    """
    # The subquery is evaluated once per micro-batch, so it identifies the batch without relying on a clock.
    batch_marker = expr(
        "(SELECT xxhash64(reflect('java.util.UUID', 'randomUUID')) FROM range(0, 1, 1, 1))"
    )
    tagged_df = stream.withColumn("batch_mark", batch_marker)
    distinct_df = tagged_df.groupBy(*stream.columns).agg(
        expr("min(batch_mark) = max(batch_mark) AS in_this_batch_only")
    )
    return distinct_df.filter("in_this_batch_only").select(stream.columns)


def _catch_up_settings(spark: SparkSession) -> dict[str, str]:
    return {
        # No job relies on the watermark to emit rows, and the next non-empty batch evicts expired state anyway.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # Limit file listing parallelism; by default, listing a backlog launches one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        ),
    }
