"""Parquet tables updated through atomic, named batches.

Each batch is written to its own directory and becomes visible only once an empty commit marker
exists. Readers therefore never see a partial batch, and replaying a committed batch is a no-op.
No directory is renamed, so this also holds on object stores. Assumes a single writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.types import StructType

from skyledger.operators.ids import generate_surrogate_ids
from skyledger.sinks import files


def validate_batch_name(batch_name: str) -> str:
    """Return ``batch_name`` if it is safe in a path and a SQL string literal; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}", batch_name):
        raise ValueError(
            f"A batch name takes up to 100 letters, digits, '_', '.' and '-', not {batch_name!r}"
        )
    return batch_name


class _BatchFolders:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [
            marker.partition("-")[2]
            for marker in files.list_directory(self.spark, f"{self.path}/_finished")
        ]

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self.batches())

    def finish(self, batch_name: str) -> None:
        """Commit a staged batch by writing its marker file."""
        committed = self.batches()
        if batch_name not in committed:
            files.write_text(
                self.spark,
                f"{self.path}/_finished/{len(committed):010d}-{validate_batch_name(batch_name)}",
            )

    def _folder(self, batch_name: str) -> str:
        return f"{self.path}/batch={validate_batch_name(batch_name)}"

    def _write(self, writer: DataFrameWriter, batch_name: str) -> None:
        batch_dir = self._folder(batch_name)
        start_marker = f"{self.path}/_started/{batch_name}"
        # Only ever overwrite output left by an interrupted attempt at the same batch.
        is_retry = (
            files.exists(self.spark, start_marker) and batch_name not in self.batches()
        )
        if not is_retry:
            if files.exists(self.spark, batch_dir):
                raise FileExistsError(batch_dir)
            files.write_text(self.spark, start_marker)
        writer.option("partitionOverwriteMode", "static").parquet(
            batch_dir, "overwrite" if is_retry else "error"
        )

    def _read(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        if not paths:
            return self.spark.range(0).select(
                [lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
            )
        return self.spark.read.schema(self.schema).parquet(*paths)


class AppendTable(_BatchFolders):
    """An append-only table that stores rejected rows in a separate partition.

    If ``id_column`` is set, every stored row gets a surrogate ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        id_column: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.id_column = id_column

    def read(self) -> DataFrame:
        """Read the accepted rows of all committed batches."""
        return self._read_part("accepted", self.batches())

    def read_refused(self) -> DataFrame:
        """Read the rejected rows of all committed batches."""
        return self._read_part("refused", self.batches())

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read the accepted rows of one staged or committed batch."""
        return self._read_part("accepted", [batch_name])

    def stage(
        self, df: DataFrame, batch_name: str, reject_condition: Column | None = None
    ) -> None:
        """Write a batch without committing it, splitting off rows that match ``reject_condition`` in the same pass.

        Columns missing from ``df`` are stored as null.
        """
        if self.id_column:
            df = df.withColumn(
                self.id_column,
                generate_surrogate_ids(
                    self.read() if self.exists() else None, self.id_column
                ),
            )
        partition = (
            lit("accepted")
            if reject_condition is None
            else when(reject_condition, "refused").otherwise("accepted")
        )
        self._write(
            df.to(self.schema).withColumn("part", partition).write.partitionBy("part"),
            batch_name,
        )

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Stage and commit a batch, unless it is already committed."""
        if batch_name not in self.batches():
            self.stage(df, batch_name)
            self.finish(batch_name)

    def _read_part(self, partition: str, batch_names: Iterable[str]) -> DataFrame:
        paths = (
            f"{self._folder(batch_name)}/part={partition}" for batch_name in batch_names
        )
        return self._read(path for path in paths if files.exists(self.spark, path))


class LookBackLog(_BatchFolders):
    """A log of stream micro-batches, each written once, that serves lookback queries for later batches.

    ``cell`` names a non-null integer bucket column, such as an hour number. Each batch records its min
    and max bucket, so a lookback reads only the batches whose range is within ``reach`` buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        cell: str,
        reach: int,
    ):
        super().__init__(spark, path, schema)
        self.cell = cell
        self.reach = reach

    def add(self, df: DataFrame, batch_name: str) -> tuple[DataFrame, DataFrame]:
        """Write a batch, overwriting on retry; return its rows and the earlier rows within ``reach`` buckets."""
        self._write(df.to(self.schema).write, batch_name)
        batch_df = self._read([self._folder(batch_name)])
        buckets = [
            bucket for (bucket,) in batch_df.select(self.cell).distinct().collect()
        ]
        batch_ranges = self._spans()
        if buckets and batch_name not in batch_ranges:
            files.write_text(
                self.spark,
                f"{self.path}/_spans/{min(buckets)}_{max(buckets)}_{batch_name}",
            )
        lookback_buckets = {
            bucket + offset
            for bucket in buckets
            for offset in range(-self.reach, self.reach + 1)
        }
        overlapping = [
            name
            for name, span in batch_ranges.items()
            if name != batch_name and any(bucket in span for bucket in lookback_buckets)
        ]
        history_df = self._read(map(self._folder, overlapping))
        return batch_df, (
            history_df.filter(
                f"{self.cell} IN ({', '.join(map(str, lookback_buckets))})"
            )
            if overlapping
            else history_df
        )

    def _spans(self) -> dict[str, range]:
        markers = (
            name.split("_", 2)
            for name in files.list_directory(self.spark, f"{self.path}/_spans")
        )
        return {
            batch_name: range(int(min_bucket), int(max_bucket) + 1)
            for min_bucket, max_bucket, batch_name in markers
        }


class MergeTable(_BatchFolders):
    """A copy-on-write table that supports upserts.

    ``combine`` reduces the union of existing and incoming rows to the rows to keep. ``section`` is a
    non-null integer partition expression, such as a day number. It must differ by at most ``reach`` between
    an incoming row and any row that ``combine`` matches with it or derives from it. A merge reads and rewrites
    only those partitions. A small table can omit ``section`` and is rewritten in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        section: Column | None = None,
        reach: int = 0,
    ):
        super().__init__(spark, path, schema)
        self.combine = combine
        self.section = section
        self.reach = reach

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read_sections(self._holders())

    def read_sections_of(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only those partitions that a merge of ``df`` would read."""
        return self._read_sections(self._within_reach(df, self._holders()))

    def superseded(self) -> list[str]:
        """Return the partition directories that new readers no longer need, for a retention job to delete."""
        batch_names = self.batches()
        manifest = self._holders()
        versions = (
            (partition, batch_name)
            for batch_name in batch_names
            for partition in self._sections_in(batch_name)
        )
        return [
            f"{self._folder(batch_name)}/{partition}"
            for partition, batch_name in versions
            if manifest.get(partition) != batch_name
        ]

    def merge(self, changes_df: DataFrame, batch_name: str) -> None:
        """Merge ``changes_df`` into the table, unless the batch is already committed."""
        if batch_name in self.batches():
            return
        manifest = self._holders()
        changes_df = changes_df.to(self.schema)
        try:
            if manifest and self.section is not None:
                changes_df.persist()
            affected = self._within_reach(changes_df, manifest)
            merged_df = self.combine(
                self._read_sections(affected).unionByName(changes_df)
            ).to(self.schema)
            merged_df = merged_df.withColumn(
                "section", lit(0) if self.section is None else self.section
            )
            self._write(
                merged_df.hint("rebalance", "section").write.partitionBy("section"),
                batch_name,
            )
        finally:
            changes_df.unpersist()
        unaffected = {
            partition: source_batch
            for partition, source_batch in manifest.items()
            if partition not in affected
        }
        manifest = unaffected | dict.fromkeys(self._sections_in(batch_name), batch_name)
        files.write_text(
            self.spark,
            f"{self._folder(batch_name)}/_holders.json",
            json.dumps(manifest),
        )
        self.finish(batch_name)

    def _holders(self) -> dict[str, str]:
        """Load the manifest that maps each partition directory name to the batch with its current version."""
        batch_names = self.batches()
        return (
            json.loads(
                files.read_text(
                    self.spark, f"{self._folder(batch_names[-1])}/_holders.json"
                )
            )
            if batch_names
            else {}
        )

    def _within_reach(self, df: DataFrame, manifest: dict[str, str]) -> dict[str, str]:
        if not manifest or self.section is None:
            return manifest
        partition_values = df.select(self.section).distinct().collect()
        offsets = range(-self.reach, self.reach + 1)
        candidates = {
            f"section={value + offset}"
            for (value,) in partition_values
            for offset in offsets
        }
        return {
            partition: source_batch
            for partition, source_batch in manifest.items()
            if partition in candidates
        }

    def _sections_in(self, batch_name: str) -> list[str]:
        return [
            name
            for name in files.list_directory(self.spark, self._folder(batch_name))
            if name.startswith("section=")
        ]

    def _read_sections(self, manifest: dict[str, str]) -> DataFrame:
        return self._read(
            f"{self._folder(batch_name)}/{partition}"
            for partition, batch_name in manifest.items()
        )
