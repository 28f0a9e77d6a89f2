"""Incrementally load schedule files, deduplicating by content hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, inline, min_by, sha2, struct

from skyledger.loads.targets import FLIGHTS, SCHEDULE_FIELDS
from skyledger.operators.joins import broadcast_if_small, salted_join
from skyledger.plans.flights import flatten_records
from skyledger.sinks.batches import AppendTable
from skyledger.sources.feeds import parse_schedule_records
from skyledger.workspace import checkpoint_dataframe

_LEDGER_SCHEMA = "file_id BIGINT, action STRING, same_as BIGINT, flights_stored BIGINT, digest STRING"
_FLIGHT_FIELDS = [
    path for path in SCHEDULE_FIELDS if not path.startswith("statusDetails")
]


class IncrementalScheduleLoad:
    """Load flattened flights into a table and record each file's outcome in a ledger.

    A file is ``unusable`` if it has no ``data`` array, a ``repeat`` if an earlier file had the
    same body, and otherwise ``loaded``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = AppendTable(spark, f"{path}/ledger", _LEDGER_SCHEMA)
        self.flights = AppendTable(
            spark, f"{path}/flights", f"file_id BIGINT, {FLIGHTS.schema(with_id=False)}"
        )

    def run(self, files: DataFrame) -> None:
        """Process the ``files`` that are not yet recorded in the ledger."""
        self._catch_up()
        ledger = self.ledger.read()
        min_new_file_id = (
            files.join(ledger.hint("merge"), "file_id", "left_anti")
            .agg(F.min("file_id"))
            .first()[0]
        )
        if min_new_file_id is None:
            return
        # This predicate is pushed down to the scan, which skips the bodies of older files.
        is_recent = col("file_id") >= min_new_file_id
        processed_ids = broadcast_if_small(ledger.filter(is_recent).select("file_id"))
        new_files = checkpoint_dataframe(
            files.filter(is_recent)
            .join(processed_ids, "file_id", "left_anti")
            .select(
                "file_id",
                sha2("body", 256).alias("digest"),
                parse_schedule_records(_FLIGHT_FIELDS).alias("records"),
            )
        )
        entries = checkpoint_dataframe(_build_ledger_entries(new_files, ledger))
        files_to_load = new_files.join(
            broadcast_if_small(entries.filter("action = 'loaded'").select("file_id")),
            "file_id",
        )

        batch = f"run-{len(self.ledger.batches()) + 1}"
        self.flights.stage(
            flatten_records(
                files_to_load.select("file_id", inline("records")),
                "file_id",
                *FLIGHTS.columns,
            ),
            batch,
        )
        self.ledger.append(entries, batch)
        self._catch_up()

    def _catch_up(self) -> None:
        """Publish the staged flights of committed runs. The ledger append is the commit point."""
        for batch in self.ledger.batches()[len(self.flights.batches()) :]:
            self.flights.finish(batch)


def _build_ledger_entries(new_files: DataFrame, ledger: DataFrame) -> DataFrame:
    record_counts = new_files.select(
        "file_id", "digest", array_size("records").alias("size")
    )
    candidates = record_counts.filter("size IS NOT NULL").selectExpr(
        "digest", "file_id", "true AS is_new"
    )
    previously_loaded = ledger.filter("action = 'loaded'").selectExpr(
        "digest", "file_id", "false AS is_new"
    )
    originals = (
        previously_loaded.union(candidates)
        .groupBy("digest")
        .agg(min_by("file_id", struct("is_new", "file_id")).alias("original"))
    )
    return salted_join(record_counts, originals, ["digest"], "left").selectExpr(
        "file_id",
        "CASE WHEN size IS NULL THEN 'unusable' WHEN original = file_id THEN 'loaded' ELSE 'repeat' END AS action",
        "nullif(original, file_id) AS same_as",
        "IF(original = file_id, size, 0) AS flights_stored",
        "digest",
    )
