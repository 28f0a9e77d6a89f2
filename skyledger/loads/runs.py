"""Orchestrate a load run, which reads both feeds and appends to five tables.

Each table commits atomically and tracks its committed runs, so an interrupted run can be
resumed from its id alone, without losing or duplicating rows.
"""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta, timezone
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from skyledger.loads.store import Store
from skyledger.loads.targets import (
    DELAYED_FLIGHTS,
    SCHEDULE_FIELDS,
    SCHEDULE_TARGETS,
    TARGETS,
    flatten_schedule,
)
from skyledger.session import temporary_settings
from skyledger.sinks import files
from skyledger.sinks.batches import validate_batch_name
from skyledger.sources.feeds import read_positions, read_schedule

PREVIEW_ROWS = 20
# Spark's default 4 MB open cost packs only a few dozen small files into each task, and each task writes its own
# output files. Coalescing does not help: files are assigned in size order, so the largest would share a task.
_FILE_PACKING_CONF = {"spark.sql.files.openCostInBytes": "16k"}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run. After a failure, pass ``run_id`` to ``resume_load``."""

    run_id: str
    error: str | None = None

    @property
    def success(self) -> bool:
        """Whether the run was committed to all five tables."""
        return self.error is None


@dataclass(frozen=True)
class RunInput:
    """A run's input: all files at or under the two paths that were last modified before a UTC cutoff."""

    positions_path: str
    schedule_path: str
    modified_before: str
    size_bytes: int


def new_run_id() -> str:
    """Generate a unique run id that sorts by start time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def load_feeds(store: Store, positions_path: str, schedule_path: str) -> RunResult:
    """Append all data from both feeds' JSON files to the store and return the run's outcome.

    Not idempotent: every call starts a new run that rereads the files and appends them again.
    """
    run_id = new_run_id()

    def iter_steps() -> Iterator[tuple[str, str]]:
        open_run(store, run_id, positions_path, schedule_path)
        yield from run_steps(store, run_id)

    return _execute_run(run_id, iter_steps())


def resume_load(store: Store, run_id: str) -> RunResult:
    """Write the remaining tables of an interrupted run. This is a no-op for a completed run."""
    return _execute_run(run_id, run_steps(store, run_id))


def open_run(
    store: Store, run_id: str, positions_path: str, schedule_path: str
) -> None:
    """Record a run's input. Files that arrive later are excluded, even after a restart."""
    listing = store.spark.read.load(
        [positions_path, schedule_path], "binaryFile", recursiveFileLookup=True
    )
    # Derive the cutoff from file modification times, since the storage clock may differ from this machine's.
    with temporary_settings(store.spark, _FILE_PACKING_CONF):
        max_modified_ms, total_bytes = listing.selectExpr(
            "max(unix_millis(modificationTime))", "sum(length)"
        ).first()
    cutoff = datetime(1970, 1, 1) + timedelta(milliseconds=(max_modified_ms or 0) + 1)
    run_input = RunInput(
        positions_path, schedule_path, cutoff.isoformat(), total_bytes or 0
    )
    files.write_text(
        store.spark, _get_run_file_path(store, run_id), json.dumps(asdict(run_input))
    )


def run_steps(store: Store, run_id: str) -> Iterator[tuple[str, str]]:
    """Write an opened run's pending tables, yielding each table's name with ``staged``, then ``finished``."""
    reports, records = _read_feeds(store, run_id)
    pending_targets = [
        target for target in TARGETS if not store.is_finished(target, run_id)
    ]
    # Caching the extract only helps if more than one table reads it.
    should_cache = sum(target in SCHEDULE_TARGETS for target in pending_targets) > 1
    with (
        shared_extract(records)
        if should_cache
        else nullcontext(flatten_schedule(records))
    ) as extract:
        for target in pending_targets:
            with temporary_settings(store.spark, _FILE_PACKING_CONF):
                store.stage(
                    target,
                    target.rows(extract if target in SCHEDULE_TARGETS else reports),
                    run_id,
                )
            if target is DELAYED_FLIGHTS:
                get_preview_rows(store.read_run(target, run_id)).show(PREVIEW_ROWS)
            yield target.name, "staged"
            store.finish(target, run_id)
            yield target.name, "finished"


@contextmanager
def shared_extract(records: DataFrame) -> Iterator[DataFrame]:
    """Cache the schedule extract so it is parsed once, and unpersist it on exit so no later run reuses it."""
    extract = flatten_schedule(records).persist()
    try:
        yield extract
    finally:
        extract.unpersist()


def get_preview_rows(delays: DataFrame) -> DataFrame:
    """Return the earliest rows of a delay table for display in the job log."""
    return delays.orderBy(asc_nulls_last("departure_date"), *delays.columns[1:]).limit(
        PREVIEW_ROWS
    )


def summarize_store(store: Store) -> DataFrame:
    """Count the stored and rejected rows for each table."""
    row_counts = [
        store.read(target)
        .selectExpr("true AS stored")
        .union(store.read_refused(target).selectExpr("false"))
        .selectExpr(
            f"'{target.name}' AS table_name",
            "count_if(stored) AS stored_rows",
            "count_if(NOT stored) AS refused_rows",
        )
        for target in TARGETS
    ]
    return reduce(DataFrame.union, row_counts)


def _get_run_file_path(store: Store, run_id: str) -> str:
    return f"{store.path}/runs/{validate_batch_name(run_id)}.json"


def _read_feeds(store: Store, run_id: str) -> tuple[DataFrame, DataFrame]:
    spark = store.spark
    run_file_path = _get_run_file_path(store, run_id)
    if not files.exists(spark, run_file_path):
        raise LookupError(f"The store knows no run {run_id}")
    run_input = RunInput(**json.loads(files.read_text(spark, run_file_path)))
    read_options = {"modifiedBefore": run_input.modified_before, "timeZone": "UTC"}
    return (
        read_positions(spark, run_input.positions_path, **read_options),
        read_schedule(spark, run_input.schedule_path, SCHEDULE_FIELDS, **read_options),
    )


def _execute_run(run_id: str, steps: Iterator[tuple[str, str]]) -> RunResult:
    try:
        for table_name, status in steps:
            _log.info("Run %s: %s %s", run_id, table_name, status)
    except (PySparkException, Py4JError, LookupError, ValueError, OSError) as error:
        _log.exception("Run %s failed", run_id)
        return RunResult(run_id, str(error))
    return RunResult(run_id)
