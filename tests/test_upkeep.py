"""Test that incremental jobs produce the same table regardless of input batching, ordering or replays."""

from pathlib import Path

import pytest

from skyledger.quality.positions import quarantine_reports
from skyledger.sources import tables
from skyledger.sources.replay import split_into_batches
from skyledger.upkeep import flights, positions, registers, sql
from skyledger.workspace import checkpoint_dataframe
from tests.builders import at, make_report, table
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


def test_batches_contain_every_row_exactly_once(spark, awkward_dir):
    reports = tables.position_reports(spark, awkward_dir)
    for column in ("report_id", "received_at"):
        batches = [
            sorted(to_sorted_rows(batch.select(column)))
            for batch in split_into_batches(reports, column, 4).values()
        ]
        assert all(batches) and sum(batches, []) == sorted(
            to_sorted_rows(reports.select(column))
        )


def test_flight_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    records = tables.schedule_flights(spark, awkward_dir)
    current_flights = flights.CurrentFlights(spark, str(tmp_path))
    first, second, third = split_into_batches(records, "record_id", 3).values()
    for i, batch in enumerate([third, first, second, first]):
        current_flights.merge(batch, f"batch-{i}")
    assert_same_rows(
        current_flights.table.read(), run_sql(awkward_dir, sql.UPSERT_FLIGHTS)
    )
    null_flight_number_df = records.filter("flightNumber IS NULL").select("record_id")
    assert set(to_sorted_rows(null_flight_number_df)) < set(
        to_sorted_rows(current_flights.set_aside.read().select("record_id"))
    )


def test_overlapping_batches_store_each_position_once(spark, awkward_dir, tmp_path):
    reports = tables.position_reports(spark, awkward_dir)
    unique_path = f"{tmp_path}/unique"
    archive_path = f"{tmp_path}/archive"
    first_batch = split_into_batches(reports, "report_id", 3)["instalment-1"]
    for batch in (first_batch, reports.limit(0), reports, first_batch):
        positions.append_unique_positions(batch, unique_path)
        positions.archive_by_day(batch, archive_path)
    assert_same_rows(
        positions.read_unique_positions(spark, unique_path),
        run_sql(awkward_dir, sql.DEDUPE_POSITIONS),
    )
    assert_same_rows(
        positions.read_archive(spark, archive_path).drop("report_date"),
        reports.distinct(),
    )


def test_late_report_appends_only_to_its_date_partition(spark, tmp_path):
    path = f"{tmp_path}/archive"
    positions.archive_by_day(
        table(
            spark,
            "position_reports",
            [make_report(at(-10)), make_report(at(10)), make_report(None)],
        ),
        path,
    )
    files_before = set(Path(path).glob("*/*.parquet"))
    positions.archive_by_day(
        table(spark, "position_reports", [make_report(at(-5), received_at=at(5000))]),
        path,
    )
    files_after = set(Path(path).glob("*/*.parquet"))
    assert files_before < files_after and {
        file.parent.name for file in files_after - files_before
    } == {"report_date=2024-02-29"}


def test_archive_drops_only_exact_duplicates(spark, tmp_path):
    path = f"{tmp_path}/archive"
    undated = make_report(None, AircraftId=None)
    original = make_report(at(1), report_id=-7)
    modified = make_report(at(1), place=(None, 1.0), report_id=-7)
    later_reports = [make_report(None), make_report(at(-(10**8)), report_id=2**63 - 1)]
    positions.archive_by_day(table(spark, "position_reports", []), path)
    assert to_sorted_rows(positions.read_archive(spark, path)) == []
    for batch in (
        [undated] * 2,
        [original, modified, original],
        [undated, original, *later_reports * 2],
    ):
        positions.archive_by_day(table(spark, "position_reports", batch), path)
    expected = table(
        spark, "position_reports", [undated, original, modified, *later_reports]
    )
    assert_same_rows(positions.read_archive(spark, path).drop("report_date"), expected)


@pytest.mark.parametrize(
    ("merge", "read"),
    [
        (registers.merge_airports, tables.airport_register),
        (registers.merge_airlines, tables.airline_register),
    ],
)
def test_register_merge_preserves_existing_ids_and_is_idempotent(
    spark, awkward_dir, merge, read
):
    records = tables.schedule_flights(spark, awkward_dir)
    register = read(spark, awkward_dir)
    id_column = register.columns[0]
    merged_df = checkpoint_dataframe(merge(records, register))
    (max_existing_id,) = max(to_sorted_rows(register.select(id_column)))
    for assigned_id, existing_id in to_sorted_rows(
        merged_df.select(id_column, "kept_id")
    ):
        assert (
            assigned_id > max_existing_id
            if existing_id is None
            else assigned_id == existing_id
        )
    updated_register = merged_df.select(register.columns)
    assert_same_rows(
        merge(records, updated_register).select(register.columns), updated_register
    )


def test_merge_preserves_airports_with_null_iata_code(spark, awkward_dir):
    register = tables.airport_register(spark, awkward_dir)
    merged_df = registers.merge_airports(
        tables.schedule_flights(spark, awkward_dir), register
    )
    assert_same_rows(
        merged_df.filter("iata_code IS NULL").select(register.columns),
        register.filter("iata_code IS NULL"),
    )


def test_every_report_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    reports = tables.position_reports(spark, awkward_dir)
    accepted_df, quarantined_df = quarantine_reports(reports, f"{tmp_path}/screened")
    assert_same_rows(accepted_df.union(quarantined_df.drop("reasons")), reports)
