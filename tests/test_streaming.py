"""Test streaming jobs one input batch at a time, restarting after each batch."""

import os
import time

import pytest

from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sinks.batches import LookBackLog
from skyledger.sources.feeds import stream_positions
from skyledger.streaming import flights, jobs, positions
from skyledger.streaming.backfill import BATCH_ROWS_SETTING, backfill
from tests.builders import START, at, make_dataframe, record, make_report, table, update
from tests.comparing import assert_same_rows, to_sorted_rows

DELAYED = "Delayed"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to each input table, runs a new job instance and returns the job."""

    def run_job(job_type, **rows_by_table):
        streams = []
        for name, rows in rows_by_table.items():
            table(spark, name, rows).write.mode("append").parquet(f"{tmp_path}/{name}")
            streams.append(
                spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
                    f"{tmp_path}/{name}"
                )
            )
        job = job_type(spark, f"{tmp_path}/job")
        job.catch_up(*streams)
        return job

    return run_job


def test_delay_counts_survive_replays_and_crash_after_merge(deliver, tmp_path):
    first = record(update(DELAYED), update(DELAYED, DELAYED))
    old = record(update(DELAYED), received_at=at(-99999))
    assert to_sorted_rows(
        deliver(flights.DelayCounts, schedule_flights=[first, first]).read()
    ) == [(START.date(), 2, 1)]
    # Delete the commit log so Spark treats the batch as incomplete and reprocesses it.
    for commit_file in (tmp_path / "job/progress/table/commits").iterdir():
        commit_file.unlink()
    deliver(flights.DelayCounts, schedule_flights=[])
    assert to_sorted_rows(
        deliver(flights.DelayCounts, schedule_flights=[first, old]).read()
    ) == [(START.date(), 3, 1)]


def test_flight_board_ignores_stale_records(deliver):
    for state, minute, expected in [
        ("Airborne", 20, "Airborne"),
        ("Scheduled", 0, "Airborne"),
        ("Landed", 20, "Landed"),
    ]:
        board = deliver(
            flights.FlightBoard,
            schedule_flights=[record(update(time=at(minute), state=state)), record()],
        )
        assert to_sorted_rows(board.read().select("state")) == [(expected,)]


def test_report_exactly_one_hour_late_is_accepted_and_later_is_quarantined(
    spark, deliver
):
    deliver(
        positions.UniquePositions,
        position_reports=[make_report(at(0)), make_report(at(60))],
    )
    accepted = [
        make_report(at(0), received_at=at(60)),
        make_report(at(0), (1.0, 1.0), received_at=at(60)),
    ]
    rejected = [
        make_report(at(seconds=-1), received_at=at(60)),
        make_report(at(61), received_at=at(60)),
        make_report(None),
    ]
    job = deliver(positions.UniquePositions, position_reports=accepted + rejected)
    assert_same_rows(
        job.read().select("last_update", "latitude"),
        [(at(0), 10.0), (at(0), 1.0), (at(60), 10.0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{job.path}/untimely"),
        table(spark, "position_reports", rejected),
    )


def test_out_of_order_report_merges_two_episodes(deliver):
    reports = [
        make_report(at(minute), received_at=at(30), Squawk=7700, Altitude=900 - minute)
        for minute in (0, 30, 15)
    ]
    assert (
        deliver(positions.EmergencyEpisodes, position_reports=reports[:2])
        .read()
        .count()
        == 2
    )
    alerts = deliver(positions.EmergencyEpisodes, position_reports=reports[1:]).read()
    assert to_sorted_rows(alerts) == [("A1", 7700, at(0), at(30), 3, 870)]


def test_episode_extends_past_midnight_without_rewriting_old_partitions(deliver):
    old, before_midnight, after_midnight = (
        make_report(at(minute), Squawk=7700) for minute in (-9000, -5, 5)
    )
    deliver(positions.EmergencyEpisodes, position_reports=[old, before_midnight])
    job = deliver(positions.EmergencyEpisodes, position_reports=[after_midnight])
    assert_same_rows(
        job.read().select("start_time", "end_time"),
        [(at(-9000), at(-9000)), (at(-5), at(5))],
    )
    assert len(job.table.superseded()) == 1


def test_open_windows_update_without_double_counting_aircraft(deliver):
    first, second = (make_report(at(minute), Destination="HUB") for minute in (0, 15))
    deliver(positions.InboundTraffic, position_reports=[first])
    counts = deliver(positions.InboundTraffic, position_reports=[first, second]).read()
    assert_same_rows(
        counts,
        [
            ("HUB", at(start), n, 1)
            for start, n in zip(range(-45, 16, 15), [1, 2, 2, 2, 1])
        ],
    )


@pytest.mark.parametrize(
    "job_type",
    [positions.UniquePositions, positions.InboundTraffic, positions.EmergencyEpisodes],
)
def test_state_is_evicted_after_watermark_passes(spark, deliver, job_type):
    for minute, count in ((0, 50), (500, 1), (501, 1)):
        reports = [
            make_report(at(minute), AircraftId=f"A{n}", Destination="HUB", Squawk=7700)
            for n in range(count)
        ]
        job = deliver(job_type, position_reports=reports)
    assert (
        spark.read.format("statestore").load(f"{job.path}/progress/table").count() < 10
    )


def test_out_of_order_metrics_accumulate_across_batches(deliver):
    reports = [
        make_report(at(minute), received_at=at(60)) for minute in (10, 30, 5, 30, 25)
    ]
    deliver(positions.OutOfOrderReports, position_reports=reports[:2])
    job = deliver(positions.OutOfOrderReports, position_reports=reports[1:])
    assert to_sorted_rows(job.read()) == [("A1", 5, 2, 1500.0, at(30))]


def test_last_report_id_is_tracked_and_partitioned_by_aircraft(deliver):
    def make_reports(aircraft_id, *report_ids):
        return [
            make_report(report_id=report_id, AircraftId=aircraft_id)
            for report_id in report_ids
        ]

    deliver(
        positions.OutOfOrderReports,
        position_reports=[
            row
            for aircraft_id in "ACDEFGH"
            for row in make_reports(aircraft_id, 10, 12)
        ],
    )
    job = deliver(
        positions.OutOfOrderReports,
        position_reports=make_reports("B", 11) + make_reports("A", 9),
    )
    assert to_sorted_rows(
        job.read().filter("aircraft_id < 'C'").select("aircraft_id", "reports")
    ) == [("A", 2), ("B", 1)]
    assert to_sorted_rows(job.set_aside.read()) == [(9, "A", START)]
    assert len(job.table.superseded()) <= 1


def test_file_with_old_modification_time_is_loaded(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = positions.PositionLoad(spark, f"{tmp_path}/job")
    for age_days in (0, 8):
        (tmp_path / f"inbox/{age_days}.json").write_text(f'[{{"Squawk": {age_days}}}]')
        os.utime(
            tmp_path / f"inbox/{age_days}.json", (time.time() - age_days * 86400,) * 2
        )
        job.catch_up(stream_positions(spark, f"{tmp_path}/inbox"))
    assert to_sorted_rows(job.read().select("squawk")) == [(0,), (8,)]


@pytest.mark.parametrize(
    "job_type",
    [
        positions.UniquePositions,
        positions.InboundTraffic,
        flights.DelayedFlightPositions,
        flights.DelayCounts,
    ],
)
def test_backfill_in_small_batches_returns_same_rows_with_less_state(
    spark, configure, monkeypatch, job_type
):
    timestamps = [at(30 * step) for step in range(1000)]
    reports = table(
        spark,
        "position_reports",
        [make_report(ts, Destination="HUB", Registration="N1") for ts in timestamps],
    )
    records = table(
        spark,
        "schedule_flights",
        [record(update(DELAYED, tail="N1"), received_at=ts) for ts in timestamps],
    )
    inputs_by_job = {
        flights.DelayCounts: [records],
        flights.DelayedFlightPositions: [records, reports],
    }
    inputs = inputs_by_job.get(job_type, [reports])
    original_start = jobs.StreamingJob.start
    queries = []
    results = []
    peak_state_rows = []

    def start_and_capture(*args, **trigger):
        started_queries = original_start(*args, **trigger)
        queries.append(started_queries[0])
        return started_queries

    monkeypatch.setattr(jobs.StreamingJob, "start", start_and_capture)
    for num_batches in (2, 10):
        configure({BATCH_ROWS_SETTING: str(1000 * len(inputs) // num_batches)})
        results.append(
            to_sorted_rows(backfill(job_type, "received_at", *inputs).read())
        )
        operators_by_batch = [
            query.lastProgress.stateOperators for query in queries[-num_batches:]
        ]
        peak_state_rows.append(
            max(
                sum(operator.numRowsTotal for operator in operators)
                for operators in operators_by_batch
            )
        )
        assert any(
            name.startswith("rocksdb")
            for name in operators_by_batch[0][0].customMetrics
        )
    assert len(queries) == 12 and results[0] and results[0] == results[1]
    assert (
        job_type is flights.DelayCounts
        or peak_state_rows[1] < 0.25 * peak_state_rows[0]
    )


@pytest.mark.parametrize("ahead", ["schedule_flights", "position_reports"])
def test_join_matches_regardless_of_stream_arrival_order(deliver, ahead):
    rows_by_table = {
        "schedule_flights": [
            record(update(DELAYED, tail="N1"), received_at=at(minute))
            for minute in (0, 5000)
        ],
        "position_reports": [
            make_report(at(minute), Registration="N1")
            for minute in (-31, -30, 30, 31, 9000)
        ],
    }
    deliver(
        flights.DelayedFlightPositions,
        **{
            name: rows_by_table[name] if name == ahead else [] for name in rows_by_table
        },
    )
    pairs = deliver(flights.DelayedFlightPositions, **rows_by_table).read()
    assert_same_rows(pairs.select("last_update"), [(at(-30),), (at(30),)])


def test_reports_are_joined_without_entering_state_store(spark, tmp_path):
    rows_by_table = {
        "schedule_flights": [record(update(DELAYED, tail="N1"))],
        "position_reports": [make_report(Registration=f"N{i}") for i in range(200)],
    }
    for name in rows_by_table:
        table(spark, name, rows_by_table[name]).write.parquet(f"{tmp_path}/{name}")
    streams = [
        spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(f"{tmp_path}/{name}")
        for name in rows_by_table
    ]
    job = flights.DelayedFlightPositions(spark, f"{tmp_path}/job")
    (query,) = job.start(*streams, availableNow=True)
    query.awaitTermination()
    assert to_sorted_rows(job.read().select("registration")) == [("N1",)]
    assert (
        sum(
            operator.numRowsUpdated
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        == 1
    )


@pytest.mark.parametrize(
    "lost", [["progress/table/commits"], ["progress/table/commits", "pairs/_finished"]]
)
def test_pairs_are_written_exactly_once_despite_replays_and_crash(
    deliver, tmp_path, lost
):
    def run_job(record_batch, report_batch):
        return deliver(
            flights.DelayedFlightPositions,
            schedule_flights=record_batch,
            position_reports=report_batch,
        )

    alerts = [
        record(update(DELAYED, tail="N1"), record_id=minute, received_at=at(minute))
        for minute in (50, 85)
    ]
    reports = [
        make_report(at(minute), report_id=minute, Registration="N1")
        for minute in (54, 55, 80, 81)
    ]
    run_job(alerts[:1] * 2, reports[:2] * 2)
    run_job(alerts, reports)
    # Delete the second batch's commit markers to simulate a crash just before they are written.
    for marker in (
        marker
        for directory in lost
        for marker in (tmp_path / "job" / directory).glob("*1*")
    ):
        marker.unlink()
    pairs = run_job(alerts, reports).read().select("record_id", "report_id")
    assert_same_rows(
        pairs, [(50, 54), (50, 55), (50, 80), (85, 55), (85, 80), (85, 81)]
    )


def test_lookback_reads_only_batches_within_range(spark, tmp_path):
    log = LookBackLog(spark, str(tmp_path), "hour BIGINT", cell="hour", reach=1)
    for batch_id, hours in {
        "long_ago": [-9, -2],
        "empty": [],
        "recent": [3, 4],
        "ahead": [8],
        "now": [5, 6],
    }.items():
        added_df, lookback_df = log.add(
            make_dataframe(spark, "hour BIGINT", [(hour,) for hour in hours]), batch_id
        )
    assert (to_sorted_rows(added_df), to_sorted_rows(lookback_df)) == (
        [(5,), (6,)],
        [(4,)],
    )
    assert all("/batch=recent/" in path for path in lookback_df.inputFiles())


def test_catch_up_does_not_replay_rocksdb_changelogs(deliver, monkeypatch):
    original_start = jobs.StreamingJob.start
    queries = []

    def start_and_capture(*args, **trigger):
        queries[:] = original_start(*args, **trigger)
        return queries

    monkeypatch.setattr(jobs.StreamingJob, "start", start_and_capture)
    for minute in (0, 100, 200):
        alert = record(update(DELAYED, tail="N1"), received_at=at(minute))
        report = make_report(at(minute), Registration="N1")
        job = deliver(
            flights.DelayedFlightPositions,
            schedule_flights=[alert],
            position_reports=[report],
        )
    assert job.read().count() == 3
    operators = queries[0].lastProgress.stateOperators
    assert {
        operator.customMetrics["rocksdbNumReplayChangelogFiles"]
        for operator in operators
    } == {0}
