import json
import os
import time
from datetime import date

import pytest

from skyledger import cli
from skyledger.loads.incremental import IncrementalScheduleLoad
from tests.builders import START, make_feed_files, make_envelope, flight, table, update
from tests.comparing import to_sorted_rows

LATE, FINE = "Delayed", "OnTime"


@pytest.fixture
def inputs(tmp_path):
    report = {
        "AircraftId": "A1",
        "LastUpdate": int(START.timestamp()),
        "Onground": 2,
        "Latitude": 106.65194,
    }
    delayed_flight = flight(update(LATE), update(LATE, LATE))
    bodies = {
        "positions": json.dumps([report, report, {}, {"Type": "x" * 11}], indent=2),
        "schedule": make_envelope(
            delayed_flight, delayed_flight, flight(route=("x" * 11, "BBB"))
        ),
    }
    for feed, body in bodies.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "first.json").write_text(body)
    return [str(tmp_path / feed) for feed in bodies]


@pytest.fixture
def uneven_inputs(spark, tmp_path, configure):
    """Write single-row files per feed (12 padded to 100 kB, plus many tiny ones) and cap input partitions at 256 kB."""
    configure({"spark.sql.files.maxPartitionBytes": "256k"})
    paddings = [100_000] * 12 + [0] * 24 * spark.sparkContext.defaultParallelism
    body_builders = {
        "positions": lambda n: json.dumps([{"Altitude": n}]),
        "schedule": lambda n: make_envelope(flight(number=n)),
    }
    for feed, build_body in body_builders.items():
        (tmp_path / feed).mkdir()
        for index, padding in enumerate(paddings):
            (tmp_path / feed / f"{index}.json").write_text(
                build_body(padding) + " " * padding
            )
    return [str(tmp_path / feed) for feed in body_builders]


def test_command_line(spark, inputs, sample_dir, tmp_path, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    assert cli.main(["results", *store_args]) == 1
    assert (
        cli.main(
            ["load", *store_args, "--positions", inputs[0], "--schedule", inputs[1]]
        )
        == 0
    )
    load_result = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert cli.main(["resume", *store_args, load_result["run_id"]]) == 0
    assert cli.main(["results", *store_args, "--output", str(tmp_path / "out")]) == 0
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (START.date(), 4, 2)
    ]
    assert (
        cli.main(["query", "frequent_routes", "--data", sample_dir])
        == cli.main(["list"])
        == 0
    )
    assert all(
        map(capsys.readouterr().out.__contains__, ["total_reports", "flown_legs: "])
    )


BODIES = [
    make_envelope(flight(), flight()),
    "oops",
    make_envelope(),
    make_envelope(flight(), flight()),
    "oops",
    make_envelope(flight()),
]
EXPECTED_LEDGER = [
    (1, "loaded", None, 2),
    (2, "unusable", None, 0),
    (3, "loaded", None, 0),
    (4, "repeat", 1, 0),
    (5, "unusable", None, 0),
    (6, "loaded", None, 1),
]


def test_incremental_load_is_idempotent_and_handles_late_arriving_files(
    spark, tmp_path
):
    files = table(spark, "schedule_files", make_feed_files(*BODIES))
    loader = IncrementalScheduleLoad(spark, str(tmp_path))
    for predicate in ("file_id IN (1, 6)", "true", "true"):
        loader.run(files.filter(predicate))
    assert to_sorted_rows(loader.ledger.read().drop("digest")) == EXPECTED_LEDGER
    assert to_sorted_rows(loader.flights.read().select("file_id")) == [(1,), (1,), (6,)]
    assert len(loader.ledger.batches()) == 2


@pytest.mark.parametrize("broken_table", ["ledger", "flights"])
def test_ledger_and_flights_are_consistent_after_crash_recovery(
    spark, tmp_path, monkeypatch, broken_table
):
    def raise_storage_error(batch):
        raise OSError("lost the storage")

    files = table(spark, "schedule_files", make_feed_files(*BODIES))
    loader = IncrementalScheduleLoad(spark, str(tmp_path))
    monkeypatch.setattr(getattr(loader, broken_table), "finish", raise_storage_error)
    with pytest.raises(OSError):
        loader.run(files.filter("file_id < 3"))
    loader = IncrementalScheduleLoad(spark, str(tmp_path))
    loader.run(files)
    assert to_sorted_rows(loader.ledger.read().drop("digest")) == EXPECTED_LEDGER
    assert to_sorted_rows(loader.flights.read().select("file_id")) == [(1,), (1,), (6,)]
