"""Tests that feed files and archived bodies decode identically. The corrupt bodies are synthetic."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from skyledger.quality.deliveries import (
    validate_files,
    quarantine_files,
    detect_schema_drift,
)
from skyledger.sources import feeds, replay
from tests.builders import make_feed_files, make_envelope, flight, table, update
from tests.comparing import assert_same_rows, to_sorted_rows

NULLS = (None, None)
POSITION_BODIES = {
    '[{"AircraftId": 7, "Squawk": "0421"},\n {"aircraftid": "x", "Squawk": 1, "Extra": [1]}]': [
        ("7", None),
        (None, 1),
    ],
    '{"AircraftId": "lone", "Squawk": 2.5}': [("lone", None)],
    '[{"AircraftId": "A"}] and more': [("A", None)],
    '[{"AircraftId": "A"}, {"AircraftId": "B': [NULLS],
    '[{"AircraftId": "A"}, null]': [NULLS],
    "[{'AircraftId': 'A'}]": [NULLS],
    '\ufeff[{"AircraftId": "A"}]': [NULLS],
    "timed out": [NULLS],
    "[]": [],
    " \n": [],
    None: [],
}
SCHEDULE_BODIES = {
    '{"data": [{"flightNumber": "0421", "serviceSuffix": 1}, null], "paging": {}}': [
        (None, "1"),
        NULLS,
    ],
    '{"data": [{"flightNumber": 1, "carrier": "XX", "statusDetails": {}}]} and more': [
        (1, None)
    ],
    '{"data": [{"flightNumber": 1}, 7, "x", [{}], {"flightNumber": 2}]}': [
        (1, None),
        NULLS,
        NULLS,
        NULLS,
        (2, None),
    ],
    r'{"data": ["{\"flightNumber\": 77}", {"flightNumber": 2}]}': [NULLS, (2, None)],
    '[{"data": [{"flightNumber": 1}]}]': [],
    '\ufeff{"data": [{"flightNumber": 1}]}': [],
    '{"data": [{"flightNumber": 1}]': [],
    '{"Data": [{"flightNumber": 1}]}': [],
    '{"data": null}': [],
    None: [],
}


@pytest.mark.parametrize(("body", "expected"), POSITION_BODIES.items())
def test_decodes_position_bodies(spark, tmp_path, body, expected):
    files = table(spark, "position_files", make_feed_files(body))
    from_files = feeds.read_positions(
        spark, replay.write_landing_files(files, str(tmp_path))
    )
    for reports in (feeds.decode_positions(files), from_files):
        assert_same_rows(reports.select("AircraftId", "Squawk"), expected)


@pytest.mark.parametrize(("body", "expected"), SCHEDULE_BODIES.items())
def test_decodes_schedule_bodies(spark, tmp_path, body, expected):
    files = table(spark, "schedule_files", make_feed_files(body))
    from_files = feeds.read_schedule(
        spark, replay.write_landing_files(files, str(tmp_path))
    )
    for records in (feeds.decode_schedule(files), from_files):
        assert_same_rows(records.select("flightNumber", "serviceSuffix"), expected)


def test_number_in_string_field_decodes_identically_from_files_and_bodies(
    spark, tmp_path
):
    files = table(
        spark,
        "schedule_files",
        make_feed_files('{"data": [{"serviceSuffix": 1.50, "flightType": [1e3]}]}'),
    )
    from_files = feeds.read_schedule(
        spark, replay.write_landing_files(files, str(tmp_path))
    )
    assert to_sorted_rows(from_files) == to_sorted_rows(
        feeds.decode_schedule(files).drop("file_id", "record_index")
    )


@pytest.mark.parametrize("stray", [7, '{"state": "x"}', [{"state": "x"}], True, ""])
def test_non_object_update_decodes_to_null_without_affecting_others(spark, stray):
    malformed_record = {
        "statusDetails": [update(state="a"), stray, update(state="b")],
        "flightNumber": 1,
    }
    files = table(
        spark,
        "schedule_files",
        make_feed_files(
            make_envelope(malformed_record, flight(update(state="c"), number=2), None)
        ),
    )
    decoded = feeds.decode_schedule(files).select("flightNumber", "statusDetails.state")
    assert_same_rows(decoded, [(1, ["a", None, "b"]), (2, ["c"]), NULLS])


def test_json_round_trip_preserves_all_schema_fields(spark, sample_dir):
    records = spark.read.parquet(f"{sample_dir}/schedule_flights.parquet").drop(
        "record_id", "received_at"
    )
    files = records.selectExpr(
        "0L AS file_id", "to_json(struct(array(struct(*)) AS data)) AS body"
    )
    decoded = feeds.decode_schedule(files).drop("file_id", "record_index")
    assert decoded.exceptAll(records).isEmpty() and decoded.count() == records.count()


def test_writes_landing_files_to_unmounted_storage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "mounted_path", lambda spark, folder: None)
    bodies = [
        make_envelope(flight(update(), number=1)),
        None,
        json.dumps({"data": [flight(number=2)]}, indent=2),
    ]
    landing_dir = replay.write_landing_files(
        table(spark, "schedule_files", make_feed_files(*bodies)).coalesce(1),
        str(tmp_path),
    )
    assert to_sorted_rows(
        feeds.read_schedule(spark, landing_dir, ["flightNumber"])
    ) == [(1,), (2,)]


def test_reader_supports_json_lines_and_failfast_mode(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"Squawk": 1}\n{"Squawk": "two"}\n')
    assert_same_rows(
        feeds.read_positions(spark, str(tmp_path), multiLine="false").select("Squawk"),
        [(1,), (None,)],
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        feeds.read_positions(
            spark, str(tmp_path), multiLine="false", mode="FAILFAST"
        ).collect()


def test_validation_checks_only_first_json_value(spark):
    bodies = ["[1, {}] rest", '{"a": 1, "a": 2}', "true rest", "[1,]"]
    validated = validate_files(
        table(spark, "position_files", make_feed_files(*bodies)),
        table(spark, "schedule_files", []),
    )
    expected = [
        (1, "ok", 2),
        (2, "wrong_shape", None),
        (3, "wrong_shape", None),
        (4, "malformed", None),
    ]
    assert_same_rows(validated.select("file_id", "verdict", "records"), expected)


def test_invalid_files_are_quarantined_with_their_bodies(spark, tmp_path):
    files = table(
        spark,
        "schedule_files",
        make_feed_files(
            make_envelope(flight()), make_envelope(), '{"data": [', "", "[]"
        ),
    )
    quarantine_files(table(spark, "position_files", []), files, str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path)).select("body", "verdict")
    assert_same_rows(
        quarantined, [('{"data": [', "malformed"), ("", "empty"), ("[]", "wrong_shape")]
    )


def test_schema_drift_infers_types_from_json_syntax(spark):
    body = r'[{"a": 1e3, "b": 1.0, "c": "1", "d": -1234567890123456789012, "e": "\\", "f\"": "[", "": []}, "{}", 5]'
    drift = detect_schema_drift(
        table(spark, "position_files", make_feed_files(body)),
        table(spark, "schedule_files", []),
    )
    expected_types = {
        "a": "decimal",
        "b": "decimal",
        "c": "string",
        "d": "integer",
        "e": "string",
        'f"': "string",
        "": "array",
    }
    assert_same_rows(drift.select("field_name", "kind"), expected_types.items())


def test_schema_drift_counts_record_with_duplicate_keys_once_per_type(spark):
    files = table(
        spark, "position_files", make_feed_files('[{"a": 1, "a": 2, "a": null}]')
    )
    drift = detect_schema_drift(files, table(spark, "schedule_files", []))
    assert_same_rows(drift.select("kind", "records"), [("integer", 1), ("null", 1)])


def test_schema_drift_handles_large_escaped_string(spark):
    files = table(
        spark,
        "position_files",
        make_feed_files(json.dumps([{"Callsign": 'x"\n' * 300_000}])),
    )
    assert to_sorted_rows(
        detect_schema_drift(files, table(spark, "schedule_files", [])).select("kind")
    ) == [("string",)]
