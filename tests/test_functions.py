import math
from datetime import date, datetime, timezone

import pytest

from skyledger.functions import codes, geo, parsing, status, times
from tests.builders import at, make_dataframe, record, table, update
from tests.comparing import assert_same_rows, to_sorted_rows


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


PARSING_CASES = {
    parsing.parse_date: {
        **dict.fromkeys(
            ["2024-03-01", "2024-3-1", " 2024-3 ", "2024-03-01T10:00", "2024-03-01 ?"],
            date(2024, 3, 1),
        ),
        "2024": date(2024, 1, 1),
        **dict.fromkeys(
            [
                "2024-02-30",
                "nope",
                "",
                "+2024",
                "\t2024",
                "24-03-01",
                "2024-03T",
                "0000",
                None,
            ]
        ),
    },
    parsing.parse_clock: {
        "07:05": "07:05:00",
        **dict.fromkeys(["24:00", "7:05", "07:05:09", "07:05\n", "", None]),
    },
    parsing.parse_hour: {"00:59": 0, "23:00": 23, "xx:00": None},
    parsing.parse_instant: {
        "2024-02-29T23:59:59Z": utc(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            [
                "2023-02-29T00:00:00Z",
                "2024-03-01T10:00:00",
                "2024-03-01T10:00:00+00:00",
                "2024-03-01",
            ]
        ),
    },
    parsing.parse_variation: {
        "-00:04:00": -240,
        "99:59:59": 359999,
        **dict.fromkeys(["+00:04:00", "--:--:--", ""]),
    },
    codes.cleaned_mark: {" g-abc d": "GABCD", "- ": None, None: None},
}
NUMERIC_CONVERSION_CASES = {
    codes.on_ground: {0: False, 2: True, -1: True, None: None},
    times.from_epoch_seconds: {
        1700000000: utc(2023, 11, 14, 22, 13, 20),
        2**62: None,
        None: None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "read",
    [*PARSING_CASES, *NUMERIC_CONVERSION_CASES],
    ids=lambda function: function.__name__,
)
def test_parsers_convert_valid_values_and_return_null_otherwise(
    spark, configure, read, ansi
):
    configure(
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    cases, data_type = (
        (PARSING_CASES[read], "string")
        if read in PARSING_CASES
        else (NUMERIC_CONVERSION_CASES[read], "long")
    )
    df = make_dataframe(
        spark, f"value {data_type}", [[value] for value in cases]
    ).repartition(1)
    assert_same_rows(df.select("value", read("value").alias("read")), cases.items())


def test_utc_date_just_before_epoch_is_in_1969(spark):
    df = make_dataframe(spark, "t timestamp", [[utc(1969, 12, 31, 23, 59, 59, 999999)]])
    assert to_sorted_rows(df.select(times.utc_date("t"))) == [(date(1969, 12, 31),)]


@pytest.mark.parametrize(
    ("places", "km"),
    [
        ((0.0, 179.5, 0.0, -179.5), math.radians(1) * 6371),
        ((90.0, 0.0, 90.0, 120.0), 0.0),
        ((0.0, 10.0, 0.0, -170.0), math.pi * 6371),
        ((None, 0.0, 1.0, 1.0), None),
    ],
)
def test_distance(spark, places, km):
    df = make_dataframe(spark, "a double, b double, c double, d double", [places])
    assert_same_rows(df.select(geo.distance_km(("a", "b"), ("c", "d"))), [(km,)])


@pytest.mark.parametrize(
    ("update_times", "index"),
    [
        ([at(5), at(9), at(9), at(1)], 2),
        ([at(5), "2999-02-30T00:00:00Z"], 0),
        (["9999-12-31T23:59:59Z", "0001-01-01T00:00:00Z"], 0),
        (["1960-01-01T00:00:00Z", "1961-01-01T00:00:00Z", None], 1),
        (["soon"], None),
        ([], None),
    ],
)
def test_last_update_index_selects_latest_valid_timestamp(spark, update_times, index):
    records = table(
        spark,
        "schedule_flights",
        [record(*[update(time=time) for time in update_times])],
    )
    assert to_sorted_rows(records.select(status.last_update_index())) == [(index,)]
