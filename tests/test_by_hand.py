"""Boundary-case tests on small inputs, with hand-computed expected results. 2024-03-01 is a Friday."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from skyledger.catalogue import get_all_queries
from skyledger.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from skyledger.schemas import TABLE_SCHEMAS
from tests.builders import (
    START,
    make_arrow_table,
    at,
    make_flight_endpoint,
    record,
    make_report,
    update,
)
from tests.comparing import assert_same_rows, great_circle_km

LATE, FINE = "Delayed", "OnTime"
FIRST, DAY = START.date(), 24 * 60
OUT, BACK = ("AAA", "HUB"), ("HUB", "AAA")


def march(day):
    return date(2024, 3, day)


def numbered(number, *updates, **fields):
    """Build a schedule record that uses `number` as both its record ID and flight number."""
    return record(*updates, record_id=number, number=number, **fields)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name, expected, records=(), reports=(), **extra_tables
    ):
        tables = {
            "schedule_flights": records,
            "position_reports": reports,
            **extra_tables,
        }
        for table in TABLE_SCHEMAS:
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])),
                tmp_path / f"{table}.parquet",
            )
        assert_same_rows(get_all_queries()[query_name](spark, str(tmp_path)), expected)

    return assert_query_result


def test_connections_require_layover_of_45_to_180_minutes(check):
    departure_by_layover = {44: 200, 45: 114, 100: None, 180: 115, 181: 300}
    records = [numbered(1, update(inGate=at(70)), route=OUT)]
    records += [
        numbered(
            layover,
            update(outGate=departure and at(departure)),
            route=BACK,
            leaves=at(60 + layover),
        )
        for layover, departure in departure_by_layover.items()
    ]
    records += [numbered(2, route=BACK, leaves=at(160), carrier={"iata": "YY"})]
    check("missed_connections", [("HUB", "XX", FIRST, 3, 2, 1)], records)


ROTATION_RECORDS = [
    numbered(
        1,
        update(
            FINE,
            LATE,
            tail="n-1",
            variations=(None, "00:20:00"),
            outGate=at(0),
            inGate=at(80),
        ),
        route=OUT,
    ),
    numbered(
        2,
        update(
            LATE,
            LATE,
            tail="N1",
            variations=("-00:01:00", None),
            outGate=at(80),
            inGate=at(201),
        ),
        route=BACK,
    ),
    numbered(
        3, update(LATE, LATE, tail="N1", outGate=at(200), inGate=at(260)), route=OUT
    ),
    numbered(4, update(LATE, FINE, tail="N1", outGate=at(300)), route=OUT),
]


def test_delay_chain_can_start_with_on_time_departure(check):
    check(
        "knock_on_delay_chains",
        [(2, "N1", 1, "AAA", 1), (3, "N1", 1, "AAA", 2), (4, "N1", 4, "AAA", 0)],
        ROTATION_RECORDS,
    )


def test_turnaround_requires_same_airport_and_no_overlap(check):
    check("aircraft_turnarounds", [(2, 1, "N1", "HUB", 0, 1200, -60)], ROTATION_RECORDS)


def test_peak_hour_window_is_end_exclusive_and_spans_midnight(check):
    records = [
        record(number=n, route=("AAA", None), leaves=at(n))
        for n in (0, 59, 60, 1430, 1440, 1489)
    ]
    check(
        "airport_peak_movements",
        [("AAA", FIRST, 4, 0, 3, at(1430)), ("AAA", march(2), 2, 0, 2, at(1440))],
        records,
    )


def test_negative_taxi_times_are_excluded(check):
    records = [
        numbered(
            1, update(outGate=at(0), offGround=at(10), onGround=at(50), inGate=at(49))
        ),
        numbered(
            2, update(outGate=at(0), offGround=at(0), onGround=at(50), inGate=at(52))
        ),
    ]
    check(
        "airport_taxi_times",
        [("AAA", "out", 2, 300.0, 300.0, 600), ("BBB", "in", 1, 120.0, 120.0, 120)],
        records,
    )


def test_equipment_swap_compares_earliest_and_latest_tail_numbers(check):
    def make_tail_updates(*minute_tail_pairs):
        return [
            update(time=at(minute), tail=tail) for minute, tail in minute_tail_pairs
        ]

    records = [
        numbered(1, *make_tail_updates((0, "N1"), (9, "n-1"), (5, "N2"))),
        numbered(
            2, *make_tail_updates((0, "N1"), (0, "N2")), update(LATE, time="soon")
        ),
        numbered(3, *make_tail_updates((0, "N1"), (1, " - "))),
    ]
    check("equipment_swaps", [("XX", None, 2, 1, 1, 0)], records)


STATUS_HISTORY_RECORDS = [
    numbered(
        1,
        *[
            update(time=at(n), state=state)
            for n, state in ((3, "Landed"), (0, "Airborne"), (1, "Airborne"))
        ],
    ),
    numbered(
        2,
        update(state="Airborne"),
        update(state="Diverted"),
        update(time="late", state="Landed"),
    ),
    numbered(3, update(state="landed"), leaves=at(2 * DAY)),
    numbered(4, leaves=at(3 * DAY)),
]


def test_transitions_are_ordered_by_timestamp_then_array_index(check):
    expected = [
        ("Airborne", to_state, 1, 1, seconds, 1 / 3)
        for to_state, seconds in (("Airborne", 60.0), ("Landed", 120.0))
    ]
    check(
        "status_transitions",
        [*expected, ("Airborne", "Diverted", 1, 1, 0.0, 1 / 3)],
        STATUS_HISTORY_RECORDS,
    )


def test_outcomes_are_grouped_by_week_starting_monday(check):
    expected = [
        ("XX", date(2024, 2, 26), 3, 1, 0, 1, 1, 0),
        ("XX", march(4), 1, 0, 0, 0, 0, 1),
    ]
    check("flight_outcomes", expected, STATUS_HISTORY_RECORDS)


def test_latest_status_ignores_earlier_updates_and_records(check):
    latest_updates = [
        update(LATE, tail="N1", outGate=at(1)),
        update(into=FINE, state="AtGate", inGate=at(9)),
    ]
    records = [
        record(update(LATE, time=at(99)), record_id=1),
        record(*latest_updates, record_id=2),
    ]
    expected = (
        "XX",
        1,
        "AAA",
        FIRST,
        2,
        2,
        "AtGate",
        START,
        None,
        None,
        FINE,
        None,
        None,
        None,
        at(9),
    )
    check("latest_flight_status", [expected], records)


def test_explode_status_preserves_index_of_null_update(check):
    records = [
        numbered(1, None, update(LATE, state="x", variations=("-00:04:00", "4:00"))),
        numbered(2),
    ]
    populated_row = (1, 1, "XX", 1, FIRST, "x", START, None, LATE, None, -240, None)
    check(
        "explode_status", [(1, 0, "XX", 1, FIRST, *[None] * 7), populated_row], records
    )


def test_report_matching_prefers_origin_then_nearest_departure_then_latest_record(
    check,
):
    records = [
        record(record_id=record_id, route=(origin, "BBB"), leaves=at(minute))
        for record_id, origin, minute in (
            (1, "AAA", 0),
            (2, "CCC", 120),
            (3, "DDD", 60),
        )
    ]
    cases = [
        (100, "AAA"),
        (100, None),
        (90, None),
        (-60, None),
        (-61, None),
        (540, None),
        (541, None),
    ]
    reports = [
        make_report(at(minute), report_id=n, Flight="xx x1", Origin=origin)
        for n, (minute, origin) in enumerate(cases)
    ]
    expected = [
        (0, 1, 3),
        (1, 2, 3),
        (2, 3, 3),
        (3, 1, 1),
        (4, None, 0),
        (5, 2, 1),
        (6, None, 0),
    ]
    check("match_positions_to_flights", expected, records, reports * 2)


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_LIMIT, -1])
def test_duplicate_and_incomplete_reports_appear_once_with_or_without_broadcast(
    check, configure, limit
):
    configure({BROADCAST_LIMIT_SETTING: str(limit)})
    cases = [
        (START, "XX1"),
        (START, "XX1"),
        (None, "XX1"),
        (START, None),
        (START, " "),
        (None, None),
    ]
    reports = [
        make_report(timestamp, report_id=n, Flight=flight)
        for n, (timestamp, flight) in enumerate(cases)
    ]
    expected = [(0, 1, 1), (1, 1, 1), *[(n, None, 0) for n in range(2, 6)]]
    for duplicated_reports in (
        reports * 2,
        reports * 2 + [reports[0], reports[5]] * 1000,
    ):
        check(
            "match_positions_to_flights",
            expected,
            [numbered(1)] * 2,
            duplicated_reports,
        )
    check("match_positions_to_flights", [], [numbered(1)], [])


COMPLETED_FLIGHT_RECORDS = [
    numbered(
        1, update(LATE, time=at(20), tail="N1", offGround=at(10), onGround=at(50))
    ),
    numbered(2, update(LATE, tail="N2", offGround=at(10), onGround=at(11))),
]
ETA_REPORTS = [
    make_report(
        at(minute),
        report_id=report_id,
        Registration="n-1",
        ETA=int(at(50, error_seconds).timestamp()),
    )
    for report_id, (minute, error_seconds) in enumerate(
        [(9, 0), (10, 300), (20, -301), (20, 1), (50, 0), (51, 0)]
    )
]


def test_coverage_counts_positions_from_takeoff_to_touchdown(check):
    check(
        "flight_tracking_coverage",
        [(1, "N1", 2400, 3, 1800), (2, "N2", 60, 0, 60)],
        COMPLETED_FLIGHT_RECORDS,
        ETA_REPORTS,
    )


def test_delay_notice_matches_first_report_with_same_timestamp(check):
    expected = [(1, at(20), 2, at(20), 10.0, 20.0, False), (2, START, *[None] * 5)]
    check("position_at_delay_notice", expected, COMPLETED_FLIGHT_RECORDS, ETA_REPORTS)


def test_eta_five_minute_tolerance_is_inclusive(check):
    check(
        "eta_accuracy",
        [(30, 3, 1, 0.0, 602 / 3, 2), (0, 1, 1, 0.0, 0.0, 1)],
        COMPLETED_FLIGHT_RECORDS,
        ETA_REPORTS * 2,
    )


DELAY_RECORDS = [
    numbered(1, update(LATE, LATE, variations=("00:10:00", "00:30:00"))),
    numbered(2, update(LATE, FINE, variations=("-00:10:00", "-00:10:00"))),
    numbered(
        3, update(LATE, "Early", variations=("00:10:00", None)), carrier={"iata": "AA"}
    ),
    numbered(4, update(None, "delayed"), carrier={"iata": "BB"}, route=BACK),
]


def test_carriers_with_equal_delay_rates_have_same_rank(check):
    airlines = [
        {"airline_id": airline_id, "iata_code": "XX", "name": name}
        for airline_id, name in ((7, "Later"), (3, "First"))
    ]
    expected = [
        ("XX", "First", 2, 1, 0.5, 600.0, 3),
        *((code, None, 1, 0, 0.0, None, 1) for code in ("AA", "BB")),
    ]
    check("carrier_punctuality", expected, DELAY_RECORDS, airline_register=airlines)


def test_rollup_treats_null_country_as_separate_group(check):
    expected = [
        ("airport", "Utopia", "AAA", 3, 3, 1, 2),
        ("country", "Utopia", None, 3, 3, 1, 2),
    ]
    expected += [
        ("airport", None, "HUB", 1, 0, 0, 1),
        ("country", None, None, 1, 0, 0, 1),
    ]
    airports = [{"airport_id": 1, "iata_code": "AAA", "country": "Utopia"}]
    check(
        "airport_delay_rollup",
        [*expected, ("total", None, None, 4, 3, 1, 3)],
        DELAY_RECORDS,
        airport_register=airports,
    )


def test_percentiles_are_observed_values(check):
    check(
        "route_delay_percentiles",
        [("AAA", "BBB", 2, -600, 1800, 1800, 1800)],
        DELAY_RECORDS,
    )


def test_services_without_positive_delay_are_excluded(check):
    check(
        "most_delayed_services",
        [("AAA", 1, "AA", 3, 1, 1, 600), ("AAA", 2, "XX", 1, 1, 1, 600)],
        DELAY_RECORDS,
    )


def test_all_three_timeliness_flags_can_differ(check):
    departure = make_flight_endpoint(
        "AAA", START, actualTime={"outGateTimeliness": "Early"}
    )
    records = [record(update(FINE), update(LATE, time=None), departure=departure)]
    expected = [
        ("departure", "Early", FINE, True, 1),
        ("arrival", None, None, False, 1),
    ]
    check("timeliness_disagreements", expected, records)


DAILY_DELAY_RECORDS = [
    numbered(
        number,
        update(departure_flag),
        update(departure_flag, arrival_flag),
        leaves=at((day - 1) * DAY),
    )
    for number, (day, departure_flag, arrival_flag) in enumerate(
        [(1, LATE, LATE), (1, FINE, LATE), (2, LATE, FINE), (8, LATE, FINE)]
    )
]


def test_flight_with_multiple_delayed_updates_is_counted_once(check):
    expected = [
        (FIRST, 2, 1, 2, 2, 1.0),
        (march(2), 1, 1, 0, 1, 1.0),
        (march(8), 1, 1, 0, 1, 1.0),
    ]
    check("distinct_delayed_flights", expected, DAILY_DELAY_RECORDS * 2)


def test_weekday_numbering_starts_on_monday(check):
    check(
        "delays_by_local_hour",
        [("AAA", 5, 0, 3, 2, 2 / 3, 0.75), ("AAA", 6, 0, 1, 1, 1.0, 0.75)],
        DAILY_DELAY_RECORDS,
    )


def test_rolling_trend_assigns_seventh_preceding_day_to_previous_window(check):
    expected = [
        (FIRST, 2, 2, 1, 0.5, None),
        (march(2), 1, 3, 2, 2 / 3, None),
        (march(8), 1, 2, 2, 1.0, 0.5),
    ]
    check(
        "rolling_delay_trend", [("XX", *row) for row in expected], DAILY_DELAY_RECORDS
    )


def test_disruption_starts_at_50_percent_delayed_and_ends_on_day_without_flights(check):
    check(
        "airport_disruption_spells",
        [("AAA", FIRST, march(2), 2, 3, 2), ("AAA", march(8), march(8), 1, 1, 1)],
        DAILY_DELAY_RECORDS,
    )


def test_leg_is_split_when_gap_exceeds_60_minutes(check):
    reports = [
        make_report(at(0), (0.0, 0.0), Altitude=100),
        make_report(at(60), (0.0, 1.0)),
        make_report(at(61), Onground=None),
    ]
    reports += [
        make_report(at(120, 1)),
        make_report(at(180, 1), Onground=2),
        make_report(at(181)),
        make_report(at(241, 1), Onground=1),
    ]
    expected = [
        ("A1", at(0), at(60), 2, 100, great_circle_km((0, 0), (0, 1)), False),
        ("A1", at(120, 1), at(120, 1), 1, None, 0.0, True),
        ("A1", at(181), at(181), 1, None, 0.0, False),
    ]
    check("flown_legs", expected, reports=reports)


GROUND_TRANSITION_REPORTS = [
    make_report(at(minute), Onground=flag)
    for minute, flag in ((-10, 1), (5, 0), (21, 1), (22, None), (24, 0), (30, 1))
]


def test_takeoff_or_landing_requires_reports_within_15_minutes(check):
    airports = [
        {"airport_id": 5, "iata_code": "AAA", "latitude": 10.0, "longitude": 20.0}
    ]
    expected = [
        ("A1", at(n), kind, 5, "AAA", 0.0)
        for n, kind in ((5, "takeoff"), (24, "takeoff"), (30, "landing"))
    ]
    check(
        "takeoffs_and_landings",
        expected,
        reports=GROUND_TRANSITION_REPORTS,
        airport_register=airports,
    )


def test_usage_is_split_at_midnight(check):
    expected = [
        ("A1", date(2024, 2, 29), 0.0, 600.0, 0.0),
        ("A1", FIRST, 360.0, 360.0, 120.0),
    ]
    check("aircraft_daily_usage", expected, reports=GROUND_TRANSITION_REPORTS)


def test_holding_pattern_requires_full_circle_with_gaps_of_at_most_two_minutes(check):
    cases = {"full": (120, 0), "slow": (121, 0), "short": (120, 1)}
    reports = [
        make_report(
            at(seconds=step * gap_seconds),
            AircraftId=aircraft_id,
            Track=track,
            Destination=f"D{step}",
        )
        for aircraft_id, (gap_seconds, final_track) in cases.items()
        for step, track in enumerate([360, 240, 120, final_track])
    ]
    check(
        "holding_patterns", [("full", at(0), at(6), "left", 360, "D0")], reports=reports
    )


def test_close_encounter_is_within_30_seconds_and_under_1000_feet(check):
    other_aircraft = {
        "near": (30, 999, -179.96),
        "late": (-31, 0, -179.96),
        "low": (0, -1000, 180.0),
        "far": (0, 999, 179.87),
    }
    reports = [make_report(at(seconds=-1), (0.0, 179.96), Altitude=0)]
    reports += [
        make_report(
            at(seconds=offset_seconds - 1),
            (0.0, longitude),
            AircraftId=aircraft_id,
            Altitude=altitude,
        )
        for aircraft_id, (offset_seconds, altitude, longitude) in other_aircraft.items()
    ]
    expected = (
        "A1",
        "near",
        date(2024, 2, 29),
        1,
        at(seconds=-1),
        great_circle_km((0, 0), (0, 0.08)),
    )
    check("close_encounters", [expected], reports=reports)


ROUTE_NETWORK_RECORDS = [
    numbered(number, route=tuple(route), leaves=at(minute))
    for number, (route, minute) in enumerate(
        [("AC", 0), ("AB", 10), ("CD", 104), ("BD", 115), ("AA", 0)]
    )
]


def test_shortest_path_ties_are_broken_alphabetically(check):
    direct_routes = [
        (origin, destination, 1, destination)
        for origin, destination in ("AC", "AB", "CD", "BD")
    ]
    check("fewest_legs", [*direct_routes, ("A", "D", 2, "B")], ROUTE_NETWORK_RECORDS)


def test_minimum_connection_time_is_45_minutes(check):
    check(
        "earliest_arrivals",
        [("C", "A", at(60)), ("B", "A", at(70)), ("D", "A", at(175))],
        ROUTE_NETWORK_RECORDS,
    )
