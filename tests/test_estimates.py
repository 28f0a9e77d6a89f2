"""Tests that approximate queries stay within their error bounds."""

import bisect
import itertools
import random
from collections import defaultdict

import pytest

from skyledger.network.queries import airport_importance
from skyledger.plans.sql import FLIGHTS_CTE, POINTS_CTE
from skyledger.sources.tables import position_reports
from skyledger.tracks.thinning import simplify
from skyledger.traffic import queries, reception, routes
from tests.builders import at, make_report, table
from tests.comparing import assert_same_rows, great_circle_km, to_sorted_rows, run_sql
from tests.test_operators import solve_page_rank


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_airport_importance_matches_reference_page_rank(spark, data_dir):
    edges_sql = "SELECT departure_airport_iata a, arrival_airport_iata b, 1 FROM flights WHERE a <> b AND '' NOT IN (a, b)"
    edges = to_sorted_rows(run_sql(data_dir, f"WITH {FLIGHTS_CTE} {edges_sql}"))
    sources, targets, _ = zip(*edges)
    expected = [
        (node, sources.count(node), targets.count(node), score)
        for node, score in solve_page_rank(edges)
    ]
    assert_same_rows(airport_importance(spark, data_dir), expected)


def assert_close_to_true_counts(estimates, reports):
    aircraft_ids = defaultdict(set)
    for origin, aircraft_id, timestamp in to_sorted_rows(
        reports.select("Origin", "AircraftId", "LastUpdate").dropna()
    ):
        aircraft_ids[origin, timestamp.date()].add(aircraft_id)
    estimates = to_sorted_rows(estimates)
    assert sorted(row[:2] for row in estimates) == sorted(aircraft_ids)
    for origin, day, *counts in estimates:
        weekly_ids = set().union(
            *(
                ids
                for (o, d), ids in aircraft_ids.items()
                if o == origin and 0 <= (day - d).days < 7
            )
        )
        assert (
            counts
            == pytest.approx(
                [len(aircraft_ids[origin, day]), len(weekly_ids)], rel=0.05, abs=2
            )
            and min(counts) >= 1
        )


def test_active_aircraft(spark, data_dir):
    assert_close_to_true_counts(
        queries.approx_active_aircraft(spark, data_dir),
        position_reports(spark, data_dir),
    )


def test_active_aircraft_with_high_cardinality_and_empty_id(spark):
    rows = [
        make_report(at(n % 9 * 1440), AircraftId=f"{n % 20011:X}", Origin="HUB")
        for n in range(45_000)
    ]
    reports = table(
        spark, "position_reports", [*rows, make_report(AircraftId="", Origin="")]
    )
    assert_close_to_true_counts(
        routes.estimate_active_aircraft(routes.build_daily_aircraft_sketches(reports)),
        reports,
    )


def test_delivery_lag_quantiles_are_within_rank_error(spark, data_dir):
    rng = random.Random(0)
    high_volume_rows = [
        make_report(
            at(seconds=-rng.expovariate(0.01)), received_at=at(), SourceType="busy"
        )
        for _ in range(30_000)
    ]
    reports = (
        position_reports(spark, data_dir)
        .union(table(spark, "position_reports", high_volume_rows))
        .repartition(8)
    )
    lags = defaultdict(list)
    for source, received_at, event_time in to_sorted_rows(
        reports.select("SourceType", "received_at", "LastUpdate")
    ):
        if event_time:
            bisect.insort(
                lags[source, received_at.date()],
                (received_at - event_time).total_seconds(),
            )
    estimates = to_sorted_rows(reception.estimate_delivery_lag(reports))
    assert len(estimates) == len(lags)
    for source, day, count, *quantiles in estimates:
        values = lags[source, day]
        tolerance = 0.002 * count + 1
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def interpolation_error_km(point, start, end):
    fraction = (point[2] - start[2]) / (end[2] - start[2])
    delta_lon = end[4] - start[4]
    delta_lon -= 360 * (delta_lon > 180) - 360 * (delta_lon < -180)
    return great_circle_km(
        point[3:],
        (start[3] + fraction * (end[3] - start[3]), start[4] + fraction * delta_lon),
    )


def count_simplified_points(track):
    errors = [
        interpolation_error_km(point, track[0], track[-1]) for point in track[1:-1]
    ]
    if max(errors, default=0) <= 2:
        return min(len(track), 2)
    split_index = errors.index(max(errors)) + 1
    return (
        count_simplified_points(track[: split_index + 1])
        + count_simplified_points(track[split_index:])
        - 1
    )


@pytest.mark.parametrize("batch_size", ["7", "10000"])
def test_simplified_tracks_stay_within_two_kilometres(
    spark, configure, data_dir, batch_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    columns = "report_id, aircraft_id, LastUpdate, Latitude, Longitude"
    points = sorted(
        to_sorted_rows(
            run_sql(data_dir, f"WITH {POINTS_CTE} SELECT {columns} FROM points")
        ),
        key=lambda row: row[1:3],
    )
    simplified = to_sorted_rows(simplify(position_reports(spark, data_dir)))
    retained_points = set(simplified)
    reference_count = 0
    assert len(retained_points) == len(simplified) and retained_points < set(points)
    for _, track in itertools.groupby(
        points, key=lambda point: (point[1], point[2].date())
    ):
        track = list(track)
        retained_indices = [
            index for index, point in enumerate(track) if point in retained_points
        ]
        assert retained_indices[0] == 0 and retained_indices[-1] == len(track) - 1
        for start, end in itertools.pairwise(retained_indices):
            assert all(
                interpolation_error_km(point, track[start], track[end]) <= 2
                for point in track[start + 1 : end]
            )
        reference_count += count_simplified_points(track)
    assert len(retained_points) <= 1.01 * reference_count
