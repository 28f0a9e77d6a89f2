"""Tests that models use correct labels, avoid data leakage, and outperform simple baselines on holdout data."""

import itertools
import math
import random
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_to_date

from skyledger.models import (
    departure_delay,
    flight_phases,
    forecast,
    queries,
    time_to_landing,
)
from skyledger.models.anomalies import score_legs
from skyledger.models.corridors import assign_corridors
from skyledger.models.training import NoTrainingDataError
from skyledger.plans.sql import FLIGHTS_CTE, POINTS_CTE
from skyledger.sources.tables import position_reports, schedule_flights
from skyledger.tracks.faults import find_impossible_jumps
from skyledger.tracks.legs import flown_legs
from skyledger.tracks.repair import repair_with_rejects, repair
from tests.builders import at, record, make_report, table
from tests.comparing import assert_same_rows, great_circle_km, to_sorted_rows, run_sql

HOLDOUT_DATE = date(2024, 3, 11)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def test_delay_model_meets_auc_and_calibration_thresholds_on_holdout(spark, large_dir):
    scored = queries.predict_departure_delay(spark, large_dir).toPandas()
    n_delayed = scored.delayed.sum()
    auc = (
        (
            scored.probability.rank()[scored.delayed].sum()
            - n_delayed * (n_delayed + 1) / 2
        )
        / n_delayed
        / (len(scored) - n_delayed)
    )
    assert auc >= 0.65 and abs(scored.probability.mean() - scored.delayed.mean()) < 0.05


def test_all_holdout_flights_are_scored_using_only_schedule_features(
    spark, awkward_dir, tmp_path
):
    records = schedule_flights(spark, awkward_dir)
    model_path = f"{tmp_path}/model"
    is_holdout = col("departure_date_local") >= HOLDOUT_DATE
    departure_delay.train(
        departure_delay.build_training_examples(records).where(~is_holdout), model_path
    )
    scored, scored_without_status = (
        departure_delay.score(
            departure_delay.build_training_examples(df).where(is_holdout), model_path
        )
        for df in (
            records,
            records.withColumn("statusDetails", F.slice("statusDetails", 1, 0)),
        )
    )
    labels_sql = f"WITH {FLIGHTS_CTE} SELECT record_id, late_out > 0 FROM flights WHERE departure_date_local >= '{HOLDOUT_DATE}'"
    assert_same_rows(
        scored.select("record_id", "delayed"), run_sql(awkward_dir, labels_sql)
    )
    assert_same_rows(
        scored.select("record_id", "probability"),
        scored_without_status.select("record_id", "probability"),
    )
    assert all(
        0 < probability < 1
        for (probability,) in to_sorted_rows(scored.select("probability"))
    )


def test_training_without_delays_or_without_flights(spark, tmp_path):
    flights = departure_delay.build_training_examples(
        table(spark, "schedule_flights", [record(number=1), record(number=2)])
    )
    departure_delay.train(flights, f"{tmp_path}/calm")
    assert to_sorted_rows(
        departure_delay.score(flights, f"{tmp_path}/calm").select("probability")
    ) == [(0.0,), (0.0,)]
    with pytest.raises(NoTrainingDataError):
        departure_delay.train(flights.limit(0), f"{tmp_path}/none")


def test_landing_examples_are_labelled_with_time_to_next_landing(spark, awkward_dir):
    columns = "aircraft_id, LastUpdate, report_id, Onground, Destination"
    points = to_sorted_rows(
        run_sql(
            awkward_dir,
            f"WITH {POINTS_CTE} SELECT {columns} FROM points WHERE Onground IS NOT NULL",
        )
    )
    expected, landed_at = [], None
    for next_point, point in itertools.pairwise(sorted(points, reverse=True)):
        is_contiguous = (
            next_point[0] == point[0]
            and (next_point[1] - point[1]).total_seconds() <= 900
        )
        landed_at = (
            (next_point[1] if next_point[3] else landed_at) if is_contiguous else None
        )
        if landed_at and not point[3] and point[4]:
            expected.append(
                (point[2], landed_at, (landed_at - point[1]).total_seconds() / 60)
            )
    examples = time_to_landing.examples(position_reports(spark, awkward_dir))
    assert_same_rows(
        examples.select("report_id", "landed_at", "actual_minutes"), expected
    )

    scored = to_sorted_rows(queries.predict_time_to_landing(spark, awkward_dir))
    expected_holdout = [
        row[::2]
        for row in expected
        if row[1] >= datetime(2024, 3, 4, tzinfo=timezone.utc)
    ]
    assert_same_rows([row[:2] for row in scored], expected_holdout)
    assert scored and all(0 <= row[2] < math.inf for row in scored)


def test_time_to_landing_outperforms_best_constant_baseline(spark, sample_dir):
    scored = queries.predict_time_to_landing(spark, sample_dir).toPandas()
    baseline_mae = (scored.actual_minutes - scored.actual_minutes.median()).abs().mean()
    assert (
        scored.actual_minutes - scored.predicted_minutes
    ).abs().mean() < 0.3 * baseline_mae


def test_forecast_outperforms_zero_and_previous_week_baselines(spark, large_dir):
    forecasts = queries.forecast_airport_delays(spark, large_dir).toPandas()
    errors = [
        ((forecasts.actual_delayed - prediction) ** 2).sum()
        for prediction in (forecasts.forecast, forecasts.week_before, 0)
    ]
    assert errors[0] < min(errors[1:])


def test_forecast_covers_all_airports_with_history_without_data_leakage(
    spark, awkward_dir
):
    records = schedule_flights(spark, awkward_dir)
    forecasts = forecast.backtest(records, HOLDOUT_DATE)
    counts_sql = f"""WITH {FLIGHTS_CTE}
        SELECT departure_airport_iata, DATE '{HOLDOUT_DATE}' + n::INTEGER AS day,
               count(*) FILTER (late_out > 0 AND departure_date_local = day),
               count(*) FILTER (late_out > 0 AND departure_date_local = day - 7)
        FROM (SELECT *, DATE '{HOLDOUT_DATE}' + n::INTEGER AS day FROM (SELECT *, unnest(range(7)) AS n FROM flights))
        GROUP BY 1, 2 HAVING min(departure_date_local) < '{HOLDOUT_DATE}'"""
    assert_same_rows(forecasts.drop("forecast"), run_sql(awkward_dir, counts_sql))
    history_only_forecasts = forecast.backtest(
        records.where(try_to_date("departure.date.local") < HOLDOUT_DATE), HOLDOUT_DATE
    )
    assert_same_rows(
        forecasts.drop("actual_delayed"), history_only_forecasts.drop("actual_delayed")
    )
    assert all(
        0 <= value < math.inf
        for (value,) in to_sorted_rows(forecasts.select("forecast"))
    )


def test_phase_clusters_are_compact_and_ordered_by_altitude(
    spark, sample_dir, tmp_path
):
    phases = flight_phases.cluster_phases(
        position_reports(spark, sample_dir), f"{tmp_path}/centres"
    ).toPandas()
    features = phases[list(flight_phases.VALID_READING_RANGES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    distances = (
        (scaled.values[:, None] - scaled.groupby(phases.phase).mean().values) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == phases.phase).mean() >= 0.95
    assert (
        distances[np.arange(len(phases)), phases.phase].sum()
        <= 0.25 * (scaled.values**2).sum()
    )
    centroids = (
        spark.read.parquet(f"{tmp_path}/centres").toPandas().sort_values("phase")
    )
    assert np.allclose(
        centroids[features.columns], features.groupby(phases.phase).mean()
    )
    assert (
        list(centroids.phase) == [0, 1, 2, 3, 4]
        and centroids.altitude.is_monotonic_increasing
    )


@pytest.mark.parametrize(
    ("altitudes", "expected"),
    [([], []), ([500, 500], [0, 0]), ([9000, 100, 9000], [1, 0, 1])],
)
def test_phase_clustering_handles_few_rows_and_constant_features(
    spark, tmp_path, altitudes, expected
):
    rows = [
        make_report(Altitude=altitude, Speed=200, Vspeed=0)
        for altitude in [*altitudes, None, 60001]
    ]
    phases = flight_phases.cluster_phases(
        table(spark, "position_reports", rows * 2), f"{tmp_path}/centres"
    )
    assert [row.phase for row in sorted(phases.collect())] == expected


def make_flight_leg(
    aircraft, bow_degrees=0.0, cruise=35000, seen=range(41), lands_north=0.0
):
    """Yield position reports for a flight 20 degrees east along the equator, crossing the antimeridian."""
    for step in seen:
        progress, is_airborne = step / 40, 0 < step < 40
        position = (
            bow_degrees * math.sin(math.pi * progress) + lands_north * progress,
            (350 + 20 * progress) % 360 - 180,
        )
        fields = {
            "Onground": int(not is_airborne),
            "Altitude": cruise * is_airborne,
            "Speed": 450 * is_airborne,
        }
        yield make_report(
            at(300 + 4 * step),
            position,
            AircraftId=aircraft,
            Origin="AAA",
            Destination="BBB",
            **fields,
        )


def test_legs_are_assigned_to_correct_corridors(spark):
    rng = random.Random(0)
    lateral_offsets = [1.0] * 9 + [0.0] * 6 + [-1.0] * 3
    rows = [
        row
        for n, offset in enumerate(lateral_offsets)
        for row in make_flight_leg(f"{n:02}", offset + rng.uniform(-0.1, 0.1))
    ]
    rows += [*make_flight_leg("partly seen", 1.0, seen=range(8, 14))]
    rows[20] |= {"Latitude": -60.0}
    legs = sorted(assign_corridors(table(spark, "position_reports", rows)).collect())
    assert [row.corridor for row in legs] == [1] * 9 + [2] * 6 + [3] * 3 + [1]
    assert (
        great_circle_km((legs[0].via_latitude, legs[0].via_longitude), (1.0, 180.0))
        < 15
    )


def test_anomalous_legs_are_distinguished_from_normal_legs(spark):
    flights = {
        **{f"usual {n}": {"bow_degrees": n % 3 - 1.0} for n in range(12)},
        "usual with a hole": {"seen": [*range(10), *range(30, 41)]},
        "detour": {"bow_degrees": 5.0},
        "height": {"cruise": 12000},
        "diversion": {"lands_north": 3.0},
        "cut_short": {"seen": range(25)},
        "fragment": {"seen": [20]},
    }
    rows = [
        row
        for name, options in flights.items()
        for row in make_flight_leg(name, **options)
    ]
    findings = (
        score_legs(table(spark, "position_reports", rows))
        .select("aircraft_id", "finding")
        .distinct()
    )
    assert_same_rows(findings, [(name, name.split()[0]) for name in flights])


def test_outputs_have_one_row_per_leg_and_legs_with_routes_have_corridors(
    spark, awkward_dir
):
    reports = position_reports(spark, awkward_dir)
    key_columns = ["aircraft_id", "start_time", "end_time", "points"]
    corridors = to_sorted_rows(
        assign_corridors(reports).select(*key_columns, "route_source", "corridor")
    )
    scores = to_sorted_rows(
        score_legs(reports).select(*key_columns, "finding", "score")
    )
    for rows in (corridors, scores):
        assert_same_rows(
            [row[:4] for row in rows], flown_legs(reports).select(key_columns)
        )
    assert all(
        corridor is None if source == "none" else corridor >= 1
        for *_, source, corridor in corridors
    )
    assert all(
        finding in ("no_route", "fragment") or 0 <= score < math.inf
        for *_, finding, score in scores
    )


def test_route_is_inferred_from_endpoints_and_single_outlier_forms_no_corridor(spark):
    unlabelled_rows = [
        *make_flight_leg("implied"),
        *make_flight_leg("nowhere", seen=range(5, 20)),
    ]
    rows = [
        *make_flight_leg("named"),
        *make_flight_leg("outlier", 5.0),
        *(row | {"Origin": None} for row in unlabelled_rows),
    ]
    rows[9] |= {"Destination": "CCC"}
    legs = assign_corridors(table(spark, "position_reports", rows))
    expected = [
        ("implied", "BBB", "implied", 1),
        ("named", "BBB", "named", 1),
        ("outlier", "BBB", "named", 1),
    ]
    expected += [("nowhere", None, "none", None)]
    assert_same_rows(
        legs.select("aircraft_id", "destination", "route_source", "corridor"), expected
    )


def test_large_detour_is_detected_on_route_with_two_legs(spark):
    scored = score_legs(
        table(
            spark,
            "position_reports",
            [*make_flight_leg("usual"), *make_flight_leg("detour", 8.0, cruise=9000)],
        )
    )
    assert_same_rows(
        scored.select("aircraft_id", "finding"),
        [("usual", "usual"), ("detour", "detour")],
    )


def test_altitude_anomaly_is_detected_on_indirect_low_altitude_shuttle_route(
    spark, tmp_path
):
    cruise_altitudes = {
        **{f"usual {n}": 9800 + 100 * n for n in range(5)},
        "height": 4000,
    }
    rows = [
        row
        for name, altitude in cruise_altitudes.items()
        for row in make_flight_leg(name, 5.0, altitude)
    ]
    table(spark, "position_reports", rows).write.parquet(
        f"{tmp_path}/shuttle_reports.parquet"
    )
    findings = queries.unusual_shuttle_tracks(spark, str(tmp_path)).select(
        "aircraft_id", "corridor", "finding"
    )
    assert_same_rows(
        findings, [(name, 1, name.split()[0]) for name in cruise_altitudes]
    )


def test_repair_recovers_two_aircraft_that_share_an_id(spark):
    def get_true_position(tail, step):
        return (10.0 if tail == "N1" else 50.0, (359 + 0.1 * step) % 360 - 180)

    def make_track_report(tail, step, **fields):
        fields = {
            "AircraftId": "A320",
            "Registration": tail,
            "Altitude": 30000,
            **fields,
        }
        return make_report(
            at(350 + step), fields.pop("place", get_true_position(tail, step)), **fields
        )

    faults = {
        3: {"Registration": "n-1", "AircraftId": "OWN"},
        4: {"Registration": None, "AircraftId": "own"},
        10: {"place": (-40.0, 3.0)},
        14: {"Altitude": 126700},
        17: {"place": (10.002, get_true_position("N1", 17)[1])},
    }
    rows = [
        make_track_report("N2", 7, place=(50.05, 179.7)),
        make_track_report("N2", 30, place=(0.0, 0.0)),
    ]
    rows += [
        make_track_report("N1", step, **faults.get(step, {})) for step in range(20)
    ] + [make_track_report("N2", step) for step in range(20)]
    repaired = repair(table(spark, "position_reports", rows * 2))
    points = to_sorted_rows(
        repaired.select(
            "airframe", "last_update", "latitude", "longitude", "altitude", "treatment"
        )
    )
    assert sorted(point[:2] for point in points) == [
        (tail, at(350 + n)) for tail in ("N1", "N2") for n in range(20)
    ]
    treatments = {}
    for tail, timestamp, *position, altitude, treatment in points:
        step = (timestamp - at(350)).seconds // 60
        assert (
            great_circle_km(position, get_true_position(tail, step)) < 0.12
            and altitude == 30000
        )
        treatments[tail, step] = treatment
    assert [treatments[key] for key in [("N1", 10), ("N1", 17), ("N2", 7)]] == [
        "interpolated",
        "smoothed",
        "chosen",
    ]


def test_repair_does_not_merge_aircraft_with_a_placeholder_registration(spark):
    rows = [
        make_report(at(), (float(n), 5.0), AircraftId=f"ID{n}", Registration="UNKNOWN")
        for n in range(30)
    ]
    assert (
        repair(table(spark, "position_reports", rows))
        .select("airframe")
        .distinct()
        .count()
        == 30
    )


def test_repair_ignores_spurious_ids_but_separates_ids_at_different_positions(spark):
    rows = [
        make_report(
            at(n),
            (10.0, 0.1 * n),
            AircraftId=f"STRAY{n}" if n % 7 < 2 else "OWN",
            Registration="N1",
        )
        for n in range(700)
    ]
    rows += [
        make_report(
            at(n), (latitude, 0.1 * n), AircraftId=aircraft_id, Registration="UNKNOWN"
        )
        for aircraft_id, latitude in (("A", 10.0), ("B", 50.0))
        for n in range(30)
    ]
    point_counts = (
        repair(table(spark, "position_reports", rows)).groupBy("airframe").count()
    )
    assert_same_rows(point_counts, [("N1", 700), ("id:A", 30), ("id:B", 30)])


def test_repair_keeps_late_arriving_track_and_reports_rejection_reasons(spark):
    rows = [
        make_report(at(n), (10.0, 0.1 * n), received_at=at(31 * 24 * 60 + n))
        for n in range(50)
    ]
    invalid_reports = {
        "impossible_time": make_report(
            datetime(1970, 1, 1, tzinfo=timezone.utc), received_at=at()
        ),
        "impossible_place": make_report(at(7), (0.0, 0.0)),
        "no_identity": make_report(AircraftId=None),
        "lone_stray": make_report(at(50), (-60.0, 90.0)),
    }
    actual = repair_with_rejects(
        table(spark, "position_reports", [*rows, *invalid_reports.values()] * 2)
    ).select("report_id", "fault")
    expected = [(row["report_id"], fault) for fault, row in invalid_reports.items()]
    assert_same_rows(actual, expected + [(row["report_id"], None) for row in rows])


def test_repair_removes_nearly_all_jumps_and_keeps_nearly_all_points(spark, sample_dir):
    reports = position_reports(spark, sample_dir)
    repaired = repair(reports).withColumnsRenamed(
        {"airframe": "AircraftId", "last_update": "LastUpdate"}
    )
    assert (
        find_impossible_jumps(repaired).count()
        < 0.1 * find_impossible_jumps(reports).count()
    )
    assert (
        repaired.count()
        > 0.97 * reports.select("AircraftId", "LastUpdate").distinct().count()
    )


def test_repair_returns_one_valid_point_per_airframe_and_timestamp(spark, awkward_dir):
    repaired = repair(position_reports(spark, awkward_dir))
    points = to_sorted_rows(
        repaired.select("airframe", "last_update", "latitude", "longitude")
    )
    assert points and len({point[:2] for point in points}) == len(points)
    assert all(
        abs(latitude) <= 90 and abs(longitude) <= 180
        for _, _, latitude, longitude in points
    )
