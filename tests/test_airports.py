import random

from skyledger.operators.spatial import find_medoids
from skyledger.traffic import airports, queries
from tests.builders import at, make_dataframe, make_report, table
from tests.comparing import assert_same_rows, great_circle_km, to_sorted_rows

LOCATION_SCHEMA = "key string, latitude double, longitude double"


def test_medoid_minimizes_mean_distance_within_tolerance(spark):
    rng = random.Random(0)

    def sample_cluster(latitude, longitude, stddev, count):
        return [
            (
                rng.gauss(latitude, stddev),
                (rng.gauss(longitude, stddev) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    groups = {
        "on the 180th meridian": sample_cluster(10, 180, 0.05, 60) + [(0.0, 0.0)] * 20,
        "nearly a tie": sample_cluster(50, 8, 0.01, 41)
        + sample_cluster(-30, 100, 0.001, 40),
        "all over": [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)
        ],
        "alone": [(90.0, 0.0)],
    }
    points_df = make_dataframe(
        spark,
        LOCATION_SCHEMA,
        [(key, *point) for key, points in groups.items() for point in points],
    )
    medoids = to_sorted_rows(find_medoids(points_df, "key"))
    assert [row[:2] for row in medoids] == sorted(
        (key, len(points)) for key, points in groups.items()
    )
    for key, count, *medoid in medoids:
        medoid_mean_km, *candidate_means_km = (
            sum(great_circle_km(candidate, p) for p in groups[key]) / count
            for candidate in (medoid, *groups[key])
        )
        assert medoid_mean_km <= min(candidate_means_km) + 0.4


def test_estimates_airport_locations_from_ground_reports_and_fills_missing_coordinates(
    spark,
):
    track = [(0, 1, (1.0, 1.0)), (5, 0, (1.2, 1.2)), (10, 1, (2.0, 2.0))]
    reports = [
        make_report(
            at(minute),
            position,
            AircraftId=f"A{n}",
            Onground=on_ground,
            Origin=origin,
            Destination=destination,
        )
        for n, (origin, destination) in enumerate(
            [("AAA", "BBB")] * 3 + [("AAA", "")] * 3 + [("TWO", None)] * 2
        )
        for minute, on_ground, position in track
    ]
    estimates_df = airports.estimate_airport_locations(
        table(spark, "position_reports", reports * 2)
    )
    reference_rows = [
        (1, "AAA", None, 5.0),
        (2, "AAA", 91.0, 0.0),
        (3, "AAA", 1.0, 2.0),
        (4, "TWO", None, None),
    ]
    reference_df = make_dataframe(
        spark,
        "airport_id long, iata_code string, latitude double, longitude double",
        reference_rows,
    )
    expected = [
        ("AAA", 6, 1.0, 1.0, 3, great_circle_km((1, 1), (1, 2))),
        ("BBB", 3, 2.0, 2.0, None, None),
    ]
    assert_same_rows(
        airports.compare_with_reference(estimates_df, reference_df), expected
    )
    assert_same_rows(
        airports.fill_missing_coordinates(reference_df, estimates_df),
        [(1, "AAA", 1.0, 1.0), *reference_rows[1:]],
    )


def test_most_estimates_are_close_to_reference_coordinates(spark, sample_dir):
    assert (
        queries.locate_airports(spark, sample_dir)
        .selectExpr("percentile(register_km, 0.9)")
        .first()[0]
        < 3
    )
