"""Test the skew-safe operators against naive and brute-force reference implementations."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lag, lead, zeroifnull

from skyledger.operators import graphs
from skyledger.operators.joins import BROADCAST_LIMIT_SETTING
from skyledger.operators.ordered import SLICE_COLUMN, Ordering
from skyledger.operators.quantiles import median, percentile, build_cumulative_histogram
from skyledger.operators.spatial import with_nearest_site
from skyledger.operators.temporal import (
    as_of_join,
    interval_join,
    with_max_interval_value,
)
from tests.builders import at, make_dataframe
from tests.comparing import assert_same_rows, great_circle_km, to_sorted_rows

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
SEQUENCE_ORDERING = Ordering(["key"], ["step"])


@pytest.fixture(scope="module")
def sequences(spark):
    choice = random.Random(0).choice
    keys = ["hot"] * 60 + [f"rare {i}" for i in range(60)]
    rows = [
        (choice(keys), step**3, choice([None, 1, 2, 7]), choice([True] + [False] * 9))
        for step in range(900)
    ]
    return SEQUENCE_ORDERING.in_even_slices(
        make_dataframe(spark, "key string, step long, value long, opens boolean", rows)
    )


def test_hot_key_is_split_into_many_slices(sequences):
    sizes = [
        size
        for _, _, size in to_sorted_rows(sequences.groupBy("key", SLICE_COLUMN).count())
    ]
    assert max(sizes) < 0.15 * sum(sizes)


def test_with_neighbours_matches_window_lag_and_lead(sequences):
    window = Window.partitionBy("key").orderBy("step")
    expected = sequences.select(
        "*", lag("value").over(window), lead("value").over(window)
    )
    assert_same_rows(
        SEQUENCE_ORDERING.with_neighbours(sequences, ["value"], ["value"]), expected
    )


def test_with_preceding_matches_window_aggregates(sequences):
    window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = sequences.select(
        "*", zeroifnull(F.sum("value").over(window)), F.max("step").over(window)
    )
    actual = SEQUENCE_ORDERING.with_preceding(
        sequences, total=(F.sum, "value"), last=(F.max, "step")
    )
    assert_same_rows(actual.select(*sequences.columns, "total", "last"), expected)


def test_collapse_runs_merges_runs_across_slices(sequences):
    run_id = count_if("opens").over(Window.partitionBy("key").orderBy("step"))
    expected = (
        sequences.withColumn("run", run_id)
        .groupBy("key", "run")
        .agg(F.min("step"), F.sum("value"))
        .drop("run")
    )
    assert_same_rows(
        SEQUENCE_ORDERING.collapse_runs(
            sequences, col("opens"), step=F.min, value=F.sum
        ),
        expected,
    )


# Offsets in seconds on and around time bucket boundaries, plus extreme values.
SECONDS = st.sampled_from(
    [-(10**9), -1, 0, 1, 300, 600, 1199, 1200, 1201, 2400, 21600, 50000, 10**9]
)
EVENT_LISTS = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "b", None]), SECONDS, st.sampled_from([0, 0.5])
    ),
    min_size=30,
)
INTERVAL_LISTS = st.lists(
    st.tuples(st.sampled_from(["a", "a", "c", None]), SECONDS, SECONDS), min_size=10
)


@few_examples
@given(EVENT_LISTS, INTERVAL_LISTS)
def test_events_match_containing_intervals(spark, events, intervals):
    events = [
        (key, at(seconds=seconds + fraction), n)
        for n, (key, seconds, fraction) in enumerate(events)
    ]
    intervals = [
        (key, at(seconds=start), at(seconds=end), n)
        for n, (key, start, end) in enumerate(intervals)
    ]
    pairs = [
        (e[2], i[3])
        for e in events
        for i in intervals
        if e[0] and e[0] == i[0] and i[1] <= e[1] <= i[2]
    ]
    inputs = (
        make_dataframe(spark, "key string, t timestamp, moment int", events),
        make_dataframe(
            spark, "key string, opens timestamp, closes timestamp, span int", intervals
        ),
    )
    assert_same_rows(
        interval_join(*inputs, ["key"], "t", "opens", "closes", 600).select(
            "moment", "span"
        ),
        pairs,
    )
    max_span_df = with_max_interval_value(
        *inputs, ["key"], "t", "opens", "closes", "span"
    )
    assert_same_rows(max_span_df.select("moment", "span"), dict(sorted(pairs)).items())


@few_examples
@given(EVENT_LISTS, EVENT_LISTS)
def test_as_of_join_matches_latest_row_at_or_before_timestamp(
    spark, left_rows, right_rows
):
    left_rows = [
        (key, at(seconds=seconds + fraction)) for key, seconds, fraction in left_rows
    ]
    right_rows = {
        (key, at(seconds=seconds + fraction))
        for key, seconds, fraction in right_rows[:12]
    }
    expected = [
        (
            key,
            t,
            max(
                (s for k, s in right_rows if key and k == key and s <= t), default=None
            ),
        )
        for key, t in left_rows
    ]
    left = make_dataframe(spark, "key string, t timestamp", left_rows)
    right = make_dataframe(spark, "key string, seen timestamp", right_rows)
    assert_same_rows(as_of_join(left, right, ["key"], "t", "seen"), expected)


@few_examples
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=40))
def test_order_statistics_are_exact(spark, values):
    histogram = build_cumulative_histogram(
        make_dataframe(spark, "key int, v int", [(0, value) for value in values]),
        ["key"],
        "v",
    )
    expected = (
        float(np.median(values)),
        sorted(values)[-(-len(values) * 90 // 100) - 1],
    )
    assert to_sorted_rows(histogram.agg(median("v"), percentile("v", 90))) == [expected]


@pytest.mark.parametrize("reach_km", [10.0, 100.0, 3000.0])
def test_nearest_site_handles_poles_and_antimeridian(spark, reach_km):
    rng = random.Random(1)

    def generate_point():
        polar_point = (rng.uniform(88.5, 90), rng.uniform(-180, 180))
        return rng.choice(
            [
                polar_point,
                (rng.uniform(-2, 2), rng.choice([-1, 1]) * rng.uniform(178, 180)),
            ]
        )

    sites = [generate_point() for _ in range(40)] * 2
    points = [generate_point() for _ in range(600)]
    nearest = [
        min((great_circle_km(point, site), n) for n, site in enumerate(sites))
        for point in points
    ]
    expected = [
        (*point, n, km) if km <= reach_km else (*point, None, None)
        for point, (km, n) in zip(points, nearest)
    ]
    sites_df = make_dataframe(
        spark,
        "site int, latitude double, longitude double",
        [(n, *site) for n, site in enumerate(sites)],
    )
    actual = with_nearest_site(
        make_dataframe(spark, "latitude double, longitude double", points),
        sites_df,
        "site",
        reach_km,
    )
    assert_same_rows(actual, expected)


def solve_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transition = 0.85 * (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transition, np.full(len(nodes), 0.15 / len(nodes))
    )
    return list(zip(nodes, scores.tolist()))


GRAPHS = {
    "one edge": [(1, 2, 1)],
    "a ring": [(n, (n + 1) % 5, 1) for n in range(5)],
    "a long chain into a ring": [(n, n + 1, 1) for n in range(40)] + [(40, 30, 1)],
    "a hub with dead ends": [(0, n, n) for n in range(1, 30)]
    + [(n, 0, 1) for n in range(10, 40)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_page_rank_matches_linear_system_solution(spark, name):
    edges = make_dataframe(spark, "source int, target int, weight long", GRAPHS[name])
    assert_same_rows(graphs.page_rank(edges), solve_page_rank(GRAPHS[name]))


def test_page_rank_handles_graph_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(graphs, "is_small", lambda df: False)
    edges = GRAPHS["a hub with dead ends"]
    scores = graphs.page_rank(
        make_dataframe(spark, "source int, target int, weight long", edges)
    )
    assert_same_rows(scores, solve_page_rank(edges))


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    expected = (
        [(n, 0) for n in range(1, 300)]
        + [(n, 500) for n in [*range(501, 600), 999]]
        + [(701, 700)]
    )
    assert_same_rows(
        graphs.connected_components(
            make_dataframe(spark, "source int, target int", edges)
        ),
        expected,
    )


def test_shortest_paths_stops_broadcasting_when_visited_pairs_exceed_limit(
    spark, configure, monkeypatch
):
    # The edges of this ring, and each level of its paths, take 115 bytes as JSON.
    ring = make_dataframe(
        spark, "source long, target long", [(node, (node + 1) % 5) for node in range(5)]
    )
    configure({BROADCAST_LIMIT_SETTING: "250"})
    broadcast_row_counts = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    expected = [
        (node, (node + hops) % 5, hops, (node + 1) % 5)
        for node in range(5)
        for hops in range(1, 5)
    ]
    assert_same_rows(graphs.shortest_paths(ring), expected)
    assert broadcast_row_counts == [5, 5, 10]
