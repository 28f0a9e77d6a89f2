"""Test the physical plan properties that queries need in order to scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import count, spark_partition_id, timestamp_seconds

from skyledger.catalogue import get_all_queries
from skyledger.linking.by_name import match_reports_to_flights
from skyledger.operators import graphs
from skyledger.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    salted_join,
    prune_singleton_keys,
)
from skyledger.plans.positions import get_track_points, with_previous_point
from skyledger.sources.tables import position_reports, schedule_flights
from skyledger.traffic.places import close_pairs
from skyledger.upkeep import positions
from tests.builders import START, record, table

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(query):
        df = QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        with contextlib.redirect_stdout(io.StringIO()) as stdout:
            df.explain()
        return stdout.getvalue()

    return explain


@pytest.mark.parametrize(
    ("name", "text_leaves"),
    [
        ("airlines", 2),
        ("airports", 3),
        ("flights", 7),
        ("explode_status", 9),
        ("distinct_delayed_flights", 6),
        ("route_delay_percentiles", 6),
        ("flight_outcomes", 5),
        ("status_transitions", 5),
        ("equipment_swaps", 7),
        ("unreadable_schedule_values", 8),
        ("schedule_time_mismatches", 8),
    ],
)
def test_nested_schema_pruning_reads_only_required_fields(plan_of, name, text_leaves):
    (schema,) = re.findall(r"ReadSchema: (\S+)", plan_of(name))
    assert schema.count(":string") == text_leaves


@pytest.mark.parametrize(
    "name",
    [
        "close_encounters",
        "nearest_airport",
        "flight_tracking_coverage",
        "position_at_delay_notice",
        "flown_legs",
    ],
)
def test_searches_use_equi_joins_without_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|SinglePartition", plan_of(name)
    )


def test_missed_connections_plan_has_no_join(plan_of):
    assert "Join" not in plan_of("missed_connections")


def test_join_side_is_broadcast_only_below_limit(spark, configure, plan_of):
    large_df = spark.range(10**9)
    small_df = spark.range(1000)
    assert "BroadcastHashJoin" in plan_of(
        large_df.join(broadcast_if_small(small_df), "id")
    )
    configure({BROADCAST_LIMIT_SETTING: "1000"})
    assert "SortMergeJoin" in plan_of(large_df.join(broadcast_if_small(small_df), "id"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_avoids_skew_and_matches_plain_join(spark, configure, how):
    configure({"spark.sql.adaptive.enabled": "false"})
    left = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    right = spark.range(80_000).selectExpr("id DIV 2 AS key", "id AS other")
    joined_df = salted_join(left, right, ["key"], how)
    assert sorted(joined_df.collect(), key=str) == sorted(
        left.join(right, "key", how).collect(), key=str
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 4


def test_single_aircraft_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    reports = spark.range(50_000).selectExpr(
        "id report_id",
        "'HOT' AircraftId",
        "timestamp_seconds(id * 60) LastUpdate",
        "1D Latitude",
        "2D Longitude",
    )
    segments = with_previous_point(get_track_points(reports), 900, []).filter(
        "previous_last_update IS NOT NULL"
    )
    sizes = [
        row["count"] for row in segments.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 49_999 and max(sizes) < sum(sizes) / 4


def get_partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total shuffle records written. Requires a non-adaptive plan."""

    def sum_records_written(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_records_written(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan())


def test_dense_grid_cell_is_distributed_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    reports = spark.range(2000).selectExpr(
        "id report_id",
        "string(id) AircraftId",
        "timestamp_seconds(0) LastUpdate",
        "1D Latitude",
        "2D Longitude",
    )
    sizes = get_partition_sizes(
        close_pairs(
            reports.selectExpr("*", "0 Onground", "3000 Altitude"), 30, 1000, 9.26
        )
    )
    assert sum(sizes) == 2000 * 1999 // 2 and max(sizes) < sum(sizes) / 4


@pytest.mark.parametrize(
    ("step", "ends"),
    [
        (graphs._large_star, ["id high", "0L low"]),
        (graphs._small_star, ["99999L high", "id low"]),
    ],
)
def test_giant_component_is_distributed_across_partitions(spark, configure, step, ends):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    sizes = get_partition_sizes(step(spark.range(1, 50_001).selectExpr(*ends)))
    assert sum(sizes) == 50_000 and max(sizes) < sum(sizes) / 4


def test_singleton_keys_are_pruned_without_hot_key_skew(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    hot_singleton_or_paired_key = (
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -id ELSE id DIV 6 END"
    )
    df = spark.range(60_000).selectExpr(
        f"xxhash64({hot_singleton_or_paired_key}) AS key", "id"
    )
    pruned_df = prune_singleton_keys(df, "key")
    assert sorted(pruned_df.collect()) == sorted(df.filter("id % 3 <> 1").collect())
    assert max(get_partition_sizes(pruned_df)) < 10_000


def test_reports_are_matched_with_one_scan_and_one_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        match_reports_to_flights(
            position_reports(spark, sample_dir), schedule_flights(spark, sample_dir)
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)


def test_reports_are_shuffled_once_when_flights_exceed_broadcast_limit(
    spark, configure, sample_dir, plan_of
):
    configure({BROADCAST_LIMIT_SETTING: "0", "spark.sql.shuffle.partitions": "2"})
    plan = plan_of(
        match_reports_to_flights(
            position_reports(spark, sample_dir), schedule_flights(spark, sample_dir)
        )
    )
    assert (
        plan.count("FileScan"),
        plan.count("SortMergeJoin"),
        plan.count("Exchange"),
    ) == (1, 1, 2)


@pytest.mark.parametrize(
    ("report_id", "expected"),
    [("id", (60_000, 20_000)), ("IF(id % 3 = 0, 0, id)", (40_001, 1))],
)
def test_hot_flight_or_duplicate_report_does_not_skew_partitions(
    spark, configure, report_id, expected
):
    configure({BROADCAST_LIMIT_SETTING: "0", "spark.sql.adaptive.enabled": "false"})
    reports = spark.range(60_000, numPartitions=4).selectExpr(
        f"{report_id} report_id",
        "IF(id % 3 = 0, 'XX1', 'YY' || id) Flight",
        f"timestamp_seconds({START.timestamp()} + id % 3) LastUpdate",
        "'AAA' Origin",
    )
    matched_df = match_reports_to_flights(
        reports, table(spark, "schedule_flights", [record()])
    )
    assert tuple(matched_df.agg(count("*"), count("record_id")).first()) == expected
    assert max(get_partition_sizes(matched_df)) < expected[0] / 3
    assert count_shuffled_rows(matched_df) < expected[0] + 100


@pytest.fixture
def to_archive(configure, monkeypatch, tmp_path):
    """Return a helper that captures the DataFrame passed to the archive writer and asserts rebalancing is off."""
    configure({"spark.sql.adaptive.enabled": "false"})

    def capture_archive_write(reports):
        calls = []
        monkeypatch.setattr(
            positions,
            "append_by_day",
            lambda df, *_, **options: calls.append((df, options)),
        )
        positions.archive_by_day(reports, f"{tmp_path}/archive")
        ((df, options),) = calls
        assert options == {"rebalance": False}
        return df

    return capture_archive_write


@pytest.mark.parametrize("hot_day", ["0", "NULL"])
def test_archive_uses_one_balanced_shuffle_and_few_files(spark, to_archive, hot_day):
    timestamp_expr = (
        f"timestamp_seconds(86400 * IF(id % 3 = 0, {hot_day}, 1 + id % 50)) LastUpdate"
    )
    df = to_archive(
        spark.range(200_000).selectExpr("xxhash64(id) report_id", timestamp_expr)
    )
    assert count_shuffled_rows(df) == 200_000
    sizes = get_partition_sizes(df)
    assert len(sizes) == 8 and max(sizes) < 1.1 * min(sizes)
    assert df.select("report_date", spark_partition_id()).distinct().count() < 51 + len(
        sizes
    )


def test_archive_partially_deduplicates_reports_before_shuffle(spark, to_archive):
    reports = spark.range(90_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) report_id"
    )
    df = to_archive(reports.withColumn("LastUpdate", timestamp_seconds("report_id")))
    assert df.count() == 60_001 and count_shuffled_rows(df) < 60_100


def test_archive_partition_count_scales_with_batch_size(spark, configure, to_archive):
    configure({"spark.sql.shuffle.partitions": "1"})
    df = to_archive(
        spark.range(750_000).selectExpr(
            "id report_id", "timestamp_seconds(id % 60) LastUpdate"
        )
    )
    assert len(get_partition_sizes(df)) == 3


def test_column_limit_check_scans_each_feed_once(plan_of):
    assert plan_of("check_column_limits").count("FileScan") == 2
