import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, raise_error

from skyledger.sinks.batches import AppendTable, MergeTable
from skyledger.sinks.database import LONG_TEXT, CounterTable, Database, DatabaseTable
from skyledger.workspace import (
    checkpoint_dataframe,
    new_scratch_path,
    get_checkpoint_dir,
)
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows


def sums_per_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    table.stage(spark.range(5), "a")
    assert to_sorted_rows(table.read()) == [] and not table.exists()
    table.append(spark.range(2), "a")
    table.append(spark.range(9), "a")
    assert to_sorted_rows(table.read()) == [(0,), (1,)]


def test_generated_ids_increase_across_batches(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "serial BIGINT, run INT", id_column="serial"
    )
    for run, size in enumerate([40, 0, 30]):
        table.append(
            spark.range(size).repartition(3).select(lit(run).alias("run")), f"run-{run}"
        )
    ids, runs = zip(*sorted(to_sorted_rows(table.read())))
    assert len(set(ids)) == 70 and ids[0] > 0 and list(runs) == sorted(runs)


def test_stage_overwrites_only_its_own_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    table.append(spark.range(1), "done")
    (tmp_path / "batch=foreign").mkdir()
    for batch_id in ("done", "foreign"):
        with pytest.raises(FileExistsError):
            table.stage(spark.range(2), batch_id)
    with pytest.raises(ValueError):
        table.stage(spark.range(2), "../elsewhere")


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), "key INT, n BIGINT", sums_per_key, expr("key DIV 10")
    )
    for batch_id, rows in (
        ("a", [(1, 1), (2, 1), (-15, 1)]),
        ("b", [(1, 5), (25, 1)]),
        ("b", [(1, 5)]),
        ("c", []),
    ):
        table.merge(make_dataframe(spark, "key int, n long", rows), batch_id)
    assert_same_rows(table.read(), [(1, 6), (2, 1), (-15, 1), (25, 1)])
    assert table.superseded() == [f"{tmp_path}/batch=a/section=0"]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    def fail_merge(rows):
        return rows.withColumn("n", raise_error("lost an executor").cast("long"))

    table, failing_table = (
        MergeTable(spark, str(tmp_path), "key INT, n BIGINT", merge_fn)
        for merge_fn in (sums_per_key, fail_merge)
    )
    updates = make_dataframe(spark, "key int, n long", [(1, 1)])
    table.merge(updates, "a")
    with pytest.raises((PySparkException, Py4JJavaError)):
        failing_table.merge(updates, "b")
    assert to_sorted_rows(table.read()) == [(1, 1)]
    table.merge(updates, "b")
    assert to_sorted_rows(table.read()) == [(1, 2)]


def test_partition_staged_twice_is_inserted_once(spark, database):
    table = DatabaseTable(spark, database, "names", {"name": "VARCHAR(5)"}, "id")
    table.stage(make_dataframe(spark, "name string", [["a"], ["a"], [None]]), "a")
    staging_table = table._staging("a")
    checkpoint_dataframe(spark.read.jdbc(database.url, staging_table)).write.jdbc(
        database.url, staging_table, "append"
    )
    table.finish("a")
    assert_same_rows(table.read().select("name"), [("a",), ("a",), (None,)])


def test_counters_treat_null_and_padded_keys_as_distinct(spark, database):
    counters = CounterTable(spark, database, "counters", {"code": "VARCHAR(5)"}, ["n"])
    codes = ["a", "a ", "A", "", "null", "o'x", None]
    for batch_id in ("one", "two", "two"):
        counters.add(
            make_dataframe(spark, "code string, n long", [(code, 1) for code in codes]),
            batch_id,
        )
    assert_same_rows(counters.read(), [(code, 2) for code in codes])


def test_long_key_round_trips_and_counts_once_if_staged_twice(spark, database):
    counters = CounterTable(spark, database, "counters", {"code": LONG_TEXT}, ["n"])
    increments = [("x" * 40_000 + suffix, 1) for suffix in "ab"]
    for batch_id in ("one", "two"):
        counters.add(
            make_dataframe(spark, "code string, n long", increments * 2), batch_id
        )
    assert_same_rows(counters.read(), [(code, 2) for code, _ in increments])


def test_oversized_string_raises_instead_of_truncating(spark, database):
    table = DatabaseTable(spark, database, "names", {"name": "VARCHAR(5)"})
    table.stage(make_dataframe(spark, "name string", [["abcdef"]]), "a")
    with pytest.raises(Py4JJavaError):
        table.finish("a")


def test_batch_rejected_by_database_is_rolled_back(spark, database):
    counters = CounterTable(spark, database, "counters", {"code": "VARCHAR(5)"}, ["n"])
    counters.add(
        make_dataframe(spark, "code string, n long", [("a", 1), ("z", 2**63 - 1)]),
        "one",
    )
    with pytest.raises(Py4JJavaError):
        counters.add(
            make_dataframe(
                spark, "code string, n long", [("a", 1), ("b", 1), ("z", 1)]
            ),
            "two",
        )
    assert to_sorted_rows(counters.read()) == [
        ("a", 1),
        ("z", 2**63 - 1),
    ] and counters.batches() == ["one"]


def test_database_repr_omits_password():
    # The password is made up for the test.
    assert "not-a-secret" not in repr(
        Database("jdbc:derby:memory:x", {"password": "not-a-secret"})
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert new_scratch_path(spark, "job").startswith(
        configured_dir or get_checkpoint_dir(spark)
    )
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
