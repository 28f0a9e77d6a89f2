"""Check that every query expressible in SQL matches its reference SQL in column names, types and rows."""

import importlib
import importlib.util

import pyarrow.parquet as pq
import pytest

from skyledger.catalogue import TOPICS, get_topic_queries
from skyledger.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows, column_types, run_sql

SERIAL_ID_COLUMNS = ("id", "airport_id", "airline_id")
BROADCAST_QUERIES = (
    "aircraft_identity_groups",
    "archive_positions_by_day",
    "conflicting_positions",
    "earliest_arrivals",
    "fewest_legs",
    "link_flights_to_registers",
    "load_new_files_only",
    "nearest_airport",
)


def _generate_query_cases():
    for topic in TOPICS:
        if importlib.util.find_spec(f"skyledger.{topic}.sql"):
            statements = vars(importlib.import_module(f"skyledger.{topic}.sql"))
            for name, query in get_topic_queries(topic).items():
                if name.upper() in statements:
                    yield pytest.param(query, statements[name.upper()], id=name)


def _assert_matches_sql(spark, query, sql, data_dir):
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql)
    first_column = actual.column_names[0]
    if first_column in SERIAL_ID_COLUMNS and first_column not in expected.column_names:
        ids = actual[first_column].to_pylist()
        assert len(set(ids)) == len(ids) and all(serial_id > 0 for serial_id in ids)
        actual = actual.drop_columns(first_column)
    assert column_types(actual) == column_types(expected)
    assert_same_rows(actual, expected)
    return actual.num_rows


@pytest.mark.parametrize(("query", "sql"), list(_generate_query_cases()))
def test_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    _assert_matches_sql(spark, query, sql, sample_dir)


@pytest.mark.parametrize(("query", "sql"), list(_generate_query_cases()))
def test_matches_sql_on_edge_case_tables_in_non_utc_time_zone(
    spark, configure, awkward_dir, query, sql
):
    configure({"spark.sql.session.timeZone": "Pacific/Chatham"})
    assert _assert_matches_sql(spark, query, sql, awkward_dir) > 0


@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in _generate_query_cases() if case.id in BROADCAST_QUERIES],
)
def test_matches_sql_with_broadcast_disabled(spark, configure, awkward_dir, query, sql):
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    _assert_matches_sql(spark, query, sql, awkward_dir)
