"""Test the built-in corpus queries on the sample tables."""

import duckdb
import pyarrow as pa

from skyledger.llm import queries, sql
from skyledger.llm.tables import read_table
from tests.comparing import assert_same_rows, column_types


def run_documents_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(statement))


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    actual = queries.near_duplicates(spark, sample_dir).toArrow()
    expected = run_documents_sql(sample_dir, sql.NEAR_DUPLICATES)
    assert column_types(actual) == column_types(expected)
    assert_same_rows(actual, expected)


def test_base_license_phrases_match_reference_sql(spark, sample_dir):
    expected = run_documents_sql(sample_dir, sql.BASE_LICENSE_PHRASES)
    actual = (
        queries.license_labels(spark, sample_dir)
        .select(expected.column_names)
        .toArrow()
    )
    assert column_types(actual) == column_types(expected)
    assert_same_rows(actual, expected)


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    documents_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    baseline_model, flipped_model = (
        queries.quality_model_from_labels(documents_df, df)
        for df in (labels_df, flipped_df)
    )
    assert baseline_model.weights.tolist() == flipped_model.weights.tolist()
