"""Predefined corpus queries. Each takes a Spark session and the directory containing the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skyledger.llm.decontamination import find_benchmark_overlaps
from skyledger.llm.jaccard import find_near_duplicate_groups
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.lines import deduplicate_lines
from skyledger.llm.mixing import MixPlan, plan_mix, round_robin_weights
from skyledger.llm.quality import (
    QualityModel,
    fit_quality_model,
    sample_trusted_documents,
    with_quality_scores,
)
from skyledger.llm.tables import read_table
from skyledger.llm.tokens import read_vocabulary, with_token_counts

# Hold out the labels of a third of the documents for evaluating the classifier.
_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 3 = 1"
# License phrases whose exact matches are counted in the license report.
_BASE_PHRASES = ["under the mit license", "apache license version 2", "cc by nc"]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is in the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = quality_model_from_labels(documents, read_table(spark, data_dir, "labels"))
    return with_quality_scores(documents, model).selectExpr(
        "doc_id", f"{_HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return standard_mix(read_table(spark, data_dir, "documents")).usage()


def deduped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within one word edit of an earlier line."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the count, positions and labels of exact base phrase matches."""
    base_spans = F.filter(
        "spans",
        lambda span: span["template"].isin(_BASE_PHRASES) & (span["similarity"] == 1),
    )
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn("base", base_spans)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "bigint(array_min(base.first_word)) AS first_word",
            "bigint(array_max(base.first_word)) AS last_word",
            "array_join(array_distinct(base.label), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark passages it contains."""
    return find_benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's pre-tokens and tokens using a SentencePiece vocabulary."""
    counted = with_token_counts(
        read_table(spark, data_dir, "documents"), read_vocabulary(model_path)
    )
    return counted.select("doc_id", "n_pre_tokens", "n_tokens")


def quality_model_from_labels(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model with non-holdout documents labelled 1 as positives and all documents as unlabelled."""
    trusted_ids = labels.filter((col("quality") == 1) & ~expr(_HOLDOUT_PREDICATE))
    return fit_quality_model(
        sample_trusted_documents(documents, trusted_ids), documents
    )


def standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with round-robin source weights 3, 1, 2, a 150% word budget and at most two epochs per source."""
    return plan_mix(documents, round_robin_weights(3, 1, 2), budget=1.5, max_repeats=2)
