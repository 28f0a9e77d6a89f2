"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns. See each stage's underlying operator for how it handles
null or empty text, null or duplicate IDs, and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.lines import deduplicate_lines
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.queries import quality_model_from_labels, standard_mix
from skyledger.llm.tables import read_table
from skyledger.session import build_session
from skyledger.workspace import stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or that contain no words."""
    return drop_low_quality(
        docs, quality_model_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all their lines.

    ``n_chars`` is recomputed from the new text. Documents that had no lines to begin with are kept.
    """
    deduped = deduplicate_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return (
        deduped.filter("n_removed < n_lines OR n_lines = 0")
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks in the training mix; ``slot`` and ``position`` define the training order."""
    return standard_mix(docs).texts(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mix."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
