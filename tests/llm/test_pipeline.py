"""Test the pipeline stages on a synthetic corpus with injected data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from skyledger.workspace import stored
from tests.builders import make_dataframe
from tests.llm.corpus import (
    generate_text,
    replace_tokens,
    with_conflicting_columns,
    words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Thank you for reading this page today."
CLEAN_DOC_IDS = range(200)
JUNK = range(300, 330)
COPY = 400
NEAR_COPY = 401
LEAK = 402
WITH_FOOTER = (403, 404)
LONG = 405


def write_tables(spark, data_dir, texts, trusted_ids, benchmark_items):
    rows = [
        (n, text, None, None if n is None else f"s{n % 3}", text and len(text) or 0)
        for n, text in texts
    ]
    with_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows)
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_dataframe(
        spark, "doc_id long, quality int", [(n, 1) for n in trusted_ids]
    ).write.parquet(f"{data_dir}/labels.parquet")
    make_dataframe(
        spark, "item_id long, text string", enumerate(benchmark_items)
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    benchmark_item = " ".join(words("item", 20)) + "."
    base_tokens = generate_text(0, 20).split()
    texts = [
        (0, " ".join(base_tokens)),
        *((n, generate_text(n, 4 + n % 20)) for n in CLEAN_DOC_IDS[1:]),
    ]
    texts += [(n, generate_text(n).upper().replace(" ", " ### ")) for n in JUNK]
    texts += [
        (COPY, texts[1][1]),
        (NEAR_COPY, " ".join(replace_tokens(base_tokens, 30, 90))),
        (LEAK, f"{generate_text(LEAK)} {benchmark_item}"),
    ]
    texts += [(n, f"{generate_text(n)}\n{FOOTER}") for n in WITH_FOOTER]
    texts += [
        (LONG, generate_text(LONG, 5000)),
        texts[2],
        (None, generate_text("nameless")),
        (500, None),
        (501, ""),
    ]
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        texts,
        [*CLEAN_DOC_IDS, None],
        [benchmark_item, None],
    )
    results = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = stored(stage(spark, list(results.values())[-1], data_dir), name)
    return results


def test_each_stage_removes_only_its_target_documents(outputs):
    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in list(outputs.values())[:-1]
    ]
    removed_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed_ids == [[*JUNK, 500, 501], [COPY], [2, NEAR_COPY], [LEAK]]


def test_stages_preserve_schema_and_keep_columns_consistent_with_text(outputs):
    assert all(
        df.dtypes == outputs["input"].dtypes for df in list(outputs.values())[:-1]
    )
    cleaned_df = outputs["benchmark_decontamination"]
    assert cleaned_df.filter("n_chars <> length(text) OR `row` <> 'mine'").isEmpty()
    assert [
        row.doc_id
        for row in cleaned_df.filter(cleaned_df.text.contains(FOOTER)).collect()
    ] == [WITH_FOOTER[0]]


def test_mix_upsamples_cleaned_word_count_by_50_percent(outputs):
    cleaned, mixed = (
        outputs[name].select("doc_id", "text").collect() for name in list(outputs)[-2:]
    )
    assert {row.doc_id for row in mixed} <= {row.doc_id for row in cleaned}
    n_cleaned_words, n_mixed_words = (
        sum(len(row.text.split()) for row in rows) for rows in (cleaned, mixed)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_cleaned_words, abs=2)


def test_line_deduplication_preserves_null_and_blank_texts(spark):
    blank_df = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "\n", "en", "a", 1)],
    )
    assert (
        sorted(corpus_pipeline.remove_repeated_lines(spark, blank_df, "").collect())
        == blank_df.collect()
    )


def test_empty_input_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
