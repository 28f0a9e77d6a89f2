"""The corrupted texts in this module are synthetic test data."""

import pytest

from skyledger.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    sample_trusted_documents,
    with_quality_scores,
)
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:3] * 30),
]


@pytest.fixture(scope="module")
def web(spark):
    """Return a corpus in which 30% of the documents (IDs ending in 0, 1 or 2) are corrupted."""
    texts = [generate_text(doc_id, 3 + doc_id % 17) for doc_id in range(1500)]
    return documents(
        spark,
        [
            TEXT_CORRUPTIONS[n % 10](text) if n % 10 < 3 else text
            for n, text in enumerate(texts)
        ],
    )


@pytest.fixture(scope="module")
def trusted(spark):
    return documents(
        spark,
        [generate_text(f"trusted {doc_id}", 3 + doc_id % 17) for doc_id in range(400)],
    )


@pytest.fixture(scope="module")
def model(trusted, web):
    return fit_quality_model(trusted, web.filter("doc_id < 1000"))


def test_recovers_prior_and_held_out_labels_without_labelled_negatives(model, web):
    assert model.prior == pytest.approx(0.7, abs=0.06)
    held_out_df = with_quality_scores(web.filter("doc_id >= 1000"), model)
    assert held_out_df.filter("predicted <> int(doc_id % 10 >= 3)").count() <= 5


def test_model_fit_on_bounded_sample_is_independent_of_partitioning(trusted, web):
    baseline_model, repartitioned_model = (
        fit_quality_model(trusted.repartition(n), web.repartition(n), sample_size=300)
        for n in (1, 3)
    )
    assert baseline_model.weights.tolist() == repartitioned_model.weights.tolist()
    assert sample_trusted_documents(web, web, sample_size=7).count() == 7


def test_drops_no_rows_from_clean_corpus(trusted, web):
    clean_df = web.filter("doc_id % 10 >= 3")
    assert (
        drop_low_quality(clean_df, fit_quality_model(trusted, clean_df)).count()
        == clean_df.count()
    )


@pytest.mark.parametrize(
    "is_good", ["doc_id % 10 < 3", "doc_id % 7 < 3"], ids=["shape", "wording"]
)
def test_learns_quality_criteria_from_trusted_documents(web, is_good):
    tagged_df = web.selectExpr(
        "doc_id", "IF(doc_id % 7 < 3, text || ' cited', text || ' heard') AS text"
    )
    train_df = tagged_df.filter("doc_id < 1000")
    held_out_df = with_quality_scores(
        tagged_df.filter("doc_id >= 1000"),
        fit_quality_model(train_df.filter(is_good), train_df),
    )
    assert held_out_df.filter(f"predicted <> int({is_good})").count() <= 10


def test_edge_cases(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (4, generate_text(2, 20_000)),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    scores = [
        row.score
        for row in with_quality_scores(input_df, model).select("score").collect()
    ]
    assert (
        scores[0] == scores[1] == 0
        and scores[2] == scores[3] == scores[4]
        and min(scores[2:]) > 0.5
    )
    assert all(0 <= score <= 1 for score in scores)
    assert (
        drop_low_quality(input_df, fit_quality_model(input_df, input_df)).dtypes
        == input_df.dtypes
    )


def test_empty_input(spark, model, web):
    empty_df = documents(spark, [])
    assert to_sorted_rows(with_quality_scores(empty_df, model)) == []
    untrained_scores_df = with_quality_scores(web, fit_quality_model(empty_df, web))
    assert_same_rows(
        untrained_scores_df.select("score", "predicted").distinct(), [(0.5, 1)]
    )
