"""A quality classifier trained by positive-unlabelled (PU) learning on trusted and unlabelled documents.

The class prior, the fraction of positives in the unlabelled data, comes from best bin estimation with
a positive-versus-unlabelled classifier (Garg et al., "Mixture Proportion Estimation and PU Learning").
Given that prior, the model minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator". The features are language-agnostic document statistics and
the presence of discriminative words, which are far more frequent in one sample than in the other.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    make_valid_utf8,
    regexp_extract_all,
    sqrt,
    xxhash64,
)

from skyledger.llm.batches import Words, hash_ngrams, to_list_array, map_text_batches
from skyledger.llm.columns import WORD_PATTERN, document_key, null_to_empty
from skyledger.workspace import stored

SAMPLE_SIZE = 10_000

# Each pattern defines one feature: the fraction of a text's words that match it.
_WORD_SHAPE_PATTERNS = {
    "plain": r"^\p{Ll}+[,.;:]?$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}\p{Lu}",
    "short": r"^.{1,3}$",
    "very long": r"^.{20}",
    "with a digit": r"\p{N}",
    "with a symbol": r"[#$%&*+<=>@\\^_`{|}~\x{FFFD}]",
    "without a letter": r"^\P{L}+$",
    "with a run of consonants": r"[bcdfgjklmpqvwxz]{4}",
    "ending a sentence": r"[.!?]$",
    "ending a clause": r"[,;:]$",
}
_N_FEATURES = len(_WORD_SHAPE_PATTERNS) + 9
# Discriminative words: the minimum z-score of the document frequency difference, and the maximum number kept.
_TELLING_ERRORS, _TELLING_WORDS = 4.5, 1000
_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 400, 0.1, 2e-3


class QualityModel(NamedTuple):
    """A linear model over feature deviations from their typical ranges; ``prior`` is the positive class prior.

    ``centres`` and ``spreads`` have one row for the positive sample and one for the unlabelled sample.
    """

    telling_words: Mapping[str, float]
    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 (worst) to 1 (best). Null texts and texts without words score 0."""
        return map_text_batches(text, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        deviations = _compute_deviations(
            _extract_features(texts, self.telling_words), self.centres, self.spreads
        )
        has_words = pc.not_equal(pc.ascii_trim_whitespace(texts), "")
        return pc.if_else(
            has_words, _sigmoid((deviations * self.weights).sum(axis=1)), 0.0
        )


def sample_trusted_documents(
    documents: DataFrame, trusted_ids: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the documents for up to ``sample_size`` hash-sampled ``doc_id`` values, without shuffling the texts."""
    sampled_ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    return documents.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    prior: float | None = None,
) -> QualityModel:
    """Fit the model on at most ``sample_size`` documents per table. The ``prior`` is estimated unless given.

    IDs are used only for sampling, and training is deterministic. If either table is empty, every text
    with words scores 0.5.
    """
    samples = [
        _sample_documents(documents, sample_size)
        for documents in (positives, unlabelled)
    ]
    word_log_ratios = _compute_word_log_ratios(*samples)
    x_positive, x_unlabelled = (
        _build_feature_matrix(sample, word_log_ratios) for sample in samples
    )
    if not len(x_positive) or not len(x_unlabelled):
        return QualityModel(
            {}, *np.ones((2, 2, _N_FEATURES)), weights=np.zeros(1), prior=1.0
        )
    # The unlabelled sample is a mixture, so use medians to capture the majority's typical range.
    centres = np.array([x_positive.mean(axis=0), np.median(x_unlabelled, axis=0)])
    spreads = (
        np.array(
            [
                x_positive.std(axis=0),
                2 * np.median(np.abs(x_unlabelled - centres[1]), axis=0),
            ]
        )
        + 0.02
    )
    x_positive = _compute_deviations(x_positive, centres, spreads)
    x_unlabelled = _compute_deviations(x_unlabelled, centres, spreads)
    prior = _estimate_prior(x_positive, x_unlabelled) if prior is None else prior
    return QualityModel(
        word_log_ratios,
        centres,
        spreads,
        _minimise_non_negative_risk(x_positive, x_unlabelled, prior),
        prior,
    )


def with_quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least 0.5). Identical texts get identical scores."""
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that score at least 0.5, preserving all columns."""
    return documents.filter(model.score("text") >= 0.5)


def _sample_documents(documents: DataFrame, sample_size: int) -> DataFrame:
    sampling_key = xxhash64(document_key()) / 2.0**64 + 0.5
    candidates = documents.select(
        sampling_key.alias("draw"), make_valid_utf8(null_to_empty("text")).alias("text")
    )
    candidates = candidates.filter(col("draw") * documents.count() <= sample_size)
    sample = stored(candidates, "quality-sample")
    cutoff = (
        sample.select("draw")
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    # Duplicate rows have the same sampling key and are counted once.
    return sample.filter(col("draw") <= lit(cutoff)).distinct()


def _compute_word_log_ratios(
    positives: DataFrame, unlabelled: DataFrame
) -> dict[str, float]:
    """Map each discriminative word to the log ratio of its positive and unlabelled document frequencies."""
    sizes = [max(sample.count(), 1) for sample in (positives, unlabelled)]
    combined = positives.withColumn("trusted", lit(1)).union(
        unlabelled.withColumn("trusted", lit(0))
    )
    words = combined.select(
        "trusted",
        explode(array_distinct(regexp_extract_all("text", lit(WORD_PATTERN), 0))),
    )
    positive_freq = F.sum("trusted") / sizes[0]
    unlabelled_freq = F.sum(1 - col("trusted")) / sizes[1]
    standard_error = sqrt((count("*") + 5) / sum(sizes) * (1 / sizes[0] + 1 / sizes[1]))
    word_stats = words.groupBy("col").agg(
        log((positive_freq + 0.01) / (unlabelled_freq + 0.01)),
        (F.abs(positive_freq - unlabelled_freq) / standard_error).alias("errors"),
    )
    top_words = (
        word_stats.filter(col("errors") >= _TELLING_ERRORS)
        .orderBy(desc("errors"), "col")
        .limit(_TELLING_WORDS)
    )
    return {word: log_ratio for word, log_ratio, _ in top_words.collect()}


def _build_feature_matrix(
    sample: DataFrame, word_log_ratios: Mapping[str, float]
) -> np.ndarray:
    def featurise_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _extract_features(texts, word_log_ratios).ravel(),
            [_N_FEATURES] * len(texts),
        )

    vectors = (
        sample.select(map_text_batches("text", featurise_batch, "array<double>"))
        .toArrow()
        .column(0)
    )
    matrix = pc.list_flatten(vectors).to_numpy().reshape(-1, _N_FEATURES)
    return matrix[np.lexsort(matrix.T)]


def _extract_features(
    texts: pa.Array, word_log_ratios: Mapping[str, float]
) -> np.ndarray:
    words = Words.of(texts)
    hashes, counts = words.hashes(), words.counts()

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            words.owners[: len(values)], values, len(texts)
        ) / np.maximum(counts, 1)

    def average_word_values(vocabulary_values: pa.Array) -> np.ndarray:
        return mean_per_text(
            vocabulary_values.to_numpy(zero_copy_only=False)[words.codes]
        )

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        ngrams = hash_ngrams(hashes, range(n))
        text_indices = words.owners[: len(ngrams)]
        valid_indices = np.flatnonzero(text_indices == words.owners[n - 1 :])
        is_duplicate = np.zeros(len(ngrams), bool)
        is_duplicate[valid_indices] = True
        is_duplicate[
            valid_indices[
                np.unique(
                    (ngrams + text_indices.astype(np.uint64))[valid_indices],
                    return_index=True,
                )[1]
            ]
        ] = False
        return mean_per_text(is_duplicate)

    ratio_indices = (
        pc.index_in(words.vocabulary, pa.array(list(word_log_ratios), pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    log_ratios = np.array([*word_log_ratios.values(), 0])[ratio_indices][words.codes]

    def max_per_text(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, words.owners, values)
        return maxima

    return np.column_stack(
        [
            max_per_text(log_ratios),
            max_per_text(-log_ratios),
            *(
                average_word_values(pc.match_substring_regex(words.vocabulary, pattern))
                for pattern in _WORD_SHAPE_PATTERNS.values()
            ),
            np.log1p(average_word_values(pc.utf8_length(words.vocabulary))),
            # Length is informative only for short texts: all long texts get nearly the same value.
            1 / np.sqrt(counts + 1),
            pc.count_substring(texts, "\n").to_numpy() / (counts + 1),
            mean_per_text((np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)),
            # The Heaps' law exponent, which, unlike the type-token ratio, is nearly independent of text length.
            np.log(counts * (1 - duplicate_ngram_fraction(1)) + 2) / np.log(counts + 2),
            duplicate_ngram_fraction(3),
            duplicate_ngram_fraction(8),
        ]
    )


def _compute_deviations(
    features: np.ndarray, centres: np.ndarray, spreads: np.ndarray
) -> np.ndarray:
    """Return each feature's log-scaled deviation above and below each typical range, plus an intercept column."""
    standardised = np.hstack(
        [(features - centre) / spread for centre, spread in zip(centres, spreads)]
    )
    deviations = np.log1p(np.maximum(np.hstack([standardised, -standardised]) - 2, 0))
    return np.column_stack([deviations, np.ones(len(features))])


def _estimate_prior(x_positive: np.ndarray, x_unlabelled: np.ndarray) -> float:
    """Estimate the class prior as the ratio of the samples' pass rates at a threshold that negatives do not reach."""

    def logistic_gradient(weights: np.ndarray) -> np.ndarray:
        return _sigmoid(x_unlabelled @ weights) @ x_unlabelled / len(
            x_unlabelled
        ) - _sigmoid(-x_positive @ weights) @ x_positive / len(x_positive)

    weights = _minimise_adam(logistic_gradient, x_positive.shape[1])
    thresholds = np.quantile(
        x_positive @ weights, np.linspace(0, 0.9, 181), method="lower"
    )
    positive_rate, unlabelled_rate = (
        ((x @ weights)[:, None] >= thresholds - 1e-9).mean(axis=0)
        for x in (x_positive, x_unlabelled)
    )
    sampling_error = np.sqrt(1 / len(x_positive)) + np.sqrt(1 / len(x_unlabelled))
    best_bin = np.argmin((unlabelled_rate + sampling_error) / positive_rate)
    return float(min(unlabelled_rate[best_bin] / positive_rate[best_bin], 1))


def _minimise_non_negative_risk(
    x_positive: np.ndarray, x_unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss.

    The risk is the fraction of false negatives plus the fraction of false positives. The latter is the
    unlabelled acceptance rate minus the prior-weighted positive acceptance rate. A negative estimate
    indicates overfitting, so the gradient step then pushes it back up.
    """

    def acceptance_rate_and_gradient(
        x: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = _sigmoid(x @ weights)
        return scores.mean(), (scores * (1 - scores)) @ x / len(x)

    def risk_gradient(weights: np.ndarray) -> np.ndarray:
        (positive_rate, positive_grad), (unlabelled_rate, unlabelled_grad) = (
            acceptance_rate_and_gradient(x_positive, weights),
            acceptance_rate_and_gradient(x_unlabelled, weights),
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        return (
            negative_grad - prior * positive_grad
            if unlabelled_rate >= prior * positive_rate
            else -negative_grad
        )

    return _minimise_adam(risk_gradient, x_positive.shape[1])


def _minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_weights: int
) -> np.ndarray:
    """Run Adam with linear learning rate decay, and weight decay on all but the intercept (the last weight)."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + _WEIGHT_DECAY * np.append(weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
