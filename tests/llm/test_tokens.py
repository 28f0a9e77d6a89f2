import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from skyledger.llm import tokens
from skyledger.llm.tokens import (
    PieceMatcher,
    ScoreTrie,
    read_vocabulary,
    aggregate_token_counts,
    with_token_counts,
)
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

VOCABULARY = {
    " ": -2,
    "  ": -3,
    "a": -2,
    "b": -2,
    " a": -3,
    "ab": -4,
    "ba": -3,
    "abab": -9,
    " bab": -5,
    "aé": -30,
}


def best_count(text):
    """Return the reference token count by running Viterbi over the full text, without pre-tokenization or a trie."""
    text, best = f" {text}", [(0, 0)]
    for end in range(1, len(text) + 1):
        edges = [
            (start, -VOCABULARY[text[start:end]], 1)
            for start in range(end)
            if text[start:end] in VOCABULARY
        ]
        if text[end - 1] not in VOCABULARY:
            n_bytes = len(text[end - 1].encode())
            edges.append((end - 1, 40 * n_bytes, n_bytes))
        best.append(
            min(
                (best[start][0] + cost, best[start][1] + count)
                for start, cost, count in edges
            )
        )
    return best[-1][1]


def test_token_counts_match_full_text_viterbi(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabbb  é\n😀\0", k=rng.randint(1, 40)))
        for _ in range(400)
    ]
    counts_df = with_token_counts(documents(spark, texts), VOCABULARY)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), list(enumerate(map(best_count, texts)))
    )


def test_shared_prefix_is_scored_once():
    trie = ScoreTrie(
        pa.array([" bab", " baba", " ba", " bab"]), PieceMatcher(VOCABULARY)
    )
    assert trie.counts.tolist() == [1, 2, 2, 1]
    assert trie.n_nodes == 1 + len(" baba")


@pytest.mark.parametrize("count", [0, 10, 64, 1000])
def test_each_prefix_is_scored_once_regardless_of_trie_width(count):
    rng = random.Random(count)
    words = [
        "".join(rng.choices("aaabbbé😀", k=rng.randint(0, 30)))
        for _ in range(count // 2)
    ]
    words += [word + "ab" for word in words]
    trie = ScoreTrie(
        pa.array([f" {word}" for word in words], pa.string()), PieceMatcher(VOCABULARY)
    )
    assert trie.counts.tolist() == [best_count(word) for word in words]
    assert trie.n_nodes == 1 + len(
        {word[:length] for word in words for length in range(len(word) + 1)}
    )


def test_costs_do_not_overflow_with_many_long_pre_tokens():
    words = ["😀" * 1000 + "ab" * repeats for repeats in range(100)]
    trie = ScoreTrie(pa.array(words), PieceMatcher({"a": -1000, "b": -1000, "ab": -1}))
    assert trie.counts.tolist() == [4000 + repeats for repeats in range(100)]
    assert trie.forward.min() >= 0


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model"
)
def test_token_counts_approximate_sentencepiece(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_MODEL)
    text = generate_text(0, 200)
    count = (
        with_token_counts(documents(spark, [text]), read_vocabulary(path))
        .first()
        .n_tokens
    )
    assert count == pytest.approx(
        len(SentencePieceProcessor(model_file=path).encode(text)), rel=0.08
    )


def test_edge_cases(spark):
    cases = [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (None, " ", 1, 1),
        (3, "a a", 2, 2),
        (3, "a a", 2, 2),
    ]
    cases += [
        (4, "a" * 500_000, 1, 500_000),
        (5, "a " * 2_500_000 + "a", 2_500_001, 2_500_001),
    ]
    input_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    counts_df = with_token_counts(input_df, VOCABULARY).select(
        "doc_id", "n_pre_tokens", "n_tokens"
    )
    assert_same_rows(counts_df, [(doc_id, *counts) for doc_id, _, *counts in cases])
    totals_df = aggregate_token_counts(
        input_df.filter("doc_id IS NULL OR doc_id IN (1, 3)"), VOCABULARY, ["doc_id"]
    )
    assert_same_rows(totals_df, [(1, 1, 0, 0), (3, 2, 6, 4), (None, 1, 1, 1)])
    assert to_sorted_rows(with_token_counts(documents(spark, []), VOCABULARY)) == []
