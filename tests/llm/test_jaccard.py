import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import jaccard
from skyledger.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from skyledger.llm.signatures import PartEnum
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import documents, replace_tokens, with_conflicting_columns, words


def shingle_sets(texts, width):
    return [
        {tuple(text[i : i + width]) for i in range(max(len(text) - width + 1, 1))}
        for text in texts
    ]


def brute_force_jaccard_groups(texts, width, threshold):
    sets, groups = shingle_sets(texts, width), list(range(len(texts)))
    for left, right in itertools.combinations(range(len(sets)), 2):
        if len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right]):
            low, high = sorted((groups[left], groups[right]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(sets[doc_id]), group, groups.count(group))
        for doc_id, group in enumerate(groups)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from(["0.5", "0.8", "0.9"]),
    st.integers(0),
    st.booleans(),
)
def test_sets_at_threshold_share_a_quorum_of_signatures(
    n_shared, split_ratio, threshold, seed, evenly_spaced
):
    scheme = PartEnum(3, Fraction(threshold))
    rng = np.random.default_rng(seed)
    n_unshared = int(n_shared / scheme.threshold) - n_shared
    shared, unshared = (
        rng.integers(0, 2**64, size, np.uint64) for size in (n_shared, n_unshared)
    )
    if evenly_spaced:
        unshared = rng.permutation(
            np.arange(n_unshared, dtype=np.uint64)
            * np.uint64((2**64 - 1) // (n_unshared + 1))
        )
    sets = [
        np.sort(np.concatenate([shared, part]))
        for part in np.split(unshared, [int(split_ratio * n_unshared)])
    ]
    shared_signatures = np.intersect1d(*map(scheme.signatures, sets))
    assert not n_unshared or len(shared_signatures) >= max(
        scheme.quorum(len(shingles)) for shingles in sets
    )


def generate_near_duplicates(seed):
    """Generate clusters of texts of varying lengths by applying small random edits to earlier cluster members."""
    rng, texts = random.Random(seed), []
    for cluster_id, length in enumerate([2, 12, 25, 64, 70, 130, 260]):
        members = [words(cluster_id, length) + words("footer", 8) * (cluster_id % 2)]
        for _ in range(40):
            text = list(rng.choice(members))
            for _ in range(rng.randint(0, 1 + length // 30)):
                position = rng.randrange(len(text))
                text[position : position + rng.randint(0, 2)] = rng.choices(
                    "abc", k=rng.randint(1, 2)
                )
            members.append(text)
        texts += members
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_near_duplicate_groups_match_brute_force(spark, width, threshold):
    texts = generate_near_duplicates(width)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), width, float(threshold)
    )
    assert_same_rows(
        groups_df, brute_force_jaccard_groups(texts, width, Fraction(threshold))
    )


def test_similar_pairs_match_brute_force_over_distinct_sets(spark):
    sets = shingle_sets(generate_near_duplicates(0), 3)
    representatives = [sets.index(shingles) for shingles in sets]
    pairs = itertools.combinations(sorted(set(representatives)), 2)
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    edges_df, members_df = find_similar_pairs(
        documents(spark, [*generate_near_duplicates(0), None]), 3, 0.75
    )
    assert_same_rows(edges_df, [edge for edge in expected if edge[2] >= 0.75])
    assert_same_rows(members_df, list(enumerate([*representatives, None])))


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    base = words(0, 150)
    rng = random.Random(1)
    comparison_counts = []
    texts = [
        [
            f"{doc_id}-{position}" if position in edited_positions else word
            for position, word in enumerate(base)
        ]
        for doc_id in range(900)
        for edited_positions in [rng.sample(range(3, 147, 3), 4 - doc_id % 4)]
    ]
    original_verified = jaccard._CandidateTables.verified

    def count_and_verify(candidates, pairs):
        comparison_counts.append(pairs.select("node", "partner").distinct().count())
        return original_verified(candidates, pairs)

    monkeypatch.setattr(jaccard._CandidateTables, "verified", count_and_verify)
    groups_df = find_near_duplicate_groups(
        documents(spark, [*texts, base]), 3, 0.9
    ).select("doc_id", "component_id")
    assert_same_rows(
        groups_df, [(n, 2 if n % 4 >= 2 or n == 900 else n) for n in range(901)]
    )
    assert sum(comparison_counts) < 15 * len(texts)


def test_edge_cases(spark):
    long_text = words(1, 200_000)
    nine_shingle_text = list("abcdefghijk")
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One  TWO"), (5, "one\x0btwo")]
    rows += [(6, "É"), (7, "é"), (8, "one\xa0two")]
    rows += [
        (9, long_text),
        (10, replace_tokens(long_text, 7)),
        (11, nine_shingle_text),
        (12, [*nine_shingle_text, "l"]),
        (13, nine_shingle_text[:-2]),
    ]
    rows += [
        (4, "One  TWO"),
        (4, "other text"),
        (None, "one two"),
        (None, "nameless"),
        (None, None),
    ]
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
    ]
    expected += [
        (11, 9, 11),
        (12, 10, 11),
        (13, 7, 13),
        (4, 1, 4),
        (4, 1, 4),
        (None, 1, 4),
    ]
    n_shingles = len(set(zip(long_text, long_text[1:], long_text[2:])))
    expected += [
        (9, n_shingles, 9),
        (10, n_shingles, 9),
        (None, 1, None),
        (None, 0, None),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), 3, 0.9
    )
    assert_same_rows(groups_df.drop("component_size"), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = words(2, 100)
    rows = [
        (5, text),
        *[(3, replace_tokens(text, 50))] * 2,
        (None, text),
        (7, None),
        (8, None),
        (None, "x"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "node"),
        [(doc_id, "mine") for doc_id in (3, 7, 8, None)],
    )


def test_empty_input_and_invalid_parameters(spark):
    assert to_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []
    with pytest.raises(ValueError):
        find_near_duplicate_groups(documents(spark, []), threshold=0)
