"""The modified license notices in this module are synthetic test data."""

import random

import pytest

from skyledger.llm.license_notices import LICENSE_NOTICES
from skyledger.llm.licenses import find_license_spans, scan_licenses
from skyledger.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import documents, edit_distance, with_conflicting_columns, words


def test_finds_all_exact_matches_including_overlaps(spark):
    rng = random.Random(0)
    phrases = {"x": "a a a", "y": "a b a b", "z": "b a a b a b b a"}
    texts = [rng.choices("ab", k=60) for _ in range(30)]
    spans_df = find_license_spans(
        documents(spark, texts), {label: [phrase] for label, phrase in phrases.items()}
    )
    expected = [
        (doc_id, label, start)
        for doc_id, text in enumerate(texts)
        for label, phrase in phrases.items()
        for start in range(len(text))
        if " ".join(text[start:]).startswith(phrase)
    ]
    assert_same_rows(
        spans_df.filter("similarity = 1").select("doc_id", "label", "first_word"),
        expected,
    )


def test_insertions_and_deletions_merge_into_one_verified_span(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "-1"})
    rng = random.Random(1)
    notice = [f"w{i}" for i in range(40)]
    variants = []
    for n_edits in [1, 2, 3, 4, 12] * 8:
        variants.append(list(notice))
        for position in sorted(rng.sample(range(3, 37, 2), n_edits), reverse=True):
            variants[-1][position : position + 1] = rng.choice(
                [[], ["other"], ["extra", notice[position]]]
            )
    texts = [[*words(1, 5), *variant, *words(2, 5)] for variant in variants]
    similarities = [
        1 - edit_distance(variant, notice) / max(len(variant), 40)
        for variant in variants
    ]
    expected = [
        (n, 5, 4 + len(variants[n]), score)
        for n, score in enumerate(similarities)
        if score >= 0.85
    ]
    spans_df = find_license_spans(documents(spark, texts), {"own": [" ".join(notice)]})
    assert len(expected) == 32
    assert_same_rows(
        spans_df.select("doc_id", "first_word", "last_word", "similarity"), expected
    )


def test_edge_cases(spark):
    modified_notice = LICENSE_NOTICES["bsd"][1].replace(
        "are permitted", "are hereby permitted"
    )
    cases = [
        (1, None, 0, [], 0.0),
        (2, "", 0, [], 0.0),
        (
            3,
            "CC BY-NC; GNU Lesser General Public License",
            8,
            ["cc-by-nc", "lgpl"],
            1.0,
        ),
        (4, "cc_by\nnc", 3, ["cc-by-nc"], 1.0),
        (4, "cc_by\nnc", 3, ["cc-by-nc"], 1.0),
        (None, modified_notice, 22, ["bsd"], 21 / 22),
        (5, "under the MİT License, cc by ncé", 7, [], 0.0),
        (6, "word " * 200_000 + "under the MIT License", 200_004, ["mit"], 1.0),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    )
    assert_same_rows(
        scanned_df.drop("spans"), [(doc_id, *result) for doc_id, _, *result in cases]
    )


def test_empty_input_and_too_short_notice(spark):
    assert to_sorted_rows(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), {"mit": ["MIT License"]})
