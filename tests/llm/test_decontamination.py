import random

import pytest

from skyledger.llm import decontamination
from skyledger.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
)
from skyledger.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import documents, replace_tokens, with_conflicting_columns, words


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def find_contaminated_words(tokens, items):
    """Return (item id, position) for each word in a 13-gram that matches an item with at most 2 substitutions."""
    return {
        (item_id, start + offset)
        for item_id, item in enumerate(items)
        for start in range(len(tokens) - 12)
        for item_start in range(len(item) - 12)
        if sum(a != b for a, b in zip(tokens[start : start + 13], item[item_start:]))
        <= 2
        for offset in range(13)
    }


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_overlaps_match_brute_force_search(
    spark, configure, monkeypatch, large_benchmark
):
    if large_benchmark:
        configure({BROADCAST_LIMIT_SETTING: "-1"})
        monkeypatch.setattr(decontamination, "_MAX_TABLE_BITS", 8)
    rng = random.Random(0)
    items = [words(index, 13 + 6 * index) for index in range(5)]
    texts = []
    for index in range(120):
        passage = rng.choice(items)[rng.randint(0, 3) :]
        passage = replace_tokens(
            passage, *rng.sample(range(len(passage)), rng.randint(0, len(passage) // 3))
        )
        texts.append(
            words(f"a{index}", rng.randint(0, 9))
            + passage
            + words(f"b{index}", rng.randint(0, 9))
        )
    result_rows = sorted(
        find_benchmark_overlaps(
            documents(spark, texts), benchmark(spark, items)
        ).collect()
    )
    for row, text in zip(result_rows, texts, strict=True):
        expected = find_contaminated_words(text, items)
        assert {
            (item_id, position)
            for item_id, first, last in row.overlaps
            for position in range(first, last + 1)
        } == expected
        assert row.contaminated == bool(expected)
    assert 30 < sum(row.contaminated for row in result_rows) < 110


def test_handles_edge_case_rows(spark):
    item = words("item", 20)
    short_item = words("short", 8)
    benchmark_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, short_item),
            (3, "too few words"),
            (4, None),
            (5, ""),
        ],
    )
    cases = [
        (1, None, []),
        (2, "", []),
        (3, ", ".join(item).upper(), [1]),
        (3, ", ".join(item).upper(), [1]),
        (None, item, [1]),
        (None, "too few words", []),
        (4, ["so", *short_item], [None]),
        (5, replace_tokens(short_item, 0), []),
        (6, words(0, 300_000) + item, [1]),
        (7, item[:10], []),
        (8, item[10:], []),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases])
    ).coalesce(1)
    overlaps_df = find_benchmark_overlaps(
        input_df, with_conflicting_columns(benchmark_df)
    )
    assert_same_rows(
        overlaps_df.select("doc_id", "item_ids"),
        [(doc_id, item_ids) for doc_id, _, item_ids in cases],
    )
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert clean_df.dtypes == input_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id"),
        [(doc_id,) for doc_id, _, item_ids in cases if not item_ids],
    )


def test_handles_empty_tables(spark):
    assert (
        to_sorted_rows(
            find_benchmark_overlaps(
                documents(spark, []), benchmark(spark, [words(0, 20)])
            )
        )
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [words(0, 20)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_lossy_seed_masks(spark):
    assert SpacedSeeds().is_lossless()
    with pytest.raises(ValueError):
        find_benchmark_overlaps(
            documents(spark, []), benchmark(spark, []), SpacedSeeds(substitutions=3)
        )
