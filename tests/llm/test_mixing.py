import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from skyledger.llm.mixing import plan_mix, round_robin_weights
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import with_conflicting_columns, words


def make_source_documents(spark, rows):
    return make_dataframe(spark, "doc_id long, source string, text string", rows)


@pytest.fixture(scope="module")
def rows():
    """Return document rows whose sources, in code point order, total 200, 6,000, 1,500, 3,000 and 1,300 words."""
    source_sizes = {"B": 200, "a": 6000, "b": 1500, "é": 3000, None: 1300}
    doc_specs = [
        (source, size)
        for source, total in source_sizes.items()
        for size in [3, 27, 70] * (total // 100)
    ]
    random.Random(0).shuffle(doc_specs)
    return [
        (doc_id, source, " \n".join(words(doc_id, size)))
        for doc_id, (source, size) in enumerate(doc_specs)
    ]


# With an 18,000-word budget and weights 3, 1, 2, 3, 1, every source except the second reaches its cap in turn.
TARGETS = {"B": 400, "a": 6000, "b": 3000, "é": 6000, None: 2600}


def test_excess_budget_of_capped_sources_is_redistributed_deterministically(
    spark, rows
):
    usage, rerun_usage = (
        to_sorted_rows(
            plan_mix(
                make_source_documents(spark, input_rows).repartition(n_partitions),
                round_robin_weights(3, 1, 2),
                1.5,
                block_words=64,
            ).usage()
        )
        for input_rows, n_partitions in ((rows, 1), (rows[::-1], 3))
    )
    assert usage == rerun_usage and len(usage) == len(rows)
    words_by_source = Counter()
    for _, size, _, target, n_sampled, source in usage:
        words_by_source[source] += n_sampled
        assert target == pytest.approx(TARGETS[source]) and n_sampled == size * (
            1 if source == "a" else 2
        )
    assert words_by_source == TARGETS


def test_mix_has_fixed_size_blocks_and_keeps_source_proportions_in_every_prefix(
    spark, rows
):
    input_df = make_source_documents(spark, rows)
    targets = {"B": 400, "a": 800, "b": 1600, "é": 2400, None: 800}
    chunks = sorted(
        plan_mix(input_df, round_robin_weights(3, 1, 2), 0.5, block_words=16)
        .texts(input_df)
        .collect()
    )
    blocks = defaultdict(list)
    texts = {doc_id: text for doc_id, _, text in rows}
    for chunk in chunks:
        assert chunk.position == sum(
            previous.n_words for previous in blocks[chunk.slot]
        )
        assert chunk.text in texts[chunk.doc_id]
        assert (
            chunk.text.split()
            == texts[chunk.doc_id].split()[chunk.first_word :][: chunk.n_words]
        )
        blocks[chunk.slot].append(chunk)
    block_counts = Counter()
    for count, block in enumerate(blocks.values(), 1):
        assert (
            sum(chunk.n_words for chunk in block) == 16
            and len({chunk.source for chunk in block}) == 1
        )
        block_counts[block[0].source] += 1
        assert all(
            abs(block_counts[source] - count * target / 6000) < 3
            for source, target in targets.items()
        )
    assert {source: 16 * count for source, count in block_counts.items()} == targets
    doc_ids = [chunk.doc_id for chunk in chunks if chunk.source == "a"]
    assert doc_ids != sorted(doc_ids)


def test_edge_cases(spark):
    input_rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "x y"),
        (3, "a", "x y"),
        (None, "a", "x\xa0y"),
        (4, "b", " "),
    ]
    input_rows += [(5, "c", "w " * 300_000), (6, "unwanted", "x y z")]
    weight = expr("IF(source = 'unwanted', NULL, sqrt(source_size))")
    usage_df = plan_mix(
        with_conflicting_columns(make_source_documents(spark, input_rows)),
        weight,
        budget=9,
    ).usage()
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 4),
        (3, 2, 4),
        (None, 1, 2),
        (4, 0, 0),
        (5, 300_000, 600_000),
        (6, 3, 0),
    ]
    assert_same_rows(usage_df.select("doc_id", "size", "taken"), expected)


def test_empty_input_and_invalid_parameters(spark):
    empty_df = make_source_documents(spark, [])
    mix = plan_mix(empty_df, round_robin_weights(1))
    assert to_sorted_rows(mix.usage()) == to_sorted_rows(mix.texts(empty_df)) == []
    with pytest.raises(ValueError):
        plan_mix(empty_df, round_robin_weights(1), block_words=0)
