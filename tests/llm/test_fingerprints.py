import pytest
from pyspark.sql.functions import array_repeat, lit

from skyledger.llm import fingerprints
from skyledger.llm.fingerprints import (
    fingerprint,
    from_hex,
    fingerprint_similarity,
    to_hex,
    update_fingerprint,
    with_fingerprints,
)
from tests.builders import make_dataframe
from tests.comparing import to_sorted_rows
from tests.llm.corpus import documents


def compute_fingerprints(spark, *texts):
    return [
        row.fingerprint
        for row in with_fingerprints(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def test_fingerprint_ignores_paragraph_order_but_not_content_or_duplicates(spark):
    texts = ["a\nb\nc", "c\n\nb\na\n", "a\nb", "a\nb\nc\nc", "a\nbc", "a\nb\nC"]
    base, reordered, *others = compute_fingerprints(spark, *texts)
    assert base == reordered and len({tuple(lanes) for lanes in (base, *others)}) == 5


def test_incremental_update_matches_recomputation_and_wraps_on_overflow(spark):
    updated = update_fingerprint(
        from_hex(to_hex(fingerprint(lit("a\nb\nb\nc")))), lit("d\ne"), lit("b\nc")
    )
    max_int_lanes = array_repeat(lit(2**31 - 1), fingerprints.NUM_LANES)
    round_trip = update_fingerprint(
        update_fingerprint(max_int_lanes, lit("x"), lit(None)), lit(""), lit("x")
    )
    checks = [updated == fingerprint(lit("a\nb\nd\ne")), round_trip == max_int_lanes]
    assert tuple(spark.range(1).select(checks).first()) == (True, True)


def test_similarity_approximates_paragraph_overlap(spark):
    def make_paragraphs(start):
        return "\n".join(map(str, range(start, start + 20)))

    pairs = [
        (make_paragraphs(0), make_paragraphs(offset)) for offset in (0, 2, 10, 20)
    ] + [("", None), ("", "a")]
    actual = (
        make_dataframe(spark, "a string, b string", pairs)
        .select(fingerprint_similarity(fingerprint("a"), fingerprint("b")))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [1, 0.9, 0.5, 0, 1, 0], abs=0.2
    ) and actual[0][0] == 1


def test_aggregated_fingerprint_matches_concatenated_text(spark):
    df = make_dataframe(
        spark,
        "lane string, text string",
        [("x", "a\nb"), ("x", "c"), ("x", "c"), (None, "d"), ("y", None)],
    )
    grouped = dict(fingerprints.aggregate_fingerprints(df, ["lane"]).collect())
    overall = fingerprints.aggregate_fingerprints(df).first().fingerprint
    expected = compute_fingerprints(spark, "c\na\nc\nb", "d", "", "a\nb\nc\nc\nd")
    assert [grouped["x"], grouped[None], grouped["y"], overall] == expected
    assert to_sorted_rows(fingerprints.aggregate_fingerprints(df.limit(0))) == []


def test_edge_cases(spark):
    texts = [None, "", "p", "p\n" * 65_536, "é" * 1_000_000, "é" * 1_000_001]
    null, empty, single, repeated, long, longer = compute_fingerprints(spark, *texts)
    assert (
        null == empty == [0] * fingerprints.NUM_LANES
        and repeated == [lane * 65_536 for lane in single]
        and long != longer
    )
    conflicting_df = documents(spark, [(None, "p"), (None, "p")]).withColumn(
        "fingerprint", lit("mine")
    )
    assert (
        to_sorted_rows(with_fingerprints(conflicting_df)) == [(None, "p", single)] * 2
    )
    assert to_sorted_rows(with_fingerprints(documents(spark, []))) == []
