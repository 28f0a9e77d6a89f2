import random

import pytest

from skyledger.llm.lines import deduplicate_lines
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    documents,
    edit_distance,
    replace_tokens,
    with_conflicting_columns,
    words,
)


def brute_force_dedupe_lines(texts, max_edits, min_words):
    seen_lines = []

    def should_keep(line):
        is_duplicate = any(
            line == seen_line
            or abs(len(line) - len(seen_line)) <= 1
            and min(len(line), len(seen_line)) >= min_words
            and edit_distance(line, seen_line) <= max_edits
            for seen_line in seen_lines
        )
        seen_lines.append(line)
        return not line or not is_duplicate

    return [
        (n, "\n".join(line for line in text.split("\n") if should_keep(line.split())))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("max_edits", "min_words"), [(1, 6), (1, 2), (0, 6)])
def test_line_deduplication_matches_brute_force(spark, max_edits, min_words):
    rng = random.Random(min_words)
    lines = [
        rng.choices("abc", k=length) for length in (0, 1, 2, 5, 6, 7, 8, 15, 16, 17, 32)
    ]
    for _ in range(400):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(line))
            line[position : position + rng.randint(0, 1)] = rng.choices(
                "abcd", k=rng.randint(0, 1)
            )
        lines.append(line)
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]
    deduped_df = deduplicate_lines(documents(spark, texts), max_edits, min_words)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        brute_force_dedupe_lines(texts, max_edits, min_words),
    )


def test_edge_cases(spark):
    long_line = words(0, 100_000)
    many_lines = "\n".join(map(str, range(30_000)))
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, "a b\n\n \na  b\r\nA b", "a b\n\n \nA b", 3, 1),
        (4, "a b", "", 1, 1),
        (5, "twice", "twice", 1, 0),
        (5, "twice", "twice", 1, 0),
        (None, "twice\nlast", "last", 2, 1),
        (6, " ".join(long_line), " ".join(long_line), 1, 0),
        (7, " ".join(replace_tokens(long_line, 77_777)), "", 1, 1),
        (8, f"{many_lines}\n{many_lines}", many_lines, 60_000, 30_000),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases])
    ).selectExpr("*", "'mine' AS n_lines")
    deduped_df = deduplicate_lines(input_df)
    assert deduped_df.columns == [*input_df.columns, "n_removed"]
    expected = [(doc_id, *result, "mine") for doc_id, _, *result in cases]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed", "row"), expected
    )


def test_empty_input_and_invalid_parameters(spark):
    assert to_sorted_rows(deduplicate_lines(documents(spark, []))) == []
    with pytest.raises(ValueError):
        deduplicate_lines(documents(spark, []), max_edits=2)
