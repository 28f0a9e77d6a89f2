"""Helpers for building small synthetic text corpora."""

import random

from tests.builders import make_dataframe

VOCABULARY = [
    prefix + suffix
    for prefix in ("ba", "de", "ki", "lo", "mu", "sha", "tré", "")
    for suffix in "aeioulmnrst"
]
VOCABULARY += [
    prefix + suffix for prefix in VOCABULARY[:40] for suffix in VOCABULARY[40:70]
]

# Input column names that could collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = "document row node size line number words score slot rule features seed suffix verdict n_tokens".split()


def words(seed, count):
    return random.Random(seed).choices(VOCABULARY, k=count)


def generate_text(seed, num_sentences=8):
    rng = random.Random(seed)
    sentences = [
        " ".join(rng.choices(VOCABULARY, k=rng.randint(6, 16))).capitalize() + "."
        for _ in range(num_sentences)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def replace_tokens(tokens, *positions):
    return [
        f"new{position}x{len(positions)}" if position in positions else token
        for position, token in enumerate(tokens)
    ]


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` pairs or from texts, which get their zero-based index as id."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return make_dataframe(spark, "doc_id long, text string", text_rows)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "odd.name")]
    )


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_token in enumerate(source, 1):
        diagonal, costs[0] = costs[0], row
        for column, target_token in enumerate(target, 1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (source_token != target_token),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]
