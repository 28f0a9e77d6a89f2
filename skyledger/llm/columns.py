"""Column expressions shared across operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    struct,
    translate,
    xxhash64,
)

# Java regexes define whitespace as the space character and code points 9 to 13.
WORD_PATTERN = r"\S+"


def document_key() -> Column:
    """Build the ``document`` key, which sorts by ID and is safe to join on even with null or duplicate IDs."""
    key = struct(isnull("doc_id"), "doc_id", xxhash64(null_to_empty("text")))
    # Match the type the key has when read back from a table, so joins need no cast and can reuse partitioning.
    return key.cast("struct<unnamed: boolean, doc_id: long, text_hash: long>").alias(
        "document"
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``document`` and ``text``. Call before exploding to hash each text once instead of per exploded row."""
    return documents.select(document_key(), "text")


def pack_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``document`` and pack the input columns into a ``row`` struct to avoid column name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def unpack_rows(packed_rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``output_columns``, overwriting any columns of the same name."""
    row = col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return packed_rows.select(row.alias("row")).select("row.*")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
