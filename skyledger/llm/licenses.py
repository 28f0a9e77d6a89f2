"""Exact and fuzzy license notice detection using FASTA-style diagonal voting.

Hashed word trigrams from each text are joined to those of the templates. Each hit votes for a
diagonal: the position at which the template would start. Inserting or deleting a word shifts later
votes to an adjacent diagonal, so neighbouring diagonals are merged. Spans with enough votes are then
scored against their template by word-level edit distance.
"""

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    lag,
    levenshtein,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from skyledger.functions.arrays import bind_once
from skyledger.llm.columns import (
    ascii_lower,
    document_key,
    select_keyed_texts,
    null_to_empty,
)
from skyledger.llm.license_notices import LICENSE_NOTICES
from skyledger.operators.joins import broadcast_if_small, skew_safe_join
from skyledger.workspace import stored

NGRAM_SIZE = 3
# Maximum gap between consecutive diagonals that are merged into one span.
_MAX_DIAGONAL_DRIFT = 4
# ASCII letters, digits and all non-ASCII characters.
_WORD_PATTERN = "[0-9A-Za-z\x80-\U0010ffff]+"


def find_license_spans(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return a row per match: ``doc_id``, ``label``, ``template``, ``first_word``, ``last_word``, ``similarity``.

    Text is split on non-alphanumeric ASCII characters and ASCII-lowercased, and word positions are
    zero-based. ``template`` is the notice normalized the same way. Similarity is 1 minus the ratio of
    word-level edit distance to the longer length. All exact matches are found, including overlapping
    ones. A fuzzy match needs an intact word trigram and is dropped if a better match overlaps it. Null
    and empty texts produce no spans, and rows with the same id and text are deduplicated.
    """
    return _spans(documents, notices, min_similarity).select(
        "document.doc_id", "span.*"
    )


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans``, sorted ``labels`` and ``score`` for each input row.

    Spans are matched as in ``find_license_spans``. The score is the highest similarity, or 0 if there
    are no spans. Duplicate rows get the same result.
    """
    document_spans = (
        _spans(documents, notices, min_similarity)
        .groupBy("document")
        .agg(collect_list("span").alias("spans"))
    )
    n_words = regexp_count(null_to_empty("text"), lit(_WORD_PATTERN)).cast("long")
    word_counts = documents.select(document_key(), n_words.alias("n_words"))
    spans = sort_array(coalesce("spans", array()))
    return word_counts.join(document_spans.hint("merge"), "document", "left").select(
        "document.doc_id",
        "n_words",
        spans.alias("spans"),
        array_distinct(spans["label"]).alias("labels"),
        coalesce(array_max(spans["similarity"]), lit(0.0)).alias("score"),
    )


def _spans(
    documents: DataFrame, notices: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    templates = _build_templates(documents.sparkSession, notices)
    candidates = stored(
        _merge_diagonals(_count_diagonal_votes(documents, templates), min_similarity),
        "license-candidates",
    )
    spans = _score_candidates(documents, candidates, templates).filter(
        col("similarity") >= min_similarity
    )

    span_window = Window.partitionBy("document").orderBy(
        "first_word", "last_word", "template_id"
    )
    max_previous_end = F.max("last_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", col("first_word") > max_previous_end)
        .withColumn("passage", count_if("apart").over(span_window))
        .withColumn(
            "best", F.max("similarity").over(Window.partitionBy("document", "passage"))
        )
        .filter("similarity = best")
        .select(
            "document",
            struct("label", "template", "first_word", "last_word", "similarity").alias(
                "span"
            ),
        )
        .distinct()
    )


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Tokenize each notice into ``words``, with an ``alphabet`` of one character per word plus one for unknown words."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    rows = []
    for label, notice_texts in notices.items():
        for notice_text in notice_texts:
            words = re.findall(_WORD_PATTERN, notice_text.translate(lowercase_table))
            if len(words) < NGRAM_SIZE:
                raise ValueError(
                    f"A notice needs at least {NGRAM_SIZE} words: {notice_text!r}"
                )
            alphabet = "".join(chr(0x10000 + index) for index in range(len(words) + 1))
            rows.append((len(rows), label, " ".join(words), words, alphabet))
    schema = "template_id int, label string, template string, words array<string>, alphabet string"
    return stored(spark.createDataFrame(rows, schema).coalesce(1), "license-templates")


def _count_diagonal_votes(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Count ``votes`` per document, template and ``diagonal``, and record the first and last hit positions."""
    template_ngrams = templates.select(
        "template_id",
        size("words").alias("length"),
        _explode_ngrams(col("words"), "offset"),
    )
    document_ngrams = select_keyed_texts(documents).select(
        "document", _explode_ngrams(_tokenize(), "position")
    )
    hits = skew_safe_join(
        *(
            df.withColumn("gram", xxhash64("gram"))
            for df in (document_ngrams, template_ngrams)
        ),
        ["gram"],
    )
    return hits.groupBy(
        "document", "template_id", "length", expr("position - offset AS diagonal")
    ).agg(
        size(collect_set("offset")).alias("votes"),
        F.min("position").alias("first_hit"),
        F.max("position").alias("last_hit"),
    )


def _merge_diagonals(diagonals: DataFrame, min_similarity: float) -> DataFrame:
    """Merge neighbouring diagonals into spans and keep those with enough votes. Exact matches are never merged."""
    diagonal_window = Window.partitionBy("document", "template_id", "length").orderBy(
        "diagonal"
    )
    ngram_count = col("length") - NGRAM_SIZE + 1
    is_exact_match = col("votes") == ngram_count
    drift = col("diagonal") - lag("diagonal").over(diagonal_window)
    starts_new_band = (
        is_exact_match
        | lag(is_exact_match).over(diagonal_window)
        | (drift > _MAX_DIAGONAL_DRIFT)
    )
    # Each edit loses up to NGRAM_SIZE votes, one for each n-gram it affects.
    max_edits = floor(col("length") * (1 - min_similarity) / min_similarity + 1e-9)
    return (
        diagonals.withColumn("apart", starts_new_band)
        .withColumn("band", count_if("apart").over(diagonal_window))
        .groupBy("document", "template_id", "length", "band")
        .agg(
            F.sum("votes").alias("votes"),
            expr(
                "greatest(min_by(diagonal, struct(first_hit, diagonal)), 0) AS first_word"
            ),
            expr("max_by(diagonal, struct(last_hit, diagonal)) + length AS end_word"),
        )
        .filter(
            (col("votes") >= ngram_count - NGRAM_SIZE * max_edits)
            & expr("end_word > first_word")
        )
        .select("document", "template_id", "first_word", "end_word")
    )


def _score_candidates(
    documents: DataFrame, candidates: DataFrame, templates: DataFrame
) -> DataFrame:
    """Compute each candidate's ``similarity``, encoding words as characters so Spark's ``levenshtein`` applies."""
    document_candidates = candidates.groupBy("document").agg(
        collect_list(struct(candidates.columns[1:])).alias("wanted")
    )

    def add_span_words(words: Column, span: Column) -> Column:
        return span.withField(
            "found",
            F.slice(
                words, span["first_word"] + 1, span["end_word"] - span["first_word"]
            ),
        )

    def encode_words(column_name: str) -> Column:
        chars = transform(
            column_name,
            lambda word: substr("alphabet", array_position("words", word) + 1, lit(1)),
        )
        return array_join(chars, "")

    texts = select_keyed_texts(documents).join(
        broadcast_if_small(document_candidates), "document"
    )
    spans_with_words = bind_once(
        _tokenize(),
        lambda words: transform("wanted", lambda span: add_span_words(words, span)),
    )
    passages = stored(
        texts.select("document", inline(spans_with_words)), "license-passages"
    )
    max_length = greatest(size("found"), size("words"))
    return skew_safe_join(passages, templates, ["template_id"]).withColumns(
        {
            "last_word": col("first_word") + size("found") - 1,
            "similarity": (
                max_length - levenshtein(encode_words("found"), encode_words("words"))
            )
            / max_length,
        }
    )


def _tokenize() -> Column:
    return regexp_extract_all(ascii_lower(null_to_empty("text")), lit(_WORD_PATTERN), 0)


def _explode_ngrams(words: Column, position_alias: str) -> Column:
    """Explode ``words`` into one row per n-gram, with its start position and its words as ``gram``."""

    def build_ngrams(words: Column) -> Column:
        count = greatest(size(words) - NGRAM_SIZE + 1, lit(0))
        return arrays_zip(
            *[F.slice(words, offset + 1, count) for offset in range(NGRAM_SIZE)]
        )

    return posexplode(bind_once(words, build_ngrams)).alias(position_alias, "gram")
