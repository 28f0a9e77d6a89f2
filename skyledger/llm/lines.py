"""Removal of repeated and nearly repeated lines by a deletion-neighbourhood join, in SQL functions only.

Two lines are one word edit apart if deleting a word of one gives the other, or if deleting the word
at the same place in both makes them equal. So each line emits the hash of itself and of all its
one-word deletions, and lines with an equal variant are joined. A line meets only the earliest holder
of a variant, never all of them, and goes once the edit distance between the two is verified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from skyledger.functions.arrays import bind_once
from skyledger.llm.columns import (
    WORD_PATTERN,
    pack_keyed_rows,
    select_keyed_texts,
    unpack_rows,
)
from skyledger.operators.joins import salted_join, prune_singleton_keys
from skyledger.workspace import stored

# Beside the places 0, 1, 2 and so on, a variant's deleted word may be none, or any.
_NO_WORD, _ANY_WORD = -1, -2


def deduplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 6
) -> DataFrame:
    """The documents with ``text`` cleared of lines that repeat an earlier one, plus ``n_lines`` and ``n_removed``.

    Lines end at line feeds, are compared as sequences of words, and are ordered by document id and
    line number. A line goes if any earlier line, kept or not, is within ``max_edits`` (0 or 1) word
    insertions, deletions or substitutions. Lines of fewer than ``min_words`` words must be equal.
    Blank lines stay and are not counted, and a null text stays null. Rows that are equal in id and
    text count as one document and get the same result.
    """
    if max_edits not in (0, 1) or min_words < 2:
        raise ValueError("max_edits must be 0 or 1, and min_words at least 2")
    firsts = _get_first_occurrences(documents, min_words)
    kept = firsts.select("line")
    if max_edits:
        kept = kept.join(
            _find_near_duplicate_lines(_find_candidate_lines(documents, firsts)).hint(
                "merge"
            ),
            "line",
            "left_anti",
        )
    rows = pack_keyed_rows(documents).join(
        _collect_line_numbers(kept).hint("merge"), "document", "left"
    )

    def cleared(lines: Column) -> Column:
        numbers = coalesce("numbers", array())
        blank = array_compact(
            transform(
                lines, lambda line, number: when(~line.rlike(WORD_PATTERN), number)
            )
        )
        text = array_join(
            transform(sort_array(concat(numbers, blank)), lambda number: lines[number]),
            "\n",
        )
        n_lines = zeroifnull(
            array_size(F.filter(lines, lambda line: line.rlike(WORD_PATTERN)))
        ).cast("long")
        return struct(
            text.alias("text"),
            n_lines.alias("n_lines"),
            array_size(numbers).alias("n_kept"),
        )

    rows = rows.withColumn("lines", split("row.text", "\n"))
    rows = rows.select("row", inline(transform(array("lines"), cleared)))
    return unpack_rows(
        rows,
        text=col("text"),
        n_lines=col("n_lines"),
        n_removed=expr("n_lines - n_kept"),
    )


def _get_first_occurrences(documents: DataFrame, min_words: int) -> DataFrame:
    """The earliest ``line`` of each sequence of words, told apart by 128 bits of hash, with its ``anchors``."""
    lines = select_keyed_texts(documents).select(
        "document", posexplode(transform(split("text", "\n"), _tokenize))
    )
    described = (
        lines.toDF("document", "number", "words")
        .filter("size(words) > 0")
        .select(
            struct("document", "number").alias("line"),
            xxhash64("words").alias("hash"),
            xxhash64(F.size("words"), "words").alias("second_hash"),
            _anchor_hashes(col("words"), min_words).alias("anchors"),
        )
    )
    firsts = described.groupBy("hash", "second_hash").agg(
        F.min(struct("line", "anchors")).alias("first")
    )
    return stored(firsts.select("first.*"), "first-lines")


def _anchor_hashes(words: Column, min_words: int) -> Column:
    """Hashes of about the first and last half of a line. One edit leaves one of the two as it is.

    The length of a half is that for the shorter line of a pair, which may be this one or its partner.
    """
    size = F.size(words)
    halves = [
        greatest(lit(min_words // 2), shiftright(shorter, 3) * 4)
        for shorter in (size, size - 1)
    ]
    own, partners = (
        array(
            xxhash64(F.slice(words, 1, half)),
            xxhash64(half, F.slice(words, -half, half)),
        )
        for half in halves
    )
    return when(
        size >= min_words,
        when(halves[0] == halves[1], own).otherwise(concat(own, partners)),
    )


def _find_candidate_lines(documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """``line`` and ``content`` of the lines that share an anchor. No other line has a neighbour."""
    anchors = firsts.select("line", explode("anchors").alias("anchor"))
    wanted = _collect_line_numbers(prune_singleton_keys(anchors, "anchor"))
    picked = bind_once(
        split("text", "\n"),
        lambda lines: transform(
            "numbers",
            lambda number: struct(
                number.alias("number"), lines[number].alias("content")
            ),
        ),
    )
    lines = select_keyed_texts(documents).join(wanted.hint("merge"), "document")
    lines = lines.select("document", inline(picked)).select(
        struct("document", "number").alias("line"), "content"
    )
    return stored(lines, "suspect-lines")


def _find_near_duplicate_lines(suspects: DataFrame) -> DataFrame:
    """Each ``line`` that is one edit away from an earlier one."""
    variants = suspects.select(
        "line", posexplode(_deletion_variant_hashes(_tokenize(col("content"))))
    )
    variants = variants.selectExpr("line", "pos - 1 AS deleted", "col AS variant")
    shared = stored(prune_singleton_keys(variants, "variant"), "shared-variants")

    is_whole = col("deleted") == _NO_WORD
    offered = when(is_whole, array("deleted")).otherwise(
        array("deleted", lit(_ANY_WORD))
    )
    sought = when(is_whole, array(lit(_ANY_WORD))).otherwise(
        array("deleted", lit(_NO_WORD))
    )
    key = ["variant", "deleted"]
    earliest = (
        shared.withColumn("deleted", explode(offered))
        .groupBy(*key)
        .agg(F.min("line").alias("earlier"))
    )
    matches = salted_join(shared.withColumn("deleted", explode(sought)), earliest, key)
    pairs = stored(
        matches.filter("earlier < line").select("line", "earlier").distinct(),
        "line-pairs",
    )

    own = pairs.join(suspects.hint("merge"), "line")
    both = salted_join(
        own, suspects.toDF("earlier", "original"), ["earlier"], like_rows=pairs
    )
    verified = bind_once(
        array(_tokenize(col("content")), _tokenize(col("original"))),
        lambda two: _is_one_edit_apart(two[0], two[1]),
    )
    return stored(both.filter(verified).select("line"), "near-repeats")


def _deletion_variant_hashes(words: Column) -> Column:
    """The hash of the whole line, then of the line without its first word, its second, and so on.

    A line's hash is the XOR of the hashes of its words with their places. Each deletion then differs
    from the next in one place, so all follow from a running XOR, in time n log n for n words.
    """

    def of_line(words: Column) -> Column:
        placed = transform(words, lambda word, place: xxhash64(place, word))
        moved_up = transform(
            F.slice(words, 2, F.size(words)), lambda word, place: xxhash64(place, word)
        )
        changes = zip_with(
            placed, moved_up, lambda old, new: old.bitwiseXOR(coalesce(new, lit(0)))
        )
        # Deleting a word changes its own place and all later ones.
        differences = array_prepend(_suffix_xor(changes), lit(0).cast("long"))
        whole = aggregate(
            placed, lit(0).cast("long"), lambda total, value: total.bitwiseXOR(value)
        )
        return bind_once(
            whole,
            lambda whole: transform(
                differences, lambda difference: difference.bitwiseXOR(whole)
            ),
        )

    return bind_once(words, of_line)


def _suffix_xor(values: Column) -> Column:
    """The XOR of each value with all later ones. Each pass doubles the stretch that an element covers."""

    def doubled(totals: Column, step: Column) -> Column:
        later = F.slice(totals, F.pow(2, step).cast("int") + 1, F.size(totals))
        return zip_with(
            totals, later, lambda near, far: near.bitwiseXOR(coalesce(far, lit(0)))
        )

    return bind_once(
        values,
        lambda values: aggregate(
            sequence(lit(0), log2(F.size(values)).cast("int")), values, doubled
        ),
    )


def _is_one_edit_apart(one: Column, other: Column) -> Column:
    """Whether the common start and end of two different lines leave at most one word of each."""

    def common_start(left: Column, right: Column) -> Column:
        return (
            array_position(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
            - 1
        )

    common = common_start(one, other) + common_start(reverse(one), reverse(other))
    return (
        least(common, F.size(one), F.size(other))
        >= greatest(F.size(one), F.size(other)) - 1
    )


def _tokenize(line: Column) -> Column:
    return regexp_extract_all(line, lit(WORD_PATTERN), 0)


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return (
        lines.select("line.*")
        .groupBy("document")
        .agg(collect_set("number").alias("numbers"))
    )
