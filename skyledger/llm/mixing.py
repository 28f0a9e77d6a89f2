"""Training data mixing with a low-discrepancy schedule that preserves source proportions throughout.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. The
sources' cumulative block counts define one interval per source. Slot i of the schedule is assigned to
the source whose interval contains the i-th van der Corput point, and a source's n-th slot gets its
n-th block. Sources stay in DataFrames and all rankings are computed over slices, so this scales to
millions of sources or to one skewed source that holds most of the corpus.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.functions.arrays import bind_once
from skyledger.llm.columns import (
    WORD_PATTERN,
    document_key,
    select_keyed_texts,
    null_to_empty,
)
from skyledger.operators.joins import skew_safe_join
from skyledger.operators.ordered import SLICE_COLUMN, Ordering
from skyledger.session import get_shuffle_partitions
from skyledger.workspace import stored

_POINTS_PER_ROW = 1 << 16
# Global ordering across all sources.
_SOURCE_ORDERING = Ordering(["corpus"], ["source_key"])


class MixPlan(NamedTuple):
    """A plan for a training data mix.

    ``sizes`` has one row per document and ``sources`` one per source. ``pieces`` has one row per
    document segment in a block, with its ``slot``, ``position`` in the block, ``first_word`` and
    ``n_words``. Slots define the order of the mix, but their numbers are not contiguous.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source``."""
        sampled_counts = self.pieces.groupBy("row_number").agg(
            F.sum("n_words").alias("taken")
        )
        sizes_with_targets = skew_safe_join(self.sizes, self.sources, ["source_key"])
        return sizes_with_targets.join(
            sampled_counts.hint("merge"), "row_number", "left"
        ).selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source_key.source",
        )

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return the mix as ``slot``, ``position``, ``doc_id``, ``source``, ``first_word``, ``n_words`` and ``text``.

        Each word keeps its trailing whitespace, so concatenating a document's segments reproduces its text.
        """
        segment = struct(
            "slot",
            "position",
            "document.doc_id",
            "source_key.source",
            "first_word",
            "n_words",
        )
        document_segments = self.pieces.groupBy("document", "row_number").agg(
            collect_list(segment).alias("pieces")
        )

        def add_segment_texts(words: Column) -> Column:
            def extract_text(segment: Column) -> Column:
                return array_join(
                    F.slice(words, segment["first_word"] + 1, segment["n_words"]), ""
                )

            return transform(
                "pieces",
                lambda segment: segment.withField("text", extract_text(segment)),
            )

        joined = select_keyed_texts(documents).join(
            document_segments.hint("merge"), "document"
        )
        return joined.select(
            inline(
                bind_once(
                    regexp_extract_all("text", lit(rf"\s*{WORD_PATTERN}\s*"), 0),
                    add_segment_texts,
                )
            )
        )


def round_robin_weights(*weights: float) -> Column:
    """Return an expression that assigns ``weights`` to sources in round-robin order."""
    return lit([float(weight) for weight in weights])[
        (col("source_rank") % len(weights)).cast("int")
    ]


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: int = 2,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the total word count across ``source`` values in proportion to ``weight``.

    The weight is an expression over ``source``, ``source_size`` and ``source_rank``, the zero-based rank
    in code point order. Null is treated as a separate source and sorts last. Sources without a positive
    weight get no allocation. Targets are capped at ``max_repeats`` times the source size, and the excess
    is redistributed by weight. Each source contributes its target, rounded to a whole word, and uses all
    its documents before repeating any. Texts without words have size 0 and are never sampled. Each row
    is treated as a separate document, including duplicates, and results are deterministic.
    """
    if budget < 0 or max_repeats < 1 or block_words < 1:
        raise ValueError(
            "The budget must not be negative, and max_repeats and block_words must be at least 1"
        )
    source = col("source").cast("string")
    sizes = documents.select(
        document_key(),
        monotonically_increasing_id().alias("row_number"),
        struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
            "source_key"
        ),
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    sizes = stored(sizes, "sizes")
    sources = _allocate_budget(
        _compute_source_weights(sizes, weight), budget, max_repeats
    )
    quotas = sources.select(
        "source_key",
        "source_size",
        SLICE_COLUMN,
        F.round("target").cast("long").alias("quota"),
    )
    segments = _pack_blocks(sizes, quotas, block_words, seed).join(
        _schedule_blocks(quotas, block_words).hint("merge"), ["source_key", "block"]
    )
    return MixPlan(
        sizes, sources.select("source_key", "source_size", "weight", "target"), segments
    )


def _compute_source_weights(sizes: DataFrame, weight: Column) -> DataFrame:
    sources = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), lit(0).alias("corpus")
    )
    ranked = _SOURCE_ORDERING.with_preceding(
        _SOURCE_ORDERING.in_even_slices(sources), source_rank=(F.sum, lit(1))
    )
    weight = greatest(weight.cast("double"), lit(0.0)).alias("weight")
    return stored(
        ranked.select("*", "source_key.source").select(
            "source_key", "source_size", SLICE_COLUMN, weight
        ),
        "sources",
    )


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate by water-filling: increase the words per unit weight until uncapped sources absorb the excess."""
    capacity = col("source_size") * max_repeats
    level = 0.0
    while True:
        is_capped = capacity <= col("weight") * level
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return sources.withColumn(
                "target", least(capacity.cast("double"), col("weight") * level)
            )
        level = next_level


def _schedule_blocks(quotas: DataFrame, block_words: int) -> DataFrame:
    """Return each ``slot`` with its ``source_key`` and ``block``, the slot's rank within its source.

    On a grid of 2**bits points, a slot's van der Corput point is its bit-reversed index. Bit reversal
    is its own inverse, so each source's slots can be enumerated directly without a search.
    """
    spark = quotas.sparkSession
    block_counts = quotas.selectExpr(
        "*", "0 AS corpus", f"(quota + {block_words - 1}) DIV {block_words} AS blocks"
    )
    bits = max((block_counts.agg(F.sum("blocks")).first()[0] or 0) - 1, 1).bit_length()
    point_ranges = (
        _SOURCE_ORDERING.with_preceding(block_counts, first_point=(F.sum, "blocks"))
        .filter("blocks > 0")
        .selectExpr(
            "source_key", "first_point", "first_point + blocks - 1 AS last_point"
        )
        .withColumn(
            "start",
            explode(sequence("first_point", "last_point", lit(_POINTS_PER_ROW))),
        )
        .repartition(get_shuffle_partitions(spark), "start")
    )
    slots = point_ranges.selectExpr(
        "source_key",
        f"explode(sequence(start, least(start + {_POINTS_PER_ROW - 1}, last_point))) AS point",
    ).selectExpr(
        "source_key",
        f"bigint(conv(reverse(lpad(bin(point), {bits}, '0')), 2, 10)) AS slot",
    )
    sliced = slots.withColumn(
        SLICE_COLUMN, floor(col("slot") / 2.0**bits * get_shuffle_partitions(spark))
    )
    return (
        Ordering(["source_key"], ["slot"])
        .with_preceding(sliced, block=(F.sum, lit(1)))
        .drop(SLICE_COLUMN)
    )


def _pack_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document segments in each ``block`` of a source, reshuffling its documents on every pass."""
    n_slices = get_shuffle_partitions(sizes.sparkSession)
    passes = (
        skew_safe_join(
            sizes.filter("size > 0"),
            quotas.filter("quota > 0").drop(SLICE_COLUMN),
            ["source_key"],
        )
        .withColumn("pass", expr("explode(sequence(0, (quota - 1) DIV source_size))"))
        .withColumn(
            "draw", shiftrightunsigned(xxhash64("document", "pass", lit(seed)), 32)
        )
        .withColumn(
            SLICE_COLUMN, expr(f"pass * {n_slices} + shiftright(draw * {n_slices}, 32)")
        )
    )
    with_offsets = Ordering(
        ["source_key"], ["draw", "document", "row_number"]
    ).with_preceding(passes, start=(F.sum, "size"))
    return (
        with_offsets.filter("start < quota")
        .withColumn("end", expr("least(start + size, quota)"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words}))"
            ),
        )
        .withColumn("opening", expr(f"greatest(start, block * {block_words})"))
        .selectExpr(
            "source_key",
            "block",
            "document",
            "row_number",
            f"int(opening % {block_words}) AS position",
            "int(opening - start) AS first_word",
            f"int(least(end, (block + 1) * {block_words}) - opening) AS n_words",
        )
    )
