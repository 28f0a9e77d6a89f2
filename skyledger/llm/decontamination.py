"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, "PatternHunter").

A seed is the hash of the words at a mask's 1 positions, so a substitution at a 0 position does not
change it. Documents and benchmark items are joined on seed, and each hit is verified by comparing the
surrounding words. Before the join, a size-capped Bloom filter drops most seeds that are absent from
the benchmark; a larger benchmark only raises the false positive rate.
"""

from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    lag,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from skyledger.functions.arrays import bind_once
from skyledger.llm.batches import (
    Words,
    hash_ngrams,
    to_list_array,
    map_text_batches,
    to_struct_array,
)
from skyledger.llm.columns import document_key, pack_keyed_rows, select_keyed_texts
from skyledger.operators.joins import skew_safe_join
from skyledger.workspace import stored

# Cap the Bloom filter at 2**28 bits (32 MB).
_MAX_TABLE_BITS = 28
_SEEDS_SCHEMA = (
    "array<struct<seed: long, start: int, n_words: int, context: array<int>>>"
)


class SpacedSeeds(NamedTuple):
    """Seed configuration. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    The default masks find every such overlap: for any two substitutions, some mask placement avoids both.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")
    window: int = 13
    substitutions: int = 2

    @property
    def lead(self) -> int:
        """The maximum offset of a seed from the start of its window, in words."""
        return self.window - min(map(len, self.masks))

    def is_lossless(self) -> bool:
        """Return whether every overlap is guaranteed to contain a matching seed."""
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        mismatch_sets = combinations(range(self.window), self.substitutions)
        return all(
            any(positions.isdisjoint(mismatches) for positions in placements)
            for mismatches in mismatch_sets
        )


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``overlaps`` for each input row.

    ``benchmark`` has ``item_id`` and ``text``. Words are lowercase alphanumeric tokens, and each overlap
    gives the zero-based indices of its first and last word. Items shorter than the window must match
    exactly and in full; those shorter than the contiguous mask are ignored as too common. Null and empty
    texts have no overlaps, null item IDs are reported as null, and duplicate rows get the same result.
    """
    matches = _find_overlap_spans(documents, benchmark, seeds).groupBy("document")
    matches = matches.agg(
        sort_array(collect_set(struct("item_id", "first_word", "last_word"))).alias(
            "overlaps"
        )
    )
    overlaps = coalesce("overlaps", array())
    return (
        documents.select(document_key())
        .join(matches.hint("merge"), "document", "left")
        .select(
            "document.doc_id",
            col("overlaps").isNotNull().alias("contaminated"),
            array_distinct(overlaps["item_id"]).alias("item_ids"),
            overlaps.alias("overlaps"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``find_benchmark_overlaps`` flags as contaminated, preserving all columns."""
    contaminated = _find_overlap_spans(documents, benchmark, seeds).select("document")
    return (
        pack_keyed_rows(documents)
        .join(contaminated.hint("merge"), "document", "left_anti")
        .select("row.*")
    )


def _find_overlap_spans(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Find matching windows and merge them into spans: ``document``, ``item_id``, ``first_word``, ``last_word``."""
    if not seeds.is_lossless():
        raise ValueError(f"These masks would miss some overlaps: {seeds}")

    def explode_seeds(
        df: DataFrame, key: str, table: Broadcast | None = None
    ) -> DataFrame:
        return df.select(
            key,
            inline(
                map_text_batches(
                    "text",
                    partial(_extract_seeds, seeds=seeds, table=table),
                    _SEEDS_SCHEMA,
                )
            ),
        )

    item_seeds = explode_seeds(benchmark, "item_id").selectExpr(
        "seed", "item_id", "n_words AS item_words", "context AS expected"
    )
    item_seeds = stored(item_seeds.distinct(), "item-seeds")
    doc_seeds = stored(
        explode_seeds(
            select_keyed_texts(documents), "document", _build_bloom_filter(item_seeds)
        ),
        "document-seeds",
    )
    hits = skew_safe_join(doc_seeds, item_seeds, ["seed"])
    width = least(lit(seeds.window), "item_words")
    verified_windows = hits.select(
        "document",
        "item_id",
        width.alias("width"),
        explode(_verified_window_starts(width, seeds)).alias("first_word"),
    ).distinct()

    window_spec = Window.partitionBy("document", "item_id", "width").orderBy(
        "first_word"
    )
    return (
        verified_windows.withColumn(
            "after_gap",
            col("first_word") > lag("first_word").over(window_spec) + col("width"),
        )
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("document", "item_id", "width", "run")
        .agg(
            F.min("first_word").alias("first_word"),
            expr("max(first_word) + width - 1 AS last_word"),
        )
    )


def _verified_window_starts(width: Column, seeds: SpacedSeeds) -> Column:
    """Return the start positions of windows around a hit that fit in both texts and meet the substitution limit."""
    max_cost = when(width == seeds.window, seeds.substitutions).otherwise(0)
    costs = zip_with(
        "context",
        "expected",
        lambda left, right: when((left == 0) | (right == 0), seeds.window).otherwise(
            (left != right).cast("int")
        ),
    )

    def find_valid_offsets(costs: Column) -> Column:
        return F.filter(
            sequence(lit(0), lit(seeds.lead)),
            lambda offset: aggregate(
                F.slice(costs, offset + 1, width), lit(0), lambda acc, x: acc + x
            )
            <= max_cost,
        )

    return transform(
        bind_once(costs, find_valid_offsets),
        lambda offset: col("start") - seeds.lead + offset,
    )


def _build_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    """Broadcast a blocked Bloom filter of the seeds. High bits select a 64-bit block, low bits set three bits in it."""
    index_bits = min(max(item_seeds.count(), 1).bit_length() + 1, _MAX_TABLE_BITS - 6)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    blocks = (
        item_seeds.groupBy(shiftrightunsigned("seed", 64 - index_bits))
        .agg(expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    table = np.zeros(1 << index_bits, np.int64)
    table[blocks.column(0).to_numpy()] = blocks.column(1).to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def _might_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    blocks = table[hashes >> (65 - len(table).bit_length())]
    return (blocks >> (hashes & 63)) & (blocks >> (hashes >> 6 & 63)) & (
        blocks >> (hashes >> 12 & 63)
    ) & 1 == 1


def _extract_seeds(
    texts: pa.Array, seeds: SpacedSeeds, table: Broadcast | None
) -> pa.Array:
    """Return each text's seeds with the hashes of the surrounding words, zero-padded at the text boundaries."""
    words = Words.of(texts).normalised()
    word_hashes = words.hashes()
    text_indices = words.owners
    word_counts = words.counts()
    candidates = []
    for mask in seeds.masks:
        offsets = _get_mask_offsets(mask)
        seed_hashes = hash_ngrams(word_hashes, offsets) + np.uint64(int(mask, 2))
        is_candidate = text_indices[: len(seed_hashes)] == text_indices[offsets[-1] :]
        if table is not None:
            is_candidate &= _might_contain(table.value, seed_hashes)
        candidates.append((np.flatnonzero(is_candidate), seed_hashes[is_candidate]))
    positions, seed_hashes = map(np.concatenate, zip(*candidates))
    order = np.argsort(positions, kind="stable")
    positions, seed_hashes, text_indices = (
        positions[order],
        seed_hashes[order],
        text_indices[positions[order]],
    )

    starts = positions - (np.cumsum(word_counts) - word_counts)[text_indices]
    context_offsets = range(-seeds.lead, seeds.window)
    context = np.zeros((len(positions), len(context_offsets)), np.int32)
    for column, offset in enumerate(context_offsets):
        in_bounds = (starts + offset >= 0) & (
            starts + offset < word_counts[text_indices]
        )
        context[in_bounds, column] = (
            word_hashes[positions[in_bounds] + offset].astype(np.int32) | 1
        )
    seed_structs = to_struct_array(
        seed=seed_hashes.view(np.int64),
        start=starts.astype(np.int32),
        n_words=word_counts[text_indices].astype(np.int32),
        context=to_list_array(
            context.ravel(), np.full(len(positions), len(context_offsets))
        ),
    )
    return to_list_array(seed_structs, np.bincount(text_indices, minlength=len(texts)))


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]
