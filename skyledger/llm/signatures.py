"""Word shingles and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins").

Similar sets have similar sizes, so sets are bucketed into size bands. Within a band, the similarity
threshold bounds the Hamming distance, the number of shingles in which two sets differ. Each band
partitions the shingle hash space into groups, and each group into three parts. A signature is the hash
of a set's shingles in two of a group's three parts. Sets that differ at most once in a group share one
of its three signatures, and there are too many groups for similar sets to differ twice in all of them.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from skyledger.llm.batches import (
    GOLDEN_64,
    Words,
    hash_ngrams,
    to_list_array,
    map_text_batches,
    to_struct_array,
)

_PARTS_PER_GROUP = 3
# Using more groups than a band requires lets each set drop the signatures that cover the fewest shingles.
_GROUP_SLACK_FACTOR = 1.25


class PartEnum(NamedTuple):
    """The signature scheme for shingles of ``width`` words and a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    def sketch(self, text: Column | str) -> Column:
        """Return the shingle set's ``digest``, ``size`` and ``signatures``; similar sets share at least ``quorum``."""
        return map_text_batches(
            text,
            self._sketches,
            "digest binary, size long, quorum int, signatures array<long>",
        )

    def shingles(self, text: Column | str) -> Column:
        """Return a text's shingle set as sorted 64-bit hashes."""
        return map_text_batches(
            text, lambda texts: _to_hash_list_array(self._sets(texts)), "array<long>"
        )

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return a sorted set's signatures. Pairs match in the larger set's band; band b covers sizes up to 2**b."""
        size = len(shingles)
        max_match_size = size * self.threshold.denominator // self.threshold.numerator
        band_signatures = [shingles[:0]]
        for band in range(_size_band(size), _size_band(max_match_size) + 1):
            if max_distance := self._most_differences(
                size + min(max_match_size, 1 << band)
            ):
                band_signatures.append(
                    self._signatures_in_band(shingles, band, max_distance)
                )
        return np.concatenate(band_signatures)

    def quorum(self, size: int) -> int:
        """Return the minimum number of signatures that a set of this size shares with any other similar set.

        Requiring more than one prevents a common phrase from making candidates of all texts that contain it.
        """
        return 1 + self._most_differences(2 << _size_band(size)) // 16

    def _signatures_in_band(
        self, shingles: np.ndarray, band: int, max_distance: int
    ) -> np.ndarray:
        quorum = self.quorum(1 << band)
        n_groups = math.ceil(
            _GROUP_SLACK_FACTOR * (self._most_differences(2 << band) + quorum) / 2
        )
        part_ids = np.arange(n_groups * _PARTS_PER_GROUP + 1, dtype=np.uint64)
        offsets = np.searchsorted(
            ((shingles >> 32) * (n_groups * _PARTS_PER_GROUP)) >> 32, part_ids
        )
        prefix_sums = np.concatenate([part_ids[:1], np.cumsum(shingles)])
        shingle_counts = _leave_one_out_totals(offsets)
        hash_sums = _leave_one_out_totals(prefix_sums[offsets])
        signatures = hash_sums.ravel() + (part_ids[1:] + (band << 40)) * GOLDEN_64

        # Prefix filter: every set sorts its signatures by descending shingle count. If none in a prefix is shared,
        # a group's first and third each imply one difference, so truncate once that lower bound is too high.
        order = np.argsort(-shingle_counts.ravel(), kind="stable")
        is_second = np.argsort(-shingle_counts, axis=1, kind="stable")[
            :, 1:2
        ] == np.arange(_PARTS_PER_GROUP)
        min_distances = np.cumsum(~is_second.ravel()[order])
        return signatures[
            order[: np.searchsorted(min_distances, max_distance + quorum) + 1]
        ]

    def _most_differences(self, combined_size: int) -> int:
        numerator, denominator = self.threshold.as_integer_ratio()
        return combined_size * (denominator - numerator) // (denominator + numerator)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        return [
            self._set(hashes)
            for hashes in np.split(words.hashes(), np.cumsum(words.counts())[:-1])
        ]

    def _set(self, word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        shingles = np.sort(
            hash_ngrams(word_hashes, range(min(self.width, len(word_hashes))))
        )
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._sets(texts)
        return to_struct_array(
            digest=pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
            size=pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
            quorum=pa.array(
                [self.quorum(len(shingles)) for shingles in shingle_sets], pa.int32()
            ),
            signatures=_to_hash_list_array(
                [self.signatures(shingles) for shingles in shingle_sets]
            ),
        )


def _size_band(size: int) -> int:
    return max(size - 1, 0).bit_length()


def _leave_one_out_totals(prefix_sums: np.ndarray) -> np.ndarray:
    """Return each group's total excluding each part in turn, given prefix sums at the part boundaries."""
    part_totals = (prefix_sums[1:] - prefix_sums[:-1]).reshape(-1, _PARTS_PER_GROUP)
    return part_totals.sum(axis=1, keepdims=True) - part_totals


def _to_hash_list_array(hash_arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(hash_arrays).view(np.int64),
        [len(hashes) for hashes in hash_arrays],
    )
