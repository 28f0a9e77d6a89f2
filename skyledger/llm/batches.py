"""Vectorised text processing on executors, in batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from skyledger.llm.columns import null_to_empty


def map_text_batches(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` to slices of each Arrow batch, so its memory use is independent of Spark's batch size.

    Texts are never split across slices, and ``func`` never receives nulls or invalid UTF-8.
    """

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch_slice) for batch_slice in _slice_batch(texts, slice_bytes)]
        )

    return process_batch(make_valid_utf8(null_to_empty(text)))


def _slice_batch(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


class Words(NamedTuple):
    """Dictionary-encoded words in text order: ``codes`` index ``vocabulary`` and ``owners`` index the source texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace (space and code points 9 to 13)."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
        )._without_empty()

    def normalised(self) -> "Words":
        """Split the words into lowercase alphanumeric tokens, processing each distinct word only once."""
        token_lists = pc.split_pattern_regex(
            pc.utf8_lower(self.vocabulary), r"[^\p{L}\p{M}\p{N}]+"
        )
        vocabulary = token_lists.flatten()
        codes = pa.ListArray.from_arrays(
            token_lists.offsets, np.arange(len(vocabulary))
        ).take(self.codes)
        text_indices = self.owners[pc.list_parent_indices(codes).to_numpy()]
        return Words(
            vocabulary, codes.flatten().to_numpy(), text_indices, self.n_texts
        )._without_empty()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def _without_empty(self) -> "Words":
        is_non_empty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.codes]
        return self._replace(
            codes=self.codes[is_non_empty], owners=self.owners[is_non_empty]
        )


GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram defined by the ascending ``offsets`` at every start position where it is in bounds."""
    hashes = np.zeros(max(len(word_hashes) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        hashes = (hashes ^ word_hashes[offset : offset + len(hashes)]) * GOLDEN_64
    return hashes


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int]
) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
