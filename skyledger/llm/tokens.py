"""Token counts under a unigram language model (Kudo, "Subword Regularization"), reusing prefix scores in a trie.

No piece spans two pre-tokens, so a text's count is the sum of its pre-tokens' counts. Each task builds
a trie from the distinct pre-tokens in a batch of texts. The Viterbi forward score of a prefix is
computed once, when its node is created, and a pre-token's terminal node gives its count. All nodes at
the same depth are created and scored together. There is no shuffle, and the trie's size is bounded
by the batch size.
"""

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, zeroifnull
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import map_text_batches, to_struct_array

DEFAULT_MODEL = "piece_bpe_32k.model"
# The vocabulary is sent to every executor, so its size is capped.
MAX_PIECES = 1_000_000

# A path's cost is packed into one integer: its negative log-probability in thousandths in the high bits,
# and its token count in these low bits. Ties therefore go to the shortest path, and sums are exact.
_COUNT_BITS = 32
_UNKNOWN_PENALTY = 10.0
# The number of code points, and the first ones that take two, three and four bytes in UTF-8.
_NUM_CODE_POINTS = 0x110000
_UTF8_LENGTH_BOUNDARIES = np.array([0x80, 0x800, 0x10000])
# Minimum number of pre-tokens at a trie level for vectorised scoring to pay off.
_WIDE_LEVEL_THRESHOLD = 64


def read_vocabulary(path: str | None = None) -> dict[str, float]:
    """The pieces of a SentencePiece model with their log-probabilities, and a space for the word marker.

    The default is ``DEFAULT_MODEL`` in the folder that ``TOKENIZER_DIR`` names. A BPE model has only
    ranks, which Zipf's law turns into probabilities; the counts are then near its own, not equal.
    """
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = model.get_score(ids)
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / (piece_id + 1) for piece_id in ids)
        scores = [-math.log((piece_id + 1) * harmonic_sum) for piece_id in ids]
    return {
        piece.replace("▁", " "): score
        for piece, score in zip(model.id_to_piece(ids), scores)
    }


def with_token_counts(
    documents: DataFrame, vocabulary: Mapping[str, float]
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens``, the length of the most likely segmentation of the whole text.

    As in SentencePiece, a space is prepended to the text, a pre-token is a run of spaces plus the
    characters up to the next space, and an out-of-vocabulary character falls back to one token per byte.
    Ties go to the shortest segmentation. Null and empty texts have counts of 0, and duplicate rows
    are preserved.
    """
    if len(vocabulary) > MAX_PIECES:
        raise ValueError(f"A vocabulary has at most {MAX_PIECES} pieces")
    matcher = PieceMatcher(vocabulary)
    counts = map_text_batches(
        "text",
        partial(_count_tokens, matcher=matcher),
        "n_pre_tokens long, n_tokens long",
        4 << 20,
    )
    return documents.withColumns(
        {name: counts[name] for name in ("n_pre_tokens", "n_tokens")}
    )


def aggregate_token_counts(
    documents: DataFrame,
    vocabulary: Mapping[str, float],
    keys: Sequence[str] = ("source",),
) -> DataFrame:
    """Return ``n_documents``, ``n_bytes`` and ``n_tokens`` grouped by ``keys``, including null keys."""
    return (
        with_token_counts(documents, vocabulary)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_documents"),
            zeroifnull(F.sum(octet_length("text"))).alias("n_bytes"),
            zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
        )
    )


class PieceMatcher:
    """A vectorised Aho-Corasick automaton that finds the pieces ending at many trie nodes at once.

    Its states are the piece prefixes sorted by length, so state 0 is the empty prefix.
    """

    def __init__(self, vocabulary: Mapping[str, float]):
        prefixes = {
            "",
            *(
                piece[: length + 1]
                for piece in vocabulary
                for length in range(len(piece))
            ),
        }
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }

        def find_longest_suffix(text: str, candidates: Mapping[str, float]) -> int:
            return next(
                (
                    states[text[start:]]
                    for start in range(len(text))
                    if text[start:] in candidates
                ),
                0,
            )

        self.edges = np.array(
            [
                (
                    states[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1])
                    if prefix
                    else -1
                )
                for prefix in states
            ]
        )
        self.fallbacks = np.array(
            [find_longest_suffix(prefix[1:], states) for prefix in states]
        )
        self.longest_pieces = np.array(
            [find_longest_suffix(prefix, vocabulary) for prefix in states]
        )
        self.lengths = np.array([len(prefix) for prefix in states])
        self.costs = np.array(
            [_encode_cost(vocabulary.get(prefix, 0.0)) for prefix in states]
        )
        self.byte_cost = _encode_cost(
            min(vocabulary.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        # Path costs up to this depth cannot overflow 64 bits.
        self.safe_depth = (1 << 60) // max(
            abs(self.byte_cost), int(np.abs(self.costs).max())
        )

    def advance(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the next states after consuming one character each."""
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            edges = states * _NUM_CODE_POINTS + codes[pending]
            candidates = np.searchsorted(self.edges, edges, "right") - 1
            is_match = self.edges[candidates] == edges
            next_states[pending[is_match]] = candidates[is_match]
            needs_fallback = ~is_match & (states > 0)
            pending = pending[needs_fallback]
            states = self.fallbacks[states[needs_fallback]]
        return next_states

    def endings(
        self, states: np.ndarray, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the matches ending at ``states`` as arrays of indices into ``states``, lengths and costs.

        The byte fallback for the last character comes first. It always applies, and costs more than any piece.
        """
        indices = np.arange(len(states))
        pieces = self.longest_pieces[states]
        yield indices, np.ones_like(indices), self.byte_cost * (
            1 + np.searchsorted(_UTF8_LENGTH_BOUNDARIES, codes, "right")
        )
        while pieces.any():
            indices = indices[pieces > 0]
            pieces = pieces[pieces > 0]
            yield indices, self.lengths[pieces], self.costs[pieces]
            pieces = self.longest_pieces[self.fallbacks[pieces]]

    def endings_along(self, codes: np.ndarray) -> list[list[tuple[int, int]]]:
        """Return the lengths and costs of the matches ending at each character of one text.

        States are iterated to a fixed point, and each pass adds one character of left context.
        """
        states = np.zeros(len(codes) + 1, np.int64)
        while not np.array_equal(
            next_states := self.advance(states[:-1], codes), states[1:]
        ):
            states[1:] = next_states
        unique_keys, key_indices = np.unique(
            next_states * _NUM_CODE_POINTS + codes, return_inverse=True
        )
        matches = [[] for _ in unique_keys]
        for columns in self.endings(*np.divmod(unique_keys, _NUM_CODE_POINTS)):
            for key_index, length, cost in np.column_stack(columns).tolist():
                matches[key_index].append((length, cost))
        return [matches[key_index] for key_index in key_indices.tolist()]


class ScoreTrie:
    """A trie of non-empty pre-tokens, exposing their token ``counts`` and the number of nodes scored, ``n_nodes``.

    The pre-tokens are sorted, so those sharing a prefix are adjacent. Each has one ``forward`` entry for
    the root and one per character, holding the cost of the best segmentation up to that position.
    """

    def __init__(self, pre_tokens: pa.Array, matcher: PieceMatcher):
        self.matcher, self.n_nodes = matcher, 1
        joined = " ".join(["", *pre_tokens.to_numpy(zero_copy_only=False)])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.forward = np.zeros(len(self.codes), np.int64)
        self.lengths = pc.utf8_length(pre_tokens).to_numpy().astype(np.int64)
        self.roots = np.cumsum(self.lengths + 1) - self.lengths - 1

        pending = pc.sort_indices(pre_tokens).to_numpy()
        depth = 0
        nodes = np.zeros(len(pending), np.int64)
        states = np.zeros(1, np.int64)
        while len(pending) >= _WIDE_LEVEL_THRESHOLD and depth < matcher.safe_depth:
            depth += 1
            nodes, states = self._score_level(
                self.roots[pending] + depth, nodes, states
            )
            has_more_chars = self.lengths[pending] > depth
            pending = pending[has_more_chars]
            nodes = nodes[has_more_chars]
        self.counts = self.forward[self.roots + self.lengths] % (1 << _COUNT_BITS)
        self.counts[pending] = list(self._walk_branches(pending, depth))

    def _score_level(
        self, positions: np.ndarray, parents: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Create and score the children of ``parents``. Return each position's node and each node's state."""
        is_new_node = (
            np.diff(parents * _NUM_CODE_POINTS + self.codes[positions], prepend=-1) != 0
        )
        node_positions = positions[is_new_node]
        nodes = np.cumsum(is_new_node) - 1
        states = self.matcher.advance(
            states[parents[is_new_node]], self.codes[node_positions]
        )
        best_costs = np.full(len(node_positions), np.iinfo(np.int64).max)
        for indices, lengths, costs in self.matcher.endings(
            states, self.codes[node_positions]
        ):
            best_costs[indices] = np.minimum(
                best_costs[indices],
                self.forward[node_positions[indices] - lengths] + costs,
            )
        self.forward[positions] = best_costs[nodes]
        self.n_nodes += len(node_positions)
        return nodes, states

    def _walk_branches(self, pending: np.ndarray, depth: int) -> Iterator[int]:
        """Yield token counts for pre-tokens longer than ``depth``, scoring node by node with unbounded integers."""
        previous_codes, forward = self.codes[:0], []
        for root, size in zip(self.roots[pending], self.lengths[pending]):
            codes = self.codes[root + 1 : root + size + 1]
            prefix_length = int(
                np.argmin(
                    np.append(
                        codes[: len(previous_codes)] == previous_codes[:size], False
                    )
                )
            )
            if prefix_length <= depth:
                prefix_length, forward = (
                    depth,
                    self.forward[root : root + depth + 1].tolist(),
                )
            del forward[prefix_length + 1 :]
            for matches in self.matcher.endings_along(codes)[prefix_length:]:
                forward.append(
                    min([forward[-length] + cost for length, cost in matches])
                )
            self.n_nodes += len(codes) - prefix_length
            previous_codes = codes
            yield forward[-1] % (1 << _COUNT_BITS)


def _encode_cost(log_probability: float) -> int:
    return (round(-1000 * log_probability) << _COUNT_BITS) + 1


def _count_tokens(texts: pa.Array, matcher: PieceMatcher) -> pa.Array:
    prefixed_texts = [
        b" " + text if text else b"" for text in texts.cast(pa.binary()).to_pylist()
    ]
    joined = b"".join(prefixed_texts)
    text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_start = (
        np.diff(is_space.view(np.int8), prepend=np.int8(0), append=np.int8(0)) == 1
    )
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(joined)
    )

    encoded = pc.dictionary_encode(pre_tokens)
    counts = ScoreTrie(encoded.dictionary, matcher).counts
    cumulative_counts = np.concatenate(
        [[0], np.cumsum(counts[encoded.indices.to_numpy()])]
    )
    first_indices = np.searchsorted(starts, text_offsets)
    return to_struct_array(
        n_pre_tokens=np.diff(first_indices),
        n_tokens=np.diff(cumulative_counts[first_indices]),
    )
