"""PPJoin+ filtering and verification (Xiao et al., 2011) between two batches of sets within a task.

A set's ``size`` counts all of its shingles, but its tokens include only those shared with other sets. Tokens are
ordered by ascending frequency, and the omitted shingles sort before all of them.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import distinct, concat_ranges, row_numbers

_SUFFIX_PARTS = 4
_WORDS_PER_STEP = 1 << 18


class SetBatch(NamedTuple):
    """A batch of sets, with their tokens stored as a ragged array."""

    sizes: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


class _EncodedBatch:
    """A batch whose tokens are encoded as indices into the combined vocabulary of both batches."""

    def __init__(self, batch: SetBatch, vocabulary: np.ndarray, threshold: Fraction):
        lengths = np.diff(batch.offsets)
        self.sizes = batch.sizes
        self.rows = row_numbers(lengths)
        self.tokens = np.searchsorted(vocabulary, batch.tokens)
        min_overlap = -(-batch.sizes * threshold.numerator // threshold.denominator)
        self.prefix = concat_ranges(
            batch.offsets[:-1], np.maximum(lengths - min_overlap + 1, 0)
        )
        self._ends = batch.offsets[1:]
        self._width = len(vocabulary)
        self._keys = self.rows * self._width + self.tokens

    def remaining(self, rows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Count the tokens in each set that sort at or after the given token."""
        return self._ends[rows] - np.searchsorted(
            self._keys, rows * self._width + tokens
        )

    def counts(self, positions: np.ndarray | slice) -> np.ndarray:
        """Count the occurrences of each vocabulary token at ``positions``."""
        return np.bincount(self.tokens[positions], minlength=self._width)

    def bit_rows(
        self, positions: np.ndarray | slice, is_shared: np.ndarray
    ) -> np.ndarray:
        """Build a bitmap per set marking which shared tokens it contains at ``positions``."""
        tokens = self.tokens[positions]
        rows = self.rows[positions][is_shared[tokens]]
        bits = (np.cumsum(is_shared) - 1)[tokens[is_shared[tokens]]]
        width = is_shared.sum() // 64 + 1
        words = np.zeros(len(self.sizes) * width, np.uint64)
        np.add.at(
            words,
            rows * width + (bits >> 6),
            np.uint64(1) << (bits & 63).view(np.uint64),
        )
        return words.reshape(-1, width)


def find_similar_pairs(
    left: SetBatch, right: SetBatch | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left row, right row and overlap of each pair at or above the Jaccard threshold.

    If ``right`` is None, self-join ``left`` and return each pair once.
    """
    empty = np.zeros(0, np.int64)
    return tuple(
        map(
            np.concatenate,
            zip(
                (empty, empty, empty),
                *_iter_verified_pairs(left, right, threshold),
                strict=True
            ),
        )
    )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node id in its connected component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    return root


def _iter_verified_pairs(
    left: SetBatch, right: SetBatch | None, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    numerator = threshold.numerator
    denominator = threshold.denominator
    vocabulary = distinct(
        left.tokens if right is None else np.concatenate([left.tokens, right.tokens])
    )
    a = _EncodedBatch(left, vocabulary, threshold)
    b = a if right is None else _EncodedBatch(right, vocabulary, threshold)
    min_frequency = 2 if right is None else 1

    # Length filter.
    length_mask = denominator * np.minimum.outer(
        a.sizes, b.sizes
    ) >= numerator * np.maximum.outer(a.sizes, b.sizes)
    rows_a, rows_b = np.nonzero(
        np.triu(length_mask, 1) if right is None else length_mask
    )

    in_prefixes = np.minimum(a.counts(a.prefix), b.counts(b.prefix)) >= min_frequency
    in_both = np.minimum(a.counts(slice(None)), b.counts(slice(None))) >= min_frequency
    prefix_a = a.bit_rows(a.prefix, in_prefixes)
    prefix_b = b.bit_rows(b.prefix, in_prefixes)
    bits_a = a.bit_rows(slice(None), in_both)
    bits_b = b.bit_rows(slice(None), in_both)
    pivots = np.arange(_SUFFIX_PARTS + 1)[:, None] * len(vocabulary) // _SUFFIX_PARTS
    tail_counts_a, tail_counts_b = (
        side.remaining(np.arange(len(side.sizes)), pivots) for side in (a, b)
    )

    chunk_size = max(1, _WORDS_PER_STEP // bits_a.shape[1])
    for start in range(0, len(rows_a), chunk_size):
        i, j = rows_a[start : start + chunk_size], rows_b[start : start + chunk_size]

        # Prefix filter: keep each pair once, keyed by the rarest token shared by both prefixes.
        matches, bit = _first_set_bits(prefix_a[i] & prefix_b[j])
        i, j, token = i[matches], j[matches], np.flatnonzero(in_prefixes)[bit]

        # Positional filter: the sets share no tokens before that one.
        min_overlap = -(
            -(a.sizes[i] + b.sizes[j]) * numerator // (numerator + denominator)
        )
        remaining_a, remaining_b = a.remaining(i, token), b.remaining(j, token)
        passes = np.minimum(remaining_a, remaining_b) >= min_overlap
        i, j, min_overlap, remaining_a, remaining_b = (
            x[passes] for x in (i, j, min_overlap, remaining_a, remaining_b)
        )

        # Suffix filter: the overlap between two pivots is bounded by the smaller token count in that range.
        parts_a = -np.diff(np.minimum(tail_counts_a[:, i], remaining_a), axis=0)
        parts_b = -np.diff(np.minimum(tail_counts_b[:, j], remaining_b), axis=0)
        passes = np.minimum(parts_a, parts_b).sum(axis=0) >= min_overlap
        i, j, min_overlap = i[passes], j[passes], min_overlap[passes]

        overlap = np.bitwise_count(bits_a[i] & bits_b[j]).sum(axis=1, dtype=np.int64)
        yield i[overlap >= min_overlap], j[overlap >= min_overlap], overlap[
            overlap >= min_overlap
        ]


def _first_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the nonzero bitmaps and the position of the lowest set bit in each."""
    word_indices = (bitmaps != 0).argmax(axis=1)
    words = bitmaps[np.arange(len(bitmaps)), word_indices]
    nonzero = np.flatnonzero(words)
    return nonzero, 64 * word_indices[nonzero] + np.bitwise_count(
        ~words[nonzero] & words[nonzero] - np.uint64(1)
    )
