"""Array helpers for executor-side code. A ragged array is represented as flat values plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_numbers(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently of the others. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each row in ascending order. The input rows are sorted in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_starts(values)
    is_first[offsets[offsets < len(values)]] = True
    unique_indices = np.flatnonzero(is_first)
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = values.view(np.uint64)
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    offsets = lengths_to_offsets((ends - starts + 7) >> 3)
    span_ids = row_numbers(np.diff(offsets))
    chunk_starts = (starts - 8 * offsets[:-1])[span_ids] + 8 * np.arange(offsets[-1])
    remaining_bytes = ends[span_ids] - chunk_starts
    chunks = uint64_view[chunk_starts] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
    return row_sums(
        mix64(mix64(chunks) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA), offsets
    )


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words of each text. A word is a maximal run of bytes of the same nonzero class."""
    byte_classes = class_table.take(data)
    is_boundary = np.append(run_starts(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_indices]
    return span_hashes(data, starts, boundaries[word_indices + 1]), np.searchsorted(
        starts, offsets
    )


class KeySet:
    """A sorted set of 64-bit keys with a bitmap prefilter, optimized for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray, slots_per_key: int = 32):
        self.keys = distinct(keys)
        bits = max(16, (slots_per_key * len(self.keys)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self._slots(self.keys)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``values`` and their corresponding indices in ``keys``."""
        candidates = np.flatnonzero(self._occupied.take(self._slots(values)))
        key_indices = np.searchsorted(self.keys, values[candidates])
        is_match = self.keys.take(key_indices, mode="clip") == values[candidates]
        return candidates[is_match], key_indices[is_match]

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return ((values.view(np.uint64) * GOLDEN_GAMMA) >> self._shift).view(np.int64)


def from_bytes(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column as a ragged array without copying its values. Nulls become empty rows."""
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column, which Spark transfers much faster than an array column."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def code_points(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of code points."""
    texts = list(texts)
    values = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return values, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``block_bytes`` of ``column``, excluding its last row.

    Spark sizes batches by row count, but the arrays derived from a text are many times its size. Python workers
    are reused across tasks, so unused memory is released from the Arrow pools before each batch.
    """
    for batch in batches:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        if batch.num_rows:
            _, offsets = from_bytes(batch[column])
            starts = np.flatnonzero(run_starts(offsets[:-1] // block_bytes)).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                yield batch.slice(start, end - start)
