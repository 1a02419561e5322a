"""Word-level tokenization with a cache, so that a repeated word costs only a lookup.

A word includes its leading whitespace and ends before the next whitespace, or before a period or comma that
follows a letter. In the supported tokenizers, neither tokens nor normalization cross these boundaries.
"""

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from skyledger.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    span_hashes,
    to_bytes,
)
from skyledger.sources.storage import Storage

# Maps a list of words to their concatenated token IDs and the token count per word.
WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# A word may end with any byte except the last byte of a UTF-8 whitespace character.
_MAY_END_WORD = np.ones(256, bool)
_MAY_END_WORD[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = False
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

_PROBE_TEXT = "It's 12  o'clock,\n\nÉté \u0301x (so) a.b, 1.5\n "

# The separator spans a word boundary, so it can never occur inside a word.
_SEPARATOR = "\x7f "
_WORDS_PER_CALL = 64


class WordCache:
    """Cache of token IDs per word, cleared once it exceeds roughly ``capacity_bytes``.

    Entries are stored in flat arrays, which use a third of the memory of a dict. Words are looked up by hash
    and then compared byte by byte.
    """

    def __init__(self, encode_words: WordEncoder, capacity_bytes: int = 56 << 20):
        self._encode_words = encode_words
        self._capacity_bytes = capacity_bytes
        self._clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of each text as a ragged array."""
        if (
            self._words.nbytes
            + self._ids.nbytes
            + self._hashes.nbytes
            + self._entries.nbytes
            > self._capacity_bytes
        ):
            self._clear()
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        entries = self._entries_of(words.dictionary)
        ids, id_offsets = self._ids.arrays()
        starts = id_offsets[entries]
        word_indices = words.indices.to_numpy()
        counts = (id_offsets[entries + 1] - starts)[word_indices]
        return (
            ids[concat_ranges(starts[word_indices], counts)],
            lengths_to_offsets(counts)[offsets],
        )

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = from_bytes(words)
        hashes = span_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        entries = np.empty(len(words), np.int32)
        entries[order] = self._entries.take(positions, mode="clip")
        cached_words = to_bytes(*self._words.arrays()).take(entries)
        is_new = pc.not_equal(cached_words, words).to_numpy(zero_copy_only=False)[order]
        if is_new.any():
            new_indices = order[is_new]
            new_words = words.take(order[is_new])
            ids, counts = self._encode_words(
                new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            entries[new_indices] = len(self._entries) + np.arange(len(new_indices))
            self._hashes = np.insert(
                self._hashes, positions[is_new], hashes[new_indices]
            )
            self._entries = np.insert(
                self._entries, positions[is_new], entries[new_indices]
            )
            self._words.extend(*from_bytes(new_words))
            self._ids.extend(ids, lengths_to_offsets(counts))
        return entries

    def _clear(self) -> None:
        """Reset the cache. Entry 0 is a sentinel (the empty word, never in a text), so every search lands on an entry."""
        self._hashes, self._entries = np.zeros(1, np.uint64), np.zeros(1, np.int32)
        self._words, self._ids = _GrowableRaggedArray(np.uint8), _GrowableRaggedArray(
            np.int32
        )


class _GrowableRaggedArray:
    """A ragged array that starts with one empty row and reallocates only after doubling in size."""

    def __init__(self, dtype: type):
        self._values = np.zeros(0, dtype)
        self._offsets = np.zeros(2, np.int32)
        self._rows = 1

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in self.arrays())

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._values[: self._offsets[self._rows]],
            self._offsets[: self._rows + 1],
        )

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        end = int(self._offsets[self._rows])
        self._values = _write_with_resize(self._values, end, values)
        self._offsets = _write_with_resize(self._offsets, self._rows, end + offsets)
        self._rows += len(offsets) - 1


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    if start + len(values) > len(array):
        array, old_array = np.empty(2 * (start + len(values)), array.dtype), array
        array[:start] = old_array[:start]
    array[start : start + len(values)] = values
    return array


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into UTF-8 words and return them as a ragged array."""
    data, offsets = from_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for (delimiter_a, delimiter_b), may_precede in (
        (b" \n", _MAY_END_WORD),
        (b".,", _IS_LETTER),
    ):
        positions = np.flatnonzero((data == delimiter_a) | (data == delimiter_b))
        is_boundary[positions] = may_precede.take(data.take(positions - 1))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The definition in a tokenizer file, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.

    Truncation and padding are switched off. A tokenizer that cannot be applied word by word is refused.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with Storage.of(spark).open(path) as source:
        config = json.loads(source.read()) | {"truncation": None, "padding": None}
    definition = json.dumps(config)
    tokenizer = Tokenizer.from_str(definition)
    probe_words = split_words(pa.array([_PROBE_TEXT]))[0].cast(pa.string()).to_pylist()
    by_text = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
    by_word = tokenizer.encode(
        probe_words, is_pretokenized=True, add_special_tokens=False
    )
    added_tokens = config["added_tokens"]
    added_words, _ = split_words(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    if (
        by_text.ids != by_word.ids
        or len(added_words) > len(added_tokens)
        or any(token["rstrip"] for token in added_tokens)
    ):
        raise ValueError(f"The tokens of {path} depend on neighbouring words")
    return definition


def library_encoder(definition: str) -> WordEncoder:
    """Build a word encoder backed by the tokenizers library. A separator token allows batching many words per call."""
    # Each Spark task gets one core, so idle tokenizer threads would only waste CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
    separator_id = tokenizer.token_to_id(_SEPARATOR)

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        delimited_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            text = _SEPARATOR.join(words[start : start + _WORDS_PER_CALL]) + _SEPARATOR
            delimited_ids += tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        ids = np.array(delimited_ids, np.int32)
        return (
            ids[ids != separator_id],
            np.diff(np.flatnonzero(ids == separator_id), prepend=-1) - 1,
        )

    return encode_words
