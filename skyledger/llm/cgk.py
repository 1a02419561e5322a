"""Approximate substring search using the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) and LSH.

The embedding is a random walk over a string. Each step emits the character at the pointer, and a random bit that
depends on the step and the character decides whether the pointer advances. Walks over two strings that are
misaligned by an edit resynchronize, so a small edit distance becomes a small Hamming distance.

Each repetition draws its own bits and samples positions of the embedding; windows collide when all their samples
match. Three optimizations make it feasible to check an item-sized window at every word of a corpus:

* Samples get sparser along the walk, so one walk covers all item lengths: longer items just take more samples.
* A window is pruned as soon as its sample prefix matches no item, which never drops a collision.
* Each item is also embedded from every later word in its first half (Zhang and Zhang, 2017). This adds
  independent chances of a collision and tolerates a modified prefix, without extra walks over the corpus.
"""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import (
    KeySet,
    code_points,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    run_starts,
)
from skyledger.llm.folding import SPACE

_log = logging.getLogger(__name__)

# Thai to Myanmar, Khmer, kana and ideographs are written without spaces, so any of their characters may start a word.
_UNSPACED_BLOCKS = np.array(
    [0x0E00, 0x10A0, 0x1780, 0x1800, 0x3040, 0xA000, 0x20000, 0x40000]
)

# Characters are hashed to four bits, so a lookup table can advance the walk by a stride of four steps at once.
_STRIDE = 4
_DISTINCT_STRIDES = 8
_CHARACTERS_PER_STRIDE = _STRIDE / 2

_FIRST_SAMPLES = 8
_SAMPLES_PER_DOUBLING = 2
_MAX_SAMPLES = 16

# Longer items only have more words to be embedded from, so truncating them for trials underestimates their recall.
_TRIAL_CHARACTERS = 1000

MIN_ITEM_LENGTH = _STRIDE * _FIRST_SAMPLES


class Collisions(NamedTuple):
    """The ``item`` index of each collision and the implied ``start`` offset of the whole item in the text."""

    item: np.ndarray
    start: np.ndarray


class _Windows(NamedTuple):
    """Word start offsets and, for each position, the lookahead: the packed hashes of the next four characters."""

    starts: np.ndarray
    ahead: np.ndarray

    @classmethod
    def of(cls, characters: np.ndarray) -> "_Windows":
        starts = np.flatnonzero(characters[:-1] == SPACE) + 1
        candidates = np.flatnonzero(characters >= _UNSPACED_BLOCKS[0])
        unspaced_starts = candidates[
            np.searchsorted(_UNSPACED_BLOCKS, characters[candidates], side="right") % 2
            == 1
        ]
        hashes = np.zeros(len(characters) + _STRIDE, np.uint16)
        hashes[: len(characters)] = characters * np.uint32(0x9E3779B9) >> 28
        lookahead = (
            hashes[:-3] | hashes[1:-2] << 4 | hashes[2:-1] << 8 | hashes[3:] << 12
        )
        return cls(np.concatenate([starts, unspaced_starts]), lookahead)


class _Walk:
    """The random parameters of one repetition: the embedding's pointer advances and the sampled positions."""

    def __init__(self, seed: int, repetition: int):
        rng = np.random.default_rng([seed, repetition])
        balanced_bits = np.broadcast_to(
            np.arange(16, dtype=np.uint8) % 2, (_DISTINCT_STRIDES, _STRIDE, 16)
        )
        advance_bits = rng.permuted(balanced_bits, axis=2)
        lookahead = np.arange(1 << 16, dtype=np.uint16)
        self._advances = np.zeros((_DISTINCT_STRIDES, len(lookahead)), np.uint8)
        for advance, stride_bits in zip(self._advances, advance_bits, strict=True):
            for step_bits in stride_bits:
                advance += step_bits.take(lookahead >> 4 * advance & 15)
        extra_samples = np.arange(_MAX_SAMPLES - _FIRST_SAMPLES)
        extra_samples = (
            _FIRST_SAMPLES
            * 2
            ** (
                (extra_samples + rng.random(len(extra_samples))) / _SAMPLES_PER_DOUBLING
            )
            + extra_samples
        )
        self.sampled_strides = [
            *range(_FIRST_SAMPLES),
            *extra_samples.astype(int).tolist(),
        ]

    def sample(
        self,
        sample_index: int,
        lookahead: np.ndarray,
        pointers: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        """Advance ``pointers`` in place to the given sample and return the lookahead hashes there.

        ``hashes`` holds the lookahead hashes at the previous sample.
        """
        for stride in range(
            self.sampled_strides[sample_index - 1], self.sampled_strides[sample_index]
        ):
            pointers += self._advances[stride % _DISTINCT_STRIDES].take(
                hashes, mode="wrap"
            )
            hashes = lookahead.take(pointers, mode="wrap")
        return hashes

    def first_samples(
        self, lookahead: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take the initial samples of every window and return the keys, pointers and current lookahead hashes."""
        pointers = starts.copy()
        hashes = lookahead.take(starts)
        keys = (hashes & 15).astype(np.uint32)
        for sample_index in range(1, _FIRST_SAMPLES):
            hashes = self.sample(sample_index, lookahead, pointers, hashes)
            keys <<= 4
            keys |= hashes & 15
        return keys.astype(np.int64), pointers, hashes


class _Level(NamedTuple):
    """All item keys after a given number of samples. Each maps to a range of the embeddings ending at this level."""

    keys: KeySet
    offsets: np.ndarray
    embeddings: np.ndarray


class WindowIndex:
    """An LSH index of normalized items, each at least ``MIN_ITEM_LENGTH`` characters long."""

    def __init__(self, items: Sequence[str], seed: int, repetitions: int = 0):
        characters, offsets = code_points(" " + item for item in items)
        windows = _Windows.of(characters)
        item_ids = np.searchsorted(offsets, windows.starts, side="right") - 1
        shifts = windows.starts - offsets[item_ids] - 1
        suffix_lengths = offsets[item_ids + 1] - windows.starts
        is_indexed = (suffix_lengths >= shifts) & (suffix_lengths >= MIN_ITEM_LENGTH)
        self._item = item_ids[is_indexed]
        self._shift = shifts[is_indexed]
        self._end = offsets[item_ids + 1][is_indexed]
        self._windows = windows._replace(starts=windows.starts[is_indexed])
        self._seed = seed
        self._repetitions: list[tuple[_Walk, list[_Level]]] = []
        for _ in range(repetitions):
            self.add_repetition()

    def add_repetition(self) -> None:
        """Index the items with a new random walk. Each embedding is sampled until the walk passes the item's end."""
        walk = _Walk(self._seed, len(self._repetitions))
        levels = []
        embeddings = np.arange(len(self._item))
        keys, pointers, hashes = walk.first_samples(
            self._windows.ahead, self._windows.starts
        )
        for sample_index in range(_FIRST_SAMPLES, _MAX_SAMPLES + 1):
            is_active = np.zeros(len(keys), bool)
            if sample_index < _MAX_SAMPLES:
                hashes = walk.sample(
                    sample_index, self._windows.ahead, pointers, hashes
                )
                is_active = pointers < self._end[embeddings]
            key_set = KeySet(keys, slots_per_key=2 if levels else 32)
            finished = embeddings[~is_active]
            key_indices = np.searchsorted(key_set.keys, keys[~is_active])
            # A repetitive item yields the same key at many offsets. Deduplicate by key and item, keeping the first.
            order = np.lexsort(
                (self._shift[finished], self._item[finished], key_indices)
            )
            order = order[
                run_starts(key_indices[order]) | run_starts(self._item[finished[order]])
            ]
            offsets = lengths_to_offsets(
                np.bincount(key_indices[order], minlength=len(key_set.keys))
            ).astype(np.int32)
            levels.append(_Level(key_set, offsets, finished[order]))
            embeddings = embeddings[is_active]
            pointers = pointers[is_active]
            hashes = hashes[is_active]
            keys = keys[is_active] << 4 | hashes & 15
        self._repetitions.append((walk, levels))

    def collisions(
        self, characters: np.ndarray, from_repetition: int = 0
    ) -> Collisions:
        """Find all collisions between indexed items and windows that start at a word of the normalized text."""
        windows = _Windows.of(characters)
        empty = np.zeros(0, np.int64)
        hits = [
            hit
            for table in self._repetitions[from_repetition:]
            for hit in _probe(*table, windows)
        ]
        embeddings, starts = map(
            np.concatenate, zip((empty, empty), *hits, strict=True)
        )
        return Collisions(self._item[embeddings], starts - self._shift[embeddings])


def _probe(
    walk: _Walk, levels: list[_Level], windows: _Windows
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    starts = windows.starts
    keys, pointers, hashes = walk.first_samples(windows.ahead, starts)
    for sample_index, level in enumerate(levels, start=_FIRST_SAMPLES):
        matched, key_indices = level.keys.find(keys)
        counts = level.offsets[key_indices + 1] - level.offsets[key_indices]
        if counts.any():
            yield level.embeddings[
                concat_ranges(level.offsets[key_indices], counts)
            ], starts[matched][row_numbers(counts)]
        if not len(matched) or sample_index == _MAX_SAMPLES:
            return
        starts = starts[matched]
        pointers = pointers[matched]
        hashes = walk.sample(sample_index, windows.ahead, pointers, hashes[matched])
        keys = keys[matched] << 4 | hashes & 15


def estimate_repetitions_for_recall(
    items: Sequence[str],
    edit_rate: float,
    target_recall: float,
    seed: int,
    trials: int = 2000,
    most: int = 256,
) -> int:
    """Estimate the minimum number of repetitions needed to reach ``target_recall`` on randomly edited items.

    Each trial applies all the edits that ``edit_rate`` allows, so closer copies have higher recall. If ``most``
    repetitions miss the target, as can happen for items without spaces, log a warning and return ``most``.
    """
    rng = np.random.default_rng(seed)
    originals = [
        items[i][:_TRIAL_CHARACTERS] for i in rng.permutation(len(items))[:trials]
    ]
    edited = [
        apply_random_edits(originals[trial % len(originals)], edit_rate, rng)
        for trial in range(trials)
    ]
    characters, offsets = code_points(f" {text} " for text in edited)
    midpoints = np.array([len(item) // 2 for item in originals])
    index = WindowIndex(originals, seed)
    is_found = np.zeros(trials, bool)
    for repetition in range(most):
        index.add_repetition()
        item_ids, starts = index.collisions(characters, repetition)
        trial_ids = np.searchsorted(offsets[1:-1], starts + midpoints[item_ids])
        is_found[trial_ids[trial_ids % len(originals) == item_ids]] = True
        if is_found.mean() >= target_recall:
            return repetition + 1
    _log.warning(
        "%d repetitions find only %.0f%% of the copies with all allowed edits",
        most,
        100 * is_found.mean(),
    )
    return most


def apply_random_edits(text: str, edit_rate: float, rng: np.random.Generator) -> str:
    """Apply insertions, deletions and substitutions at random positions, using characters from the text itself."""
    characters = list(text)
    num_edits = int(edit_rate * len(text))
    positions = rng.choice(len(text), num_edits, replace=False)
    for position, edit_type, source in zip(
        positions,
        rng.integers(3, size=num_edits),
        rng.integers(len(text), size=num_edits),
    ):
        characters[position] = ("", text[source], text[source] + text[position])[
            edit_type
        ]
    return "".join(characters)
