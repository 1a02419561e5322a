"""Vectorized byte-pair encoding (BPE) with forced token boundaries.

A merge can only produce a vocabulary token. If two bytes are never adjacent in any token, no merge can join
them, so the text can be split between them and the fragments merged independently. All fragments in a batch
are merged in parallel, so the slowest fragment determines the number of iterations.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.arrays import code_points, row_sums, run_starts, to_lists

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_BYTE_OF_CHARACTER = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, start=0x100)
)
_ALPHABET_SIZE = max(_BYTE_OF_CHARACTER) + 1

_NO_MERGE = np.iinfo(np.int32).max


class BytePairEncoder:
    """Byte-level BPE encoder built from a tokenizer definition, reusing its normalizer and pre-tokenizer."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _validate_tokenizer_options(config)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        self._inner_ids, self._final_ids = (
            np.array(
                [
                    vocabulary.get(chr(code) + ending, -1)
                    for code in range(_ALPHABET_SIZE)
                ]
            )
            for ending in ("", suffix)
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        triples = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left, right, self._merged_ids = np.array(triples, np.int64).reshape(-1, 3).T
        _validate_merge_order(left, right, self._merged_ids)
        self._ranks = np.argsort(left << 32 | right).astype(np.int32)
        self._pairs = (left << 32 | right)[self._ranks]

        # Any two adjacent bytes in a token were joined by some merge, at the boundary between its two operands.
        self.joinable = np.zeros((_ALPHABET_SIZE, _ALPHABET_SIZE), bool)
        for first, second in merges:
            self.joinable[ord(first[-1]), ord(second[0])] = True

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count per word."""
        pieces, piece_offsets, added_ids = self._pieces(words)
        characters, offsets = code_points(pieces)
        symbols = self._inner_ids[characters]
        symbols[offsets[1:] - 1] = self._final_ids[characters[offsets[1:] - 1]]
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        starts_fragment = self.forced_cuts(characters)
        starts_fragment[offsets[:-1]] = True
        ids = self._merge(symbols, starts_fragment)
        return ids[ids >= 0], row_sums(
            (ids >= 0).astype(np.int64), offsets[piece_offsets]
        )

    def forced_cuts(self, characters: np.ndarray) -> np.ndarray:
        """Return a mask of the byte-level characters that are guaranteed to start a token."""
        is_boundary = np.ones(len(characters), bool)
        is_boundary[1:] = ~self.joinable[characters[:-1], characters[1:]]
        return is_boundary

    def _pieces(self, words: list[str]) -> tuple[list[str], list[int], dict[int, int]]:
        """Return the pre-tokens, each word's offset into them, and the added-token ids by placeholder index."""
        pieces, offsets, added_ids = [], [0], {}
        for word in words:
            for index, part in enumerate(self._split_added(word)):
                if index % 2:
                    added_ids[len(pieces)] = self._added[part]
                    pieces.append("?")
                else:
                    pieces += [
                        piece for piece, _ in self._pre_tokenize(self._normalize(part))
                    ]
            offsets.append(len(pieces))
        return pieces, offsets, added_ids

    def _merge(self, symbols: np.ndarray, starts_fragment: np.ndarray) -> np.ndarray:
        """Repeatedly apply each fragment's lowest-rank merge. Return the token id starting at each byte, or -1."""
        ids = np.full(len(symbols), -1)
        indices = np.arange(len(symbols))
        ranks = self._ranks_at(symbols, starts_fragment, indices)
        while len(symbols):
            starts = np.flatnonzero(starts_fragment)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            finished = np.flatnonzero(min_ranks == _NO_MERGE)
            ids[indices[finished]] = symbols[finished]

            is_active = min_ranks != _NO_MERGE
            to_merge = _select_non_overlapping(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[to_merge] = self._merged_ids[ranks[to_merge]]
            is_active[to_merge + 1] = False
            ranks[to_merge] = -1
            keep = np.flatnonzero(is_active)
            symbols = symbols[keep]
            ranks = ranks[keep]
            indices = indices[keep]
            starts_fragment = starts_fragment[keep]

            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, merged[~starts_fragment[merged]] - 1])
            ranks[changed] = self._ranks_at(symbols, starts_fragment, changed)
        return ids

    def _ranks_at(
        self, symbols: np.ndarray, starts_fragment: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each symbol at ``indices`` paired with the next symbol in its fragment."""
        pairs = pa.array(
            symbols[indices] << 32 | symbols.take(indices + 1, mode="wrap")
        ).dictionary_encode()
        distinct = pairs.dictionary.to_numpy()
        matches = np.minimum(
            np.searchsorted(self._pairs, distinct), len(self._pairs) - 1
        )
        ranks = np.where(
            self._pairs[matches] == distinct, self._ranks[matches], _NO_MERGE
        )[pairs.indices.to_numpy()]
        return np.where(
            starts_fragment.take(indices + 1, mode="wrap"), _NO_MERGE, ranks
        )


class BytePairDecoder:
    """Byte-level BPE decoder. If the tokenizer defines no decoder, tokens are joined with spaces instead."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"The decoder {config['decoder']['type']} is not supported"
            )
        encode, self._separator = (
            (_token_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        self._tokens = pa.array(
            [encode(tokens.get(token_id, "")) for token_id in range(max(tokens) + 1)],
            pa.binary(),
        )
        self._is_known = np.isin(np.arange(max(tokens) + 2), list(tokens))

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of unsigned token ids to text, skipping unknown ids."""
        is_known = self._is_known.take(ids, mode="clip")
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_known), offsets)
        joined = pc.binary_join(
            to_lists(self._tokens.take(ids[is_known]), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _token_bytes(token: str) -> bytes:
    if all(ord(character) in _BYTE_OF_CHARACTER for character in token):
        return token.translate(_BYTE_OF_CHARACTER).encode("latin-1")
    return token.encode()


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Select every other position, left to right, in each run of overlapping pairs such as ``aaaa``."""
    indices = np.arange(len(positions))
    run_start_indices = np.maximum.accumulate(
        np.where(run_starts(positions - indices), indices, 0)
    )
    return positions[(indices - run_start_indices) & 1 == 0]


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or not model["merges"]
    ):
        raise ValueError("Only byte-level BPE tokenizers are supported")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    flags = ["single_word", "lstrip", *(["normalized"] if config["normalizer"] else [])]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"Tokenizer options that are not supported: {', '.join(unsupported)}"
        )


def _validate_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray
) -> None:
    """Check that no merge depends on a later one, so that all occurrences of a pair can be merged at once."""
    ranks = np.arange(len(merged))
    creation_rank = np.full(max(left.max(), right.max(), merged.max()) + 1, -1)
    creation_rank[merged] = ranks
    if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
        raise ValueError("The merges are not in the order in which they were learned")
