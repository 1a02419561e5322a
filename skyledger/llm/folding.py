"""Normalizes texts so that comparisons ignore case, punctuation and whitespace differences."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import code_points

SPACE = ord(" ")


class NormalizedTexts(NamedTuple):
    """Lowercased texts concatenated into one code point array, with a single space before each word.

    ``offsets`` holds the start of each text, and ``origins`` maps each code point to its original position.
    """

    characters: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    original_offsets: np.ndarray

    def text(self, start: int, end: int) -> str:
        """Decode a slice of the code point array to a string."""
        return self.characters[start:end].tobytes().decode("utf-32-le")


@cache
def folding_table(categories: str = "LMN") -> np.ndarray:
    """Map code points in the Unicode ``categories`` (default: letters, marks, numbers) to lowercase, others to space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        char.lower()[0] if unicodedata.category(char)[0] in categories else " "
        for char in characters
    )
    return code_points(["".join(folded).replace("ς", "σ")])[0]


def normalize_texts(texts: Sequence[str], table: np.ndarray) -> NormalizedTexts:
    """Apply a case-folding table to texts and collapse consecutive spaces."""
    original, original_offsets = code_points(" " + text for text in texts)
    characters = table.take(original)
    keep_mask = characters != SPACE
    keep_mask[:-1] |= keep_mask[1:]
    origins = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        characters.take(origins),
        np.searchsorted(origins, original_offsets),
        origins,
        original_offsets + 1,
    )
