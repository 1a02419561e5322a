"""Exact edit distance between a pattern and the best-matching substring of a text (Myers, 1999)."""

from typing import NamedTuple


class Alignment(NamedTuple):
    """A substring's offsets (end exclusive) and its edit distance from the pattern."""

    start: int
    end: int
    distance: int


def best_alignment(pattern: str, text: str, max_distance: int) -> Alignment | None:
    """Find the first substring with minimum Levenshtein distance to ``pattern``, or None if above ``max_distance``."""
    if (start := text.find(pattern)) >= 0:
        return Alignment(start, start + len(pattern), 0)
    distance, end = _find_best_end(pattern, text)
    if distance > max_distance:
        return None
    _, length = _find_best_end(pattern[::-1], text[:end][::-1])
    return Alignment(end - length, end, distance)


def _find_best_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum distance and its first end offset. Each DP column is stored as two bit vectors of deltas."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, character in enumerate(text, start=1):
        match_mask = char_masks.get(character, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        if distance < best[0]:
            best = (distance, end)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return best
