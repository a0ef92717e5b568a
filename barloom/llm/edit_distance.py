"""Approximate substring matching using Myers' bit-parallel edit distance algorithm (JACM 46(3), 1999)."""

from collections.abc import Hashable, Sequence


def find_closest_substring(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Find the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Return the distance and the exclusive end of the first such substring. Bit vectors with one bit per pattern element
    store the vertical deltas in the current column of the distance matrix, so each text element takes a few operations.
    """
    match_masks: dict[Hashable, int] = {}
    for position, element in enumerate(pattern):
        match_masks[element] = match_masks.get(element, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = (1 << len(pattern)) >> 1
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, element in enumerate(text, 1):
        match_mask = match_masks.get(element, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        if horizontal_pos & last_row_mask:
            distance += 1
        elif horizontal_neg & last_row_mask:
            distance -= 1
            best = min(best, (distance, end))
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
    return best


def find_substring_start(
    pattern: Sequence[Hashable], text: Sequence[Hashable], end: int
) -> int:
    """Return the start of the ``find_closest_substring`` match ending at ``end``, preferring the shortest on ties."""
    return end - find_closest_substring(pattern[::-1], text[:end][::-1])[1]
