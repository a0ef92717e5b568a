"""Find string pairs at edit distance 1 within blocks, using Gram matrices of character counts.

An insertion changes one count by 1, and a substitution changes two. Strings at edit distance 1 therefore have count
vectors within a squared distance of 2, and one matrix product computes those distances for a whole tile of strings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm.words import factorize

MAX_SQUARED_DISTANCE = 2

# In larger alphabets, characters share counters. One edit still changes at most two counts, so no pairs are missed.
_NUM_COUNTERS = 96
_TILE_ROWS = 64
_LETTERS_PER_CHECK = 2**20


def find_one_edit_pairs(
    strings: pa.Array, block_ids: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ``(left, right, position)`` for strings in the same block at edit distance 1.

    ``left`` and ``right`` index into ``strings``, and ``position`` is where the two first differ. Each pair is emitted
    once, and the left string always has length ``width``.

    Strings in a block must be distinct, contiguous, and ``width`` or ``width + 1`` code points long. ``block_ids``
    holds each string's block number and must be sorted in ascending order.
    """
    lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    alphabet, char_codes = factorize(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    )
    n_counters = min(len(alphabet), _NUM_COUNTERS)
    windows = sliding_window_view(
        char_codes.astype(np.min_scalar_type(len(alphabet))), width
    )
    short_rows = np.flatnonzero(lengths == width)

    for rows in np.split(short_rows, range(_TILE_ROWS, len(short_rows), _TILE_ROWS)):
        low = block_ids.searchsorted(block_ids[rows[0]])
        high = block_ids.searchsorted(block_ids[rows[-1]], "right")
        counts = _count_letters(
            char_codes[offsets[low] : offsets[high]], lengths[low:high], n_counters
        )
        is_close = _squared_distances(counts, rows - low) <= MAX_SQUARED_DISTANCE
        row, column = np.divmod(
            np.flatnonzero(is_close & (block_ids[rows, None] == block_ids[low:high])),
            high - low,
        )
        candidates = np.stack([rows[row], column + low])
        candidates = candidates[
            :, (candidates[0] < candidates[1]) | (lengths[candidates[1]] > width)
        ]

        batch_size = max(_LETTERS_PER_CHECK // width, 1)
        for start in range(0, candidates.shape[1], batch_size):
            left, right = candidates[:, start : start + batch_size]
            left_chars = windows[offsets[left]]
            prefix_lengths = _common_prefix_lengths(left_chars, windows[offsets[right]])
            suffix_lengths = _common_prefix_lengths(
                left_chars[:, ::-1], windows[offsets[right + 1] - width][:, ::-1]
            )
            is_match = prefix_lengths + suffix_lengths >= lengths[right] - 1
            yield left[is_match], right[is_match], prefix_lengths[is_match]


def _count_letters(
    char_codes: np.ndarray, lengths: np.ndarray, n_counters: int
) -> np.ndarray:
    """Build a count matrix with one row per string from the strings' concatenated character codes."""
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * n_counters, lengths)
        + char_codes % n_counters
    )
    return (
        np.bincount(flat_indices, minlength=len(lengths) * n_counters)
        .reshape(-1, n_counters)
        .astype(float)
    )


def _squared_distances(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances from each of ``rows`` to every row of ``counts``."""
    squared_norms = np.einsum("ij,ij->i", counts, counts)
    distances = -2 * counts[rows] @ counts.T
    distances += squared_norms
    distances += squared_norms[rows, None]
    return distances


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.shape[1])
