"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

Each count is quantised to its bit length, and its key is inserted once per level up to that value. A lookup probes
successive levels until the first miss. It never underestimates the quantised count, and the probability of
overestimating by d levels decays geometrically in d. All bits of a probe are in the same 64-bit cell, so each probe
costs one memory access.
"""

import itertools

import numpy as np

from barloom.llm.words import mix64

# These give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
BITS_PER_PROBE = 5

_MAX_LEVEL = 63
# Midpoint of the count range that each level represents.
COUNT_OF_LEVEL = np.concatenate([[0], (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2])


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and their counts, and return its cells."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_locate_bits(keys, level, len(cells)))
    return cells


def probe_levels(
    cells: np.ndarray, bounds: np.ndarray, shards: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its shard's filter. The filter for shard s is ``cells[bounds[s]:bounds[s + 1]]``."""
    starts = bounds[shards]
    sizes = np.diff(bounds).astype(np.uint64)[shards]
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.flatnonzero(sizes)
    for level in itertools.takewhile(
        lambda _: len(active_indices), range(1, _MAX_LEVEL + 1)
    ):
        offsets, masks = _locate_bits(
            keys[active_indices], level, sizes[active_indices]
        )
        active_indices = active_indices[
            cells[starts[active_indices] + offsets] & masks == masks
        ]
        levels[active_indices] = level
    return levels


def hash_to_bucket(hashes: np.ndarray, count: int | np.ndarray) -> np.ndarray:
    """Map each hash to a bucket in ``[0, count)``. The mapping is monotonic in the hash."""
    return ((hashes >> 32) * count >> 32).view(np.int64)


def _locate_bits(
    keys: np.ndarray, level: int, n_cells: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bit mask of each key at ``level``."""
    hashes = mix64(keys.astype(np.uint64) + np.uint64(level << 32))
    masks = np.zeros_like(hashes)
    for bit in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return hash_to_bucket(hashes, n_cells), masks
