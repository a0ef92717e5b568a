"""Find all maximal periodic substrings (runs) of any period, using O(n log n) probes."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple


class PeriodicRun(NamedTuple):
    start: int
    end: int
    period: int


def find_periodic_runs(text: str) -> Iterator[PeriodicRun]:
    """Yield each substring that is at least twice its shortest period long and can't be extended with that period.

    A run of period p contains an index i divisible by p where ``text[i] == text[i + p]``, so only multiples of p are
    probed.
    """
    reversed_text = text[::-1]
    # For each multiple of a known run's period, map the first probe that would rediscover the run to the run's end.
    known_runs: dict[int, dict[int, int]] = defaultdict(dict)
    for period in range(1, len(text) // 2 + 1):
        end_by_probe, end = known_runs.pop(period, {}), 0
        for probe in range(0, len(text) - period, period):
            end = end_by_probe.get(probe, end)
            if probe + period >= end and text[probe] == text[probe + period]:
                start = probe - _common_prefix_length(
                    reversed_text, len(text) - probe - period, len(text) - probe
                )
                end = (
                    probe + period + _common_prefix_length(text, probe, probe + period)
                )
                if end - start >= 2 * period:
                    yield PeriodicRun(start, end, period)
                    for multiple in range(2 * period, (end - start) // 2 + 1, period):
                        known_runs[multiple][start + -start % multiple] = end


def _common_prefix_length(text: str, left_start: int, right_start: int) -> int:
    """Return the length of the longest common prefix of two suffixes of ``text``, using exponential search."""
    length, step = 0, 1
    while step:
        chunk = text[right_start + length : right_start + length + step]
        if len(chunk) == step and text.startswith(chunk, left_start + length):
            length, step = length + step, 2 * step
        else:
            step //= 2
    return length
