"""Password strength estimation in bits (log2 of the guess count), following Wheeler (USENIX Security 2016).

An attacker who knows the common patterns needs only the product of the guess counts of a password's segments. The
estimate is therefore the minimum-cost segmentation into words, dates, repeats, keyboard walks and brute-force spans.
"""

import bisect
import datetime
import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from barloom.llm.periodic_runs import find_periodic_runs

# Per-segment overhead for guessing which of the five patterns the segment follows.
PART_BITS = math.log2(5)
# A keyboard walk starts with one of 47 keys and 6 directions. Each later key's cost depends on whether the walk turns.
WALK_START_BITS = math.log2(47 * 6)
STRAIGHT_BITS = 0.5
TURN_BITS = 2 + math.log2(5)
SHIFT_CHANGE_BITS = 2.0

# Maps leetspeak substitutions back to letters.
_LEET = str.maketrans("@4310$57", "aaeiosst")

# US keyboard layout: (indent in key widths, unshifted keys, shifted keys) for each row.
_KEYBOARD_ROWS = (
    (0.0, "`1234567890-=", "~!@#$%^&*()_+"),
    (1.5, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (1.75, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (2.25, "zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEYS = {
    key: (row, indent + column, shifted)
    for row, (indent, *layers) in enumerate(_KEYBOARD_ROWS)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}

# Character classes and their sizes.
_ALPHABETS = (
    ("[a-z]", 26),
    ("[A-Z]", 26),
    ("[0-9]", 10),
    (r"[ -/:-@\[-`{-~]", 33),
    ("[^ -~]", 100),
)

_YEAR = "(?:19|20)[0-9]{2}"
_NUM_YEARS = 200
_DATE_PATTERNS = tuple(
    re.compile(f"(?=({date_format}))")
    for year in (_YEAR, "[0-9]{2}")
    for number, sep in (("[0-9]{2}", ""), ("[0-9]{1,2}", "[-/._]"))
    for date_format in (
        f"{year}{sep}({number}){sep}({number})",
        f"({number}){sep}({number}){sep}{year}",
    )
)


class PatternMatch(NamedTuple):
    start: int
    end: int
    pattern: str
    bits: float


class GuessCostEstimator:
    """Estimate guess cost using the dictionary ``words``, ordered from most to least likely.

    Runs in near-linear time with no limit on pattern length.
    """

    def __init__(self, words: Iterable[str]):
        self._word_bits: dict[str, float] = {}
        for rank, word in enumerate(dict.fromkeys(word.lower() for word in words), 1):
            for variant, bits in (
                (word, math.log2(rank)),
                (word[::-1], math.log2(rank) + 1),
            ):
                self._word_bits[variant] = min(bits, self._word_bits.get(variant, bits))
        self._alphabetical = sorted(self._word_bits)

    def bits(self, value: str) -> float:
        return total_bits(self.cheapest_parts(value))

    def cheapest_parts(self, value: str) -> list[PatternMatch]:
        """Return the segmentation of ``value`` that minimizes ``total_bits``.

        Uses dynamic programming: each matcher yields its best candidates for each end position, given the ``costs``
        of all shorter prefixes. This avoids enumerating spans that can start at any position.
        """
        costs, best_matches = [0.0], []
        matches_by_end = _group_by_end(
            itertools.chain(self._words(value), _match_dates(value)), len(value)
        )
        for candidates in zip(
            matches_by_end,
            _match_repeats(value, costs),
            _match_keyboard_walks(value, costs),
            _match_brute_force(value, costs),
        ):
            best = min(
                itertools.chain(*candidates),
                key=lambda match: costs[match.start] + match.bits,
            )
            costs.append(costs[best.start] + best.bits + PART_BITS)
            best_matches.append(best)
        segments, end = [], len(value)
        while end:
            segments.append(best_matches[end - 1])
            end = segments[-1].start
        return segments[::-1]

    def _words(self, value: str) -> Iterator[PatternMatch]:
        """Yield case-insensitive dictionary matches, allowing reversal, leetspeak and a trailing separator."""
        for start in range(len(value)):
            for end in range(start + 1, len(value) + 1):
                word = value[start:end].lower()
                variants = {word.translate(_LEET): 2, word: 0}
                if not any(map(self._starts_a_word, variants)):
                    break
                bits = min(
                    self._word_bits.get(variant, math.inf) + penalty
                    for variant, penalty in variants.items()
                )
                if bits < math.inf:
                    bits += _variation_bits(
                        [char.isupper() for char in value[start:end]]
                    )
                    yield PatternMatch(start, end, "word", bits)
                    if value.startswith(("_", "-", ".", " "), end):
                        yield PatternMatch(start, end + 1, "word", bits + 2)

    def _starts_a_word(self, prefix: str) -> bool:
        index = bisect.bisect_left(self._alphabetical, prefix)
        return index < len(self._alphabetical) and self._alphabetical[index].startswith(
            prefix
        )


def total_bits(segments: Iterable[PatternMatch]) -> float:
    return math.fsum(segment.bits + PART_BITS for segment in segments)


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes present in ``value``."""
    return math.log2(
        sum(size for char_class, size in _ALPHABETS if re.search(char_class, value))
        or 1
    )


def _variation_bits(is_upper: list[bool]) -> float:
    """Return the cost of guessing capitalization. Lowercase, uppercase and initial-capital forms are cheapest."""
    if not any(is_upper):
        return 0.0
    return (
        1.0
        if all(is_upper) or not any(is_upper[1:])
        else 1 + math.log2(math.comb(len(is_upper), sum(is_upper)))
    )


def _group_by_end(
    matches: Iterable[PatternMatch], length: int
) -> Iterator[list[PatternMatch]]:
    matches_by_end = defaultdict(list)
    for match in matches:
        matches_by_end[match.end].append(match)
    return (matches_by_end.pop(end, []) for end in range(1, length + 1))


def _match_brute_force(value: str, costs: list[float]) -> Iterator[list[PatternMatch]]:
    """Yield the best brute-force span for each end position.

    Every character has the same cost, so only the best start so far needs to be tracked.
    """
    bits_per_char, start = brute_force_bits(value), 0
    for i in range(len(value)):
        if costs[i] < costs[start] + (i - start) * bits_per_char:
            start = i
        yield [
            PatternMatch(start, i + 1, "brute_force", (i + 1 - start) * bits_per_char)
        ]


def _match_repeats(value: str, costs: list[float]) -> Iterator[list[PatternMatch]]:
    """Yield the best repeat matches for each end position.

    A match covers one or more copies of the preceding unit, which is not itself a repeat, and costs log2 of the total
    repeat count. That cost is concave, so a start can be pruned as soon as it costs more than an earlier one.
    """
    runs_by_first_end = defaultdict(list)
    for run in find_periodic_runs(value):
        runs_by_first_end[run.start + 2 * run.period].append((run, defaultdict(list)))
    active_runs = []
    for end in range(1, len(value) + 1):
        active_runs = [
            (run, phases) for run, phases in active_runs if run.end >= end
        ] + runs_by_first_end.pop(end, [])
        candidates = []
        for run, phases in active_runs:
            starts = phases[end % run.period]
            starts.append(end - run.period)
            matches = (
                PatternMatch(
                    start, end, "repeat", math.log2((end - start) // run.period + 1)
                )
                for start in starts
            )
            candidates.append(
                min(matches, key=lambda match: costs[match.start] + match.bits)
            )
            del starts[starts.index(candidates[-1].start) + 1 :]
        yield candidates


def _match_dates(value: str) -> Iterator[PatternMatch]:
    """Yield matches for years and for calendar dates with the year first or last."""
    for match in re.finditer(f"(?=({_YEAR}))", value):
        yield PatternMatch(*match.span(1), "date", math.log2(_NUM_YEARS))
    for pattern in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            first, second = int(match[2]), int(match[3])
            if _is_valid_month_day(first, second) or _is_valid_month_day(second, first):
                yield PatternMatch(
                    *match.span(1),
                    "date",
                    math.log2(_NUM_YEARS * 366) + (0 if match[1].isdigit() else 2),
                )


def _is_valid_month_day(month: int, day: int) -> bool:
    try:
        return bool(datetime.date(2000, month, day))
    except ValueError:
        return False


def _match_keyboard_walks(
    value: str, costs: list[float]
) -> Iterator[list[PatternMatch]]:
    """Yield the best walk of three or more adjacent keys for each end position.

    The next key adds the same cost to every walk, so only the best one needs to be extended.
    """
    steps = [None, *(_get_key_direction(*pair) for pair in itertools.pairwise(value))]
    walks: list[PatternMatch] = []
    for i, step in enumerate(steps):
        if step and steps[i - 1]:
            shift1, shift2, shift3 = (_KEYS[key][2] for key in value[i - 2 : i + 1])
            shift_changes = shift1 + (shift1 != shift2)
            new_walk = PatternMatch(
                i - 2,
                i,
                "keyboard",
                WALK_START_BITS + SHIFT_CHANGE_BITS * shift_changes,
            )
            walk = min(
                [*walks, new_walk], key=lambda match: costs[match.start] + match.bits
            )
            step_bits = (
                STRAIGHT_BITS if step == steps[i - 1] else TURN_BITS
            ) + SHIFT_CHANGE_BITS * (shift2 != shift3)
            walks = [walk._replace(end=i + 1, bits=walk.bits + step_bits)]
        else:
            walks = []
        yield walks


def _get_key_direction(from_key: str, to_key: str) -> tuple[int, bool] | None:
    """Return the direction from ``from_key`` to ``to_key``, or ``None`` if they are not adjacent."""
    if from_key not in _KEYS or to_key not in _KEYS:
        return None
    dy = _KEYS[to_key][0] - _KEYS[from_key][0]
    dx = _KEYS[to_key][1] - _KEYS[from_key][1]
    is_adjacent = abs(dx) == 1 if dy == 0 else abs(dy) == 1 and abs(dx) < 1
    return (dy, dx > 0) if is_adjacent else None
