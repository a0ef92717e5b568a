"""Re-Pair grammar compression (Larsson and Moffat, Proc. IEEE 88(11), 2000) over multiple sequences."""

import heapq
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

Symbol = Hashable
Pair = tuple[Symbol, Symbol]


class Grammar(NamedTuple):
    """Compressed ``sequences`` where integer ``i`` expands to ``rules[i]``. Rules reference only earlier rules."""

    rules: list[Pair]
    sequences: list[list[Symbol]]


def re_pair(sequences: Iterable[Sequence[str]]) -> Grammar:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice, in near-linear time."""
    # Store all sequences in one doubly linked list, with a None sentinel before and after each.
    symbols: list[Symbol] = [
        None,
        *(symbol for sequence in sequences for symbol in (*sequence, None)),
    ]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    occurrences: dict[Pair, set[int]] = defaultdict(set)
    heap: list[tuple[int, int, Pair]] = []
    insertion_order: dict[Pair, int] = {}
    rules: list[Pair] = []

    def pair_at(pos: int) -> Pair:
        return symbols[pos], symbols[next_pos[pos]]

    def record_pair(pos: int) -> Pair:
        occurrences[pair_at(pos)].add(pos)
        return pair_at(pos)

    def enqueue(pairs: Iterable[Pair]) -> None:
        for pair in dict.fromkeys(pairs):
            if None not in pair and len(occurrences[pair]) > 1:
                heapq.heappush(
                    heap,
                    (
                        -len(occurrences[pair]),
                        insertion_order.setdefault(pair, len(insertion_order)),
                        pair,
                    ),
                )

    enqueue(map(record_pair, range(len(symbols) - 1)))
    while heap:
        neg_count, _, pair = heapq.heappop(heap)
        # A pair's count can only decrease once it is queued, so a stale entry can simply be re-enqueued.
        if len(occurrences[pair]) != -neg_count:
            enqueue([pair])
            continue
        new_pairs = []
        for pos in sorted(occurrences[pair]):
            if pos in occurrences[pair]:
                for stale_pos in (prev_pos[pos], pos, next_pos[pos]):
                    occurrences[pair_at(stale_pos)].discard(stale_pos)
                symbols[pos], next_pos[pos] = len(rules), next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                new_pairs += record_pair(prev_pos[pos]), record_pair(pos)
        rules.append(pair)
        enqueue(new_pairs)

    compressed, pos = [[]], 0
    while (pos := next_pos[pos]) < len(symbols):
        if symbols[pos] is None:
            compressed.append([])
        else:
            compressed[-1].append(symbols[pos])
    return Grammar(rules, compressed[:-1])
