"""Find the minimum-cost edits that make a run of chat turns well formed, using min-plus transfer matrices.

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs. Turns are
encoded as symbols: "s", "u", "a" or "o" (other) for the role, uppercase if the turn is truncated, "b" for a blank turn,
"d" for a duplicate and "$" for the end. For each entry and exit state of this state machine, a run's matrix holds the
minimum cost and its audit: an edit script of D (delete), I (insert), K (keep) and R (rerole) operations.

Each matrix row is sorted by audit. Inserts are written before the turn they precede, so no audit in a row is a prefix
of another. Multiplication can therefore break ties by position alone, and audits are stored as ropes, shared by all
conversations that use the same grammar rule, until one is flattened to a string.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from barloom.llm.re_pair import re_pair

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
BLANK, DUPLICATE, OTHER, END = "b", "d", "o", "$"

# For each state except DONE: the role that an insert or rerole assigns, and the next state.
_EXPECTED_TRANSITIONS = (
    ("user", AFTER_USER),
    ("user", AFTER_USER),
    ("assistant", AFTER_ASSISTANT),
    ("user", AFTER_USER),
)

Rope = str | tuple["Rope", "Rope"]


class Path(NamedTuple):
    exit: int
    cost: int
    audit: Rope


TransferMatrix = list[list[Path]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for truncated turns that are not deleted. A keep has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must cost at least 1, and truncation at least 0")

    def factors(self, runs: Iterable[str]) -> dict[str, list[TransferMatrix]]:
        """Map each distinct run of symbols to a short list of matrices whose product is its transfer matrix.

        All runs are compressed with a single Re-Pair grammar, and each rule's matrix is computed once, bottom-up.
        """
        distinct_runs = list(dict.fromkeys(runs))
        grammar = re_pair(distinct_runs)
        matrices = {
            symbol: self._transfer(symbol) for symbol in set().union(*distinct_runs)
        }
        for rule_id, pair in enumerate(grammar.rules):
            matrices[rule_id] = multiply_matrices([matrices[symbol] for symbol in pair])
        return {
            run: [matrices[symbol] for symbol in symbols]
            for run, symbols in zip(distinct_runs, grammar.sequences)
        }

    def _transfer(self, symbol: str) -> TransferMatrix:
        candidates = (
            sorted(self._options(symbol, state), key=lambda path: path.audit)
            for state in range(DONE)
        )
        return [_select_min_cost_paths(paths) for paths in candidates]

    def _options(self, symbol: str, state: int) -> Iterator[Path]:
        """Yield every path that consumes ``symbol`` after up to two inserts; a third would only revisit a state."""
        for inserts in ("", "I", "II"):
            insert_cost, (role, next_state) = (
                self.insert * len(inserts),
                _EXPECTED_TRANSITIONS[state],
            )
            keep_cost = insert_cost + self.truncated * symbol.isupper()
            if symbol != END:
                yield Path(state, insert_cost + self.delete, f"{inserts}D")
            elif state in (START, AFTER_ASSISTANT):
                yield Path(DONE, insert_cost, inserts)
            if symbol.lower() == "s" and state == START:
                yield Path(AFTER_SYSTEM, keep_cost, f"{inserts}K")
            if symbol.lower() == role[0]:
                yield Path(next_state, keep_cost, f"{inserts}K")
            elif symbol not in (BLANK, DUPLICATE, END):
                yield Path(next_state, keep_cost + self.rerole, f"{inserts}R")
            state = next_state


def multiply_matrices(matrices: Sequence[TransferMatrix]) -> TransferMatrix:
    return [
        functools.reduce(_extend_paths, matrices[1:], paths) for paths in matrices[0]
    ]


def find_best_path(
    matrices: Sequence[TransferMatrix], entry_state: int, exit_state: int
) -> Path:
    """Return the minimum-cost path between two states in the product of ``matrices``, with its audit flattened."""
    (path,) = (
        path
        for path in functools.reduce(
            _extend_paths, matrices[1:], matrices[0][entry_state]
        )
        if path.exit == exit_state
    )
    leaves, stack = [], [path.audit]
    while stack:
        rope = stack.pop()
        if isinstance(rope, str):
            leaves.append(rope)
        else:
            stack += reversed(rope)
    return path._replace(audit="".join(leaves))


def iter_edited_turns(
    run: str, entry_state: int, audit: str
) -> Iterator[tuple[int | None, str | None]]:
    """Apply ``audit``, yielding each output turn's index in ``run`` (None if inserted) and new role (None if kept)."""
    indices, state = itertools.count(), entry_state
    for edit in audit:
        index = None if edit == "I" else next(indices)
        if edit != "D":
            role, state = (
                ("system", AFTER_SYSTEM)
                if edit == "K" and run[index] in "sS"
                else _EXPECTED_TRANSITIONS[state]
            )
            yield index, None if edit == "K" else role


def _extend_paths(paths: list[Path], matrix: TransferMatrix) -> list[Path]:
    """Compute the min-plus product of the row vector ``paths`` and ``matrix``."""
    pairs = ((head, tail) for head in paths for tail in matrix[head.exit])
    return _select_min_cost_paths(
        Path(tail.exit, head.cost + tail.cost, (head.audit, tail.audit))
        for head, tail in pairs
    )


def _select_min_cost_paths(paths: Iterable[Path]) -> list[Path]:
    """Return the first minimum-cost path to each exit state, preserving input order."""
    best: dict[int, Path] = {}
    for path in paths:
        if path.exit not in best or path.cost < best[path.exit].cost:
            best.pop(path.exit, None)
            best[path.exit] = path
    return list(best.values())
