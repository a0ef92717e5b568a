"""The cube method of balanced sampling (Deville and Tillé, Biometrika 91(4), 2004).

Inclusion probabilities follow a random walk in the null space of the balancing constraints until they reach a vertex of
the unit cube, or a face on which no balanced step remains. ``amounts`` has one row per unit and one column per
balancing variable, in descending order of importance.
"""

import math
import random

import numpy as np

# Values within this tolerance of an integer are snapped to it to absorb floating-point error.
_EPSILON = 1e-10


def flight(
    chances: np.ndarray, amounts: np.ndarray, generator: random.Random
) -> np.ndarray:
    """Run the flight phase: round ``chances`` to 0 or 1, leaving at most one undecided unit per balancing variable.

    Each unit's expectation and every expected total are preserved. Each step moves the largest undecided unit and
    adjusts the others to compensate, until some unit reaches 0 or 1. Large units therefore tend to be decided first,
    leaving small ones for the landing phase.
    """
    chances = np.array(chances, float)
    units = np.argsort(-amounts[:, 0], kind="stable")
    while (
        len(units := units[(chances[units] > 0) & (chances[units] < 1)])
        > amounts.shape[1]
    ):
        direction = _find_balanced_direction(amounts[units])
        active = units[direction != 0]
        deltas = direction[direction != 0]
        forward = np.min(((deltas > 0) - chances[active]) / deltas)
        backward = np.min((chances[active] - (deltas < 0)) / deltas)
        chances[active] = _snap_to_integers(
            chances[active]
            + _sample_unbiased_step(forward, backward, generator) * deltas
        )
    return chances


def landing(chances: np.ndarray, generator: random.Random) -> np.ndarray:
    """Run the landing phase: round the remaining fractional ``chances`` by systematic sampling.

    Each unit's expectation is preserved. Two remaining units are selected together as rarely as their inclusion
    probabilities allow. No other design with those probabilities has a smaller expected error in any total.
    """
    chances = np.array(chances, float)
    units = np.flatnonzero((chances > 0) & (chances < 1))
    chances[units] = np.diff(
        np.floor(generator.random() + np.cumsum(chances[units])), prepend=0
    )
    return chances


def fly_and_land(
    rates: np.ndarray,
    amounts: np.ndarray,
    generator: random.Random,
    limits: np.ndarray | int = 1,
    allowed_miss: float = math.inf,
) -> np.ndarray:
    """Draw a balanced sample: integer counts from 0 to ``limits`` whose expectations are exactly ``rates``.

    Each rate is rounded up or down, unless landing could leave an error above ``allowed_miss`` in the first total. In
    that case the largest undecided unit takes another step, balanced on that total alone by the smaller units, which
    become fractional and repeat the flight phase. Only units with slack in both directions take part, so expectations
    are preserved. The landing phase runs once no such units remain.
    """
    counts = np.array(rates, float)
    sizes = amounts[:, 0]
    while True:
        counts = np.floor(counts) + flight(counts % 1, amounts, generator)
        chances = counts % 1
        undecided_sizes = sizes * (chances > 0)
        pivot = undecided_sizes.argmax()
        slack = np.minimum(counts, limits - counts) * (
            (sizes > 0) & (sizes < undecided_sizes[pivot])
        )
        total_slack = slack @ sizes
        if (
            not total_slack
            or undecided_sizes @ np.maximum(chances, 1 - chances) <= allowed_miss
        ):
            return np.floor(counts) + landing(chances, generator)
        forward, backward = (
            min(distance * sizes[pivot], total_slack)
            for distance in (1 - chances[pivot], chances[pivot])
        )
        direction = -slack / total_slack
        direction[pivot] = 1 / sizes[pivot]
        counts = _snap_to_integers(
            counts + _sample_unbiased_step(forward, backward, generator) * direction
        )


def _sample_unbiased_step(
    forward: float, backward: float, generator: random.Random
) -> float:
    """Randomly return ``forward`` or ``-backward``, weighted so that the expected step is zero."""
    return (
        forward if generator.random() * (forward + backward) < backward else -backward
    )


def _snap_to_integers(values: np.ndarray) -> np.ndarray:
    rounded = np.rint(values)
    return np.where(np.abs(values - rounded) > _EPSILON, values, rounded)


def _find_balanced_direction(amounts: np.ndarray) -> np.ndarray:
    """Find the first unit not fixed by the balancing constraints, and project its step onto their null space."""
    basis, _ = np.linalg.qr(amounts)
    pivot = next(unit for unit, row in enumerate(basis) if row @ row < 1 - 1e-6)
    direction = -basis @ basis[pivot]
    direction[pivot] += 1
    return direction
