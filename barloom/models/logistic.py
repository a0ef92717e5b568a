"""Fit regularised logistic regression on row blocks using Newton's method, which needs only a few Spark jobs."""

import functools
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from barloom.models.blocks import (
    build_array_blocks,
    cached,
    sigmoid,
    summed_log_loss,
    total,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_SWEEPS = 10_000

# A scaled feature whose Hessian diagonal is below this threshold is treated as constant and keeps a zero coefficient.
_FLAT = 1e-20


def fit_logistic(
    examples: DataFrame,
    n_rows: int,
    c: float,
    l1_ratio: float,
    max_iterations: int,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimise the ``Logistic`` objective on scaled features."""
    dim = len(examples.columns)
    penalty = np.r_[0.0, np.full(dim - 1, 1 / (c * n_rows))]
    l1_reg = l1_ratio * penalty
    l2_reg = (1 - l1_ratio) * penalty
    with cached(
        build_array_blocks(examples, n_rows, lambda *arrays: arrays, value_bytes=8)
    ) as blocks:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            means = (
                total(blocks, functools.partial(_loss_gradient_and_hessian, weights))
                / n_rows
            )
            loss = means[0] + l1_reg @ np.abs(weights) + l2_reg @ weights**2 / 2
            return (
                loss,
                means[1 : dim + 1] + l2_reg * weights,
                means[dim + 1 :].reshape(dim, dim) + np.diag(l2_reg),
            )

        weights = np.zeros(dim)
        loss, gradient, hessian = objective(weights)
        for _ in range(max_iterations):
            step = _newton_step(weights, gradient, hessian, l1_reg)
            expected_decrease = (
                l1_reg @ (np.abs(weights) - np.abs(weights + step)) - gradient @ step
            )
            while (
                expected_decrease > tolerance
                and not (trial := objective(weights + step))[0] < loss
            ):
                step, expected_decrease = step / 2, expected_decrease / 2
            weights = weights + step
            if expected_decrease <= tolerance:
                break
            loss, gradient, hessian = trial
    return float(weights[0]), weights[1:]


def _loss_gradient_and_hessian(
    weights: np.ndarray, values: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return a block's summed log loss, gradient and Hessian, concatenated into one flat array."""
    design = np.vstack([np.ones(len(target)), values])
    margin = weights @ design
    probability = sigmoid(margin)
    hessian = (design * (probability * (1 - probability))) @ design.T
    return np.r_[
        summed_log_loss(margin, target),
        design @ (probability - target),
        hessian.ravel(),
    ]


def _newton_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1_reg: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the quadratic approximation of the loss plus the L1 penalty."""
    if not l1_reg.any():
        return -np.linalg.lstsq(hessian, gradient, rcond=None)[0]
    step = np.zeros(len(weights))
    curvature = hessian.diagonal()
    for _ in range(_MAX_SWEEPS):
        previous_step = step.copy()
        for index in np.flatnonzero(curvature > _FLAT):
            rho = (
                curvature[index] * (weights[index] + step[index])
                - gradient[index]
                - hessian[index] @ step
            )
            step[index] = (
                np.sign(rho) * max(abs(rho) - l1_reg[index], 0) / curvature[index]
                - weights[index]
            )
        if np.abs(step - previous_step).max() < 1e-13:
            break
    return step
