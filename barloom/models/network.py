"""Train a sigmoid MLP on row blocks. Each loss and gradient evaluation is one Spark job over all blocks."""

import collections
import functools
import itertools
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.models.blocks import (
    build_array_blocks,
    cached,
    sigmoid,
    summed_log_loss,
    total,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a chunk's activations fit in the CPU cache and fill whole cache lines.
_CHUNK_ROWS = 1_200
_CACHE_LINE_BYTES = 64

_REMEMBERED_STEPS = 10
_PATIENCE = 20
_MAX_TRIAL_STEPS = 20

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def fit_network(
    examples: DataFrame,
    n_rows: int,
    layers: Sequence[int],
    max_iterations: int,
    tolerance: float,
    seed: int,
) -> tuple[np.ndarray, list[float]]:
    """Train the network with L-BFGS and return its weights and the mean log loss after each iteration."""
    rng = np.random.default_rng(seed)
    init_weights = [
        rng.uniform(-2.4, 2.4, (n_in + 1) * n_out) / n_in**0.5
        for n_in, n_out in itertools.pairwise(layers)
    ]
    blocks_rdd = build_array_blocks(
        examples,
        n_rows,
        lambda values, target: (values.astype(np.float32), target),
        value_bytes=4,
    )
    with cached(blocks_rdd) as blocks:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            means = (
                total(
                    blocks,
                    functools.partial(
                        _loss_and_gradient, layers, weights.astype(np.float32)
                    ),
                )
                / n_rows
            )
            return float(means[0]), means[1:]

        return _minimize_lbfgs(
            objective, np.concatenate(init_weights), max_iterations, tolerance
        )


def network_margin(
    layers: Sequence[int], weights: np.ndarray, inputs: Sequence[Column]
) -> Column:
    """Return the log odds of an up move, computed in double precision by a vectorised Arrow UDF."""

    def predict_margins(*columns: pa.Array) -> pa.Array:
        values = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        chunks = np.split(
            values, range(_CHUNK_ROWS, values.shape[1], _CHUNK_ROWS), axis=1
        )
        with np.errstate(over="ignore", invalid="ignore"):
            return pa.array(
                np.concatenate(
                    [_compute_margins(layers, weights, chunk) for chunk in chunks]
                )
            )

    return F.arrow_udf(predict_margins, "double")(
        *(column.cast("double") for column in inputs)
    )


def _compute_margins(
    layers: Sequence[int], weights: np.ndarray, signal: np.ndarray
) -> np.ndarray:
    """Compute log odds by summing one input at a time, as matmul may round identical rows differently by position."""
    for layer, (matrix, bias) in enumerate(_unpack_weights(layers, weights)):
        inputs = sigmoid(signal) if layer else signal
        signal = bias[:, None].repeat(signal.shape[1], axis=1)
        for input_weights, input_values in zip(matrix, inputs, strict=True):
            signal += input_weights[:, None] * input_values
    return signal[1] - signal[0]


def _unpack_weights(
    layers: Sequence[int], weights: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return views of each layer's (inputs, units) weight matrix and bias vector."""
    offsets = np.cumsum(
        [(n_in + 1) * n_out for n_in, n_out in itertools.pairwise(layers)]
    )
    parts = (
        part.reshape(-1, n_out)
        for part, n_out in zip(np.split(weights, offsets[:-1]), layers[1:], strict=True)
    )
    return [(part[:-1], part[-1]) for part in parts]


def _loss_and_gradient(
    layers: Sequence[int], weights: np.ndarray, values: np.ndarray, up: np.ndarray
) -> np.ndarray:
    """Return a block's summed log loss followed by its gradient, accumulated in double precision.

    Uses the identity sigmoid(z) = (1 + tanh(z / 2)) / 2. Its scale and offset, the biases and the difference between
    the two outputs are folded into the small weight matrices to avoid applying them to every row.
    """
    matrices = [
        np.vstack(
            [matrix / 2, bias + matrix.sum(axis=0) / 2] if layer else [matrix, bias]
        )
        / 2
        for layer, (matrix, bias) in enumerate(_unpack_weights(layers, weights))
    ]
    margin, gradients = _backpropagate(
        [*matrices[:-1], np.diff(matrices[-1])], values, up
    )
    gradients[-1] = gradients[-1] * [-1, 1]
    for gradient in gradients[1:]:
        gradient[:-1] = (gradient[:-1] + gradient[-1]) / 2
    return np.concatenate(
        [
            [summed_log_loss(margin, up)],
            *(gradient.ravel() / 2 for gradient in gradients),
        ]
    )


def _backpropagate(
    matrices: Sequence[np.ndarray], values: np.ndarray, up: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return each row's log odds and the gradient of the summed log loss for each weight matrix of a tanh network.

    The last row of each matrix holds its biases. The network's single output is half the log odds.
    """
    dtype = matrices[0].dtype
    transposed = [matrix.T.copy() for matrix in matrices]
    output = np.empty((1, len(up)), dtype)
    signed_labels = 2 * up.astype(dtype) - 1
    gradients, width = [np.zeros(matrix.shape) for matrix in matrices], 0
    for start in range(0, len(up), _CHUNK_ROWS):
        rows = slice(start, start + _CHUNK_ROWS)
        if width != len(up[rows]):
            width = len(up[rows])
            layer_inputs = [
                _aligned_ones(len(matrix), width, dtype) for matrix in matrices
            ]
            deltas = [_aligned_ones(len(matrix), width, dtype) for matrix in transposed]
            activations = [layer_input[:-1] for layer_input in layer_inputs]
        activations[0][:] = values[:, rows]
        for layer, hidden in enumerate(activations[1:]):
            np.tanh(
                np.matmul(transposed[layer], layer_inputs[layer], out=hidden),
                out=hidden,
            )
        np.tanh(
            np.matmul(transposed[-1], layer_inputs[-1], out=output[:, rows]),
            out=deltas[-1],
        )
        deltas[-1] -= signed_labels[rows]
        for layer in reversed(range(len(matrices))):
            gradients[layer] += layer_inputs[layer] @ deltas[layer].T
            if layer:
                hidden = activations[layer]
                delta = np.dot(
                    matrices[layer][:-1], deltas[layer], out=deltas[layer - 1]
                )
                delta *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
    return 2 * output[0], gradients


def _aligned_ones(height: int, width: int, dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned matrix of ones, so that SIMD accesses don't cross cache line boundaries."""
    buffer = np.ones(height * width + _CACHE_LINE_BYTES, dtype)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    return buffer[offset : offset + height * width].reshape(height, width)


def _minimize_lbfgs(
    objective: Objective, weights: np.ndarray, max_iterations: int, tolerance: float
) -> tuple[np.ndarray, list[float]]:
    """Run L-BFGS with MLlib's stopping criteria: a near-zero gradient, a loss plateau or a failed line search."""
    loss, gradient = objective(weights)
    losses = [loss]
    history = collections.deque(maxlen=_REMEMBERED_STEPS)
    while len(losses) <= max_iterations and np.linalg.norm(gradient) > max(
        tolerance * loss, 1e-8
    ):
        if not (
            result := _line_search(
                objective, weights, loss, gradient, _search_direction(gradient, history)
            )
        ):
            if not history:
                break
            history.clear()
            continue
        step, loss, new_gradient = result
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        weights, gradient = weights + step, new_gradient
        losses.append(loss)
        if max(losses[-_PATIENCE:]) - loss <= tolerance * losses[0]:
            break
    return weights, losses[1:]


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS descent direction by two-loop recursion over recent (step, gradient difference) pairs."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ direction / (step @ gradient_diff))
        direction -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    direction *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for step, gradient_diff in history:
        direction += (
            alphas.pop() - gradient_diff @ direction / (step @ gradient_diff)
        ) * step
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    direction: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Return (step, loss, gradient) for a step that meets the Wolfe conditions or at least lowers the loss, if any."""
    slope = gradient @ direction
    lower_bound = 0.0
    upper_bound = np.inf
    step_size = 1.0
    result = None
    for _ in range(_MAX_TRIAL_STEPS):
        new_loss, new_gradient = objective(weights + step_size * direction)
        if new_loss <= loss + 1e-4 * step_size * slope:
            lower_bound = step_size
            result = (step_size * direction, new_loss, new_gradient)
            if new_gradient @ direction >= 0.9 * slope:
                break
        else:
            upper_bound = step_size
        step_size = min(4 * step_size, (lower_bound + upper_bound) / 2)
    return result
