"""Fit a separate logistic regression model on each ticker's history.

Thousands of small fits would take thousands of MLlib jobs, so the tickers are distributed across Spark tasks instead.
Each fit takes a few Newton steps on a history whose size is bounded by the trading calendar.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.models.scaling import MIN_STDDEV
from barloom.operators.features import MODEL_INPUTS
from barloom.operators.splits import TRAIN
from barloom.sources.offenders import PartialResult, quarantine_records
from barloom.workspace import materialize_to_parquet

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NEWTON_STEPS = 100

# Stop after a step whose expected loss decrease is below this. Smaller gains would be lost to floating-point rounding.
_CONVERGED_GAIN = 1e-9


def score_per_ticker(
    dataset: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    c: float = 1.0,
    by: Sequence[str] = ("ticker",),
    time: str = "trade_date",
    skipped_dir: str | None = None,
) -> PartialResult:
    """Score a split dataset with one ridge logistic model per group, scaled and fitted on that group's training rows.

    Groups are keyed on ``by``. A group that fails to fit doesn't affect the others: it is excluded and quarantined in
    ``skipped_dir`` with a ``reason`` of "one_class", "overflow", "singular" or "not_converged". Only training rows can
    cause a failure. A test row that can't be scored for numerical reasons is kept with a null probability.
    """
    if not 0 < c < np.inf:
        raise ValueError(
            "c must be positive and finite: short histories are often separable"
        )
    base_cols = [*by, time, "split", "target"]
    feature_cols = list(inputs)

    def score_history(history: pa.Table) -> pa.Table:
        features = np.column_stack([history[name].to_numpy() for name in feature_cols])
        is_training = history["split"].to_numpy() == TRAIN
        try:
            probability, reason = (
                _fit_and_predict(
                    features, history["target"].to_numpy(), is_training, c
                ),
                None,
            )
        except _ModelFitError as error:
            history, probability, reason = history[:1], np.full(1, np.nan), str(error)
        scored = history.select(base_cols).append_column(
            "probability", pa.array(probability, from_pandas=True)
        )
        return scored.append_column(
            "reason", pa.repeat(pa.scalar(reason, pa.string()), len(scored))
        )

    schema = (
        dataset.select(*base_cols)
        .schema.toNullable()
        .add("probability", "double")
        .add("reason", "string")
    )
    # Parquet compresses the repeated group keys to almost nothing and lets readers prune unused columns.
    results_df = materialize_to_parquet(
        dataset.select(*base_cols, *feature_cols)
        .groupBy(*by)
        .applyInArrow(score_history, schema),
        "own-scores",
    )
    failed_df = results_df.where(F.isnotnull("reason")).select(*by, "reason")
    return PartialResult(
        results_df.where(F.isnull("reason")).select(
            *base_cols, "probability", F.expr("int(probability > 0.5) AS predicted")
        ),
        quarantine_records(failed_df, "histories could not be fitted", skipped_dir),
    )


class _ModelFitError(Exception):
    """Raised when a group's model can't be fitted. The message is the reason code."""


def _fit_and_predict(
    features: np.ndarray, target: np.ndarray, is_training: np.ndarray, c: float
) -> np.ndarray:
    """Fit on the training rows and return a probability for every row, or NaN where its features overflow."""
    if len(np.unique(target[is_training])) < 2:
        raise _ModelFitError("one_class")
    with np.errstate(over="ignore", invalid="ignore"):
        stddev = features[is_training].std(axis=0)
        scaled = (features - features[is_training].mean(axis=0)) / np.where(
            stddev < MIN_STDDEV, 1, stddev
        )
        design = np.column_stack([np.ones(len(scaled)), scaled])
        is_finite = np.isfinite(scaled).all(axis=1)
        if not is_finite[is_training].all():
            raise _ModelFitError("overflow")
        try:
            weights = _fit_ridge_logistic(design[is_training], target[is_training], c)
        except np.linalg.LinAlgError as error:
            raise _ModelFitError("singular") from error
        return np.where(is_finite, _sigmoid(design @ weights), np.nan)


def _fit_ridge_logistic(design: np.ndarray, target: np.ndarray, c: float) -> np.ndarray:
    """Fit weights using Newton's method with step halving. The first column is the unpenalised intercept."""
    penalty = np.r_[0.0, np.full(design.shape[1] - 1, 1 / c)]

    def compute_loss(weights: np.ndarray) -> float:
        margin = design @ weights
        return (
            np.sum(np.logaddexp(0, margin) - target * margin) + penalty @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = _sigmoid(design @ weights)
        gradient = design.T @ (probability - target) + penalty * weights
        hessian = (design.T * (probability * (1 - probability))) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < _CONVERGED_GAIN:
            return weights - step
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise _ModelFitError("not_converged")


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
