"""Fit classifiers on the training split of a dataset and evaluate them on the test split.

If the training data is missing a class, no model can be fitted and every function here returns an empty result.
"""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.models.classifiers import Classifier, Logistic, NeuralNet, TreeEnsemble
from barloom.models.scaling import TrainingSet, build_training_set
from barloom.operators.features import MODEL_INPUTS
from barloom.operators.metrics import MEASURES, scorecard
from barloom.operators.panels import union_panels, union_sources
from barloom.operators.splits import TEST, TRAIN, Fold
from barloom.reporting import create_small_df
from barloom.workspace import checkpoint

log = logging.getLogger(__name__)

CONCURRENT_FITS = 5

# Each running fit caches its training rows, so concurrency is reduced when their total would exceed this limit.
MAX_CACHED_ROWS_PER_CORE = 4_000_000


def fit_concurrently(
    fits: Sequence[tuple[Classifier, TrainingSet]],
) -> list[Classifier]:
    """Run distributed fits concurrently to keep executors busy while any one fit is between iterations."""
    with ThreadPoolExecutor(
        min(
            [
                CONCURRENT_FITS,
                *(_max_concurrent_fits(train_set) for _, train_set in fits),
            ]
        )
    ) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(train_set.rows.sparkSession)(classifier.fit),
                train_set,
            )
            for classifier, train_set in fits
        ]
        return [future.result() for future in futures]


def fit_models(
    dataset: DataFrame,
    classifiers: Mapping[str, Classifier],
    inputs: Sequence[str] = MODEL_INPUTS,
) -> dict[str, Classifier]:
    """Fit each classifier on the training split. Return an empty dict if that split is missing a class."""
    train_set = build_training_set(dataset, inputs)
    if not train_set.has_both_classes:
        log.warning(
            "Nothing fitted: %d of the %d training rows are up",
            train_set.n_up,
            train_set.n_rows,
        )
        return {}
    fitted = fit_concurrently(
        [(classifier, train_set) for classifier in classifiers.values()]
    )
    return dict(zip(classifiers, fitted, strict=True))


def fit_model(
    dataset: DataFrame, classifier: Classifier, inputs: Sequence[str] = MODEL_INPUTS
) -> Classifier | None:
    """Fit a single classifier on the training split. Return None if that split is missing a class."""
    return fit_models(dataset, {"model": classifier}, inputs).get("model")


def score_rows(rows: DataFrame, fitted: Classifier | None) -> DataFrame:
    """Add ``probability`` and ``predicted`` columns. Return an empty DataFrame if there is no fitted model."""
    if fitted is None:
        return rows.withColumns(
            {"probability": F.lit(0.0), "predicted": F.lit(0)}
        ).where(F.lit(False))
    return fitted.score(rows)


def fit_and_score(
    dataset: DataFrame, classifier: Classifier, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Fit on the training split, then score both the training and test splits."""
    return score_rows(dataset, fit_model(dataset, classifier, inputs))


def compare_models(
    dataset: DataFrame,
    classifiers: Mapping[str, Classifier],
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Return train and test accuracy and AUC per ``model_name``, along with the train-test accuracy gap."""
    fitted = fit_models(dataset, classifiers, inputs)
    scored_df = union_sources(
        {name: score_rows(dataset, fitted.get(name)) for name in classifiers},
        "model_name",
    )
    alias_templates = {
        "n_samples": "n_{}",
        "accuracy": "{}_accuracy",
        "roc_auc": "{}_auc",
    }
    pivot_exprs = [
        F.max(F.when(F.col("split") == split, F.col(metric))).alias(
            template.format(split)
        )
        for metric, template in alias_templates.items()
        for split in (TRAIN, TEST)
    ]
    return (
        scorecard(scored_df, ["model_name", "split"])
        .groupBy("model_name")
        .agg(*pivot_exprs)
        .withColumn("overfit_gap", F.expr("train_accuracy - test_accuracy"))
    )


def score_walk_forward_folds(
    dataset: DataFrame,
    classifier: Classifier,
    folds: Sequence[Fold],
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Score each fold's test rows with a model and scaler fitted only on that fold's training rows."""

    def filter_split(fold: Fold, split: str) -> DataFrame:
        return dataset.where(fold.split() == split)

    def add_fold_metadata(df: DataFrame, fold: Fold, n_train: int) -> DataFrame:
        bounds = {
            name: F.lit(getattr(fold, name)).cast("date")
            for name in ("train_start", "test_start", "test_end")
        }
        return df.withColumns(
            {
                "fold": F.lit(fold.number),
                **bounds,
                "n_train": F.lit(n_train).cast("bigint"),
            }
        )

    train_sets = {
        fold: TrainingSet.of(filter_split(fold, TRAIN), inputs)
        for fold in folds
        if fold.test_start
    }
    train_sets = {
        fold: train_set
        for fold, train_set in train_sets.items()
        if train_set.has_both_classes
    }
    if not train_sets:
        log.warning(
            "Nothing fitted: no fold has test dates and both classes in training"
        )
        return add_fold_metadata(
            score_rows(dataset, None), Fold(0, None, None, None, None), 0
        )
    models = fit_concurrently(
        [(classifier, train_set) for train_set in train_sets.values()]
    )
    return union_panels(
        add_fold_metadata(model.score(filter_split(fold, TEST)), fold, train_set.n_rows)
        for (fold, train_set), model in zip(train_sets.items(), models, strict=True)
    )


def summarize_fold_metrics(scores: DataFrame) -> DataFrame:
    """Return per-fold metrics for ``score_walk_forward_folds`` output, with the mean and stddev of accuracy and AUC."""
    fold_cols = ["fold", "train_start", "test_start", "test_end", "n_train"]
    metrics_df = checkpoint(scorecard(scores, fold_cols))
    summary = F.struct(
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_samp("accuracy").alias("std_accuracy"),
        F.avg("roc_auc").alias("mean_auc"),
        F.stddev_samp("roc_auc").alias("std_auc"),
    )
    return metrics_df.withColumn("spread", metrics_df.agg(summary).scalar()).select(
        *fold_cols, *MEASURES, "spread.*"
    )


def rank_coefficients(spark: SparkSession, fitted: Logistic | None) -> DataFrame:
    """Rank the features of a logistic regression model by absolute coefficient."""
    coefficients = fitted.coefficients() if fitted else {}
    rows = [
        (name, value, abs(value), rank)
        for rank, name, value in _rank_by_magnitude(coefficients)
    ]
    return create_small_df(
        spark,
        rows,
        "feature string, coefficient double, abs_coefficient double, row_no int",
    )


def rank_feature_importances(
    spark: SparkSession, fitted: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Rank the features of each tree ensemble by importance."""
    rows = [
        (model_name, name, value, rank)
        for model_name, model in fitted.items()
        for rank, name, value in _rank_by_magnitude(model.importances())
    ]
    return create_small_df(
        spark, rows, "model_name string, feature string, importance double, row_no int"
    )


def get_training_history(spark: SparkSession, fitted: NeuralNet | None) -> DataFrame:
    """Return a network's training loss and loss improvement per iteration, and whether training stopped early."""
    losses = fitted.loss_history() if fitted else []
    rows = [
        (
            index + 1,
            loss,
            losses[index - 1] - loss if index else None,
            len(losses) < fitted.max_iterations,
        )
        for index, loss in enumerate(losses)
    ]
    return create_small_df(
        spark,
        rows,
        "iteration int, training_loss double, improvement double, stopped_early boolean",
    )


def _max_concurrent_fits(train_set: TrainingSet) -> int:
    """Return how many fits of this size can run concurrently within the cache limit (at least one)."""
    cores = train_set.rows.sparkSession.sparkContext.defaultParallelism
    return max(cores * MAX_CACHED_ROWS_PER_CORE // max(train_set.n_rows, 1), 1)


def _rank_by_magnitude(values: Mapping[str, float]) -> list[tuple[int, str, float]]:
    names = sorted(values, key=lambda name: (-abs(values[name]), name))
    return [(rank, name, values[name]) for rank, name in enumerate(names, 1)]
