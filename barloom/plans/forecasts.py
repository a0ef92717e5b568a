"""Queries that fit, score and compare next-day direction classifiers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.jobs.daily import run_daily_update
from barloom.jobs.research import LASSO, forecast_next_day, run_direction_study
from barloom.jobs.scoring import (
    build_research_dataset,
    score_point_in_time,
    score_production_models,
    train_models,
)
from barloom.models import evaluation
from barloom.models.classifiers import (
    Classifier,
    GradientBoosting,
    Logistic,
    NeuralNet,
    RandomForest,
)
from barloom.models.per_ticker import score_per_ticker
from barloom.operators import splits
from barloom.operators.metrics import scorecard
from barloom.plans.datasets import SPLIT_COLUMNS, labelled_dataset
from barloom.plans.inputs import backfilled, examples
from barloom.plans.panels import feature_panel
from barloom.plans.parameters import AS_OF, RETRAINING_DAYS, UNIVERSE
from barloom.reporting import create_small_df

MODELS = {
    "logistic": Logistic(),
    "unpenalised": Logistic(c=math.inf),
    "lasso_strong": LASSO,
    "elastic_even": Logistic(c=1.0, l1_ratio=0.5),
    "lasso_weak": Logistic(c=1.0, l1_ratio=1.0),
    "elastic_ridge": Logistic(c=0.1, l1_ratio=0.1),
    "forest_d3": RandomForest(max_depth=3, min_leaf_rows=100),
    "forest_d5": RandomForest(max_depth=5, min_leaf_rows=50),
    "forest_d10": RandomForest(max_depth=10, min_leaf_rows=20),
    "boosting_100": GradientBoosting(trees=100, learning_rate=0.1),
    "boosting_200": GradientBoosting(trees=200, learning_rate=0.05),
    "net_16": NeuralNet(hidden_layers=(16,), max_iterations=50),
    "net_32_16": NeuralNet(hidden_layers=(32, 16)),
    "net_64_32_16": NeuralNet(hidden_layers=(64, 32, 16)),
}


def direction_model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso logistic model on features built from landed bars and return its train and test metrics."""
    return run_direction_study(
        feature_panel(spark, data_dir), MODELS["lasso_strong"]
    ).scorecard


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and a daily update, then forecast the next day's direction for each bar the update added."""
    landed_df, universes_df, store = backfilled(spark, data_dir)
    if (
        not store.research.exists()
        or run_daily_update(
            landed_df, universes_df, store.root, UNIVERSE, AS_OF
        ).blocked_by
    ):
        return evaluation.score_rows(landed_df.select("ticker", "trade_date"), None)
    return forecast_next_day(store, MODELS["logistic"])


def stored_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the updated production table with a logistic model and a random forest saved before the daily update."""
    landed_df, universes_df, store = backfilled(spark, data_dir)
    classifiers = {"logistic": MODELS["logistic"], "forest": MODELS["forest_d5"]}
    is_trained = store.research.exists() and train_models(store, classifiers)
    if (
        not is_trained
        or run_daily_update(
            landed_df, universes_df, store.root, UNIVERSE, AS_OF
        ).blocked_by
    ):
        probability_fields = ", ".join(
            f"{name}_probability double" for name in classifiers
        )
        return create_small_df(
            spark,
            [],
            f"ticker string, trade_date date, {probability_fields}, trained_through date",
        )
    return score_production_models(store, list(classifiers))


def point_in_time_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the updated production table with the model version active on each date, retraining every six months."""
    landed_df, universes_df, store = backfilled(spark, data_dir)
    if store.research.exists():
        labelled_df = build_research_dataset(store, as_of=max(RETRAINING_DAYS))
        for retraining_date in RETRAINING_DAYS:
            train_models(
                store,
                {"logistic": MODELS["logistic"]},
                as_of=retraining_date,
                examples=labelled_df,
            )
    is_trained = store.model("logistic").exists()
    if (
        not is_trained
        or run_daily_update(
            landed_df, universes_df, store.root, UNIVERSE, AS_OF
        ).blocked_by
    ):
        schema = "ticker string, trade_date date, model_version int, target int, probability double, predicted int"
        return create_small_df(spark, [], schema)
    return score_point_in_time(store, "logistic")


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with the baseline ridge logistic model."""
    return _score_model(spark, data_dir, "logistic")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with a random forest."""
    return _score_model(spark, data_dir, "forest_d5")


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with gradient-boosted trees."""
    return _score_model(spark, data_dir, "boosting_100")


def neural_net_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with a neural network that has hidden layers of 32 and 16 units."""
    return _score_model(spark, data_dir, "net_32_16")


def neural_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``net_32_16`` network's training loss at each iteration, until it stops improving."""
    network = evaluation.fit_model(
        _load_split_dataset(spark, data_dir), MODELS["net_32_16"]
    )
    return evaluation.get_training_history(spark, network)


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by coefficient magnitude in a lasso logistic model."""
    lasso = evaluation.fit_model(
        _load_split_dataset(spark, data_dir), MODELS["lasso_strong"]
    )
    return evaluation.rank_coefficients(spark, lasso)


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in two random forests and a gradient boosting model."""
    models = _get_models("forest_d5", "forest_d3", "boosting_100")
    ensembles = evaluation.fit_models(_load_split_dataset(spark, data_dir), models)
    return evaluation.rank_feature_importances(spark, ensembles)


def per_ticker_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model per ticker and use it to score that ticker's rows."""
    return score_per_ticker(
        splits.time_split_per_instrument(examples(spark, data_dir))
    ).rows


def per_ticker_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test metrics for each per-ticker model."""
    return scorecard(
        per_ticker_models(spark, data_dir), ["ticker", "split"], small_groups=True
    )


def per_ticker_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-sample metrics for per-ticker models over five rolling folds of each ticker's history."""
    folds_df = splits.assign_folds_per_instrument(examples(spark, data_dir))
    scored_df = score_per_ticker(folds_df, by=["ticker", "fold"]).rows
    return scorecard(
        scored_df.where(F.col("split") == splits.TEST),
        ["ticker", "fold"],
        small_groups=True,
    )


def compare_logistic_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unpenalised, lasso and elastic-net logistic models on the same time split."""
    models = _get_models(
        "unpenalised", "lasso_strong", "elastic_even", "lasso_weak", "elastic_ridge"
    )
    return evaluation.compare_models(_load_split_dataset(spark, data_dir), models)


def compare_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two random forests and two boosting models with the baseline, showing how much each overfits."""
    models = _get_models(
        "logistic", "forest_d5", "forest_d10", "boosting_100", "boosting_200"
    )
    return evaluation.compare_models(_load_split_dataset(spark, data_dir), models)


def compare_neural_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three neural network sizes with the baseline and a shallow random forest."""
    models = _get_models("logistic", "forest_d3", "net_16", "net_32_16", "net_64_32_16")
    return evaluation.compare_models(_load_split_dataset(spark, data_dir), models)


def walk_forward_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stability of the baseline's out-of-sample metrics over five rolling folds."""
    return _evaluate_walk_forward(spark, data_dir, "logistic")


def walk_forward_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stability of a shallow random forest's out-of-sample metrics over five rolling folds."""
    return _evaluate_walk_forward(spark, data_dir, "forest_d3")


def _get_models(*names: str) -> dict[str, Classifier]:
    return {name: MODELS[name] for name in names}


def _load_split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.time_split(labelled_dataset(spark, data_dir))


def _score_model(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    scored_df = evaluation.fit_and_score(
        _load_split_dataset(spark, data_dir), MODELS[model_name]
    )
    return scored_df.select(*SPLIT_COLUMNS, "probability", "predicted")


def _evaluate_walk_forward(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    dataset = labelled_dataset(spark, data_dir)
    fold_scores = evaluation.score_walk_forward_folds(
        dataset, MODELS[model_name], splits.build_walk_forward_folds(dataset)
    )
    return evaluation.summarize_fold_metrics(fold_scores)
