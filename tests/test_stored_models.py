"""Tests for persisting models in one run and loading them in another."""

import math
import shutil

import numpy as np
import pytest
from barloom.jobs.scoring import score_production, track_record, train_models
from barloom.models.classifiers import (
    GradientBoosting,
    Logistic,
    NeuralNet,
    RandomForest,
)
from barloom.models.scaling import TrainingSet
from barloom.operators.features import MODEL_INPUTS
from barloom.plans import forecasts, loading_sql, panels_sql
from barloom.plans.parameters import RETRAINING_DAYS
from tests import brute_force
from tests.builders import bars, to_pandas, collect_sorted_tuples, universe, weekday
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def training(spark):
    feature_exprs = ("100 + 30 * sin(id) AS x", "cos(3 * id) AS y")
    train_df = spark.range(400, numPartitions=2).selectExpr(
        "id", *feature_exprs, "int(sin(id) + sin(7 * id) > 0) AS target"
    )
    return TrainingSet.of(train_df, ["x", "y"])


CLASSIFIERS = {
    "logistic": Logistic(c=math.inf),
    "forest": RandomForest(trees=3, max_depth=None, min_leaf_rows=60),
    "boosting": GradientBoosting(trees=2, max_depth=2),
    "network": NeuralNet(hidden_layers=(3,), max_iterations=3),
}


def test_production_scores_match_reference_model_trained_on_research_table(
    spark, data_dir
):
    feature_cols = list(MODEL_INPUTS)
    key_cols = ["ticker", "trade_date"]
    research_pdf = to_pandas(
        run_sql(panels_sql.with_features(loading_sql.BACKFILL_UNIVERSE), data_dir)
    )
    research_pdf["change"] = (
        research_pdf.groupby("ticker").close_px.shift(-1)
        / research_pdf.close_px.replace(0, np.nan)
        - 1
    )
    train_pdf = research_pdf.dropna(subset=[*feature_cols, "change"])
    production_pdf = to_pandas(run_sql(loading_sql.DAILY_UPDATE, data_dir))
    feature_matrix = np.vstack([train_pdf[feature_cols], production_pdf[feature_cols]])
    target = np.concatenate([train_pdf.change > 0, np.zeros(len(production_pdf))])
    _, expected = brute_force.logistic(
        feature_matrix, target, np.arange(len(feature_matrix)) < len(train_pdf)
    )

    scored_pdf = to_pandas(forecasts.stored_model_scoring(spark, data_dir))
    assert scored_pdf[key_cols].equals(production_pdf[key_cols]) and set(
        scored_pdf.trained_through
    ) == {train_pdf.trade_date.max()}
    np.testing.assert_allclose(
        scored_pdf.logistic_probability, expected[len(train_pdf) :], atol=5e-5
    )
    assert scored_pdf.forest_probability.isna().equals(
        production_pdf[feature_cols].isna().any(axis=1)
    )
    in_sample_pdf = scored_pdf.merge(train_pdf[[*key_cols, "change"]]).dropna()
    logistic_auc, forest_auc = (
        brute_force.scorecard(in_sample_pdf.change > 0, in_sample_pdf[col_name])[
            "roc_auc"
        ]
        for col_name in scored_pdf.columns[2:4]
    )
    assert forest_auc > logistic_auc - 0.03


def test_point_in_time_forecasts_use_models_trained_without_lookahead(spark, data_dir):
    feature_cols = list(MODEL_INPUTS)
    key_cols = ["ticker", "trade_date"]
    research_pdf = to_pandas(
        run_sql(panels_sql.with_features(loading_sql.BACKFILL_UNIVERSE), data_dir)
    )
    production_pdf = to_pandas(run_sql(loading_sql.DAILY_UPDATE, data_dir))

    def compute_forward_return(panel_pdf):
        return (
            panel_pdf.groupby("ticker").close_px.shift(-1)
            / panel_pdf.close_px.replace(0, np.nan)
            - 1
        )

    for model_version, as_of in enumerate(RETRAINING_DAYS, 1):
        history_pdf = research_pdf[research_pdf.trade_date <= as_of]
        train_pdf = history_pdf.assign(change=compute_forward_return).dropna(
            subset=[*feature_cols, "change"]
        )
        feature_matrix = np.vstack(
            [train_pdf[feature_cols], production_pdf[feature_cols]]
        )
        target = np.concatenate([train_pdf.change > 0, np.zeros(len(production_pdf))])
        _, expected = brute_force.logistic(
            feature_matrix, target, np.arange(len(feature_matrix)) < len(train_pdf)
        )
        is_out_of_sample = production_pdf.trade_date >= history_pdf.trade_date.max()
        production_pdf.loc[is_out_of_sample, "probability"] = expected[
            len(train_pdf) :
        ][is_out_of_sample]
        production_pdf.loc[is_out_of_sample, "model_version"] = model_version

    forecasts_df = forecasts.point_in_time_forecasts(spark, data_dir)
    scored_pdf = to_pandas(forecasts_df)
    assert scored_pdf[[*key_cols, "model_version"]].equals(
        production_pdf[[*key_cols, "model_version"]]
    )
    np.testing.assert_allclose(
        scored_pdf.probability, production_pdf.probability, atol=5e-5
    )
    np.testing.assert_array_equal(
        scored_pdf.target, np.sign(compute_forward_return(production_pdf)).clip(lower=0)
    )
    scores_by_version = scored_pdf.dropna().groupby("model_version")
    scorecards = track_record(forecasts_df).orderBy("model_version").collect()
    assert len(scorecards) == len(RETRAINING_DAYS)
    for scorecard, (model_version, version_pdf) in zip(scorecards, scores_by_version):
        expected = {
            "model_version": model_version,
            **brute_force.scorecard(version_pdf.target, version_pdf.probability),
        }
        assert scorecard.asDict() == pytest.approx(expected)
