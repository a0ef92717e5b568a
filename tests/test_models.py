"""Tests for classifiers on small synthetic datasets with a known signal."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC
from pyspark.sql import Observation
from pyspark.sql import functions as F

from barloom.errors import NotFittedError
from barloom.jobs.research import add_out_of_sample_probability, run_backtest
from barloom.models import evaluation, per_ticker
from barloom.models.classifiers import (
    CustomClassifier,
    GradientBoosting,
    Logistic,
    NeuralNet,
    RandomForest,
)
from barloom.models.per_ticker import score_per_ticker
from barloom.models.scaling import build_training_set
from barloom.operators import splits
from barloom.reporting import create_small_df
from tests import brute_force
from tests.builders import to_pandas, collect_sorted_tuples, weekday
from tests.comparison import assert_same_rows

INPUT_COLUMNS = ["cue", "noise", "flat"]
SCHEMA = (
    "ticker string, trade_date date, cue double, noise double, flat double, target int"
)
CLASSIFIERS = {
    "logistic": Logistic(),
    "forest": RandomForest(trees=15, min_leaf_rows=10),
    "boosting": GradientBoosting(trees=5, min_leaf_rows=10),
    "network": NeuralNet(hidden_layers=(4,), max_iterations=20),
}


def make_labeled_rows(ticker, n_days, slope=3.0, seed=0):
    """Generate rows whose label depends on ``cue``. The other features are heavy-tailed noise and a constant."""
    rng = np.random.default_rng(seed)
    signal = rng.normal(size=n_days)
    noise = rng.standard_t(2, n_days)
    target = slope * signal + rng.logistic(size=n_days) > 0
    return [
        (ticker, weekday(day), 50 + 10 * signal[day], noise[day], 0.1, int(target[day]))
        for day in range(n_days)
    ]


@pytest.fixture(scope="module")
def dataset(spark):
    rows = [row for i in range(5) for row in make_labeled_rows(f"T{i}", 200, seed=i)]
    return splits.time_split(create_small_df(spark, rows, SCHEMA).coalesce(3))


def test_all_classifiers_generalize_to_test_split(dataset):
    results = evaluation.compare_models(dataset, CLASSIFIERS, INPUT_COLUMNS).collect()
    assert {row.model_name for row in results} == set(CLASSIFIERS)
    for row in results:
        assert (row.n_train, row.n_test) == (800, 200)
        assert row.test_accuracy > 0.75 and row.test_auc > 0.85
        assert row.overfit_gap == row.train_accuracy - row.test_accuracy


def test_custom_mllib_classifiers_work_with_or_without_probabilities(dataset):
    custom_classifiers = {
        "tree": CustomClassifier(prototype=DecisionTreeClassifier(maxDepth=3)),
        "svm": CustomClassifier(prototype=LinearSVC(maxIter=5)),
    }
    results = evaluation.compare_models(
        dataset, custom_classifiers, INPUT_COLUMNS
    ).collect()
    assert [row.test_accuracy > 0.75 and row.test_auc > 0.85 for row in results] == [
        True,
        True,
    ]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_held_out_rows_do_not_leak_into_training(dataset, name):
    corrupted_df = dataset.withColumns(
        {
            "cue": F.expr("if(split = 'test', 1e9, cue)"),
            "target": F.expr("if(split = 'test', 1 - target, target)"),
        }
    )
    models = [
        evaluation.fit_model(df, CLASSIFIERS[name], INPUT_COLUMNS)
        for df in (dataset, corrupted_df)
    ]
    scores = [model.score(dataset.drop("target")) for model in models]
    assert_same_rows(*scores, tolerance=1e-6)


@pytest.mark.parametrize(
    ("c", "l1_ratio"),
    [(1.0, 0.0), (0.01, 0.0), (0.02, 1.0), (0.05, 0.5), (math.inf, 0.0)],
)
def test_logistic_converges_to_reference_solution(dataset, c, l1_ratio):
    model = evaluation.fit_model(
        dataset, Logistic(c=c, l1_ratio=l1_ratio), INPUT_COLUMNS
    )
    scores = to_pandas(model.score(dataset))
    coefficients, probability = brute_force.logistic(
        scores[INPUT_COLUMNS[:2]], scores.target, scores.split == "train", c, l1_ratio
    )
    np.testing.assert_allclose(
        list(model.coefficients().values()), [*coefficients, 0], atol=1e-5
    )
    np.testing.assert_allclose(scores.probability, probability, atol=1e-5)


def test_feature_rankings_put_signal_first_and_constant_last(spark, dataset):
    explainable = {
        name: CLASSIFIERS[name] for name in ("logistic", "forest", "boosting")
    }
    models = evaluation.fit_models(dataset, explainable, INPUT_COLUMNS)
    coefficients = to_pandas(
        evaluation.rank_coefficients(spark, models.pop("logistic")), ["row_no"]
    )
    assert list(coefficients.feature) == INPUT_COLUMNS
    for _, ranking in to_pandas(
        evaluation.rank_feature_importances(spark, models), ["row_no"]
    ).groupby("model_name"):
        assert list(ranking.feature) == INPUT_COLUMNS
        assert (
            ranking.importance.sum() == pytest.approx(1)
            and ranking.importance.iloc[-1] == 0
        )


def test_ranking_unscaled_coefficients_warns(spark, dataset, reports):
    evaluation.rank_coefficients(
        spark,
        evaluation.fit_model(dataset, Logistic(scale_inputs=False), INPUT_COLUMNS),
    )
    assert "not scaled" in reports.text


def test_neural_net_stops_early_when_loss_plateaus(spark, dataset):
    model = evaluation.fit_model(
        dataset,
        NeuralNet(hidden_layers=(2,), max_iterations=500, tolerance=1e-3),
        INPUT_COLUMNS,
    )
    history = to_pandas(evaluation.get_training_history(spark, model), ["iteration"])
    assert history.stopped_early.all() and len(history) < 500
    scores = to_pandas(model.score(dataset.where("split = 'train'")))
    assert history.training_loss.min() == pytest.approx(
        brute_force.log_loss(scores.target, scores.probability), abs=0.02
    )


def test_rows_with_missing_features_get_null_predictions(spark, dataset):
    rows = [(signal, 0.0, 0.1) for signal in (80.0, None, math.nan)]
    unlabeled_df = create_small_df(spark, rows, "cue double, noise double, flat double")
    for model in evaluation.fit_models(dataset, CLASSIFIERS, INPUT_COLUMNS).values():
        assert collect_sorted_tuples(
            model.score(unlabeled_df.repartition(1)), "predicted"
        ) == [(None,), (None,), (1,)]


def test_scoring_works_after_session_uses_observation(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    dataset = splits.time_split(
        create_small_df(session, make_labeled_rows("A", 50), SCHEMA).repartition(2)
    )
    assert (
        len(evaluation.fit_and_score(dataset, Logistic(), INPUT_COLUMNS).collect())
        == 50
    )


def test_unfitted_classifier_raises_not_fitted_error(dataset):
    Logistic().fit(build_training_set(dataset, INPUT_COLUMNS))
    score_calls = [
        lambda classifier=classifier: classifier.score(dataset)
        for classifier in CLASSIFIERS.values()
    ]
    for call in (
        *score_calls,
        Logistic().coefficients,
        RandomForest().importances,
        NeuralNet().loss_history,
    ):
        with pytest.raises(NotFittedError):
            call()


def test_single_class_training_data_returns_empty_results(spark, dataset):
    single_class_df = dataset.withColumn("target", F.lit(1))
    with pytest.raises(ValueError):
        Logistic().fit(build_training_set(single_class_df, INPUT_COLUMNS))
    folds = splits.build_walk_forward_folds(single_class_df)
    for result in (
        evaluation.fit_and_score(single_class_df, Logistic(), INPUT_COLUMNS),
        evaluation.compare_models(single_class_df, CLASSIFIERS, INPUT_COLUMNS),
        evaluation.summarize_fold_metrics(
            evaluation.score_walk_forward_folds(
                single_class_df, Logistic(), folds, INPUT_COLUMNS
            )
        ),
        evaluation.rank_coefficients(spark, None),
        evaluation.get_training_history(spark, None),
    ):
        assert result.isEmpty()


def test_single_class_folds_are_skipped(dataset):
    late_positives_df = dataset.withColumn(
        "target",
        F.when(F.col("trade_date") < weekday(140), 0).otherwise(F.col("target")),
    )
    scores = evaluation.score_walk_forward_folds(
        late_positives_df,
        Logistic(),
        splits.build_walk_forward_folds(late_positives_df),
        INPUT_COLUMNS,
    )
    metrics = to_pandas(evaluation.summarize_fold_metrics(scores), ["fold"])
    assert list(metrics.fold) == [3, 4, 5]
    assert (metrics.mean_auc[0], metrics.std_accuracy[2]) == pytest.approx(
        (metrics.roc_auc.mean(), metrics.accuracy.std())
    )


def test_fits_one_model_per_ticker_and_skips_unfittable_tickers(spark):
    rows = (
        make_labeled_rows("UP", 101)
        + make_labeled_rows("DOWN", 60, slope=-3)
        + make_labeled_rows("SEPARABLE", 30, slope=1e9)
        + make_labeled_rows("LONE", 1)
    )
    rows += [(*row[:5], 1) for row in make_labeled_rows("ONE CLASS", 20)]
    rows += [
        (*row[:2], math.inf, *row[3:]) for row in make_labeled_rows("OVERFLOW", 20)
    ]
    dataset = create_small_df(spark, rows, SCHEMA)
    scored_df, skipped_df = score_per_ticker(
        splits.time_split_per_instrument(dataset), INPUT_COLUMNS
    )
    scores = to_pandas(scored_df).merge(to_pandas(dataset))
    assert collect_sorted_tuples(skipped_df) == [
        ("LONE", "one_class"),
        ("ONE CLASS", "one_class"),
        ("OVERFLOW", "overflow"),
    ]
    assert set(scores.ticker) == {"UP", "DOWN", "SEPARABLE"}
    for _, ticker_scores in scores.groupby("ticker"):
        is_training = np.arange(len(ticker_scores)) < 4 * len(ticker_scores) // 5
        np.testing.assert_array_equal(ticker_scores.split == "train", is_training)
        _, probability = brute_force.logistic(
            ticker_scores[INPUT_COLUMNS], ticker_scores.target, is_training
        )
        np.testing.assert_allclose(ticker_scores.probability, probability, atol=1e-6)


def test_overflow_in_test_row_affects_only_that_row(spark):
    *rows, last_row = make_labeled_rows("A", 50)
    dataset = splits.time_split_per_instrument(
        create_small_df(
            spark, [*rows, (*last_row[:2], math.inf, *last_row[3:])], SCHEMA
        )
    )
    scored_df, skipped_df = score_per_ticker(dataset, INPUT_COLUMNS)
    assert skipped_df.isEmpty() and list(to_pandas(scored_df).probability.isna()) == [
        False
    ] * 49 + [True]


def test_non_converged_fit_is_skipped_and_reported(spark, monkeypatch, reports):
    monkeypatch.setattr(per_ticker, "_MAX_NEWTON_STEPS", 1)
    scored_df, skipped_df = score_per_ticker(
        splits.time_split_per_instrument(
            create_small_df(spark, make_labeled_rows("A", 50), SCHEMA)
        ),
        INPUT_COLUMNS,
    )
    assert scored_df.isEmpty() and collect_sorted_tuples(skipped_df) == [
        ("A", "not_converged")
    ]
    assert "1 histories could not be fitted" in reports.text


@pytest.mark.parametrize("cue_leads", [True, False])
def test_model_backtest_has_no_lookahead_bias(spark, cue_leads):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(20):
        returns = rng.normal(0, 0.01, 301)
        signal, close = returns[1:] if cue_leads else returns, 100 * np.cumprod(
            1 + returns
        )
        rows += [
            (f"T{i}", weekday(day), close[day], returns[day], signal[day])
            for day in range(300)
        ]
    panel = create_small_df(
        spark,
        rows,
        "ticker string, trade_date date, close_px double, ret double, cue double",
    )
    forecasts = add_out_of_sample_probability(panel, Logistic(), ["cue"], n_folds=3)
    weekly_returns = to_pandas(
        run_backtest(forecasts, "probability", signal_lag=1).returns, ["rebalance_date"]
    )
    assert weekly_returns.rebalance_date.min() > weekday(179)
    assert weekly_returns.gross_return.mean() == pytest.approx(
        0.0135 if cue_leads else 0, abs=0.005
    )
