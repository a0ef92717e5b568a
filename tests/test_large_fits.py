"""Tests for block-based fitting, used for large training sets, against MLlib estimators and NumPy references."""

import math
import threading
import time

import numpy as np
import pytest

from barloom.models import blocks, classifiers, evaluation, logistic, network, trees
from barloom.models.classifiers import (
    Classifier,
    GradientBoosting,
    Logistic,
    NeuralNet,
    RandomForest,
)
from barloom.models.scaling import TrainingSet
from tests import brute_force
from tests.builders import to_pandas, collect_sorted_tuples
from tests.test_plan_shapes import count_nodes, get_explain_output

INPUT_COLUMNS = ["cue", "noise", "flat"]


@pytest.fixture(scope="module")
def training(spark):
    """Return a training set with low-cardinality features, so binning never merges distinct values."""
    feature_exprs = (
        "round(10 * sin(id)) AS cue",
        "round(6 * cos(3.7 * id)) AS noise",
        "0.1D AS flat",
    )
    df = spark.range(2_000, numPartitions=2).selectExpr(
        "id", *feature_exprs, "int(sin(id) + sin(7.3 * id) > 0) AS target"
    )
    return TrainingSet.of(df, INPUT_COLUMNS)


@pytest.fixture
def fit_as_large(monkeypatch, training):
    """Return a function that fits a classifier on several blocks in two tasks and fails if an MLlib estimator is used."""

    def fit(classifier):
        with monkeypatch.context() as patch:
            patch.setattr(classifiers, "MAX_ESTIMATOR_ROWS", 0)
            patch.setattr(blocks, "BLOCK_ROWS", 300)
            patch.setattr(blocks, "task_count", lambda *_: 2)
            patch.delattr(Classifier, "_fit_estimator")
            return classifier.fit(training)

    return fit


def collect_scores(fitted, training):
    return to_pandas(fitted.score(training.rows), ["id"])


def test_blocks_contain_each_row_once_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 7)
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 100)
    examples = spark.range(1_000, numPartitions=1).selectExpr("double(id)", "id % 2")
    partitions = (
        blocks.build_array_blocks(examples, 1_000, lambda features, _: features[0])
        .flatMap(list)
        .glom()
        .collect()
    )
    assert (
        sorted(sum(partitions, [])) == list(range(1_000))
        and max(map(len, partitions)) <= 100 + 7
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    layers = [3, 4, 3, 2]
    weights = rng.normal(size=39)
    block = (rng.normal(size=(3, 2_500)), rng.integers(2, size=2_500))
    loss_diffs = [
        network._loss_and_gradient(layers, weights + step, *block)[0]
        - network._loss_and_gradient(layers, weights - step, *block)[0]
        for step in 1e-5 * np.eye(39)
    ]
    gradient = network._loss_and_gradient(layers, weights, *block)[1:]
    np.testing.assert_allclose(gradient, np.array(loss_diffs) / 2e-5, atol=1e-5)


def test_block_network_records_decreasing_losses_and_stops_early(
    fit_as_large, training
):
    net = NeuralNet(hidden_layers=(2,), max_iterations=100, tolerance=1e-3)
    losses = fit_as_large(net).loss_history()
    assert (
        1 < len(losses) < 100
        and losses == sorted(losses, reverse=True)
        and losses[-1] < 0.5
    )
    assert losses[-1] == pytest.approx(net.fit(training).losses[-1], abs=0.015)


def test_block_network_log_loss_matches_final_training_loss(fit_as_large, training):
    fitted = fit_as_large(NeuralNet(hidden_layers=(4, 3), max_iterations=40))
    scores = collect_scores(fitted, training)
    assert len(fitted.losses) == 40 and fitted.losses[-1] < 0.5
    assert brute_force.log_loss(scores.target, scores.probability) == pytest.approx(
        fitted.losses[-1], abs=1e-6
    )


def test_binning_uses_one_byte_per_feature_and_equal_frequency_bins(spark):
    examples = spark.range(64_000, numPartitions=5).selectExpr(
        "exp(id / 1e3)", "double(least(id, 900))", "id % 2"
    )
    edges, binned = trees._bin_features(examples, 64_000)
    bins = np.hstack([block_bins for block_bins, _ in binned.collect()])
    assert (
        bins.nbytes == 2 * 64_000 and np.abs(np.bincount(bins[0]) - 2_000).max() < 100
    )
    assert 850 < edges[1][np.isfinite(edges[1])].max() < 900


def test_block_gradient_boosting_matches_mllib(fit_as_large, training, monkeypatch):
    monkeypatch.setattr(trees, "_MIN_STRETCH_TREES", 2)
    boosting = GradientBoosting(trees=5, min_leaf_rows=150)
    fitted = fit_as_large(boosting)
    expected = boosting.fit(training)
    np.testing.assert_allclose(
        collect_scores(fitted, training).probability,
        collect_scores(expected, training).probability,
        atol=1e-12,
    )
    assert fitted.importances() == pytest.approx(expected.importances(), abs=1e-9)


def test_block_forest_respects_hyperparameters_and_matches_mllib_auc(
    fit_as_large, training, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_CELLS", 25 * 2**3 * 2 * trees.BINS)
    forest = RandomForest(trees=50, max_depth=3, min_leaf_rows=100)
    fitted = fit_as_large(forest)
    assert (
        len(fitted.model.trees) == 50
        and max(tree.depth for tree in fitted.model.trees) == 3
    )
    results = (
        collect_scores(model, training) for model in (fitted, forest.fit(training))
    )
    auc, expected = (
        brute_force.scorecard(scores.target, scores.probability)["roc_auc"]
        for scores in results
    )
    assert auc == pytest.approx(expected, abs=0.01)


def test_tree_reuses_bootstrap_sample_across_levels_and_respects_min_leaf_size(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "task_count", lambda *_: 2)
    examples = spark.range(5_000, numPartitions=2).selectExpr(
        "sin(id)", "cos(3.7 * id)", "pmod(hash(id), 2)"
    )
    forest = trees.fit_random_forest(examples, 5_000, 4, 7, 20, seed=1)
    assert len({tree["count"][1] for tree in forest}) > 1 and any(
        tree["gain"][64:].any() for tree in forest
    )
    for tree in forest:
        split_nodes = np.flatnonzero(tree["gain"])
        left, right = tree[2 * split_nodes], tree[2 * split_nodes + 1]
        assert min(left["count"].min(), right["count"].min()) >= 20
        assert all(
            (left[name] + right[name] == tree[name][split_nodes]).all()
            for name in ("count", "total")
        )


def test_block_forest_ranks_predictive_feature_first_and_constant_last(fit_as_large):
    importances = fit_as_large(RandomForest(trees=20, max_depth=2)).importances()
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["cue"] > importances["noise"] > importances["flat"] == 0
    )
    assert not any(
        fit_as_large(RandomForest(trees=2, min_leaf_rows=5_000)).importances().values()
    )


@pytest.mark.parametrize(
    ("c", "l1_ratio"), [(1.0, 0.0), (0.02, 1.0), (0.05, 0.5), (math.inf, 0.0)]
)
def test_block_logistic_regression_converges_to_reference_solution(
    fit_as_large, training, c, l1_ratio
):
    fitted = fit_as_large(Logistic(c=c, l1_ratio=l1_ratio))
    scores = collect_scores(fitted, training)
    coefficients, probability = brute_force.logistic(
        scores[INPUT_COLUMNS[:2]], scores.target, scores.id >= 0, c, l1_ratio
    )
    np.testing.assert_allclose(
        list(fitted.coefficients().values()), [*coefficients, 0], atol=1e-6
    )
    np.testing.assert_allclose(scores.probability, probability, atol=1e-6)


def test_fits_run_sequentially_when_rows_exceed_cache_limit(training, monkeypatch):
    monkeypatch.setattr(evaluation, "MAX_CACHED_ROWS_PER_CORE", 1)
    monkeypatch.setattr(
        Classifier, "fit", lambda *_: time.sleep(0.2) or threading.get_ident()
    )
    assert len(set(evaluation.fit_concurrently([(Logistic(), training)] * 3))) == 1


def test_logistic_scoring_matches_mllib_without_udfs(training):
    fitted = Logistic(max_iterations=3).fit(training)
    assert "UDF" not in get_explain_output(fitted.score(training.rows))
    expected = (
        fitted.model.transform(training.rows.withColumn("features", fitted._vector()))
        .orderBy("id")
        .collect()
    )
    probability = [row.probability[1] for row in expected]
    np.testing.assert_allclose(
        collect_scores(fitted, training).probability, probability, rtol=1e-12
    )


@pytest.mark.parametrize(("n_groups", "n_passes"), [(8, 3), (4_096, 5)])
def test_shallow_forest_levels_build_two_feature_histograms_per_pass(
    monkeypatch, n_groups, n_passes
):
    rng = np.random.default_rng(1)
    original_bincount = np.bincount
    calls = []
    group_ids = rng.integers(n_groups, size=900, dtype=np.int32)
    weights = rng.poisson(size=900).astype(float)
    feature_bins = rng.integers(trees.BINS, size=(5, 900), dtype=np.uint8)
    expected = [
        original_bincount(group_ids * trees.BINS + bins, weights, n_groups * trees.BINS)
        for bins in feature_bins
    ]
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or original_bincount(*args)
    )
    np.testing.assert_array_equal(
        list(trees._weighted_histograms(group_ids, n_groups, feature_bins, weights)),
        expected,
    )
    assert len(calls) == n_passes


def test_network_scoring_matches_mllib_and_uses_one_vectorized_udf(training):
    fitted = NeuralNet(max_iterations=3).fit(training)
    assert (
        count_nodes(get_explain_output(fitted.score(training.rows)), "ArrowEvalPython")
        == 1
    )
    expected = (
        fitted.model.transform(training.rows.withColumn("features", fitted._vector()))
        .orderBy("id")
        .collect()
    )
    scores = collect_scores(fitted, training)
    np.testing.assert_allclose(
        scores.probability, [row.probability[1] for row in expected], rtol=1e-12
    )
    assert (scores.groupby(INPUT_COLUMNS).probability.nunique() == 1).all()
    invalid_df = training.rows.selectExpr(
        "array(NULL, double('NaN'), double('inf'))[id % 3] AS cue", "noise", "flat"
    )
    assert set(
        collect_sorted_tuples(fitted.score(invalid_df), "probability", "predicted")
    ) == {(None, None)}


@pytest.mark.parametrize("layers", [[3, 2], [3, 1, 2], [3, 5, 4, 2]])
def test_network_reuses_one_activation_buffer_per_layer_across_chunks(
    monkeypatch, layers
):
    rng = np.random.default_rng(1)
    n_rows = 5 * network._CHUNK_ROWS
    original_tanh = np.tanh
    activations = []
    weights = rng.normal(size=np.add(layers[:-1], 1) @ layers[1:])
    features = rng.normal(size=(3, n_rows))
    labels = rng.integers(2, size=n_rows, dtype=np.uint8)

    def compute_loss(trial_weights):
        return blocks.summed_log_loss(
            network._compute_margins(layers, trial_weights, features), labels
        )

    gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    expected = [compute_loss(weights), *gradient]
    monkeypatch.setattr(
        np, "tanh", lambda x, out: activations.append(out) or original_tanh(x, out=out)
    )
    np.testing.assert_allclose(
        network._loss_and_gradient(layers, weights, features, labels),
        expected,
        atol=1e-5,
    )
    assert len({array.ctypes.data for array in activations}) == len(layers) - 1


@pytest.mark.parametrize(
    ("module", "kind", "row_bytes"),
    [(logistic, Logistic, 81), (network, NeuralNet, 41)],
)
def test_cached_partitions_stay_within_byte_limit_for_wide_rows(
    spark, monkeypatch, module, kind, row_bytes
):
    n_partitions = 4 * spark.sparkContext.defaultParallelism
    feature_exprs = [f"sin({k} * id) AS wave_{k}" for k in range(1, 11)]
    df = spark.range(100 * n_partitions, numPartitions=n_partitions).selectExpr(
        *feature_exprs, "id % 2 AS target"
    )
    partition_bytes = []

    def record_sizes_and_cache(blocks_rdd):
        partition_bytes.extend(
            blocks_rdd.flatMap(lambda block: [array.nbytes for array in block])
            .glom()
            .map(sum)
            .collect()
        )
        return blocks.cached(blocks_rdd)

    monkeypatch.setattr(classifiers, "MAX_ESTIMATOR_ROWS", 0)
    monkeypatch.setattr(blocks, "BYTES_PER_TASK", 8_200)
    monkeypatch.setattr(module, "cached", record_sizes_and_cache)
    kind(max_iterations=1).fit(TrainingSet.of(df, df.columns[:-1]))
    assert (
        sum(partition_bytes) == 100 * n_partitions * row_bytes
        and max(partition_bytes) <= 8_200
    )
