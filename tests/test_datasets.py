"""Tests for labels, train/test splits and feature scaling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.models.scaling import standardize
from barloom.operators import datasets, splits
from barloom.operators.panels import union_panels
from barloom.plans import datasets as dataset_queries
from barloom.reporting import create_small_df
from tests.builders import (
    bars,
    column,
    make_price_history,
    to_pandas,
    collect_sorted_tuples,
    weekday,
)
from tests.comparison import assert_same_rows


def test_labels_require_a_known_forward_return_for_the_same_ticker(spark, reports):
    panel = bars(
        spark, make_price_history("A", [10, 11, 11]) + make_price_history("B", [0, 99])
    )
    dataset = datasets.build_dataset(panel, ["volume"])
    assert collect_sorted_tuples(dataset, "trade_date", "target") == [
        (weekday(0), 1),
        (weekday(1), 0),
    ]
    assert "3 incomplete rows removed, 2 remain" in reports.text
    assert column(
        datasets.build_dataset(panel, ["volume"], unknown_as_down=True), "target"
    ) == [1, 0, 0, 0, 0]


def test_target_is_computed_before_dropping_incomplete_rows(spark):
    panel = bars(spark, make_price_history("A", [10, 20, 30, 60])).withColumn(
        "input", F.nullif("close_px", F.lit(20))
    )
    assert column(
        datasets.build_dataset(panel, ["input"], horizon=2, target_type="continuous"),
        "target",
    ) == [2]


def test_rejects_invalid_target_and_split_options(spark):
    panel = bars(spark, [])
    for invalid_call in (
        lambda: datasets.add_target(panel, target_type="ternary"),
        lambda: splits.split_dataset(panel, method="alphabetical"),
        lambda: splits.split_dataset(panel, test_share=1),
        lambda: splits.build_walk_forward_folds(panel, train_share=0.8, test_share=0.3),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_computes_overall_class_balance(spark):
    assert collect_sorted_tuples(
        datasets.compute_class_balance(
            create_small_df(spark, [(1,), (0,), (0,), (0,)], "target int")
        )
    ) == [(3, 1, 0.25)]


def test_time_split_cutoff_is_global_unless_split_per_instrument(spark):
    panel = bars(
        spark, make_price_history("A", range(9)) + make_price_history("B", range(3))
    )
    assert (
        column(splits.time_split(panel), "split")
        == ["train"] * 7 + ["test"] * 2 + ["train"] * 3
    )
    assert column(splits.time_split_per_instrument(panel), "split") == ["train"] * 7 + [
        "test"
    ] * 2 + ["train"] * 2 + ["test"]


def test_walk_forward_folds_start_at_exact_steps(spark, reports):
    panel = bars(spark, make_price_history("A", range(100)))
    folds = splits.build_walk_forward_folds(panel)
    assert folds == [
        splits.Fold(
            fold_number, *(weekday(start + offset) for offset in (0, 59, 60, 69))
        )
        for fold_number, start in enumerate((0, 6, 12, 18, 24), 1)
    ]
    assert (
        "Fold 5 trains on {} to {} and tests on {} to {}".format(
            *map(weekday, (24, 83, 84, 93))
        )
        in reports.text
    )
    assert collect_sorted_tuples(
        splits.assign_folds(panel, folds).groupBy("split").count()
    ) == [("test", 50), ("train", 300)]


def test_per_instrument_folds_match_single_ticker_folds(spark):
    histories = [
        make_price_history("A", range(100)),
        make_price_history("B", range(37)),
        make_price_history("C", range(1)),
    ]
    panels = [bars(spark, rows) for rows in histories]
    single_ticker_dfs = [
        splits.assign_folds(panel, splits.build_walk_forward_folds(panel))
        for panel in panels
    ]
    assert_same_rows(
        splits.assign_folds_per_instrument(bars(spark, sum(histories, []))),
        union_panels(single_ticker_dfs),
    )


@pytest.mark.parametrize(("n_dates", "n_rows"), [(0, 0), (1, 0), (9, 25)])
def test_short_history_has_no_test_dates(spark, n_dates, n_rows):
    panel = bars(spark, make_price_history("A", range(n_dates)))
    assert (
        column(
            splits.assign_folds(panel, splits.build_walk_forward_folds(panel)), "split"
        )
        == ["train"] * n_rows
    )


def test_random_split_is_uniform_across_groups_and_warns_of_lookahead(
    spark, data_dir, reports
):
    split_pdf = to_pandas(dataset_queries.random_split(spark, data_dir)).assign(
        everything=0
    )
    for group_col in ("everything", "ticker", "trade_date", "target"):
        counts = (
            (split_pdf.split == "test")
            .groupby(split_pdf[group_col])
            .agg(["sum", "size"])
        )
        assert (
            (counts["sum"] - counts["size"] / 5).abs()
            <= 2 + 2.5 * np.sqrt(counts["size"])
        ).all()
    assert "looks ahead in time" in reports.text


def test_random_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rows = make_price_history("A", range(200))
    split_df = splits.random_split(bars(spark, rows))
    assert_same_rows(
        splits.random_split(bars(spark, rows[::-1]).repartition(3)), split_df
    )
    assert column(splits.random_split(bars(spark, rows), seed=1), "split") != column(
        split_df, "split"
    )


def test_standardize_fits_on_training_rows_and_leaves_constants_unscaled(spark):
    rows = [("train", 1.0, 0.5), ("train", 5.0, 0.5), ("test", 103.0, 2.5)]
    df = create_small_df(spark, rows, "split string, x double, c double")
    assert collect_sorted_tuples(standardize(df, ["x", "c"])) == [
        ("test", 50, 2),
        ("train", -1, 0),
        ("train", 1, 0),
    ]
    assert standardize(df.where("split = 'test'"), ["x"]).isEmpty()
