"""Compare ranks, buckets and weights from the window and range-sort strategies with pandas and exact fractions."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.operators import ranking, sizing, weighting
from barloom.operators.ordering import number_rows, preview
from barloom.reporting import create_small_df
from tests.builders import (
    NAN,
    bars,
    column,
    make_price_history,
    to_pandas,
    collect_sorted_tuples,
    weekday,
)
from tests.comparison import assert_same_rows


def make_signals_df(spark, *daily_signals):
    rows = [
        (f"T{i:03d}", weekday(day), None if value is None else float(value))
        for day, values in enumerate(daily_signals)
        for i, value in enumerate(values)
    ]
    return create_small_df(spark, rows, "ticker string, trade_date date, signal double")


@pytest.fixture(params=["window", "range sort"])
def rank(request, spark, window_limit):
    if request.param == "range sort":
        window_limit(0)

    def rank_signals(*daily_signals):
        cross_sections = ranking.rank_cross_sections(
            make_signals_df(spark, *daily_signals), "signal"
        )
        assert cross_sections.is_wide == (request.param == "range sort")
        return cross_sections

    return rank_signals


def reference_buckets(ranks, n_buckets):
    sorted_ranks = sorted(map(Fraction, ranks))
    positions = [
        Fraction(k * (len(ranks) - 1), n_buckets) for k in range(n_buckets + 1)
    ]
    edges = [
        sorted_ranks[math.floor(p)]
        + (p % 1) * (sorted_ranks[math.ceil(p)] - sorted_ranks[math.floor(p)])
        for p in positions
    ]
    if len(set(edges)) < len(edges):
        return [np.nan] * len(ranks)
    return [1 + sum(edge < value for edge in edges[1:-1]) for value in ranks]


def test_ties_get_average_rank_and_missing_values_are_dropped(rank):
    ranked_df = ranking.with_percentile(rank([5, 7, None, 7, NAN, 9], [0.0, -0.0])).rows
    assert column(ranked_df, "signal_rank", ["trade_date", "ticker"]) == [
        1,
        2.5,
        2.5,
        4,
        1.5,
        1.5,
    ]
    assert column(ranked_df, "pct_rank", ["trade_date", "ticker"]) == [
        0.25,
        0.625,
        0.625,
        1,
        0.75,
        0.75,
    ]


@pytest.mark.parametrize("buckets", [3, 5])
def test_random_cross_sections_match_brute_force(rank, buckets):
    rng = np.random.default_rng(buckets)
    daily_signals = [
        rng.integers(0, levels, size)
        for size in range(1, 45)
        for levels in (1, 4, 9, 1000)
    ]
    result = to_pandas(
        ranking.with_quantiles(ranking.with_zscore(rank(*daily_signals)), buckets).rows
    )
    for _, cross_section in result.groupby("trade_date"):
        ranks = cross_section.signal.rank()
        np.testing.assert_array_equal(cross_section.signal_rank, ranks)
        np.testing.assert_allclose(
            cross_section.z, (ranks - ranks.mean()) / ranks.std(), atol=1e-12
        )
        np.testing.assert_array_equal(
            cross_section.quintile, reference_buckets(ranks, buckets)
        )
    assert result.quintile.isna().any() and result.quintile.notna().any()


def test_seven_values_fill_outer_quintiles_first(rank):
    assert column(ranking.with_quantiles(rank(range(7))).rows, "quintile") == [
        1,
        1,
        2,
        3,
        4,
        5,
        5,
    ]


def test_quintile_weights(rank):
    portfolio = to_pandas(
        weighting.build_quantile_portfolio(rank(range(10), [3], [1] * 9 + [2])),
        ["trade_date", "ticker"],
    )
    assert list(portfolio.w_eq) == [-0.25, -0.25, *[0] * 6, 0.25, 0.25, *[0] * 11]
    assert list(portfolio.w_stdz) == [
        -0.28125,
        -0.21875,
        *[0] * 6,
        0.21875,
        0.28125,
        *[0] * 11,
    ]


def test_reversing_long_leg_negates_all_weights(rank):
    cross_sections = rank([4, 1, 1, 8, 5, 9, 2, 7, 7, 3, 0])
    long_top, long_bottom = (
        to_pandas(weighting.build_quantile_portfolio(cross_sections, long_leg))
        for long_leg in (5, 1)
    )
    np.testing.assert_array_equal(
        long_top[["side", "w_eq", "w_stdz"]], -long_bottom[["side", "w_eq", "w_stdz"]]
    )
    with pytest.raises(ValueError):
        weighting.build_quantile_portfolio(cross_sections, long_leg=3)


def test_band_portfolio_gives_lowest_rank_the_smallest_short_weight(rank):
    portfolio = to_pandas(weighting.build_band_portfolio(rank(range(10))))
    np.testing.assert_allclose(
        portfolio.weight_rank, [-1 / 6, -1 / 3, *[0] * 6, 9 / 38, 10 / 38]
    )


def test_band_edges_are_computed_across_all_dates(rank):
    result = to_pandas(ranking.with_bands(rank(range(3), range(17), [1, 1, 2, 5])).rows)
    np.testing.assert_array_equal(result.band, pd.cut(result.pct_rank, 5, labels=False))


def test_equal_percentiles_fall_in_middle_band(rank):
    assert collect_sorted_tuples(
        weighting.build_band_portfolio(rank([1], [2])), "band", "weight_eq"
    ) == [(2, 0), (2, 0)]


@pytest.mark.parametrize("broadcast_limit", [0, sizing.MAX_BROADCAST_ROWS])
def test_window_and_range_sort_agree_on_large_ties_and_null_dates(
    spark, window_limit, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", broadcast_limit)
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "id",
        "nullif(id % 2, 1) AS day",
        "if(id % 3 = 0, 0, double(hash(id) % 5000)) AS signal",
    )
    window_limit(15_000)
    window_ranks = ranking.rank_cross_sections(df, "signal", ["day"])
    window_limit(14_999)
    range_sort_ranks = ranking.rank_cross_sections(df, "signal", ["day"])
    assert (window_ranks.is_wide, range_sort_ranks.is_wide) == (False, True)
    assert_same_rows(
        ranking.with_zscore(range_sort_ranks).rows,
        ranking.with_zscore(window_ranks).rows,
    )


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_rows_are_numbered_across_partitions(spark, many_partitions, size):
    numbered_df = number_rows(spark.range(size).repartition(5), [F.desc("id")])
    assert column(numbered_df, "row_no", ["id"]) == list(range(size, 0, -1))


def test_preview_head_and_tail_overlap_for_short_panel(spark):
    preview_df = preview(bars(spark, make_price_history("A", [1, 2, 3])), rows=2)
    expected = [("head", 1, 1), ("head", 2, 2), ("tail", 1, 2), ("tail", 2, 3)]
    assert (
        collect_sorted_tuples(preview_df, "panel_end", "row_no", "close_px") == expected
    )
