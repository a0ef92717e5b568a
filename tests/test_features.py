"""Tests for rolling statistics and features against a brute-force NumPy reference."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.functions.timeline import TICKER_DAYS
from barloom.operators import features
from barloom.operators.cleaning import clean_bars
from barloom.operators.rolling import RollingMean, RollingStd, add_rolling
from barloom.reporting import create_small_df
from tests.builders import (
    at,
    bars,
    column,
    make_price_history,
    make_random_walk_bars,
    to_pandas,
    weekday,
)
from tests.comparison import assert_same_rows


def rolling_apply(values, window, agg_func):
    return [
        agg_func(values[end - window : end]) if end >= window else np.nan
        for end in range(1, len(values) + 1)
    ]


def sample_std(values):
    return np.std(values, ddof=1)


def test_rolling_mean_requires_full_window_of_non_null_values(spark):
    panel = bars(spark, make_price_history("A", [1, 2, 3, None, 5, 6, 7]))
    result = add_rolling(panel, {"mean": RollingMean("close_px", 3)}, TICKER_DAYS)
    assert column(result, "mean") == [None, None, 2, None, None, None, 6]


def test_rolling_statistics_match_brute_force_across_window_sizes(spark):
    values = np.random.default_rng(1).normal(1000, 3, 160)
    values[40] = np.nan
    window_sizes = (2, 6, 7, 8, 14, 21, 50, 63)
    statistics = {
        f"mean_{size}": RollingMean("close_px", size) for size in (1, *window_sizes)
    }
    statistics |= {f"std_{size}": RollingStd("close_px", size) for size in window_sizes}
    panel = bars(
        spark,
        make_price_history(
            "A", [None if np.isnan(value) else value for value in values]
        ),
    )
    result = to_pandas(add_rolling(panel, statistics, TICKER_DAYS))
    for name, statistic in statistics.items():
        expected = rolling_apply(
            values, statistic.rows, np.mean if name.startswith("mean") else sample_std
        )
        np.testing.assert_allclose(result[name], expected, rtol=1e-10, err_msg=name)


def test_spike_outside_window_causes_no_floating_point_drift(spark):
    panel = bars(spark, make_price_history("A", [1e12, *[0.0] * 21]))
    result = add_rolling(
        panel,
        {"std": RollingStd("close_px", 21), "mean": RollingMean("close_px", 21)},
        TICKER_DAYS,
    )
    assert (column(result, "std")[-1], column(result, "mean")[-1]) == (0, 0)


def test_daily_features_match_brute_force(spark):
    panel = to_pandas(
        features.add_daily_features(
            clean_bars(bars(spark, make_random_walk_bars(3, 300)))
        )
    )
    for _, ticker_pdf in panel.groupby("ticker"):
        close, ret, volume = (
            ticker_pdf.close_px,
            ticker_pdf.ret.to_numpy(),
            ticker_pdf.volume.to_numpy(),
        )
        expected = {f"mom_{n}d": close / close.shift(n) - 1 for n in (5, 21, 63, 252)}
        expected |= {
            f"mom_{k}_{n}": close.shift(k) / close.shift(n) - 1
            for k, n in ((21, 252), (1, 21))
        }
        expected |= {
            f"vol_{n}d": np.sqrt(252) * np.array(rolling_apply(ret, n, sample_std))
            for n in (21, 63)
        }
        expected |= {
            f"ma_{n}d": rolling_apply(close.to_numpy(), n, np.mean) for n in (21, 50)
        }
        expected |= {
            f"dist_from_ma_{n}d": close / expected[f"ma_{n}d"] - 1 for n in (21, 50)
        }
        expected["volume_ma_21d"] = rolling_apply(volume, 21, np.mean)
        expected["volume_ratio"] = volume / expected["volume_ma_21d"]
        expected["range_hl"] = (ticker_pdf.high_px - ticker_pdf.low_px) / close
        assert len(expected) == 15
        for name, values in expected.items():
            assert ticker_pdf[name].notna().any()
            np.testing.assert_allclose(
                ticker_pdf[name], values, rtol=1e-11, atol=1e-12, err_msg=name
            )


@pytest.mark.parametrize("rows_per_window", [1000, 100])
def test_intraday_feature_windows_span_dense_sparse_and_empty_weeks(
    spark, window_limit, rows_per_window
):
    window_limit(rows_per_window)
    rng = np.random.default_rng(6)
    bars_per_week = {1: [40, 3, 0, 1, 17, 21, 22, 20, 2, 0, 0, 60], 2: [2] * 15}
    rows = [
        (
            con_id,
            at(10) + dt.timedelta(weeks=week, minutes=minute),
            rng.uniform(9, 11),
            int(rng.integers(99)),
        )
        for con_id, counts in bars_per_week.items()
        for week, count in enumerate(counts)
        for minute in range(count)
    ]
    minute_bars = create_small_df(
        spark,
        rows,
        "con_id bigint, bar_start timestamp_ntz, close_px double, volume bigint",
    )
    result = to_pandas(
        features.add_intraday_features(minute_bars), ["con_id", "bar_start"]
    )
    assert len(result) == len(rows)
    for _, contract_pdf in result.groupby("con_id"):
        close = contract_pdf.close_px
        np.testing.assert_allclose(contract_pdf.mom_21, close / close.shift(21) - 1)
        np.testing.assert_allclose(
            contract_pdf.std_21,
            rolling_apply((close / close.shift() - 1).to_numpy(), 21, sample_std),
        )
        np.testing.assert_allclose(
            contract_pdf.volume_ratio,
            contract_pdf.volume
            / rolling_apply(contract_pdf.volume.to_numpy(), 21, np.mean),
        )


def test_features_do_not_leak_from_future_dates_or_other_tickers(spark):
    raw_df = bars(spark, make_random_walk_bars(3, 120))
    subset_filter = (F.col("ticker") == "T1") & (F.col("trade_date") < weekday(90))
    subset_features = features.add_daily_features(
        clean_bars(raw_df.where(subset_filter))
    )
    full_features = features.add_daily_features(clean_bars(raw_df)).toArrow()
    assert_same_rows(
        subset_features,
        spark.createDataFrame(full_features).where(subset_filter),
        tolerance=0,
    )


def test_features_can_be_recomputed_in_place(spark):
    panel = features.add_features(
        clean_bars(bars(spark, make_random_walk_bars(1, 60))), features.mean_reversion()
    )
    stale_df = panel.withColumns({"ma_21d": F.lit(1.0), "dist_from_ma_50d": F.lit(1.0)})
    assert_same_rows(
        features.add_features(stale_df, features.mean_reversion()), panel, tolerance=0
    )


def test_skip_momentum_excludes_latest_bars(spark):
    panel = features.add_features(
        bars(spark, make_price_history("A", [10, 20, 30, 40])),
        features.skip_momentum([(1, 3)]),
    )
    assert column(panel, "mom_1_3") == [None, None, None, 2]


def test_division_by_zero_returns_null(spark):
    zeros_df = clean_bars(bars(spark, make_price_history("A", [0.0] * 30))).withColumn(
        "volume", F.lit(0.0)
    )
    last_row = to_pandas(features.add_daily_features(zeros_df)).iloc[-1]
    assert (last_row.ma_21d, last_row.volume_ma_21d) == (0, 0)
    assert (
        last_row[["mom_5d", "mom_1_21", "volume_ratio", "range_hl", "dist_from_ma_21d"]]
        .isna()
        .all()
    )


@pytest.mark.parametrize(
    "define",
    [
        lambda: features.skip_momentum([(21, 21)]),
        lambda: features.skip_momentum([(-1, 21)]),
        lambda: features.momentum([0]),
        lambda: features.forward_return(0),
        lambda: features.volatility([1]),
        lambda: features.volume_activity(0),
    ],
)
def test_rejects_invalid_windows(spark, define):
    with pytest.raises(ValueError):
        define()
