"""Tests for backtests, studies and forecasts built from a universe's stored tables."""

import numpy as np
import pytest
from barloom.jobs.research import forecast_next_day
from barloom.operators.backtest import Strategy, compute_signal_periods
from barloom.operators.features import MODEL_INPUTS
from barloom.plans import forecasts, loading_sql, panels_sql
from barloom.reporting import create_small_df
from tests import brute_force
from tests.builders import bars, to_pandas, collect_sorted_tuples, universe, weekday
from tests.comparison import run_sql


def test_whole_periods_include_returns_on_days_with_null_signal(spark):
    rows = [
        ("A", weekday(day), None if day in (3, 6) else 1.0, 1.0) for day in range(1, 12)
    ]
    panel = create_small_df(
        spark, rows, "ticker string, trade_date date, cue double, ret double"
    )
    periods = compute_signal_periods(
        panel, {"cue": "cue"}, Strategy(whole_periods=True)
    )
    assert collect_sorted_tuples(
        periods, "rebalance_date", "signal", "period_return"
    ) == [
        (weekday(1), 1, 2**5 - 1),
        (weekday(11), 1, 1),
    ]


def test_forecast_matches_reference_fit_on_full_research_table(spark, data_dir):
    feature_columns = list(MODEL_INPUTS)
    history = to_pandas(
        run_sql(panels_sql.with_features(loading_sql.BACKFILL_UNIVERSE), data_dir)
    )
    history["change"] = (
        history.groupby("ticker").close_px.shift(-1)
        / history.close_px.replace(0, np.nan)
        - 1
    )
    training_rows = history.dropna(subset=[*feature_columns, "change"])
    production = to_pandas(run_sql(loading_sql.DAILY_UPDATE, data_dir))
    new_rows = production[
        production.trade_date > history.trade_date.max()
    ].reset_index()
    features = np.vstack([training_rows[feature_columns], new_rows[feature_columns]])
    target = np.concatenate([training_rows.change > 0, np.zeros(len(new_rows))])
    _, expected = brute_force.logistic(
        features, target, np.arange(len(features)) < len(training_rows)
    )

    forecast = to_pandas(forecasts.next_day_forecast(spark, data_dir))
    assert forecast[["ticker", "trade_date"]].equals(new_rows[["ticker", "trade_date"]])
    np.testing.assert_allclose(
        forecast.probability, expected[len(training_rows) :], atol=2e-5
    )
    np.testing.assert_array_equal(forecast.predicted, forecast.probability.round())
