"""Queries that rank tickers, construct long/short portfolios and measure their performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.dates import is_day_of_week
from barloom.functions.timeline import SECURITY_DAYS, TICKER_DAYS
from barloom.jobs.research import (
    add_out_of_sample_probability,
    backtest_universe,
    run_backtest,
)
from barloom.models.classifiers import Logistic
from barloom.operators import backtest, ranking, weighting
from barloom.operators.backtest import Strategy
from barloom.operators.cleaning import clean_closes
from barloom.operators.features import MODEL_INPUTS, add_features, skip_momentum
from barloom.operators.panels import filter_rebalance_days
from barloom.plans.inputs import (
    backfilled,
    load_cleaned_panel,
    load_close_panel,
    load_vendor_days,
)
from barloom.sources.catalogues import get_memberships
from barloom.sources.landed import read_landed
from barloom.sources.securities import build_security_panel

MOMENTUM, LAST_MONTH = "mom_21_252", "mom_1_21"
WEEKLY_COLUMNS = (
    "scheme",
    "rebalance_date",
    "n_long",
    "n_short",
    "gross_return",
    "turnover",
    "net_return",
)

# Round signals in the sweep so that floating-point error in rolling statistics doesn't break ties.
SIGNAL_DECIMALS = 9


def signal_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by momentum each day, returning the average rank, percentile and z-score."""
    cross_sections = ranking.with_zscore(
        ranking.with_percentile(_rank_daily_momentum(spark, data_dir))
    )
    return cross_sections.rows.select(
        "ticker", "trade_date", MOMENTUM, "signal_rank", "pct_rank", "z"
    )


def quintile_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign daily momentum quintiles, marking the top quintile long and the bottom quintile short."""
    cross_sections = weighting.with_sides(
        ranking.with_quantiles(_rank_daily_momentum(spark, data_dir)),
        "quintile",
        long=5,
        short=1,
    )
    return cross_sections.rows.select(
        "ticker", "trade_date", "signal_rank", "quintile", "side"
    )


def approx_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily momentum quintile breakpoints without sorting."""
    return ranking.approximate_quantile_edges(
        _load_momentum_panel(spark, data_dir), MOMENTUM
    )


def long_short_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal and z-score weights for each day's top and bottom momentum quintiles."""
    portfolio = weighting.build_quantile_portfolio(
        _rank_daily_momentum(spark, data_dir)
    )
    return portfolio.select("ticker", "trade_date", "side", "w_eq", "w_stdz")


def rank_weighted_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Tuesday momentum portfolio from five equal-width percentile bands, with equal and percentile weights."""
    rebalance_signals = filter_rebalance_days(
        _load_momentum_panel(spark, data_dir)
    ).select("ticker", "trade_date", MOMENTUM)
    portfolio = weighting.build_band_portfolio(
        ranking.rank_cross_sections(rebalance_signals, MOMENTUM)
    )
    return portfolio.select(
        "ticker", "trade_date", "pct_rank", "band", "weight_eq", "weight_rank"
    )


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise exposures to check that all four weighting schemes are market neutral (0.5 long, 0.5 short)."""
    daily_ranks = _rank_daily_momentum(spark, data_dir)
    rebalance_ranks = daily_ranks.where(is_day_of_week("trade_date"))
    quintile_weights = weighting.unpivot_weights(
        weighting.build_quantile_portfolio(daily_ranks), weighting.QUANTILE_SCHEMES
    )
    band_weights = weighting.unpivot_weights(
        weighting.build_band_portfolio(rebalance_ranks), weighting.BAND_SCHEMES
    )
    daily_exposures = (
        quintile_weights.unionByName(band_weights)
        .groupBy("scheme", "trade_date")
        .agg(*weighting.exposure_aggregates())
    )
    return weighting.summarize_exposures(daily_exposures)


def holding_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each ticker's daily returns over holding periods that start on Tuesdays."""
    return backtest.compute_holding_periods(load_cleaned_panel(spark, data_dir))


def turnover_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight, turnover, trading cost and net contribution of each momentum portfolio position."""
    positions = backtest.positions(
        backtest.compute_signal_periods(
            _load_momentum_panel(spark, data_dir), {MOMENTUM: MOMENTUM}
        )
    )
    return positions.select(
        "scheme",
        "ticker",
        "rebalance_date",
        "weight",
        "period_return",
        "turnover",
        "trading_cost",
        "net_contribution",
    )


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly net returns for 12-1 month momentum, long the top quintile and short the bottom."""
    return run_backtest(_load_momentum_panel(spark, data_dir), MOMENTUM).returns.select(
        *WEEKLY_COLUMNS
    )


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the momentum portfolio's total and annualised return, volatility and Sharpe ratio."""
    return backtest.performance(
        backtest.compute_long_short_returns(
            _load_momentum_panel(spark, data_dir), MOMENTUM
        )
    )


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the momentum portfolio's equity curve from an initial value of 1."""
    returns = backtest.compute_long_short_returns(
        _load_momentum_panel(spark, data_dir), MOMENTUM
    )
    return backtest.with_equity(returns).select(
        "scheme", "rebalance_date", "net_return", "equity"
    )


def research_table_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest momentum on the backfilled research table, returning weekly returns, equity and performance."""
    *_, store = backfilled(spark, data_dir)
    if store.research.exists():
        returns, performance = backtest_universe(store, MOMENTUM)
    else:
        returns, performance = run_backtest(store.empty_production(), MOMENTUM)
    return (
        backtest.with_equity(returns)
        .select(*WEEKLY_COLUMNS, "equity")
        .join(performance, "scheme")
    )


def reversal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly net returns for short-term reversal, long last month's losers and short its winners."""
    result = run_backtest(
        _load_momentum_panel(spark, data_dir), LAST_MONTH, Strategy(long_leg=1)
    )
    return result.returns.select(*WEEKLY_COLUMNS)


def signal_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the performance of every model input as a signal, in both directions and both weighting schemes.

    Signals that use the current day's bar are lagged by one day to avoid look-ahead bias.
    """
    panel = load_close_panel(spark, data_dir)
    signals = {
        name: name if name in (MOMENTUM, LAST_MONTH) else TICKER_DAYS.earlier(name)
        for name in MODEL_INPUTS
    }
    periods = backtest.compute_signal_periods(panel, signals).withColumn(
        "signal", F.round("signal", SIGNAL_DECIMALS)
    )
    portfolio_keys = ["signal_name"]
    returns = backtest.compute_strategy_returns(
        backtest.positions(periods, books=portfolio_keys), portfolio_keys
    )
    return backtest.performance(
        backtest.compute_returns_by_direction(returns, books=portfolio_keys),
        [*portfolio_keys, "long_leg"],
    )


def universe_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the momentum strategy's performance, ranking and trading within each universe separately."""
    periods = backtest.compute_signal_periods(
        _load_momentum_panel(spark, data_dir), {MOMENTUM: MOMENTUM}
    )
    universe_periods = periods.join(
        get_memberships(read_landed(spark, data_dir, "universes")), "ticker"
    )
    portfolio_keys = ["universe"]
    return backtest.performance(
        backtest.compute_strategy_returns(
            backtest.positions(universe_periods, books=portfolio_keys), portfolio_keys
        ),
        portfolio_keys,
    )


def security_momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest momentum on the research vendor's total returns, including delisted securities."""
    panel = build_security_panel(load_vendor_days(spark, data_dir))
    panel = add_features(panel, skip_momentum(timeline=SECURITY_DAYS), SECURITY_DAYS)
    return run_backtest(
        panel, MOMENTUM, Strategy(timeline=SECURITY_DAYS)
    ).returns.select(*WEEKLY_COLUMNS)


def model_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly net returns and equity from trading on the previous bar's out-of-sample logistic probability."""
    forecasts = add_out_of_sample_probability(
        load_close_panel(spark, data_dir), Logistic()
    )
    result = run_backtest(
        forecasts, "probability", Strategy(whole_periods=True), signal_lag=1
    )
    return backtest.with_equity(result.returns).select(*WEEKLY_COLUMNS, "equity")


def _load_momentum_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_features(
        clean_closes(read_landed(spark, data_dir, "daily_bars")), skip_momentum()
    )


def _rank_daily_momentum(spark: SparkSession, data_dir: str) -> ranking.CrossSections:
    signals = _load_momentum_panel(spark, data_dir).select(
        "ticker", "trade_date", MOMENTUM
    )
    return ranking.rank_cross_sections(signals, MOMENTUM)
