"""Weekly long/short quantile backtests as DataFrame transformations.

The daily panel is first compounded to one row per instrument and holding period, reusing the shuffle from feature
computation, so only a fifth of the rows are ranked. Several independent portfolios, such as one per signal or
universe, share the same query plan and are identified by the ``books`` columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.dates import TUESDAY, WEEKS_PER_YEAR, is_day_of_week
from barloom.functions.numeric import as_column, finite
from barloom.functions.timeline import TICKER_DAYS, Timeline
from barloom.operators.panels import explode_cases
from barloom.operators.ranking import QUINTILES, rank_cross_sections
from barloom.operators.weighting import (
    QUANTILE_SCHEMES,
    exposure_aggregates,
    build_quantile_portfolio,
)


@dataclass(frozen=True)
class Strategy:
    """Configuration for a long/short portfolio.

    ``long_leg`` is the top or bottom bucket to buy, ``weekday`` is the rebalancing day (Monday is 0), and
    ``cost_per_turnover`` is the cost of trading one unit of weight. Days without a signal earn no return unless
    ``whole_periods`` is set, which holds each position until the instrument's next rebalancing day regardless.
    """

    long_leg: int = QUINTILES
    buckets: int = QUINTILES
    weekday: int = TUESDAY
    cost_per_turnover: float = 0.001
    timeline: Timeline = TICKER_DAYS
    whole_periods: bool = False


WEEKLY_QUINTILES = Strategy()


def _period_start(strategy: Strategy, is_eligible: Column) -> Column:
    """Return the start date of each row's holding period, or null. Only ``is_eligible`` rows can start a period."""
    time = F.col(strategy.timeline.time)
    if strategy.whole_periods:
        rebalance_marker = F.when(
            is_day_of_week(time, strategy.weekday),
            F.struct(F.when(is_eligible, time).alias("start")),
        )
        return strategy.timeline.carried(rebalance_marker)["start"]
    return F.when(
        is_eligible,
        strategy.timeline.carried(
            F.when(is_eligible & is_day_of_week(time, strategy.weekday), time)
        ),
    )


def _growth_factor() -> Column:
    """Compound ``ret`` into a growth factor, treating null returns as zero."""
    return F.product(1 + F.coalesce("ret", F.lit(0.0)))


def compute_holding_periods(
    panel: DataFrame, strategy: Strategy = WEEKLY_QUINTILES
) -> DataFrame:
    """Compound ``ret`` per instrument from each rebalancing day (inclusive) to the next (exclusive).

    If a rebalancing day has no bar, the previous period is extended. Rows before the first period are dropped.
    """
    key = strategy.timeline.key
    time = strategy.timeline.time
    return (
        panel.withColumn("rebalance_date", _period_start(strategy, F.lit(True)))
        .where(F.isnotnull("rebalance_date"))
        .groupBy(key, "rebalance_date")
        .agg(
            F.max(time).alias("last_date"),
            F.count("*").alias("n_bars"),
            (_growth_factor() - 1).alias("period_return"),
        )
    )


def compute_signal_periods(
    panel: DataFrame,
    signals: Mapping[str, Column | str],
    strategy: Strategy = WEEKLY_QUINTILES,
) -> DataFrame:
    """Compute holding periods per ``signal_name``, with the ``signal`` value from each period's first day.

    For each signal, rows where it is missing are excluded first. A period includes the return of its first day,
    so a signal that uses that day's bar must be lagged by one row to avoid look-ahead bias.
    """
    key = strategy.timeline.key
    time = strategy.timeline.time
    aliases = {name: f"_signal_{index}" for index, name in enumerate(signals)}
    signal_exprs = {
        alias: as_column(signals[name]).cast("double")
        for name, alias in aliases.items()
    }
    period_starts = {
        f"{alias}_start": _period_start(strategy, finite(alias).isNotNull())
        for alias in signal_exprs
    }
    cases = {
        name: {"signal": alias, "rebalance_date": f"{alias}_start"}
        for name, alias in aliases.items()
    }
    # Pre-aggregate days that share the same period across all signals before exploding to one row per signal.
    segments = (
        panel.withColumns(signal_exprs)
        .withColumns(period_starts)
        .groupBy(key, *period_starts)
        .agg(
            F.min(time).alias("first_day"),
            _growth_factor().alias("factor"),
            *(F.min_by(alias, time).alias(alias) for alias in signal_exprs),
        )
    )
    return (
        segments.select(key, "first_day", "factor", explode_cases("signal_name", cases))
        .where(F.isnotnull("rebalance_date"))
        .groupBy(key, "signal_name", "rebalance_date")
        .agg(
            F.min_by("signal", "first_day").alias("signal"),
            (F.product("factor") - 1).alias("period_return"),
        )
    )


def positions(
    periods: DataFrame, strategy: Strategy = WEEKLY_QUINTILES, books: Sequence[str] = ()
) -> DataFrame:
    """Compute weight, turnover, cost and net contribution per weighting ``scheme`` and ``compute_signal_periods`` row.

    Turnover is measured against the instrument's previous period, regardless of its age. Weights don't drift between
    rebalances, and no exit cost is charged when an instrument drops out of the data.
    """
    key = strategy.timeline.key
    candidates = periods.select(
        *books, key, "rebalance_date", "signal", "period_return"
    )
    ranked = rank_cross_sections(candidates, "signal", ["rebalance_date", *books])
    instrument_window = Window.partitionBy(key, *books).orderBy("rebalance_date")
    turnovers = {
        f"_traded_{weight}": F.abs(
            F.col(weight) - F.lag(weight, 1, 0.0).over(instrument_window)
        )
        for weight in QUANTILE_SCHEMES.values()
    }
    schemes = {
        name: {"weight": weight, "turnover": f"_traded_{weight}"}
        for name, weight in QUANTILE_SCHEMES.items()
    }
    return (
        build_quantile_portfolio(ranked, strategy.long_leg, strategy.buckets)
        .withColumns(turnovers)
        .select(
            *books,
            key,
            "rebalance_date",
            "side",
            "period_return",
            explode_cases("scheme", schemes),
        )
        .withColumn("trading_cost", strategy.cost_per_turnover * F.col("turnover"))
        .withColumn("net_contribution", F.expr("weight * period_return - trading_cost"))
    )


def compute_strategy_returns(
    holdings: DataFrame, books: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``positions`` output to one row per scheme and rebalancing date, including portfolio exposures."""
    return (
        holdings.groupBy(*books, "scheme", "rebalance_date")
        .agg(
            *exposure_aggregates(),
            F.expr("sum(weight * period_return)").alias("gross_return"),
            F.sum("turnover").alias("turnover"),
            F.sum("trading_cost").alias("trading_cost"),
        )
        .withColumn("net_return", F.expr("gross_return - trading_cost"))
    )


def compute_long_short_returns(
    panel: DataFrame, signal: Column | str, strategy: Strategy = WEEKLY_QUINTILES
) -> DataFrame:
    """Compute strategy returns for a single signal on a panel with a ``ret`` column."""
    return compute_strategy_returns(
        positions(compute_signal_periods(panel, {"signal": signal}, strategy), strategy)
    )


def compute_returns_by_direction(
    returns: DataFrame, strategy: Strategy = WEEKLY_QUINTILES, books: Sequence[str] = ()
) -> DataFrame:
    """Compute net returns per ``long_leg`` for the strategy and its inverse (negated gross return, same cost)."""
    directions = {
        strategy.long_leg: {"net_return": "net_return"},
        strategy.buckets
        + 1
        - strategy.long_leg: {"net_return": F.expr("-gross_return - trading_cost")},
    }
    return returns.select(
        *books, "scheme", "rebalance_date", explode_cases("long_leg", directions)
    )


def performance(
    returns: DataFrame,
    books: Sequence[str] = (),
    periods_per_year: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """Compute total return, geometric annual return, annual volatility and Sharpe ratio at a zero risk-free rate.

    Periods are weighted equally regardless of length. The annual return is null if final equity is negative.
    """
    final_equity = F.col("final_equity")
    annual_return = F.when(
        final_equity >= 0,
        F.pow(final_equity, periods_per_year / F.col("n_periods")) - 1,
    )
    return (
        returns.groupBy(*books, "scheme")
        .agg(
            F.count("*").alias("n_periods"),
            F.product(1 + F.col("net_return")).alias("final_equity"),
            (F.stddev_samp("net_return") * periods_per_year**0.5).alias("annual_vol"),
        )
        .select(
            *books,
            "scheme",
            "n_periods",
            (final_equity - 1).alias("total_return"),
            annual_return.alias("annual_return"),
            "annual_vol",
            F.try_divide(annual_return, "annual_vol").alias("sharpe"),
        )
    )


def with_equity(returns: DataFrame, books: Sequence[str] = ()) -> DataFrame:
    """Add ``equity``, the cumulative value of one unit invested at the start. The window has one row per period."""
    cumulative_window = (
        Window.partitionBy(*books, "scheme")
        .orderBy("rebalance_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return returns.withColumn(
        "equity", F.product(1 + F.col("net_return")).over(cumulative_window)
    )
