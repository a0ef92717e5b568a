"""DuckDB SQL equivalents of the ranking and backtest queries.

The SQL helpers take a query with the columns ``book``, ``ticker``, ``trade_date``, ``signal`` and ``ret``.
"""

from barloom.operators.features import MODEL_INPUTS
from barloom.plans.loading_sql import BACKFILL_UNIVERSE
from barloom.plans.panels_sql import (
    CLEAN_PANEL,
    FEATURE_PANEL,
    SECURITY_FEATURES,
    with_features,
)


def _ranks_sql(signals_sql: str) -> str:
    return f"""
    SELECT *, signal_rank / n AS pct_rank,
           (signal_rank - avg(signal_rank) OVER day) / nullif(stddev_samp(signal_rank) OVER day, 0) AS z
    FROM (
        SELECT *, avg(position) OVER (PARTITION BY book, trade_date, signal) AS signal_rank
        FROM (
            SELECT *, row_number() OVER (PARTITION BY book, trade_date ORDER BY signal) AS position,
                   count(*) OVER (PARTITION BY book, trade_date) AS n
            FROM ({signals_sql})
            WHERE signal IS NOT NULL
        )
    )
    WINDOW day AS (PARTITION BY book, trade_date)
    """


def _quintiles_sql(signals_sql: str) -> str:
    """Build a query that assigns quintiles, scaling the six interpolated edges by 5 to keep the arithmetic exact."""
    edges = ", ".join(f"""
        (5 - {k} * (n - 1) % 5) * ranks[{k} * (n - 1) // 5 + 1]
        + ({k} * (n - 1) % 5) * ranks[least({k} * (n - 1) // 5 + 2, n)] AS e{k}
        """ for k in range(6))
    return f"""
    WITH ranked AS ({_ranks_sql(signals_sql)}),
    edges AS (
        SELECT book, trade_date, {edges}
        FROM (SELECT book, trade_date, n, list(signal_rank ORDER BY signal_rank) AS ranks FROM ranked GROUP BY ALL)
    )
    SELECT ranked.*,
           CASE WHEN e0 < e1 AND e1 < e2 AND e2 < e3 AND e3 < e4 AND e4 < e5
                THEN 1 + {" + ".join(f"(e{k} < 5 * signal_rank)::INTEGER" for k in range(1, 5))} END AS quintile,
           CASE quintile WHEN 5 THEN 1 WHEN 1 THEN -1 ELSE 0 END AS side
    FROM ranked JOIN edges USING (book, trade_date)
    """


def _weights_sql(signals_sql: str) -> str:
    return f"""
    SELECT *, side * 0.5::DOUBLE / count(*) OVER leg AS w_eq,
           CASE WHEN side = 0 THEN 0 ELSE side * 0.5 * z / sum(z) OVER leg END AS w_stdz
    FROM ({_quintiles_sql(signals_sql)})
    WINDOW leg AS (PARTITION BY book, trade_date, side)
    """


def _holding_periods_sql(returns_sql: str) -> str:
    return f"""
    SELECT book, ticker, rebalance_date, max(trade_date) AS last_date, count(*) AS n_bars,
           product(1 + coalesce(ret, 0)) - 1 AS period_return
    FROM (
        SELECT *, max(trade_date) FILTER (isodow(trade_date) = 2) OVER (PARTITION BY book, ticker ORDER BY trade_date)
                  AS rebalance_date
        FROM ({returns_sql})
    )
    WHERE rebalance_date IS NOT NULL
    GROUP BY book, ticker, rebalance_date
    """


def _positions_sql(signals_sql: str, direction: int = 1) -> str:
    return f"""
    WITH signalled AS (SELECT * FROM ({signals_sql}) WHERE signal IS NOT NULL),
    weights AS ({_weights_sql("FROM signalled WHERE isodow(trade_date) = 2")}),
    held AS (
        SELECT book, scheme, ticker, trade_date AS rebalance_date,
               {direction} * side AS side, {direction} * weight + 0 AS weight
        FROM weights UNPIVOT (weight FOR scheme IN (w_eq AS equal, w_stdz AS zscore))
    )
    SELECT *,
           abs(weight - lag(weight, 1, 0) OVER (PARTITION BY book, scheme, ticker ORDER BY rebalance_date)) AS turnover
    FROM held JOIN ({_holding_periods_sql("FROM signalled")}) USING (book, ticker, rebalance_date)
    """


def _weekly_returns_sql(signals_sql: str, direction: int = 1) -> str:
    return f"""
    SELECT book, scheme, rebalance_date, count(*) FILTER (side = 1) AS n_long, count(*) FILTER (side = -1) AS n_short,
           sum(weight * period_return) AS gross_return, sum(turnover) AS turnover,
           sum(weight * period_return - 0.001 * turnover) AS net_return
    FROM ({_positions_sql(signals_sql, direction)})
    GROUP BY book, scheme, rebalance_date
    """


def _performance_sql(signals_sql: str, direction: int = 1) -> str:
    return f"""
    SELECT book, scheme, count(*) AS n_periods, product(1 + net_return) - 1 AS total_return,
           CASE WHEN product(1 + net_return) >= 0
                THEN pow(product(1 + net_return), 52 / n_periods) - 1 END AS annual_return,
           stddev_samp(net_return) * sqrt(52) AS annual_vol, annual_return / nullif(annual_vol, 0) AS sharpe
    FROM ({_weekly_returns_sql(signals_sql, direction)})
    GROUP BY book, scheme
    """


_MOMENTUM_SIGNAL = f"SELECT '' AS book, ticker, trade_date, mom_21_252 AS signal, ret FROM ({FEATURE_PANEL})"
_REVERSAL_SIGNAL = f"SELECT '' AS book, ticker, trade_date, mom_1_21 AS signal, ret FROM ({FEATURE_PANEL})"

_SECURITY_MOMENTUM_SIGNAL = f"""
SELECT '' AS book, permno AS ticker, trade_date, mom_21_252 AS signal, ret FROM ({SECURITY_FEATURES})
"""

_UNIVERSE_MOMENTUM_SIGNAL = f"""
SELECT universe AS book, ticker, trade_date, signal, ret
FROM ({_MOMENTUM_SIGNAL}) JOIN (SELECT DISTINCT * FROM universes) USING (ticker)
"""

_SWEPT_SIGNALS = " UNION ALL ".join(f"""
    SELECT '{name}' AS book, ticker, trade_date, ret,
           round(lag({name}, {0 if name in ("mom_21_252", "mom_1_21") else 1})
                 OVER (PARTITION BY ticker ORDER BY trade_date), 9) AS signal
    FROM panel
    """ for name in MODEL_INPUTS)

SIGNAL_RANKS = f"SELECT ticker, trade_date, signal AS mom_21_252, signal_rank, pct_rank, z FROM ({_ranks_sql(_MOMENTUM_SIGNAL)})"

QUINTILE_SIGNALS = f"SELECT ticker, trade_date, signal_rank, quintile, side FROM ({_quintiles_sql(_MOMENTUM_SIGNAL)})"

LONG_SHORT_WEIGHTS = f"SELECT ticker, trade_date, side, w_eq, w_stdz FROM ({_weights_sql(_MOMENTUM_SIGNAL)})"

RANK_WEIGHTED_BOOK = f"""
WITH tuesdays AS (
    SELECT *, min(pct_rank) OVER () AS lo, max(pct_rank) OVER () AS hi
    FROM ({SIGNAL_RANKS})
    WHERE isodow(trade_date) = 2
),
banded AS (
    SELECT *, CASE WHEN lo = hi THEN 2
                   ELSE {" + ".join(f"(pct_rank - (lo + {k} * (hi - lo) / 5) > 1e-12)::INTEGER" for k in range(1, 5))}
              END AS band,
           CASE band WHEN 4 THEN 0.5 WHEN 0 THEN -0.5 ELSE 0 END::DOUBLE AS exposure
    FROM tuesdays
)
SELECT ticker, trade_date, pct_rank, band, exposure / count(*) OVER leg AS weight_eq,
       exposure * pct_rank / sum(pct_rank) OVER leg AS weight_rank
FROM banded
WINDOW leg AS (PARTITION BY trade_date, band)
"""

EXPOSURE_SUMMARY = f"""
WITH weights AS (
    SELECT scheme, trade_date, weight
    FROM ({LONG_SHORT_WEIGHTS}) UNPIVOT (weight FOR scheme IN (w_eq AS equal, w_stdz AS zscore))
    UNION ALL
    SELECT scheme, trade_date, weight
    FROM ({RANK_WEIGHTED_BOOK}) UNPIVOT (weight FOR scheme IN (weight_eq AS band_equal, weight_rank AS band_rank))
),
dates AS (
    SELECT scheme, count(*) FILTER (weight > 0) AS longs, count(*) FILTER (weight < 0) AS shorts, sum(weight) AS net,
           sum(weight) FILTER (weight > 0) AS bought, sum(weight) FILTER (weight < 0) AS sold
    FROM weights
    GROUP BY scheme, trade_date
)
SELECT scheme, count(*) AS n_dates, sum(longs)::BIGINT AS n_long, sum(shorts)::BIGINT AS n_short,
       round(avg(net), 9) + 0 AS mean_net, round(min(net), 9) + 0 AS min_net, round(max(net), 9) + 0 AS max_net,
       round(avg(bought), 9) AS mean_long, round(avg(sold), 9) AS mean_short
FROM dates
GROUP BY scheme
"""

HOLDING_PERIOD_RETURNS = f"""SELECT * EXCLUDE (book) FROM ({_holding_periods_sql(f"SELECT '' AS book, * FROM ({CLEAN_PANEL})")})"""

TURNOVER_COSTS = f"""
SELECT scheme, ticker, rebalance_date, weight, period_return, turnover, 0.001 * turnover AS trading_cost,
       weight * period_return - trading_cost AS net_contribution
FROM ({_positions_sql(_MOMENTUM_SIGNAL)})
"""

MOMENTUM_BACKTEST = (
    f"SELECT * EXCLUDE (book) FROM ({_weekly_returns_sql(_MOMENTUM_SIGNAL)})"
)

PERFORMANCE_SUMMARY = (
    f"SELECT * EXCLUDE (book) FROM ({_performance_sql(_MOMENTUM_SIGNAL)})"
)

EQUITY_CURVE = f"""
SELECT scheme, rebalance_date, net_return,
       product(1 + net_return) OVER (PARTITION BY scheme ORDER BY rebalance_date) AS equity
FROM ({MOMENTUM_BACKTEST})
"""

_RESEARCH_MOMENTUM_SIGNAL = f"""
SELECT '' AS book, ticker, trade_date, mom_21_252 AS signal, ret FROM ({with_features(BACKFILL_UNIVERSE)})
"""

RESEARCH_TABLE_BACKTEST = f"""
SELECT * EXCLUDE (book)
FROM (
    SELECT *, product(1 + net_return) OVER (PARTITION BY scheme ORDER BY rebalance_date) AS equity
    FROM ({_weekly_returns_sql(_RESEARCH_MOMENTUM_SIGNAL)})
) JOIN ({_performance_sql(_RESEARCH_MOMENTUM_SIGNAL)}) USING (book, scheme)
"""

REVERSAL_BACKTEST = f"SELECT * EXCLUDE (book) FROM ({_weekly_returns_sql(_REVERSAL_SIGNAL, direction=-1)})"

SIGNAL_SWEEP = f"""
WITH panel AS ({FEATURE_PANEL}), swept AS ({_SWEPT_SIGNALS})
SELECT book AS signal_name, 5 AS long_leg, * EXCLUDE (book) FROM ({_performance_sql("FROM swept")})
UNION ALL
SELECT book, 1, * EXCLUDE (book) FROM ({_performance_sql("FROM swept", direction=-1)})
"""

UNIVERSE_BACKTESTS = f"SELECT book AS universe, * EXCLUDE (book) FROM ({_performance_sql(_UNIVERSE_MOMENTUM_SIGNAL)})"

SECURITY_MOMENTUM_BACKTEST = (
    f"SELECT * EXCLUDE (book) FROM ({_weekly_returns_sql(_SECURITY_MOMENTUM_SIGNAL)})"
)
