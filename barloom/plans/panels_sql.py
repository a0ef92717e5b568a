"""DuckDB SQL equivalents of the cleaning and feature queries."""

from barloom.operators.features import MODEL_INPUTS
from barloom.plans.ingestion_sql import LATEST_OBSERVATIONS, PARSED_SECURITY_DAYS
from barloom.plans.shared_sql import latest_bars_sql
from barloom.schemas import PRICE_COLUMNS


def forward_fill_sql(bars_sql: str) -> str:
    """Build a query that forward-fills prices in ``bars_sql``, which must return one row per ticker and day."""
    filled_prices = ", ".join(
        f"last_value({column} IGNORE NULLS) OVER so_far AS {column}"
        for column in PRICE_COLUMNS
    )
    return f"""
    SELECT ticker, trade_date, {filled_prices}, volume::DOUBLE AS volume
    FROM ({bars_sql})
    WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date ROWS UNBOUNDED PRECEDING)
    """


def clean_bars_sql(bars_sql: str) -> str:
    """Build the cleaned panel query from ``bars_sql``, which must return one row per ticker and day."""
    return f"""
    SELECT * EXCLUDE (previous), close_px / nullif(previous, 0) - 1 AS ret,
           coalesce(abs(ret) > 0.5 OR (previous = 0 AND close_px <> 0), false) AS is_outlier
    FROM (
        SELECT *, lag(close_px) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous
        FROM ({forward_fill_sql(bars_sql)})
        QUALIFY count(coalesce(open_px, high_px, low_px, close_px)) OVER (PARTITION BY ticker) > 0
    )
    """


def rolling_aggregate(aggregate: str, column: str, window_size: int) -> str:
    """Build a rolling aggregate over the ``series`` window that is null without ``window_size`` non-null values."""
    frame = f"(series ROWS {window_size - 1} PRECEDING)"
    return f"(CASE WHEN count({column}) OVER {frame} = {window_size} THEN {aggregate}({column}) OVER {frame} END)"


def lag_close(offset: int) -> str:
    """Build an expression that lags the close by ``offset`` rows over the ``series`` window."""
    return f"lag(close_px, {offset}) OVER series"


def with_features(panel_sql: str) -> str:
    """Build a query that adds the fifteen daily features to the cleaned panel returned by ``panel_sql``."""
    momentum_columns = ", ".join(
        f"close_px / nullif({lag_close(n)}, 0) - 1 AS mom_{n}d"
        for n in (5, 21, 63, 252)
    )
    return f"""
    SELECT *, {momentum_columns},
           ({lag_close(21)} - {lag_close(252)}) / nullif({lag_close(252)}, 0) AS mom_21_252,
           ({lag_close(1)} - {lag_close(21)}) / nullif({lag_close(21)}, 0) AS mom_1_21,
           {rolling_aggregate("avg", "volume", 21)} AS volume_ma_21d,
           volume / nullif(volume_ma_21d, 0) AS volume_ratio,
           {rolling_aggregate("stddev_samp", "ret", 21)} * sqrt(252) AS vol_21d,
           {rolling_aggregate("stddev_samp", "ret", 63)} * sqrt(252) AS vol_63d,
           (high_px - low_px) / nullif(close_px, 0) AS range_hl,
           {rolling_aggregate("avg", "close_px", 21)} AS ma_21d,
           {rolling_aggregate("avg", "close_px", 50)} AS ma_50d,
           (close_px - ma_21d) / nullif(ma_21d, 0) AS dist_from_ma_21d,
           (close_px - ma_50d) / nullif(ma_50d, 0) AS dist_from_ma_50d
    FROM ({panel_sql})
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
    """


CLEAN_PANEL = clean_bars_sql(latest_bars_sql("daily_bars"))

_NULL_PRICES = (
    "4 * count(*) - count(open_px) - count(high_px) - count(low_px) - count(close_px)"
)

CLEANING_COUNTS = f"""
WITH latest AS ({latest_bars_sql("daily_bars")}), carried AS ({forward_fill_sql("FROM latest")}), panel AS ({CLEAN_PANEL})
SELECT (SELECT count(*) FROM daily_bars) AS rows_in,
       (SELECT count(*) FROM daily_bars) - (SELECT count(*) FROM latest) AS duplicates_dropped,
       (SELECT {_NULL_PRICES} FROM latest) - (SELECT {_NULL_PRICES} FROM carried) AS prices_filled,
       (SELECT {_NULL_PRICES} FROM carried) AS prices_unfilled,
       (SELECT count(DISTINCT ticker) FROM latest) - count(DISTINCT ticker) AS tickers_dropped,
       count(*) AS rows_out, count(DISTINCT ticker) AS tickers_out, count(*) FILTER (is_outlier) AS outliers
FROM panel
"""

DISTINCT_VALUE_BARS = f"""
SELECT *, count(*) OVER same_bar AS n_days
FROM ({latest_bars_sql("daily_bars")})
WINDOW same_bar AS (PARTITION BY ticker, open_px, high_px, low_px, close_px, volume)
QUALIFY row_number() OVER (same_bar ORDER BY trade_date) = 1
"""

FEATURE_PANEL = with_features(CLEAN_PANEL)

MOMENTUM_FEATURES = f"""
SELECT ticker, trade_date, mom_5d, mom_21d, mom_63d, mom_252d, mom_21_252, mom_1_21 FROM ({FEATURE_PANEL})
"""

VOLATILITY_FEATURES = (
    f"SELECT ticker, trade_date, vol_21d, vol_63d, range_hl FROM ({FEATURE_PANEL})"
)

VOLUME_FEATURES = f"SELECT ticker, trade_date, volume, volume_ma_21d, volume_ratio FROM ({FEATURE_PANEL})"

MEAN_REVERSION_FEATURES = f"""
SELECT ticker, trade_date, ma_21d, ma_50d, dist_from_ma_21d, dist_from_ma_50d FROM ({FEATURE_PANEL})
"""

_ACCEPTED_DOWNLOADS = f"""
WITH bars AS ({latest_bars_sql("price_downloads")})
SELECT * FROM bars
WHERE ticker NOT IN (SELECT ticker FROM bars WHERE least(open_px, high_px, low_px, close_px) <= 0 OR high_px < low_px)
"""

DOWNLOAD_TO_FEATURES = with_features(clean_bars_sql(_ACCEPTED_DOWNLOADS))

_SECURITY_PANEL = f"""
SELECT permno AS ticker, trade_date, NULL::DOUBLE AS high_px, NULL::DOUBLE AS low_px,
       last_value(max(prc) IGNORE NULLS) OVER (PARTITION BY permno ORDER BY trade_date) AS close_px,
       max(vol) AS volume, max(ret) AS ret
FROM ({PARSED_SECURITY_DAYS})
WHERE permno IS NOT NULL AND trade_date IS NOT NULL
GROUP BY permno, trade_date
"""

SECURITY_FEATURES = f"""
SELECT ticker AS permno, trade_date, close_px AS prc, ret, {", ".join(MODEL_INPUTS)}
FROM ({with_features(_SECURITY_PANEL)})
"""

MACRO_CHANGES = f"""
SELECT series_id, obs_date, carried AS obs_value, sent IS NULL AND carried IS NOT NULL AS was_filled,
       carried / nullif(lag(carried) OVER (PARTITION BY series_id ORDER BY obs_date), 0) - 1 AS rel_change
FROM (
    SELECT series_id, obs_date, obs_value AS sent,
           last_value(obs_value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_date) AS carried
    FROM ({LATEST_OBSERVATIONS})
)
"""
