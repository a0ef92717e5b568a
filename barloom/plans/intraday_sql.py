"""DuckDB reference SQL for the tick and bar queries."""

from barloom.plans.panels_sql import lag_close, rolling_aggregate
from barloom.plans.shared_sql import FINITE_BAR_VALUES, INSTRUMENT_KEY

REGULAR_HOURS = "tick_time::TIME >= TIME '09:30' AND tick_time::TIME < TIME '16:00'"

_PRICES = """
first(price ORDER BY tick_time, tick_id) AS open_px, max(price) AS high_px,
min(price) AS low_px, last(price ORDER BY tick_time, tick_id) AS close_px
"""


def trade_bars(interval: str, hours_predicate: str = "true") -> str:
    """Return SQL that aggregates the ticks matching ``hours_predicate`` into trade bars of length ``interval``."""
    return f"""
    SELECT con_id, time_bucket(INTERVAL '{interval}', tick_time) AS bar_start, {_PRICES},
           sum(coalesce(trade_size, 0))::BIGINT AS volume, count(*) AS n_trades
    FROM (SELECT DISTINCT tick_id, con_id, tick_time, trade_px AS price, trade_size FROM ticks)
    WHERE isfinite(price) AND price > 0 AND {hours_predicate}
    GROUP BY con_id, bar_start
    """


TICK_QUOTE_FILL = """
SELECT tick_id, con_id, tick_time,
       last_value(bid IGNORE NULLS) OVER so_far AS bid_px, last_value(ask IGNORE NULLS) OVER so_far AS ask_px,
       bid IS NULL AND count(bid) OVER so_far > 0 AS bid_filled,
       ask IS NULL AND count(ask) OVER so_far > 0 AS ask_filled
FROM (
    SELECT DISTINCT tick_id, con_id, tick_time,
           CASE WHEN isfinite(bid_px) AND bid_px > 0 THEN bid_px END AS bid,
           CASE WHEN isfinite(ask_px) AND ask_px > 0 THEN ask_px END AS ask
    FROM ticks
)
WINDOW so_far AS (PARTITION BY con_id ORDER BY tick_time, tick_id)
"""

TRADE_BARS_MINUTE = trade_bars("1 minute")

QUOTE_BARS_FIVE_MINUTE = f"""
WITH quotes AS (
    SELECT DISTINCT tick_id, con_id, tick_time,
           CASE WHEN isfinite(bid_px) AND bid_px > 0 THEN bid_px END AS bid,
           CASE WHEN isfinite(ask_px) AND ask_px > 0 THEN ask_px END AS ask
    FROM ticks
    WHERE {REGULAR_HOURS}
)
SELECT con_id, what_to_show, time_bucket(INTERVAL '5 minutes', tick_time) AS bar_start, {_PRICES}, count(*) AS n_ticks
FROM (
    SELECT *, 'BID' AS what_to_show, bid AS price FROM quotes
    UNION ALL SELECT *, 'ASK', ask FROM quotes
    UNION ALL SELECT *, 'MIDPOINT', (bid + ask) / 2 FROM quotes
)
WHERE price IS NOT NULL
GROUP BY con_id, what_to_show, bar_start
"""

SESSION_BARS_FROM_TICKS = f"""
SELECT con_id, {INSTRUMENT_KEY} AS ticker, bar_start::DATE AS trade_date,
       open_px, high_px, low_px, close_px, volume, n_trades
FROM ({trade_bars("1 day", REGULAR_HOURS)}) JOIN instruments USING (con_id)
"""

HOURLY_BAR_ROLLUP = f"""
SELECT con_id, what_to_show, date_trunc('hour', bar_time) AS bar_start,
       first(open_px ORDER BY bar_time) FILTER (open_px IS NOT NULL) AS open_px,
       max(high_px) AS high_px, min(low_px) AS low_px,
       last(close_px ORDER BY bar_time) FILTER (close_px IS NOT NULL) AS close_px,
       sum(volume) FILTER (volume >= 0) AS volume, count(*) AS n_bars
FROM (
    SELECT con_id, what_to_show, bar_time, {FINITE_BAR_VALUES}
    FROM contract_bars
    WHERE bar_size = '5 mins'
    QUALIFY row_number() OVER (PARTITION BY con_id, what_to_show, bar_time ORDER BY fetched_at DESC) = 1
)
GROUP BY con_id, what_to_show, bar_start
"""

INTRADAY_FEATURES = f"""
SELECT con_id, bar_start, close_px, close_px / {lag_close(1)} - 1 AS ret,
       close_px / {lag_close(5)} - 1 AS mom_5, close_px / {lag_close(21)} - 1 AS mom_21,
       {rolling_aggregate("stddev_samp", "one_bar_return", 21)} AS std_21,
       volume / nullif({rolling_aggregate("avg", "volume", 21)}, 0) AS volume_ratio,
       close_px / {rolling_aggregate("avg", "close_px", 21)} - 1 AS dist_from_ma_21
FROM (
    SELECT *, close_px / lag(close_px) OVER (PARTITION BY con_id ORDER BY bar_start) - 1 AS one_bar_return
    FROM ({TRADE_BARS_MINUTE})
)
WINDOW series AS (PARTITION BY con_id ORDER BY bar_start)
"""
