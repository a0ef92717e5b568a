"""DuckDB reference SQL for the loading queries."""

from barloom.plans.panels_sql import clean_bars_sql, with_features
from barloom.plans.shared_sql import (
    BACKFILL_SELECTION,
    FINITE_BAR_VALUES,
    MEMBERS,
    latest_bars_sql,
)

BACKFILL_UNIVERSE = f"""
SELECT *, trade_date >= DATE '2024-03-09' AS in_production FROM ({clean_bars_sql(latest_bars_sql(f"({BACKFILL_SELECTION})"))})
"""

RESEARCH_TABLE_REQUEST = f"""
SELECT * FROM ({with_features(f"SELECT * EXCLUDE (in_production) FROM ({BACKFILL_UNIVERSE})")})
WHERE ticker IN (SELECT ticker FROM universes WHERE universe = 'watchlist')
  AND trade_date BETWEEN DATE '2024-03-09' AND DATE '2026-03-09'
"""

BACKFILLED_BARS = f"SELECT * EXCLUDE (ret, is_outlier, in_production) FROM ({BACKFILL_UNIVERSE}) WHERE in_production"


def passes_quality_gate(bars: str, as_of: str) -> str:
    """Return a SQL predicate checking that relation ``bars`` has a bar on ``as_of`` and covers over 80% of the universe."""
    coverage_predicate = (
        f"5 * count(DISTINCT ticker) > 4 * (SELECT count(*) FROM ({MEMBERS}))"
    )
    return f"(SELECT count(*) FILTER (trade_date = {as_of}) > 0 AND {coverage_predicate} FROM {bars})"


def bars_after_run(
    stored_bars: str, new_bars: str, as_of: str, quality_predicate: str
) -> str:
    """Return SQL for the stored bars after a daily run.

    If ``quality_predicate`` holds, the run appends ``new_bars``, retains the two years up to ``as_of`` and cleans
    the result. Otherwise the stored bars are unchanged.
    """
    combined_sql = f"SELECT * FROM (FROM {stored_bars} UNION ALL FROM {new_bars}) WHERE trade_date >= {as_of} - INTERVAL 2 YEAR"
    return f"""
    SELECT * EXCLUDE (ret, is_outlier) FROM ({clean_bars_sql(combined_sql)}) WHERE {quality_predicate}
    UNION ALL SELECT * FROM {stored_bars} WHERE NOT {quality_predicate}
    """


def _bars_after_high_water_mark(stored_bars: str, as_of: str) -> str:
    return latest_bars_sql(f"""(
        SELECT * FROM daily_bars LEFT JOIN (SELECT ticker, max(trade_date) AS mark FROM {stored_bars} GROUP BY ticker)
                 USING (ticker)
        WHERE ticker IN ({MEMBERS}) AND fetched_at::DATE <= {as_of} AND trade_date <= {as_of}
          AND (mark IS NULL OR trade_date > mark)
    )""")


_FRIDAY = "DATE '2026-03-13'"
_TUESDAY = "DATE '2026-03-17'"

DAILY_UPDATE_WITH_CATCH_UP = f"""
WITH backfilled AS ({BACKFILLED_BARS}),
first_new AS ({_bars_after_high_water_mark("backfilled", _FRIDAY)}),
first_run AS ({bars_after_run("backfilled", "first_new", _FRIDAY, passes_quality_gate("first_new", _FRIDAY))}),
second_new AS ({_bars_after_high_water_mark("first_run", _TUESDAY)}),
second_run AS ({bars_after_run("first_run", "second_new", _TUESDAY, "true")})
{with_features(clean_bars_sql(f"FROM second_run WHERE {passes_quality_gate('second_new', _TUESDAY)}"))}
"""

_STORED_AND_NEW = f"""
WITH stored AS ({BACKFILLED_BARS}),
fresh AS (
    SELECT * FROM ({latest_bars_sql("daily_bars")})
    WHERE ticker IN ({MEMBERS})
      AND trade_date > (SELECT max(trade_date) FROM stored) AND trade_date <= DATE '2026-03-17'
)
SELECT * FROM (FROM stored UNION ALL FROM fresh)
WHERE trade_date >= DATE '2024-03-17'
  AND (SELECT max(trade_date) FROM fresh) = DATE '2026-03-17'
  AND 5 * (SELECT count(DISTINCT ticker) FROM fresh) > 4 * (SELECT count(*) FROM ({MEMBERS}))
"""

DAILY_UPDATE = with_features(clean_bars_sql(_STORED_AND_NEW))

DAILY_RUN_LOG = f"""
WITH RECURSIVE
members AS ({MEMBERS}),
runs AS (
    SELECT run_no::INTEGER AS run_no, DATE '2026-03-09' + least(run_no, 8)::INTEGER AS as_of FROM range(1, 10) r(run_no)
),
first_mark AS (SELECT max(trade_date) AS mark FROM ({BACKFILL_UNIVERSE}) WHERE in_production),
marks AS (SELECT mark FROM first_mark UNION SELECT as_of FROM runs),
outcomes AS (
    SELECT run_no, as_of, mark AS mark_before,
           count(DISTINCT (ticker, trade_date)) FILTER (ticker IS NOT NULL) AS new_bars,
           count(DISTINCT ticker) AS new_tickers,
           CASE WHEN mark = as_of THEN 'already_loaded'
                WHEN max(trade_date) = as_of AND 5 * new_tickers > 4 * (SELECT count(*) FROM members) THEN 'loaded'
                ELSE 'blocked' END AS status
    FROM runs JOIN marks ON mark <= as_of
    LEFT JOIN (SELECT * FROM daily_bars SEMI JOIN members USING (ticker))
           ON fetched_at::DATE <= as_of AND trade_date > mark AND trade_date <= as_of
    GROUP BY run_no, as_of, mark
),
chain AS (
    SELECT 1 AS run_no, mark AS mark_before FROM first_mark
    UNION ALL
    SELECT run_no + 1, CASE WHEN status = 'loaded' THEN as_of ELSE mark_before END
    FROM chain JOIN outcomes USING (run_no, mark_before)
)
SELECT run_no, as_of, status, mark_before, CASE WHEN status = 'loaded' THEN as_of ELSE mark_before END AS mark_after,
       new_bars, new_tickers
FROM chain JOIN outcomes USING (run_no, mark_before)
"""

UPSERT_BARS = f"""
SELECT ticker, trade_date, {FINITE_BAR_VALUES}, fetched_at,
       CASE WHEN fetched_at < TIMESTAMP '2026-03-10' THEN 'kept'
            WHEN min(fetched_at) OVER (PARTITION BY ticker, trade_date) < TIMESTAMP '2026-03-10' THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) = 1
"""

ROWS_AFTER_HIGH_WATER = f"""
WITH marks AS (
    SELECT ticker, max(trade_date) AS ticker_mark
    FROM daily_bars
    WHERE fetched_at < TIMESTAMP '2026-03-12'
    GROUP BY ticker
)
SELECT ticker, trade_date, {FINITE_BAR_VALUES}, fetched_at, ticker_mark,
       coalesce(trade_date > (SELECT max(ticker_mark) FROM marks), true) AS after_table_mark
FROM daily_bars LEFT JOIN marks USING (ticker)
WHERE fetched_at >= TIMESTAMP '2026-03-12' AND (ticker_mark IS NULL OR trade_date > ticker_mark)
"""

LOAD_STATUS = """
SELECT ticker, max(trade_date) AS last_date, (DATE '2026-03-17' - max(trade_date))::INTEGER AS gap_days,
       bool_or(trade_date = DATE '2026-03-17') AS ticker_loaded,
       EXISTS (SELECT 1 FROM daily_bars WHERE trade_date = DATE '2026-03-17') AS table_loaded
FROM daily_bars
GROUP BY ticker
"""
