"""DuckDB SQL equivalents of the validation queries."""

from barloom.plans.panels_sql import clean_bars_sql
from barloom.plans.shared_sql import (
    BACKFILL_SELECTION,
    FINITE_BAR_VALUES,
    MEMBERS,
    coverage_severity_sql,
    latest_bars_sql,
)

_ALL_PRICES_NULL = "coalesce(open_px, high_px, low_px, close_px) IS NULL"


def _negative_price_counts_sql(group_keys: str) -> str:
    return " UNION ALL ".join(
        f"SELECT 'negative_{name}', {group_keys}, count(*) FROM bars WHERE {name}_px < 0 GROUP BY {group_keys}"
        for name in ("open", "high", "low", "close")
    )


VALIDATE_BACKFILL = f"""
WITH bars AS (SELECT ticker, trade_date, {FINITE_BAR_VALUES}, fetched_at FROM ({BACKFILL_SELECTION})),
closes AS (SELECT ticker, count(DISTINCT trade_date) FILTER (close_px IS NOT NULL) AS n FROM bars GROUP BY ticker),
warnings (check_name, ticker, n) AS (
    SELECT 'missing_ticker', ticker, 0 FROM ({MEMBERS}) WHERE ticker NOT IN (SELECT ticker FROM bars)
    UNION ALL {_negative_price_counts_sql("ticker")}
    UNION ALL SELECT 'all_null', ticker, count(*) FROM bars GROUP BY ticker HAVING bool_and({_ALL_PRICES_NULL})
    UNION ALL SELECT 'low_coverage', ticker, n FROM closes WHERE n < (SELECT median(n) / 2 FROM closes)
    UNION ALL
    SELECT 'duplicates', ticker, count(*) - count(DISTINCT trade_date) AS n FROM bars GROUP BY ticker HAVING n > 0
    UNION ALL
    SELECT 'return_outlier', ticker, count(*) FROM ({clean_bars_sql(latest_bars_sql("bars"))}) WHERE is_outlier GROUP BY ticker
)
SELECT check_name, ticker, 'warning' AS severity, n::BIGINT AS n FROM warnings WHERE EXISTS (FROM bars)
UNION ALL
SELECT 'empty', '', 'critical', 0 WHERE NOT EXISTS (FROM bars)
"""

_DAILY_RUN_CTES = f"""
runs AS (SELECT DATE '2026-03-10' + day::INTEGER AS run_date FROM range(8) days(day)),
bars AS (
    SELECT run_date, ticker, trade_date, {FINITE_BAR_VALUES}
    FROM daily_bars JOIN runs ON fetched_at::DATE = run_date
    WHERE ticker IN ({MEMBERS})
)
"""

DAILY_CHECK_OFFENDERS = f"""
WITH {_DAILY_RUN_CTES},
counted (check_name, run_date, ticker, n) AS (
    {_negative_price_counts_sql("run_date, ticker")}
    UNION ALL SELECT 'all_null_rows', run_date, ticker, count(*) FROM bars WHERE {_ALL_PRICES_NULL} GROUP BY ALL
    UNION ALL SELECT 'duplicates', run_date, ticker, count(*) - count(DISTINCT trade_date) FROM bars GROUP BY ALL
)
SELECT run_date, check_name, ticker, n FROM counted WHERE n > 0
UNION ALL SELECT run_date, 'empty', '', 0 FROM runs ANTI JOIN bars USING (run_date)
UNION ALL SELECT run_date, 'expected_date', '', 0 FROM bars GROUP BY run_date HAVING bool_and(trade_date <> run_date)
UNION ALL
SELECT run_date, 'missing_ticker', ticker, 0
FROM (FROM (SELECT DISTINCT run_date FROM bars), ({MEMBERS})) ANTI JOIN bars USING (run_date, ticker)
"""

VALIDATE_DAILY = f"""
WITH {_DAILY_RUN_CTES},
warnings (check_name, run_date, n) AS (
    {_negative_price_counts_sql("run_date")}
    UNION ALL SELECT 'all_null_rows', run_date, count(*) FROM bars WHERE {_ALL_PRICES_NULL} GROUP BY run_date
    UNION ALL SELECT 'duplicates', run_date, count(*) - count(DISTINCT (ticker, trade_date)) FROM bars GROUP BY run_date
)
SELECT run_date, check_name, 'warning' AS severity, n FROM warnings WHERE n > 0
UNION ALL SELECT run_date, 'empty', 'critical', 0 FROM runs ANTI JOIN bars USING (run_date)
UNION ALL
SELECT run_date, 'expected_date', 'critical', 0 FROM bars GROUP BY run_date HAVING bool_and(trade_date <> run_date)
UNION ALL
SELECT run_date, 'coverage', {coverage_severity_sql("count(DISTINCT ticker)", f"(SELECT count(*) FROM ({MEMBERS}))")},
       count(DISTINCT ticker)
FROM bars GROUP BY run_date
"""

VALIDATE_STRICT = f"""
WITH tickers AS (
    SELECT ticker FROM price_downloads
    UNION SELECT ticker FROM universes WHERE universe = 'watchlist' AND ticker IS NOT NULL
)
SELECT ticker, count(trade_date) AS n_bars,
       n_bars - count(open_px) AS null_open, n_bars - count(high_px) AS null_high,
       n_bars - count(low_px) AS null_low, n_bars - count(close_px) AS null_close,
       CASE WHEN n_bars = 0 THEN 'empty'
            WHEN min(open_px) <= 0 THEN 'non_positive_open'
            WHEN min(high_px) <= 0 THEN 'non_positive_high'
            WHEN min(low_px) <= 0 THEN 'non_positive_low'
            WHEN min(close_px) <= 0 THEN 'non_positive_close'
            WHEN bool_or(high_px < low_px) THEN 'high_below_low' END AS first_error,
       first_error IS NULL AS is_valid
FROM tickers LEFT JOIN ({latest_bars_sql("price_downloads")}) USING (ticker)
GROUP BY ticker
"""

CHECK_TIME_RANGE = """
SELECT ticker, count(DISTINCT trade_date) AS n_days, (455 * 252)::DOUBLE / 365 AS expected_days,
       n_days / expected_days AS coverage, coverage >= 0.9 AS is_sufficient
FROM price_downloads
GROUP BY ticker
"""

DAILY_COVERAGE_HISTORY = f"""
WITH members AS (SELECT DISTINCT universe, ticker FROM universes WHERE ticker IS NOT NULL),
expected AS (
    SELECT universe, n_expected, unnest((SELECT list(DISTINCT trade_date) FROM daily_bars)) AS trade_date
    FROM (SELECT universe, count(*) AS n_expected FROM members GROUP BY universe)
)
SELECT universe, trade_date, n_expected, count(DISTINCT ticker) AS n_present,
       100 * n_present / n_expected AS coverage_pct, {coverage_severity_sql("n_present", "n_expected")} AS severity
FROM expected LEFT JOIN (SELECT * FROM members JOIN daily_bars USING (ticker)) USING (universe, trade_date)
GROUP BY universe, trade_date, n_expected
"""

DUPLICATE_BARS = f"""
SELECT ticker, trade_date, count(*) - 1 AS n_extra, count(DISTINCT fetched_at) AS n_fetches,
       count(DISTINCT (open_px, high_px, low_px, close_px, volume)) AS n_versions, n_versions > 1 AS is_conflict
FROM (SELECT ticker, trade_date, {FINITE_BAR_VALUES}, fetched_at FROM daily_bars)
GROUP BY ticker, trade_date
HAVING count(*) > 1
"""
