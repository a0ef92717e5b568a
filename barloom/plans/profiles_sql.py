"""DuckDB SQL equivalents of the exact (non-approximate) profiling queries."""

from barloom.plans.ingestion_sql import MACRO_GROUP_INGEST, PARSED_SECURITY_DAYS
from barloom.plans.panels_sql import CLEAN_PANEL, FEATURE_PANEL
from barloom.plans.shared_sql import number

PANEL_SUMMARY = f"""
SELECT universe, count(trade_date) AS n_rows, count(DISTINCT panel.ticker) AS n_tickers,
       min(trade_date) AS first_date, max(trade_date) AS last_date, n_rows / nullif(252 * n_tickers, 0) AS n_years
FROM (SELECT DISTINCT * FROM universes) listed LEFT JOIN ({CLEAN_PANEL}) panel ON listed.ticker = panel.ticker
GROUP BY universe
"""

_COVERAGE = f"""
SELECT ticker, count(close_px) AS n_obs, count(*) - count(close_px) AS n_null,
       max(count(close_px)) OVER () AS longest, 100 * n_obs / nullif(longest, 0) AS coverage_pct
FROM ({CLEAN_PANEL})
GROUP BY ticker
"""

OBSERVATION_PROFILE = f"WITH coverage AS ({_COVERAGE}) " + " UNION ALL ".join(
    f"""
    SELECT '{metric}' AS figure, count(x) AS n_tickers, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM coverage)
    """
    for metric, column in {
        "observations": "n_obs",
        "null_closes": "n_null",
        "coverage_pct": "coverage_pct",
    }.items()
)

COVERAGE_BANDS = f"""
SELECT count(*) AS n_tickers, coalesce(max(n_obs), 0) AS max_obs, count(*) FILTER (n_obs = longest) AS n_full,
       count(*) FILTER (20 * n_obs >= 19 * longest) AS n_at_least_95,
       count(*) FILTER (2 * n_obs < longest) AS n_below_50
FROM ({_COVERAGE})
"""

THINNEST_TICKERS = f"""
SELECT ticker, n_obs, coverage_pct, row_number() OVER (ORDER BY n_obs, ticker) AS row_no
FROM ({_COVERAGE})
WHERE 2 * n_obs < longest
"""

PANEL_PREVIEW = f"""
WITH panel AS ({CLEAN_PANEL})
SELECT panel_end, (row_number() OVER (PARTITION BY panel_end ORDER BY ticker, trade_date))::INTEGER AS row_no,
       * EXCLUDE (panel_end)
FROM (
    (SELECT 'head' AS panel_end, * FROM panel ORDER BY ticker, trade_date LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM panel ORDER BY ticker DESC, trade_date DESC LIMIT 5)
)
"""

SECTOR_COUNTS = """
SELECT sector, count(*) AS n_members, row_number() OVER (ORDER BY count(*) DESC, sector) AS row_no,
       count(*) OVER () AS n_sectors
FROM constituents
WHERE sector IS NOT NULL
GROUP BY sector
"""

MACRO_DISTINCT_COUNTS = f"WITH observations AS ({MACRO_GROUP_INGEST}) " + " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, count(DISTINCT {column}) AS n_distinct FROM observations"
    for column in ("series_id", "obs_date", "obs_value")
)


def _correlations_sql(group_keys: str) -> str:
    variables = (
        "mom_21d",
        "mom_63d",
        "vol_21d",
        "dist_from_ma_21d",
        "future_return_5d",
    )
    pairwise_sql = " UNION ALL ".join(f"""
        SELECT {group_keys} '{a}' AS variable_a, '{b}' AS variable_b, count({a} + {b}) AS n_pairs,
               CASE WHEN count(DISTINCT {a}) FILTER ({b} IS NOT NULL) > 1
                     AND count(DISTINCT {b}) FILTER ({a} IS NOT NULL) > 1 THEN corr({a}, {b}) END AS correlation
        FROM panel GROUP BY ALL
        """ for a in variables for b in variables)
    return f"""
    WITH panel AS (
        SELECT *, lead(close_px, 5) OVER (PARTITION BY ticker ORDER BY trade_date) / nullif(close_px, 0) - 1
                  AS future_return_5d
        FROM ({FEATURE_PANEL})
    )
    {pairwise_sql}
    """


FEATURE_CORRELATIONS = _correlations_sql("")

TICKER_FEATURE_CORRELATIONS = _correlations_sql("ticker,")

SECURITY_FILE_SUMMARY = f"""
SELECT count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, count(DISTINCT permno) AS n_permnos,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ({PARSED_SECURITY_DAYS})
"""

SECURITY_NULL_RATES = f"WITH days AS ({PARSED_SECURITY_DAYS}) " + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
           100 * n_null / nullif(n_rows, 0) AS null_pct
    FROM days
    """ for column in ("prc", "ret", "dlret", "vol", "shrout")
)

NON_NUMERIC_TOKENS = f"""
SELECT column_name, token, count(*) AS n
FROM security_days UNPIVOT (token FOR column_name IN (permno, shrcd, exchcd, siccd, prc, vol, ret, dlret, shrout))
WHERE trim(token, ' ') <> '' AND {number("token")} IS NULL
GROUP BY column_name, token
"""
