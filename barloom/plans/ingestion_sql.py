"""DuckDB reference SQL for the ingestion queries."""

from barloom.plans.shared_sql import (
    FINITE_BAR_VALUES,
    INSTRUMENT_KEY,
    select_finite_sql,
    number,
)
from barloom.schemas import PRICE_COLUMNS

NORMALIZE_INSTRUMENTS = f"""
SELECT con_id, {INSTRUMENT_KEY} AS ticker, sec_type, symbol,
       coalesce(exchange_code, 'SMART') AS exchange_code, coalesce(currency, 'USD') AS currency,
       expiry, {select_finite_sql("strike")}, option_right,
       CASE WHEN sec_id IS NOT NULL THEN sec_id_type END AS sec_id_type,
       CASE WHEN sec_id_type IS NOT NULL THEN sec_id END AS sec_id
FROM instruments
"""

BROKER_DAILY_INGEST = f"""
SELECT con_id, {INSTRUMENT_KEY} AS ticker, bar_time::DATE AS trade_date, {FINITE_BAR_VALUES}
FROM contract_bars JOIN instruments USING (con_id)
WHERE bar_size = '1 day' AND what_to_show = 'TRADES'
  AND bar_time::DATE > DATE '2025-03-17' AND bar_time::DATE <= DATE '2026-03-17'
QUALIFY row_number() OVER (PARTITION BY con_id, bar_time::DATE ORDER BY fetched_at DESC, bar_time DESC) = 1
"""

BROKER_HOURLY_INGEST = f"""
SELECT con_id, {INSTRUMENT_KEY} AS ticker, bar_time, {FINITE_BAR_VALUES}
FROM contract_bars JOIN instruments USING (con_id)
WHERE bar_size = '1 hour' AND what_to_show = 'TRADES'
  AND bar_time::DATE BETWEEN DATE '2026-03-11' AND DATE '2026-03-17'
  AND bar_time::TIME > TIME '08:30' AND bar_time::TIME < TIME '16:00'
QUALIFY row_number() OVER (PARTITION BY con_id, bar_time ORDER BY fetched_at DESC) = 1
"""

LATEST_OBSERVATIONS = f"""
SELECT series_id, obs_date, {number("obs_value")} AS obs_value
FROM macro_observations
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC) = 1
"""

MACRO_GROUP_INGEST = f"""
SELECT * FROM ({LATEST_OBSERVATIONS})
WHERE obs_date >= DATE '2020-01-01'
  AND series_id IN (SELECT series_id FROM macro_groups WHERE group_name IN ('rates', 'growth'))
"""

MACRO_FETCH_REPORT = """
SELECT group_name, series_id, CASE WHEN count(obs_date) > 0 THEN 'fetched' ELSE 'failed' END AS status,
       count(DISTINCT obs_date) AS n_observations, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM macro_groups LEFT JOIN macro_observations USING (series_id)
GROUP BY group_name, series_id
"""

UNIVERSE_MEMBERS = """
WITH listed AS (SELECT universe, ticker, count(*) AS n_listed FROM universes WHERE ticker IS NOT NULL GROUP BY ALL)
SELECT universe, ticker, n_listed, count(DISTINCT trade_date) AS n_bars, count(trade_date) = 0 AS is_missing
FROM listed LEFT JOIN daily_bars USING (ticker)
GROUP BY universe, ticker, n_listed
"""

CONSTITUENTS_EXPORT = """
SELECT nullif(symbol, '') AS symbol, nullif(company, '') AS company,
       nullif(sector, '') AS sector, nullif(notes, '') AS notes
FROM constituents
"""

SHARE_CLASS_SYMBOLS = """
SELECT symbol, company, replace(symbol, '.', ' ') AS broker_symbol,
       EXISTS (SELECT 1 FROM universes WHERE ticker = replace(symbol, '.', ' ')) AS in_universe
FROM constituents
WHERE contains(symbol, '.')
"""

STACK_BAR_SOURCES = f"""
SELECT origin, ticker, trade_date, {select_finite_sql(*PRICE_COLUMNS, "adj_close", "volume")}, fetched_at
FROM (
    SELECT 'broker' AS origin, * FROM daily_bars
    UNION ALL BY NAME
    SELECT 'download' AS origin, * FROM price_downloads
)
"""


def _parse_integer_sql(column: str, integer_type: str) -> str:
    return f"CASE WHEN {number(column)} = floor({number(column)}) THEN TRY_CAST({number(column)} AS {integer_type}) END"


PARSED_SECURITY_DAYS = f"""
SELECT {_parse_integer_sql("permno", "BIGINT")} AS permno,
       CASE WHEN regexp_full_match(day, '[0-9]{{8}}') THEN try_strptime(day, '%Y%m%d')
            WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(day, '%Y-%m-%d')
            WHEN regexp_full_match(day, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(day, '%m/%d/%Y')
       END::DATE AS trade_date,
       {_parse_integer_sql("shrcd", "INTEGER")} AS shrcd,
       {_parse_integer_sql("exchcd", "INTEGER")} AS exchcd,
       {_parse_integer_sql("siccd", "INTEGER")} AS siccd,
       nullif(ticker, '') AS ticker, nullif(comnam, '') AS comnam,
       abs({number("prc")}) AS prc, {number("vol")} AS vol, {number("ret")} AS ret,
       {number("dlret")} AS dlret, {number("shrout")} AS shrout
FROM (SELECT *, trim(date_text, ' ') AS day FROM security_days WHERE {number("exchcd")} IN (1, 2, 3))
"""
