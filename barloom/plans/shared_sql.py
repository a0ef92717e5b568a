"""DuckDB SQL fragments shared across queries."""

from barloom.schemas import BAR_VALUE_COLUMNS

MEMBERS = "SELECT DISTINCT ticker FROM universes WHERE universe = 'broad' AND ticker IS NOT NULL"

BACKFILL_SELECTION = f"""
SELECT * FROM daily_bars
WHERE ticker IN ({MEMBERS}) AND trade_date BETWEEN DATE '2023-01-01' AND DATE '2026-03-09'
"""

INSTRUMENT_KEY = """
CASE sec_type
    WHEN 'BOND' THEN 'BOND_' || sec_id
    WHEN 'CASH' THEN symbol || coalesce(currency, 'USD')
    WHEN 'OPT' THEN con_id::VARCHAR
    ELSE symbol
END
"""


def select_finite_sql(*columns: str) -> str:
    """Build a select list that replaces non-finite values in ``columns`` with null."""
    return ", ".join(
        f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"
        for column in columns
    )


FINITE_BAR_VALUES = select_finite_sql(*BAR_VALUE_COLUMNS)


def number(string_expr: str) -> str:
    """Build an expression that parses ``string_expr`` as a double, yielding null if it is malformed or non-finite."""
    cast_expr = f"TRY_CAST(trim({string_expr}, ' ') AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match(trim({string_expr}, ' '), '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END)"


def latest_bars_sql(relation: str) -> str:
    """Build a query that selects the most recently fetched bar per ticker and trade date from ``relation``."""
    return f"""
    SELECT ticker, trade_date, {FINITE_BAR_VALUES}
    FROM {relation}
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) = 1
    """


def coverage_severity_sql(present_count: str, expected_count: str) -> str:
    """Build an expression that maps a day's ticker coverage to a severity level."""
    return f"""
    CASE WHEN 20 * {present_count} > 19 * {expected_count} THEN 'ok'
         WHEN 5 * {present_count} > 4 * {expected_count} THEN 'warning'
         ELSE 'critical' END
    """
