"""Compare each built-in query that has reference SQL with DuckDB's result on the same tables."""

import importlib
import importlib.util

import pytest

from barloom.cli import QUERIES
from tests.comparison import assert_same_rows, run_sql


def get_reference_sql(query) -> str | None:
    """Return the constant named after the query from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{query.__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


@pytest.mark.parametrize(
    "query", [query for query in QUERIES.values() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(result_of, data_dir, query):
    expected = run_sql(get_reference_sql(query), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_of(query), expected)


@pytest.mark.parametrize(
    "name", ["intraday_features", "exposure_summary", "universe_backtests"]
)
def test_large_group_plans_match_reference_sql(spark, data_dir, window_limit, name):
    window_limit(5)
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_sql(get_reference_sql(QUERIES[name]), data_dir),
    )
