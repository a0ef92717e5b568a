"""Tests that compare table summaries with hand-computed values."""

import pytest

from barloom import schemas
from barloom.operators import profiling, quality
from barloom.reporting import create_small_df
from barloom.sources import macro
from barloom.sources.catalogues import get_memberships
from tests.builders import (
    FETCHED_AT,
    make_bar,
    bars,
    make_price_history,
    collect_sorted_tuples,
    universe,
    weekday,
)


def test_universe_summary_includes_only_member_tickers(spark):
    panel_df = bars(
        spark,
        make_price_history("A", [1] * 126)
        + make_price_history("B", [1] * 378)
        + make_price_history("OUTSIDER", [1] * 400),
    )
    universes_df = universe(spark, ["A", "A", "B", "ABSENT", None]).union(
        universe(spark, ["ABSENT"], "idle")
    )
    assert collect_sorted_tuples(
        profiling.summarize_universes(panel_df, universes_df)
    ) == [
        ("idle", 0, 0, None, None, None),
        ("test", 504, 2, weekday(0), weekday(377), 1.0),
    ]


@pytest.fixture
def vendor_days(spark):
    rows = [
        (1, "OLD", weekday(3), 5.0),
        (1, "NEW", weekday(4), None),
        (2, "NEW", None, None),
        (None, None, weekday(1), None),
    ]
    return create_small_df(
        spark,
        [*rows, rows[0]],
        "permno long, ticker string, trade_date date, prc double",
    )


def test_panel_summary_counts_distinct_tickers_and_permnos_separately(vendor_days):
    distinct_cols = {"n_tickers": "ticker", "n_permnos": "permno"}
    assert collect_sorted_tuples(
        profiling.summarize_panel(vendor_days, distinct_cols)
    ) == [(5, 2, 2, weekday(1), weekday(4))]
    assert collect_sorted_tuples(
        profiling.summarize_panel(vendor_days.limit(0), distinct_cols)
    ) == [(0, 0, 0, None, None)]


def test_null_rates_include_duplicate_rows(vendor_days):
    assert collect_sorted_tuples(
        profiling.compute_null_rates(vendor_days, ["prc", "permno"])
    ) == [("permno", 5, 1, 20), ("prc", 5, 3, 60)]


def test_fetch_report_counts_distinct_dates_and_flags_failed_series(spark):
    rows = [("RATE", 0, "1"), ("RATE", 0, "2"), ("RATE", 5, "."), ("UNLISTED", 1, "1")]
    observations_df = create_small_df(
        spark,
        [
            (series_id, weekday(day), value, FETCHED_AT)
            for series_id, day, value in rows
        ],
        schemas.MACRO_OBSERVATIONS_SCHEMA,
    )
    groups_df = create_small_df(
        spark,
        [("a", "RATE"), ("a", "RATE"), ("b", "RATE"), ("b", "rate")],
        schemas.MACRO_GROUPS_SCHEMA,
    )
    assert collect_sorted_tuples(
        macro.build_fetch_report(observations_df, groups_df)
    ) == [
        ("a", "RATE", "fetched", 2, weekday(0), weekday(5)),
        ("b", "RATE", "fetched", 2, weekday(0), weekday(5)),
        ("b", "rate", "failed", 0, None, None),
    ]


def test_coverage_is_zero_on_days_without_member_bars(spark):
    raw_df = bars(
        spark,
        [
            make_bar(ticker, weekday(day))
            for day, tickers in enumerate(["AAB", "A", "Z"])
            for ticker in tickers
        ],
    )
    coverage_df = quality.compute_coverage_history(
        raw_df,
        get_memberships(universe(spark, "AB").union(universe(spark, "Y", "idle"))),
    )
    assert collect_sorted_tuples(
        coverage_df, "universe", "trade_date", "n_present", "coverage_pct", "severity"
    ) == [
        *(("idle", weekday(day), 0, 0, "critical") for day in range(3)),
        ("test", weekday(0), 2, 100, "ok"),
        ("test", weekday(1), 1, 50, "critical"),
        ("test", weekday(2), 0, 0, "critical"),
    ]
