"""Tests for deduplication, forward fill, returns and cleaning metrics."""

import datetime as dt

from barloom.operators import cleaning
from barloom.operators.panels import filter_rebalance_days, retain_recent, union_sources
from barloom.reporting import create_small_df
from tests.builders import (
    FETCHED_AT,
    INF,
    NAN,
    make_bar,
    bars,
    column,
    make_price_history,
    make_random_walk_bars,
    collect_sorted_tuples,
    weekday,
)
from tests.comparison import assert_same_rows

REFETCHED_AT = FETCHED_AT + dt.timedelta(days=1)


def test_forward_fills_prices_and_flags_only_moves_over_50_percent(spark):
    panel = cleaning.clean_bars(
        bars(spark, make_price_history("A", [None, 10, NAN, 15, 30, INF]))
    )
    assert column(panel, "close_px") == [None, 10, 10, 15, 30, 30]
    assert column(panel, "ret") == [None, None, 0, 0.5, 1, 0]
    assert column(panel, "is_outlier") == [False, False, False, False, True, False]


def test_move_from_zero_close_is_outlier_with_null_return(spark):
    panel = cleaning.clean_bars(bars(spark, make_price_history("A", [5, 0, 0, 5])))
    assert column(panel, "ret") == [None, -1, None, None]
    assert column(panel, "is_outlier") == [False, True, False, True]


def test_keeps_latest_fetched_row_and_does_not_fill_volume(spark):
    null_revision = make_bar("A", weekday(1), None, REFETCHED_AT, volume=None)
    panel = cleaning.clean_bars(
        bars(spark, [*make_price_history("A", [10, 20]), null_revision, null_revision])
    )
    assert collect_sorted_tuples(panel, "trade_date", "close_px", "volume") == [
        (weekday(0), 10, 100),
        (weekday(1), 10, None),
    ]


def test_drops_only_tickers_without_prices_after_deduplication(spark):
    rows = [
        *make_price_history("EMPTY", [None, NAN]),
        make_bar("WITHDRAWN", weekday(0), 10),
        make_bar("WITHDRAWN", weekday(0), None, REFETCHED_AT),
        make_bar("OPEN ONLY", weekday(0), None, open_px=1),
    ]
    assert column(cleaning.clean_bars(bars(spark, rows)), "ticker") == ["OPEN ONLY"]


def test_deduplication_by_value_across_dates_is_opt_in(spark):
    raw_df = bars(spark, make_price_history("A", [10, 10, 11, 10]))
    assert cleaning.clean_bars(raw_df).count() == 4
    assert collect_sorted_tuples(
        cleaning.deduplicate_bars_by_value(raw_df), "trade_date", "n_days"
    ) == [(weekday(0), 3), (weekday(2), 1)]


def test_reports_counts_for_each_cleaning_step(spark, reports):
    raw_df = bars(
        spark,
        [
            *make_price_history("A", [None, 10, None, 30]),
            *make_price_history("A", [None]),
            *make_price_history("EMPTY", [None]),
        ],
    )
    assert collect_sorted_tuples(cleaning.compute_cleaning_counts(raw_df)) == [
        (6, 1, 4, 8, 1, 4, 1, 1)
    ]
    assert_same_rows(cleaning.clean_and_report(raw_df), cleaning.clean_bars(raw_df))
    assert (
        "1 repeats dropped, 4 prices filled and 8 left, 1 empty tickers dropped, 1 outliers"
        in reports.text
    )


def test_empty_input_reports_zero_counts(spark, reports):
    empty_df = bars(spark, [])
    assert collect_sorted_tuples(cleaning.compute_cleaning_counts(empty_df)) == [
        (0,) * 8
    ]
    assert cleaning.clean_and_report(empty_df).isEmpty()
    assert "Cleaned 0 rows" in reports.text


def test_cleaning_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, many_partitions
):
    rows = make_random_walk_bars(4, 40)
    shuffled_df = bars(spark, rows[::-1] + rows[:1] * 500).repartition(5)
    assert_same_rows(
        cleaning.clean_bars(shuffled_df),
        cleaning.clean_bars(bars(spark, rows)),
        tolerance=0,
    )


def test_retention_from_a_leap_day_starts_on_the_28th(spark):
    raw_df = bars(spark, [make_bar("A", dt.date(2022, 2, day)) for day in (27, 28)])
    assert column(retain_recent(raw_df, dt.date(2024, 2, 29)), "trade_date") == [
        dt.date(2022, 2, 28)
    ]


def test_rebalance_days_are_tuesdays(spark):
    days = column(
        filter_rebalance_days(bars(spark, make_price_history("A", range(10)))),
        "trade_date",
    )
    assert [day.strftime("%A") for day in days] == ["Tuesday", "Tuesday"]


def test_union_sources_matches_columns_by_name(spark):
    first_df = create_small_df(spark, [(1, "x")], "volume bigint, note string")
    second_df = create_small_df(spark, [(2.5,)], "volume double")
    assert collect_sorted_tuples(union_sources({"a": first_df, "b": second_df})) == [
        ("a", 1.0, "x"),
        ("b", 2.5, None),
    ]
