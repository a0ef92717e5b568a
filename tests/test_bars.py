"""Tests for aggregating ticks into OHLC bars and rolling bars up to coarser intervals."""

import datetime as dt

import pytest

from barloom import schemas
from barloom.operators import bars
from barloom.operators.bars import build_quote_bars, roll_up_bars, trade_bars
from barloom.reporting import create_small_df
from tests.builders import (
    FETCHED_AT,
    INF,
    NAN,
    at,
    make_tick,
    ticks,
    collect_sorted_tuples,
)


def test_trades_are_deduplicated_and_ordered_by_time_then_id(spark):
    out_of_order_tick = make_tick(9, at(10, 0, 0), 4.0, None)
    duplicate_tick = make_tick(2, at(10, 0, 30), 9.0, 1_500_000_000)
    rows = [
        duplicate_tick,
        make_tick(4, at(10, 0, 59), 6.0, 1_500_000_000),
        make_tick(3, at(10, 0, 59), 1.0, 0),
        out_of_order_tick,
        duplicate_tick,
    ]
    rows += [
        make_tick(20 + i, at(10, 1), price)
        for i, price in enumerate([None, NAN, INF, 0.0, -1.0])
    ]
    assert collect_sorted_tuples(trade_bars(ticks(spark, rows), "1 min")) == [
        (1, at(10, 0), 4, 9, 1, 6, 3_000_000_000, 4)
    ]


def test_bar_with_many_ticks_is_independent_of_tick_block_size(
    spark, monkeypatch, many_partitions
):
    rows = [
        make_tick(
            tick_id,
            at(10, 0, tick_id * 7 % 60),
            1.0 + tick_id % 13,
            2,
            bid=tick_id or None,
            ask=5.0,
        )
        for tick_id in range(-40, 200)
    ]
    ticks_df = ticks(spark, rows + rows[:1] * 300 + rows[::3]).repartition(4)
    baseline = collect_sorted_tuples(
        trade_bars(ticks_df, "1 min")
    ), collect_sorted_tuples(build_quote_bars(ticks_df, "1 min"))
    monkeypatch.setattr(bars, "TICK_BLOCK_BITS", 3)
    assert (
        collect_sorted_tuples(trade_bars(ticks_df, "1 min")),
        collect_sorted_tuples(build_quote_bars(ticks_df, "1 min")),
    ) == baseline
    assert baseline[0][0][-2:] == (480, 240)


def test_extended_hours_are_included_only_when_requested(spark):
    ticks_df = ticks(
        spark,
        [
            make_tick(1, at(9, 29), 1.0),
            make_tick(2, at(9, 30), 2.0, None),
            make_tick(3, at(16, 0), 3.0),
        ],
    )
    assert collect_sorted_tuples(trade_bars(ticks_df, "1 day")) == [
        (1, at(0, 0), 2, 2, 2, 2, 0, 1)
    ]
    assert collect_sorted_tuples(
        trade_bars(ticks_df, "1 day", regular_hours=False), "open_px", "close_px"
    ) == [(1, 3)]


def test_quote_bars_use_only_valid_ticks_for_each_quote_type(spark):
    quotes = [(9.0, None), (12.0, 10.0), (0.0, 11.0), (NAN, -1.0)]
    rows = [
        make_tick(minute, at(10, minute), None, bid=bid, ask=ask)
        for minute, (bid, ask) in enumerate(quotes)
    ]
    rows.append(make_tick(9, at(10, 5), None, bid=8.0))
    assert collect_sorted_tuples(
        build_quote_bars(ticks(spark, rows * 2), "5 mins").drop("con_id")
    ) == [
        ("ASK", at(10, 0), 10, 11, 10, 11, 2),
        ("BID", at(10, 0), 9, 12, 9, 12, 2),
        ("BID", at(10, 5), 8, 8, 8, 8, 1),
        ("MIDPOINT", at(10, 0), 11, 11, 11, 11, 1),
    ]
    assert collect_sorted_tuples(
        build_quote_bars(ticks(spark, rows), "1 hour", ["ASK"]), "what_to_show"
    ) == [("ASK",)]
    with pytest.raises(ValueError):
        build_quote_bars(ticks(spark, rows), "1 hour", ["TRADES"])


def test_roll_up_ignores_missing_prices_and_quote_volumes(spark):
    refetched_at = FETCHED_AT + dt.timedelta(hours=1)
    rows = [
        (1, "5 mins", "BID", at(9, 0), NAN, 5.0, 4.0, 4.5, -1.0, FETCHED_AT),
        (1, "5 mins", "BID", at(9, 5), 4.6, 99.0, 3.0, 5.5, -1.0, FETCHED_AT),
        (1, "5 mins", "BID", at(9, 5), 4.6, 6.0, 3.0, 5.6, -1.0, refetched_at),
        (1, "5 mins", "BID", at(9, 55), None, None, None, None, None, FETCHED_AT),
        (1, "1 hour", "BID", at(9, 0), 1.0, 1.0, 1.0, 1.0, 1.0, FETCHED_AT),
    ]
    bars_df = create_small_df(spark, rows, schemas.CONTRACT_BARS_SCHEMA)
    assert collect_sorted_tuples(roll_up_bars(bars_df, "5 mins", "1 hour")) == [
        (1, "BID", at(9, 0), 4.6, 6, 3, 5.6, None, 3)
    ]
    with pytest.raises(ValueError):
        roll_up_bars(bars_df, "1 hour", "5 mins")
