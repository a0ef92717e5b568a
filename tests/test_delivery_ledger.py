"""Tests that the production table and ledger are independent of delivery batching, order and interruptions."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from barloom.operators.incremental import forward_fill_point_in_time
from barloom.operators.panels import retain_recent, retention_start
from barloom.reporting import create_small_df
from barloom.schemas import STORED_BARS_SCHEMA
from tests.builders import (
    make_bar,
    bars,
    column,
    collect_sorted_tuples,
    universe,
    weekday,
)


def reference_publish(table: dict, updates: dict, publish_date: dt.date) -> dict:
    """Upsert closes keyed by (ticker, date), apply two-year retention, forward-fill and drop all-null tickers."""
    filled, last_close = {}, {}
    for (ticker, date), close in sorted((table | updates).items()):
        if date >= retention_start(publish_date):
            filled[ticker, date] = last_close[ticker] = (
                last_close.get(ticker) if close is None else close
            )
    return {
        key: close for key, close in filled.items() if last_close[key[0]] is not None
    }


def replay_complete_deliveries(
    rows: list[tuple], universe_tickers: str, history: list[tuple]
) -> list[tuple]:
    """Return the expected production closes when each delivery arrives as one batch, in chronological order."""
    table, pending, deliveries = (
        {row[:2]: row[5] for row in history},
        {},
        defaultdict(dict),
    )
    watermarks = defaultdict(lambda: dt.date.min, sorted(table))
    for row in sorted(rows, key=lambda row: row[-1]):
        deliveries[row[-1].date()][row[:2]] = row[5]
    for day, closes in deliveries.items():
        accepted = {
            key: close for key, close in closes.items() if key[1] > watermarks[key[0]]
        }
        watermarks.update(sorted(accepted))
        pending |= accepted
        if day in {date for _, date in accepted} and 5 * len(
            dict(accepted.keys())
        ) > 4 * len(universe_tickers):
            table, pending = (
                (reference_publish(table, pending, day), {})
                if history
                else (reference_publish({}, pending, day), pending)
            )
    return [(*key, close) for key, close in table.items()]


def collect_closes(stream) -> list[tuple]:
    return collect_sorted_tuples(stream.read(), "ticker", "trade_date", "close_px")


def test_point_in_time_forward_fill_matches_sequential_publishes(spark):
    rng = random.Random(1)
    publish_dates = [weekday(offset) for offset in (700, 1_000, 1_400, 1_600)]
    stored, batches = {}, {day: {} for day in publish_dates}
    for ticker in map(str, range(400)):
        day_offsets = sorted(rng.sample(range(1_600), 7))
        batch_indices = sorted(rng.choices(range(-1, len(publish_dates)), k=7))
        for day_offset, batch_index in zip(day_offsets, batch_indices):
            close = (
                rng.choice([None, None, None, float(day_offset)])
                if batch_index >= 0
                else float(day_offset)
            )
            (stored if batch_index < 0 else batches[publish_dates[batch_index]])[
                ticker, weekday(day_offset)
            ] = close
    all_batches = [(None, stored), *batches.items()]
    rows = [
        (*make_bar(*key, close)[:-1], day)
        for day, closes in all_batches
        for key, close in closes.items()
    ]
    for day, updates in batches.items():
        stored = reference_publish(stored, updates, day)
    filled_df = retain_recent(
        forward_fill_point_in_time(
            create_small_df(spark, rows, f"{STORED_BARS_SCHEMA}, published_on date")
        ),
        publish_dates[-1],
    )
    assert collect_sorted_tuples(filled_df, "ticker", "trade_date", "close_px") == [
        (*key, close) for key, close in stored.items()
    ]
