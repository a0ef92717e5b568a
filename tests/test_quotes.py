"""Compare forward-filled quotes with a reference implementation that iterates over each contract's ticks."""

import datetime as dt
import math
import random

import pytest

from barloom.cli import SUCCESS, main
from barloom.operators import long_series
from barloom.operators.quotes import fill_quotes
from barloom.sources.tables import SnapshotTable
from barloom.workspace import checkpoint
from tests.builders import (
    INF,
    NAN,
    at,
    make_tick,
    ticks,
    collect_sorted_tuples,
    write_parquet_file,
)
from tests.test_plan_shapes import count_nodes, get_explain_output


def make_random_ticks() -> list[tuple]:
    """Generate ticks with hot and sparse contracts, long gaps, tied timestamps, a bid-only contract and duplicates."""
    rng, rows = random.Random(3), []
    for tick_id in range(2_400):
        con_id = rng.choice([1] * 6 + [2, 2, None, 3 + tick_id % 40])
        timestamp = rng.choice(
            [at(12), at(4) + dt.timedelta(minutes=rng.randrange(4_000))]
        )
        bid = rng.choice([None, NAN, INF, 0.0, -1.0, tick_id + 0.5])
        ask = float(tick_id + 1) if con_id != 2 and rng.random() < 0.004 else None
        rows.append((tick_id, con_id, timestamp, 1.0, 1, bid, ask))
    return rows + rows[:50] + [(-1, 99, at(9), None, None, None, 2.0)] * 1_200


def reference_quotes(tick_rows: list[tuple]) -> list[tuple]:
    latest_quotes, rows = {}, []
    for *tick_fields, bid, ask in sorted(
        {row[0]: row for row in tick_rows}.values(), key=lambda row: (row[2], row[0])
    ):
        valid_prices = [
            price if price is not None and 0 < price < math.inf else None
            for price in (bid, ask)
        ]
        quote = latest_quotes[tick_fields[1]] = [
            new or old
            for new, old in zip(
                valid_prices, latest_quotes.get(tick_fields[1], [None, None])
            )
        ]
        rows.append(
            (
                *tick_fields,
                *quote,
                *(price != new for price, new in zip(quote, valid_prices)),
            )
        )
    return sorted(rows)


@pytest.mark.parametrize("rows_per_window", [10_000, 20])
def test_fill_quotes_matches_reference_with_and_without_chunking(
    spark, window_limit, rows_per_window
):
    window_limit(rows_per_window)
    filled_df = checkpoint(
        fill_quotes(ticks(spark, make_random_ticks()).repartition(4))
    )
    assert collect_sorted_tuples(filled_df) == reference_quotes(make_random_ticks())
    quote_columns = ("tick_id", "bid_px", "ask_px")
    assert collect_sorted_tuples(
        fill_quotes(filled_df), *quote_columns
    ) == collect_sorted_tuples(filled_df, *quote_columns)


def test_skewed_contract_is_chunked_evenly_despite_tied_timestamps(
    spark, window_limit, monkeypatch
):
    window_limit(20)
    checkpoints = []
    monkeypatch.setattr(
        long_series,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    fill_quotes(
        ticks(spark, [make_tick(tick_id, at(12), 1.0) for tick_id in range(3_200)])
    )
    assert (
        max(size for _, size in checkpoints[-1].groupBy("_stretch").count().collect())
        <= 3_200 / 32
    )


def test_contracts_within_window_limit_use_one_shuffle_and_one_sort(spark):
    plan = get_explain_output(fill_quotes(ticks(spark, make_random_ticks())))
    assert [count_nodes(plan, node) for node in ("Exchange", "Sort")] == [1, 1]
    assert fill_quotes(ticks(spark, [])).isEmpty()


def test_cli_saves_and_reports_filled_ticks(spark, tmp_path, reports):
    tick_rows = [
        make_tick(2, at(9), 1.0, bid=5.0),
        make_tick(1, at(10), None, ask=4.0),
        make_tick(3, at(8), 1.0, bid=0.0),
    ]
    write_parquet_file(ticks(spark, tick_rows), tmp_path / "ticks.parquet")
    assert (
        main(["fill-quotes", "--data", str(tmp_path), "--output", f"{tmp_path}/filled"])
        == SUCCESS
    )
    saved_df = SnapshotTable(spark, f"{tmp_path}/filled").read()
    assert collect_sorted_tuples(saved_df, "tick_id", "bid_px", "ask_px") == [
        (1, 5, 4),
        (2, 5, None),
        (3, None, None),
    ]
    assert "Quotes of 3 ticks: 1 prices filled and 3 left missing" in reports.text
