"""Builders for small test datasets. All tickers, prices and names are synthetic."""

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barloom import schemas
from barloom.reporting import create_small_df

NAN, INF = math.nan, math.inf
MONDAY = dt.date(2024, 1, 1)
FETCHED_AT = dt.datetime(2026, 1, 1, 18)


def weekday(number: int) -> dt.date:
    """Return the date ``number`` weekdays after ``MONDAY``."""
    return np.busday_offset(MONDAY, number).item()


def make_fetch_time(day: dt.date, hour: int = 18) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour))


def make_bar(
    ticker: str,
    day: dt.date,
    close: float | None = 10.0,
    fetched_at: dt.datetime = FETCHED_AT,
    **overrides,
) -> tuple:
    """Build a raw daily bar whose other prices default to ``close``."""
    fields = dict.fromkeys(schemas.PRICE_COLUMNS, close) | {"volume": 100.0} | overrides
    return (
        ticker,
        day,
        *(None if value is None else float(value) for value in fields.values()),
        fetched_at,
    )


def make_price_history(ticker: str, closes: Iterable[float | None]) -> list[tuple]:
    """Build one bar per weekday, starting on ``MONDAY``."""
    return [
        make_bar(ticker, weekday(offset), close) for offset, close in enumerate(closes)
    ]


def bars(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, schemas.DAILY_BARS_SCHEMA)


def at(*time_parts: int) -> dt.datetime:
    """Return the timestamp for the given time of day on ``MONDAY``."""
    return dt.datetime.combine(MONDAY, dt.time(*time_parts))


def make_tick(
    tick_id: int,
    tick_time: dt.datetime,
    price: float | None,
    size: int | None = 1,
    bid=None,
    ask=None,
) -> tuple:
    """Build a tick for contract 1."""
    return (tick_id, 1, tick_time, price, size, bid, ask)


def ticks(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, schemas.TICKS_SCHEMA)


def universe(
    spark: SparkSession, tickers: Iterable[str | None], name: str = "test"
) -> DataFrame:
    return create_small_df(
        spark, [(name, ticker) for ticker in tickers], schemas.UNIVERSES_SCHEMA
    )


def make_random_walk_bars(n_tickers: int, n_days: int, seed: int = 0) -> list[tuple]:
    """Generate random-walk bars with date gaps, missing prices and volumes, and one price spike per ticker."""
    rng = np.random.default_rng(seed)
    rows = []
    for ticker_id in range(n_tickers):
        closes = np.round(50 * np.exp(np.cumsum(rng.normal(0, 0.02, n_days))), 2)
        closes[rng.integers(n_days)] *= 100
        for day, close in enumerate(closes):
            volume = None if rng.random() < 0.003 else rng.integers(10**6)
            if rng.random() < 0.02:
                rows.append(make_bar(f"T{ticker_id}", weekday(day), NAN, volume=volume))
            elif rng.random() > 0.03:
                rows.append(
                    make_bar(
                        f"T{ticker_id}",
                        weekday(day),
                        close,
                        high_px=close + 1,
                        low_px=close - 1,
                        volume=volume,
                    )
                )
    return rows


def column(
    df: DataFrame, name: str, order_by: Sequence[str] = ("ticker", "trade_date")
) -> list:
    """Collect one column's values, sorted by ``order_by``."""
    return (
        df.toArrow().sort_by([(key, "ascending") for key in order_by])[name].to_pylist()
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_pandas(
    df: DataFrame | pa.Table, order_by: Sequence[str] = ("ticker", "trade_date")
) -> pd.DataFrame:
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return table.to_pandas().sort_values(list(order_by), ignore_index=True)


def write_parquet_file(df: DataFrame, path: Path) -> None:
    """Write a small DataFrame to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), path)
