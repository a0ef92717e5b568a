"""Aggregate ticks and finer-grained bars into open-high-low-close (OHLC) bars.

Ticks are shuffled once, grouped by contract, interval and block of tick ids. Resent ticks share their contract, time
and id, so they fall in the same group. Each group collects its ticks into a set, which deduplicates them map-side and
is bounded by the block size even for busy contracts. Only one partial bar per group is passed downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import parse_bar_size, in_regular_hours, interval_start
from barloom.functions.numeric import finite
from barloom.operators.panels import (
    get_latest_records,
    nullify_non_finite,
    explode_cases,
)

TICK_BLOCK_BITS = 18

_QUOTE_PRICES = {"BID": "t.bid", "ASK": "t.ask", "MIDPOINT": "(t.bid + t.ask) / 2"}
_FINISHED_PRICES = (
    "first_tick.price AS open_px",
    "high_px",
    "low_px",
    "last_tick.price AS close_px",
)

QUOTE_KINDS = tuple(_QUOTE_PRICES)


def assign_trade_intervals(
    ticks: DataFrame, bar_size: str, regular_hours: bool = True
) -> DataFrame:
    """Select ticks with a valid trade price and add their interval's ``bar_start``. Duplicates are retained."""
    trades = ticks.where(is_valid_price("trade_px")).select(
        "tick_id", "con_id", "tick_time", "trade_px", "trade_size"
    )
    return _with_bar_start(trades, bar_size, regular_hours)


def build_partial_trade_bars(trades: DataFrame) -> DataFrame:
    """Build partial bars from ``assign_trade_intervals`` output. Each keeps its first and last trade for merging."""
    volume = F.aggregate(
        "ticks.size",
        F.lit(0).cast("long"),
        lambda acc, size: acc + F.coalesce(size, F.lit(0)),
    )
    tick_groups = _pieces(
        trades, F.col("trade_px").alias("price"), F.col("trade_size").alias("size")
    )
    bar_columns = _partial_bar_columns(F.col("ticks")) | {"volume": volume}
    return tick_groups.select(
        "con_id",
        "bar_start",
        *(value.alias(name) for name, value in bar_columns.items()),
    )


def merge_trade_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial bars into one per contract and interval. The inputs must not share any trades."""
    return partial_bars.groupBy("con_id", "bar_start").agg(
        *_bar_merge_aggregates(), F.sum("volume").alias("volume")
    )


def finalize_trade_bars(merged: DataFrame) -> DataFrame:
    """Project ``merge_trade_bars`` output to the standard bar columns."""
    return merged.selectExpr(
        "con_id", "bar_start", *_FINISHED_PRICES, "volume", "n_ticks AS n_trades"
    )


def trade_bars(
    ticks: DataFrame, bar_size: str, regular_hours: bool = True
) -> DataFrame:
    """Build one bar per contract and interval that has a trade. Timestamp ties are broken by tick id."""
    return finalize_trade_bars(
        merge_trade_bars(
            build_partial_trade_bars(
                assign_trade_intervals(ticks, bar_size, regular_hours)
            )
        )
    )


def build_quote_bars(
    ticks: DataFrame,
    bar_size: str,
    kinds: Sequence[str] = QUOTE_KINDS,
    regular_hours: bool = True,
) -> DataFrame:
    """Build one bar per contract, quote kind and interval. Midpoints need both a bid and an ask, which may cross."""
    if not kinds or not set(kinds) <= set(QUOTE_KINDS):
        raise ValueError(
            f"Kinds of quote price must be among {QUOTE_KINDS}, not {kinds!r}"
        )
    has_bid = is_valid_price("bid_px")
    has_ask = is_valid_price("ask_px")
    bid = F.when(has_bid, F.col("bid_px")).alias("bid")
    ask = F.when(has_ask, F.col("ask_px")).alias("ask")
    tick_groups = _pieces(
        _with_bar_start(ticks.where(has_bid | has_ask), bar_size, regular_hours),
        bid,
        ask,
    )

    def get_priced_ticks(price_sql: str) -> Column:
        with_price = f"transform(ticks, t -> named_struct('time', t.time, 'id', t.id, 'price', {price_sql}))"
        return F.expr(f"filter({with_price}, t -> t.price IS NOT NULL)")

    by_kind = explode_cases(
        "what_to_show",
        {kind: {"priced": get_priced_ticks(_QUOTE_PRICES[kind])} for kind in kinds},
    )
    return (
        tick_groups.select("con_id", "bar_start", by_kind)
        .where(F.size("priced") > 0)
        .withColumns(_partial_bar_columns(F.col("priced")))
        .groupBy("con_id", "what_to_show", "bar_start")
        .agg(*_bar_merge_aggregates())
        .selectExpr("con_id", "what_to_show", "bar_start", *_FINISHED_PRICES, "n_ticks")
    )


def roll_up_bars(contract_bars: DataFrame, from_size: str, to_size: str) -> DataFrame:
    """Resample landed ``from_size`` bars to ``to_size``, using the latest fetch of each bar.

    Missing prices are ignored, as is the sentinel volume of -1 that marks a quote bar.
    """
    if parse_bar_size(to_size) % parse_bar_size(from_size):
        raise ValueError(f"Bars of {from_size!r} don't add up to bars of {to_size!r}")
    series_keys = ["con_id", "what_to_show"]
    source_bars = get_latest_records(
        contract_bars.where(F.col("bar_size") == from_size).drop("bar_size"),
        [*series_keys, "bar_time"],
    )
    time, volume = F.col("bar_time"), F.col("volume")
    return (
        nullify_non_finite(source_bars)
        .withColumn("bar_start", interval_start(time, parse_bar_size(to_size)))
        .groupBy(*series_keys, "bar_start")
        .agg(
            F.min_by("open_px", F.when(F.isnotnull("open_px"), time)).alias("open_px"),
            F.max("high_px").alias("high_px"),
            F.min("low_px").alias("low_px"),
            F.max_by("close_px", F.when(F.isnotnull("close_px"), time)).alias(
                "close_px"
            ),
            F.sum(F.when(volume >= 0, volume)).alias("volume"),
            F.count("*").alias("n_bars"),
        )
    )


def is_valid_price(price_col: str) -> Column:
    """Check that a price is positive and finite. Feeds send NaN, 0 or -1 for missing prices."""
    return (F.col(price_col) > 0) & finite(price_col).isNotNull()


def _with_bar_start(ticks: DataFrame, bar_size: str, regular_hours: bool) -> DataFrame:
    if regular_hours:
        ticks = ticks.where(in_regular_hours("tick_time"))
    return ticks.withColumn(
        "bar_start", interval_start("tick_time", parse_bar_size(bar_size))
    )


def _pieces(ticks: DataFrame, *values: Column) -> DataFrame:
    """Collect distinct ticks per contract, interval and id block.

    Each tick is a struct of time, id and ``values``, so ticks sort in feed order.
    """
    tick = F.struct(
        F.col("tick_time").alias("time"), F.col("tick_id").alias("id"), *values
    )
    block_id = F.shiftright("tick_id", TICK_BLOCK_BITS)
    return ticks.groupBy("con_id", "bar_start", block_id).agg(
        F.collect_set(tick).alias("ticks")
    )


def _partial_bar_columns(ticks: Column) -> dict[str, Column]:
    return {
        "first_tick": F.array_min(ticks).dropFields("size"),
        "last_tick": F.array_max(ticks).dropFields("size"),
        "high_px": F.array_max(ticks["price"]),
        "low_px": F.array_min(ticks["price"]),
        "n_ticks": F.size(ticks),
    }


def _bar_merge_aggregates() -> list[Column]:
    agg_funcs = {
        "first_tick": F.min,
        "last_tick": F.max,
        "high_px": F.max,
        "low_px": F.min,
        "n_ticks": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
