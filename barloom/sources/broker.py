"""Ingestion of broker contract specifications and landed bars."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import (
    ONE_DAY,
    parse_bar_size,
    to_calendar_date,
    get_lookback_start,
    start_of_day,
    overlaps_regular_hours,
)
from barloom.functions.numeric import finite
from barloom.functions.symbols import DEFAULT_CURRENCY, DEFAULT_EXCHANGE, instrument_key
from barloom.operators.panels import get_latest_records, nullify_non_finite
from barloom.schemas import BAR_VALUE_COLUMNS
from barloom.sources.offenders import PartialResult, quarantine_records


def normalize_instruments(instruments: DataFrame) -> DataFrame:
    """Apply defaults and derive each ticker. Keep an external identifier only if both its type and value are set."""
    has_identifier = F.isnotnull("sec_id_type") & F.isnotnull("sec_id")
    return instruments.select(
        "con_id",
        instrument_key().alias("ticker"),
        "sec_type",
        "symbol",
        F.coalesce("exchange_code", F.lit(DEFAULT_EXCHANGE)).alias("exchange_code"),
        F.coalesce("currency", F.lit(DEFAULT_CURRENCY)).alias("currency"),
        "expiry",
        finite("strike").alias("strike"),
        "option_right",
        *(
            F.when(has_identifier, F.col(name)).alias(name)
            for name in ("sec_id_type", "sec_id")
        ),
    )


def join_instrument_tickers(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Inner join bars to instruments on ``con_id`` to add ``ticker``. Contracts sharing a ticker are not merged."""
    return instruments.select("con_id", instrument_key().alias("ticker")).join(
        bars, "con_id"
    )


def ingest_broker_bars(
    contract_bars: DataFrame,
    instruments: DataFrame,
    end: dt.date,
    look_back: str = "1 Y",
    bar_size: str = "1 day",
    what_to_show: str = "TRADES",
    regular_hours: bool = True,
    skipped_dir: str | None = None,
) -> PartialResult:
    """Build a panel of bars for ``instruments`` over the lookback window, keeping the latest fetch of each bar.

    The window includes ``end``. Daily bars are keyed by ``trade_date`` and intraday bars by ``bar_time``.
    Instruments with no bars are quarantined to ``skipped_dir``. If no bars match, the empty panel keeps its schema.
    """
    bar_duration = parse_bar_size(bar_size)
    bar_time = F.col("bar_time")
    requested = contract_bars.where(
        (F.col("bar_size") == bar_size)
        & (F.col("what_to_show") == what_to_show)
        & (bar_time >= start_of_day(get_lookback_start(end, look_back)))
        & (bar_time < start_of_day(end + ONE_DAY))
    )
    if bar_duration == ONE_DAY:
        requested = requested.withColumn("trade_date", to_calendar_date(bar_time))
        time_key = "trade_date"
        order_by = F.struct("fetched_at", "bar_time")
    else:
        requested = (
            requested.where(overlaps_regular_hours(bar_time, bar_duration))
            if regular_hours
            else requested
        )
        time_key = "bar_time"
        order_by = F.col("fetched_at")

    unmatched = instruments.join(
        requested.select("con_id").distinct(), "con_id", "left_anti"
    )
    description = f"instruments without {bar_size} {what_to_show} bars"
    skipped = quarantine_records(
        unmatched.select("sec_type", "symbol", "con_id"), description, skipped_dir
    )
    bars = get_latest_records(requested, ["con_id", time_key], order_by).select(
        "con_id", time_key, *BAR_VALUE_COLUMNS
    )
    return PartialResult(
        join_instrument_tickers(nullify_non_finite(bars), instruments), skipped
    )
