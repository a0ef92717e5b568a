"""Forward-fill bid and ask prices to get the prevailing quote at every tick."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.timeline import CONTRACT_TICKS
from barloom.operators.bars import is_valid_price
from barloom.operators.long_series import forward_fill_long_series

log = logging.getLogger(__name__)

# Maps each quote price column to the flag that marks it as forward-filled.
QUOTE_FLAGS = {"bid_px": "bid_filled", "ask_px": "ask_filled"}


def fill_quotes(ticks: DataFrame) -> DataFrame:
    """Forward-fill missing or invalid bid and ask prices within each contract, returning one row per tick.

    A price is valid if it is finite and positive, even if the quote is crossed. Ticks are ordered by time and then
    by id, which handles late arrivals, and prices carry over between days. Each side is filled independently and
    stays null until its first valid price. ``bid_filled`` and ``ask_filled`` flag the forward-filled values.
    """
    valid_prices = {
        price_col: F.when(is_valid_price(price_col), F.col(price_col))
        for price_col in QUOTE_FLAGS
    }
    flagged = ticks.withColumns(valid_prices).withColumns(
        {flag: F.isnull(price_col) for price_col, flag in QUOTE_FLAGS.items()}
    )
    filled = forward_fill_long_series(flagged, list(QUOTE_FLAGS), CONTRACT_TICKS)
    return filled.withColumns(
        {
            flag: F.col(flag) & F.isnotnull(price_col)
            for price_col, flag in QUOTE_FLAGS.items()
        }
    )


def report_quote_fill(filled: DataFrame) -> tuple[int, int, int]:
    """Log and return the counts of ticks, filled prices and missing prices in persisted ``fill_quotes`` output."""
    n_filled = sum(map(F.count_if, QUOTE_FLAGS.values()))
    n_missing = sum(F.count_if(F.isnull(price_col)) for price_col in QUOTE_FLAGS)
    counts = tuple(filled.agg(F.count("*"), n_filled, n_missing).first())
    log.info("Quotes of %d ticks: %d prices filled and %d left missing", *counts)
    return counts
