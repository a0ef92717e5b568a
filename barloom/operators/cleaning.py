"""Clean landed bars: deduplicate by ticker and day, forward-fill prices, and add returns and outlier flags."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import growth
from barloom.functions.timeline import TICKER_DAYS, Timeline
from barloom.operators.panels import (
    get_latest_records,
    nullify_non_finite,
    union_sources,
)
from barloom.operators.sizing import Spread
from barloom.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from barloom.workspace import checkpoint

log = logging.getLogger(__name__)

OUTLIER_RETURN_THRESHOLD = 0.5

_CLEANING_LOG_FORMAT = (
    "%(subject)s: Cleaned %(rows_in)d rows: %(duplicates_dropped)d repeats dropped, %(prices_filled)d prices filled "
    "and %(prices_unfilled)d left, %(tickers_dropped)d empty tickers dropped, %(outliers)d outliers flagged; "
    "%(rows_out)d rows for %(tickers_out)d tickers remain"
)


def latest_bars(landed: DataFrame) -> DataFrame:
    """Return the latest fetched bar for each ticker and day, with non-finite values replaced by null."""
    return nullify_non_finite(
        get_latest_records(landed, ["ticker", "trade_date"])
    ).drop("fetched_at")


def deduplicate_bars_by_value(bars: DataFrame) -> DataFrame:
    """Deduplicate by value instead of by day, keeping the earliest of each ticker's identical bars.

    This suits feeds that resend a stale bar with a new date during a trading halt. ``n_days`` counts the days on which
    the bar appeared. Conflicting versions of the same day are all kept unless ``latest_bars`` is applied first.
    """
    return (
        nullify_non_finite(bars)
        .groupBy("ticker", *BAR_VALUE_COLUMNS)
        .agg(
            F.min("trade_date").alias("trade_date"),
            F.count_distinct("trade_date").alias("n_days"),
        )
        .select(*BAR_COLUMNS, "n_days")
    )


def has_price() -> Column:
    """Check whether a bar has at least one non-null price."""
    return F.coalesce(*PRICE_COLUMNS).isNotNull()


def forward_fill(
    panel: DataFrame,
    columns: Sequence[str] = PRICE_COLUMNS,
    timeline: Timeline = TICKER_DAYS,
) -> DataFrame:
    """Replace each null with the last non-null value in its column. Leading nulls are left unfilled."""
    return panel.withColumns({name: timeline.carried(name) for name in columns})


def drop_empty_tickers(
    panel: DataFrame, is_priced: Column | str | None = None
) -> DataFrame:
    """Drop tickers that have no price on any row. Pass ``is_priced`` to reuse a precomputed row-level flag."""
    has_any_price = TICKER_DAYS.overall(
        F.bool_or(has_price() if is_priced is None else is_priced)
    )
    return (
        panel.withColumn("_ever_priced", has_any_price)
        .where("_ever_priced")
        .drop("_ever_priced")
    )


def add_returns(
    panel: DataFrame,
    outlier_threshold: float = OUTLIER_RETURN_THRESHOLD,
    timeline: Timeline = TICKER_DAYS,
) -> DataFrame:
    """Add the one-bar return ``ret`` and ``is_outlier``. Outliers are flagged, never removed.

    A move from a zero to a non-zero close has a null return but is still flagged as an outlier.
    """
    ret = growth("close_px", "_previous_close")
    is_move_from_zero = F.expr("_previous_close = 0 AND close_px <> 0")
    return (
        panel.withColumn("_previous_close", timeline.earlier("close_px"))
        .withColumns(
            {
                "ret": ret,
                "is_outlier": F.coalesce(
                    F.abs(ret) > outlier_threshold, is_move_from_zero, F.lit(False)
                ),
            }
        )
        .drop("_previous_close")
    )


def clean_history(bars: DataFrame) -> DataFrame:
    """Forward-fill prices, drop empty tickers and add returns. Expects one bar per ticker and day."""
    return add_returns(drop_empty_tickers(forward_fill(bars)))


def clean_bars(landed: DataFrame) -> DataFrame:
    """Run all cleaning steps on landed bars, which may contain duplicates and revisions."""
    # Compute the flag at scan time so that unselected price columns can be pruned before any shuffle.
    flagged = nullify_non_finite(landed).withColumn("_is_priced", has_price())
    bars = get_latest_records(flagged, ["ticker", "trade_date"])
    return add_returns(drop_empty_tickers(forward_fill(bars), "_is_priced")).drop(
        "fetched_at", "_is_priced"
    )


def clean_closes(
    landed: DataFrame, partitioning: Spread = Spread("ticker")
) -> DataFrame:
    """Clean bars like ``clean_bars``, but read no price other than the close and keep empty tickers.

    Intended for callers that ignore rows without a close. Pass ``Spread.of(landed)`` to bound task size in this step
    and in all downstream per-ticker steps.
    """
    closes = partitioning.collapse(
        landed.select("ticker", "trade_date", "close_px", "volume", "fetched_at"),
        latest_bars,
    )
    return add_returns(forward_fill(closes, ["close_px"]))


def clean_head_tail_tickers(landed: DataFrame, n_tickers: int) -> DataFrame:
    """Run ``clean_bars`` on the full histories of the first and last ``n_tickers`` non-empty tickers."""
    flagged = nullify_non_finite(landed).select(
        "ticker", "trade_date", "fetched_at", has_price().alias("is_priced")
    )
    valid_tickers = checkpoint(
        get_latest_records(flagged, ["ticker", "trade_date"])
        .where("is_priced")
        .select("ticker")
        .distinct()
    )
    selected_tickers = [
        row.ticker
        for order in (F.asc, F.desc)
        for row in valid_tickers.orderBy(order("ticker")).take(n_tickers)
    ]
    return clean_bars(landed.where(F.col("ticker").isin(selected_tickers)))


def compute_cleaning_counts(landed: DataFrame) -> DataFrame:
    """Return a single row of counts summarising the effect of each ``clean_bars`` step.

    Only the close and a bitmask of non-null prices are shuffled. A price is fillable from the first row with its bit set.
    """
    price_mask = F.expr(
        " + ".join(
            f"{1 << bit} * int({price} IS NOT NULL)"
            for bit, price in enumerate(PRICE_COLUMNS)
        )
    )
    daily_bars = (
        nullify_non_finite(landed)
        .withColumn("priced", price_mask)
        .groupBy("ticker", "trade_date")
        .agg(
            *(
                F.max_by(name, "fetched_at").alias(name)
                for name in ("close_px", "priced")
            ),
            F.count("*").alias("n"),
        )
    )
    filled = forward_fill(
        daily_bars.withColumn("fillable", TICKER_DAYS.so_far(F.bit_or("priced"))),
        ["close_px"],
    )
    ticker_stats = (
        add_returns(filled)
        .groupBy("ticker")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_bars"),
            *(F.sum(F.bit_count(name)).alias(name) for name in ("priced", "fillable")),
            F.count_if("is_outlier").alias("n_outliers"),
        )
    )
    metric_exprs = {
        "rows_in": "n_rows",
        "duplicates_dropped": "n_rows - n_bars",
        "prices_filled": "fillable - priced",
        "prices_unfilled": f"{len(PRICE_COLUMNS)} * n_bars - fillable",
        "tickers_dropped": "priced = 0",
        "rows_out": "if(priced > 0, n_bars, 0)",
        "tickers_out": "priced > 0",
        "outliers": "n_outliers",
    }
    return ticker_stats.agg(
        *(
            F.expr(f"coalesce(sum(bigint({expr})), 0) AS {name}")
            for name, expr in metric_exprs.items()
        )
    )


def clean_and_report(landed: DataFrame) -> DataFrame:
    """Log the ``compute_cleaning_counts`` metrics and return the lazily evaluated ``clean_bars`` result."""
    log.info(
        _CLEANING_LOG_FORMAT,
        {"subject": "Landed bars", **compute_cleaning_counts(landed).first().asDict()},
    )
    return clean_bars(landed)


def report_cleaning(
    bars: DataFrame, cleaned: DataFrame, subject: str
) -> dict[str, int]:
    """Log and return the ``compute_cleaning_counts`` metrics for a stored result, using before and after totals.

    ``bars`` is the input to ``clean_history`` and must include ``n_rows``, the number of landed rows per bar.
    """
    n_priced = F.expr(" + ".join(f"count({price})" for price in PRICE_COLUMNS))
    stages = {
        "before": (bars, F.sum("n_rows")),
        "after": (cleaned, F.count_if("is_outlier")),
    }
    ticker_stats = {
        stage: panel.groupBy("ticker").agg(
            F.count("*").alias("bars"),
            n_priced.alias("priced"),
            stage_metric.alias("own"),
        )
        for stage, (panel, stage_metric) in stages.items()
    }
    stage_stats = (
        union_sources(ticker_stats)
        .groupBy("origin")
        .agg(F.count("*"), *map(F.sum, ("bars", "priced", "own")))
    )
    totals = dict.fromkeys(stages, (0, 0, 0, 0)) | {
        row[0]: row[1:] for row in stage_stats.collect()
    }
    (tickers_in, bars_in, priced_in, rows_in), (
        tickers_out,
        rows_out,
        priced_out,
        outliers,
    ) = totals.values()
    counts = {
        "rows_in": rows_in,
        "duplicates_dropped": rows_in - bars_in,
        "prices_filled": priced_out - priced_in,
        "prices_unfilled": len(PRICE_COLUMNS) * bars_in - priced_out,
        "tickers_dropped": tickers_in - tickers_out,
        "rows_out": rows_out,
        "tickers_out": tickers_out,
        "outliers": outliers,
    }
    log.info(_CLEANING_LOG_FORMAT, {"subject": subject, **counts})
    return counts
