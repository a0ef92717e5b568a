"""Incremental loading: detect new bars and merge them with stored bars."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.dates import to_calendar_date
from barloom.functions.timeline import TICKER_DAYS
from barloom.operators.cleaning import forward_fill, has_price
from barloom.operators.panels import (
    RETENTION_YEARS,
    get_latest_records,
    nullify_non_finite,
    union_sources,
)
from barloom.operators.sizing import Spread, broadcast_if_small
from barloom.schemas import BAR_VALUE_COLUMNS


def get_high_water_marks(stored: DataFrame) -> DataFrame:
    """Return each ticker's latest stored trade date as ``ticker_mark``."""
    return stored.groupBy("ticker").agg(F.max("trade_date").alias("ticker_mark"))


def filter_after_marks(incoming: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Keep incoming rows dated after their ticker's high-water mark, if it has one, and add ``ticker_mark``."""
    return incoming.join(high_water_marks, "ticker", "left").where(
        "ticker_mark IS NULL OR trade_date > ticker_mark"
    )


def filter_incremental_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming rows dated after their ticker's latest stored date, including duplicates.

    ``after_table_mark`` is false for a lagging ticker's catch-up rows, which a single table-wide high-water mark
    would miss.
    """
    high_water_marks = broadcast_if_small(get_high_water_marks(stored))
    table_mark = F.lit(high_water_marks.agg(F.max("ticker_mark")).first()[0])
    after_table_mark = F.coalesce(F.col("trade_date") > table_mark, F.lit(True))
    return filter_after_marks(incoming, high_water_marks).withColumn(
        "after_table_mark", after_table_mark
    )


def get_load_status(stored: DataFrame, as_of: dt.date) -> DataFrame:
    """Return each ticker's latest date, days to backfill, and whether ``as_of`` is loaded for it and for any ticker."""
    is_current = F.col("trade_date") == as_of
    table_loaded = stored.where(is_current).agg(F.count("*") > 0).scalar()
    return (
        stored.groupBy("ticker")
        .agg(
            F.max("trade_date").alias("last_date"),
            F.datediff(F.lit(as_of), F.max("trade_date")).alias("gap_days"),
            F.bool_or(is_current).alias("ticker_loaded"),
        )
        .withColumn("table_loaded", table_loaded)
    )


def merge_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming bars by ticker and day, labelling each with its ``outcome``: kept, inserted or replaced.

    The latest ``fetched_at`` always takes precedence, so the merge is idempotent and independent of batching and order.
    """
    is_stored = F.col("origin") == "stored"
    outcome = (
        F.when(F.bool_and(is_stored), "kept")
        .when(F.bool_or(is_stored), "replaced")
        .otherwise("inserted")
    )
    merged = (
        union_sources({"stored": stored, "incoming": incoming})
        .groupBy("ticker", "trade_date")
        .agg(
            *(F.max_by(name, "fetched_at").alias(name) for name in BAR_VALUE_COLUMNS),
            F.max("fetched_at").alias("fetched_at"),
            outcome.alias("outcome"),
        )
    )
    return nullify_non_finite(merged)


def get_first_delivered_bars(
    deliveries: DataFrame,
    high_water_marks: DataFrame,
    partitioning: Spread = Spread("ticker"),
) -> DataFrame:
    """Return bars dated after all previously delivered bars for their ticker, with their ``delivery_date``.

    A delivery is all rows fetched on one day. ``deliveries`` contains any number of complete deliveries, and
    ``high_water_marks`` is the ``get_high_water_marks`` result for earlier ones. Revisions and late-arriving backfills
    are dropped. Pass ``Spread.of(deliveries)`` to process a large history in one shuffle with bounded task size.
    """
    landed = deliveries.withColumn("delivery_date", to_calendar_date("fetched_at"))
    # A trade date can only be new in its first delivery, so the window below needs just one row per ticker and day.
    # Prefer the earliest delivery, then its latest fetch. The priority is a single value (time of day minus days since
    # the epoch) because ordering by a struct would force a sort.
    fetch_priority = F.expr(
        "(fetched_at - delivery_date) - (delivery_date - DATE '1970-01-01')"
    )
    bars = partitioning.collapse(
        landed,
        lambda df: get_latest_records(df, ["ticker", "trade_date"], fetch_priority),
    )
    delivery_window = Window.partitionBy("ticker").orderBy(F.unix_date("delivery_date"))
    preceding_window = delivery_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        nullify_non_finite(bars)
        .withColumn("_batch_mark", F.max("trade_date").over(preceding_window))
        .join(high_water_marks, "ticker", "left")
        .where("coalesce(trade_date > greatest(_batch_mark, ticker_mark), true)")
        .select(*landed.columns)
    )


def forward_fill_point_in_time(bars: DataFrame) -> DataFrame:
    """Forward-fill each bar as of its publication, as if two-year retention and cleaning ran after every publication.

    ``published_on`` is the date a bar is added, or null if it is already stored; each ticker's bars must be published
    in trade date order. Any number of publications is handled in one pass. A price is filled forward only if the
    previous bar is within retention on that date. A bar is dropped if it has expired by then or its ticker has no
    price yet.
    """
    retention_cutoff = F.add_months("published_on", -12 * RETENTION_YEARS)
    retained = bars.where(
        F.isnull("published_on") | (F.col("trade_date") >= retention_cutoff)
    )
    segments = retained.withColumn(
        "_stretch", TICKER_DAYS.earlier("trade_date") < retention_cutoff
    )
    segments = segments.withColumn(
        "_stretch", TICKER_DAYS.so_far(F.count_if("_stretch"))
    )
    segment_timeline = TICKER_DAYS.cut_by("_stretch")
    publish_date = F.expr("coalesce(published_on, DATE '0001-01-01')")
    flagged = segments.withColumn(
        "_is_priced",
        publish_date
        >= segment_timeline.overall(F.min(F.when(has_price(), publish_date))),
    )
    return (
        forward_fill(flagged, timeline=segment_timeline)
        .where("_is_priced")
        .drop("_stretch", "_is_priced")
    )


def forward_fill_before(bars: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Return the ``forward_fill_point_in_time`` rows dated before ``cutoff_date``.

    Later bars only affect whether an earlier bar with no price is kept, so they are needed for only a few tickers.
    """
    is_later = F.coalesce(F.col("trade_date") >= cutoff_date, F.lit(False))
    tickers_with_gaps = broadcast_if_small(
        bars.where(~is_later & ~has_price()).select("ticker").distinct()
    )
    required_bars = bars.where(~is_later).unionByName(
        bars.where(is_later).join(tickers_with_gaps, "ticker", "left_semi")
    )
    return forward_fill_point_in_time(required_bars).where(
        F.col("trade_date") < cutoff_date
    )
