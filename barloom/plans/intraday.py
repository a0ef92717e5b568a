"""Queries that forward-fill tick quotes, aggregate ticks into bars and roll bars up to longer intervals."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.dates import to_calendar_date
from barloom.operators.bars import build_quote_bars, roll_up_bars, trade_bars
from barloom.operators.features import add_intraday_features
from barloom.operators.quotes import fill_quotes, report_quote_fill
from barloom.sources.broker import join_instrument_tickers
from barloom.sources.landed import read_landed
from barloom.workspace import materialize_to_parquet


def tick_quote_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the bid and ask on every tick, with no limit on quote age."""
    filled_df = materialize_to_parquet(
        fill_quotes(
            read_landed(spark, data_dir, "ticks").drop("trade_px", "trade_size")
        ),
        "quotes",
    )
    report_quote_fill(filled_df)
    return filled_df


def trade_bars_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute trade bars, including extended hours."""
    return trade_bars(
        read_landed(spark, data_dir, "ticks"), "1 min", regular_hours=False
    )


def quote_bars_five_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute bid, ask and midpoint bars for regular trading hours."""
    return build_quote_bars(read_landed(spark, data_dir, "ticks"), "5 mins")


def session_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate regular-hours ticks into daily bars and add the instrument key as ``ticker``."""
    session_bars_df = trade_bars(read_landed(spark, data_dir, "ticks"), "1 day")
    daily_bars_df = session_bars_df.withColumn(
        "bar_start", to_calendar_date("bar_start")
    ).withColumnRenamed("bar_start", "trade_date")
    return join_instrument_tickers(
        daily_bars_df, read_landed(spark, data_dir, "instruments")
    )


def hourly_bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the broker's five-minute bars to hourly bars."""
    return roll_up_bars(
        read_landed(spark, data_dir, "contract_bars"), "5 mins", "1 hour"
    )


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum, volatility, volume and mean-reversion features on one-minute trade bars."""
    return add_intraday_features(trade_bars_minute(spark, data_dir)).select(
        "con_id",
        "bar_start",
        "close_px",
        "ret",
        "mom_5",
        "mom_21",
        "std_21",
        "volume_ratio",
        "dist_from_ma_21",
    )
