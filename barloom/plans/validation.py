"""Queries that run data quality checks on landed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.dates import ONE_DAY, to_calendar_date, start_of_day
from barloom.operators import quality
from barloom.operators.cleaning import latest_bars
from barloom.operators.panels import filter_date_range
from barloom.plans.parameters import (
    BACKFILL_END,
    BACKFILL_START,
    DOWNLOAD_START,
    EXPECTED_DOWNLOAD_END,
    RUN_DAYS,
    UNIVERSE,
    WATCHLIST,
)
from barloom.sources.catalogues import get_universe_tickers, get_memberships
from barloom.sources.landed import read_landed, read_landed_strict


def validate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill checks on the universe's raw history and return the findings by ticker."""
    history = filter_date_range(
        read_landed(spark, data_dir, "daily_bars"), BACKFILL_START, BACKFILL_END
    )
    expected_tickers = get_universe_tickers(
        read_landed(spark, data_dir, "universes"), UNIVERSE
    )
    findings = quality.validate_panel(history, expected_tickers, "backfill")
    quality.report_findings(findings, f"History of {UNIVERSE}")
    return findings


def validate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily fetch since the backfill and return the findings."""
    return quality.run_daily_checks(
        quality.aggregate_run_stats(
            *_load_daily_validation_inputs(spark, data_dir), RUN_DAYS
        )
    )


def daily_check_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers that failed each daily run's checks, including missing tickers, so they can be refetched."""
    return quality.find_failing_tickers(
        *_load_daily_validation_inputs(spark, data_dir), RUN_DAYS
    )


def validate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict validation result and first error for every downloaded or watchlist ticker."""
    bars = latest_bars(read_landed_strict(spark, data_dir, "price_downloads"))
    return quality.validate_tickers_strict(
        bars, get_universe_tickers(read_landed(spark, data_dir, "universes"), WATCHLIST)
    )


def check_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each download has enough trading days for the requested date range."""
    downloads = read_landed(spark, data_dir, "price_downloads")
    return quality.compute_time_range_coverage(
        downloads, DOWNLOAD_START, EXPECTED_DOWNLOAD_END
    )


def daily_coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical ticker coverage and its severity for every universe and trading day."""
    universes = get_memberships(read_landed(spark, data_dir, "universes"))
    return quality.compute_coverage_history(
        read_landed(spark, data_dir, "daily_bars"), universes
    )


def duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (ticker, trade_date) keys, distinguishing identical bars from conflicting ones."""
    return quality.find_duplicate_days(read_landed(spark, data_dir, "daily_bars"))


def _load_daily_validation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the bars fetched since the backfill, with their ``run_date``, and the expected tickers."""
    fetched_at = F.col("fetched_at")
    fetched_bars = (
        read_landed(spark, data_dir, "daily_bars")
        .where(
            (fetched_at >= start_of_day(RUN_DAYS[0]))
            & (fetched_at < start_of_day(RUN_DAYS[-1] + ONE_DAY))
        )
        .withColumn("run_date", to_calendar_date(fetched_at))
    )
    return fetched_bars, get_universe_tickers(
        read_landed(spark, data_dir, "universes"), UNIVERSE
    )
