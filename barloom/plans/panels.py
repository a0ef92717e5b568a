"""Queries that clean bars and compute time-series features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.timeline import SECURITY_DAYS
from barloom.jobs.loads import screen_and_build_features
from barloom.operators import cleaning, features
from barloom.plans.inputs import load_cleaned_panel, load_vendor_days
from barloom.sources import macro, securities
from barloom.sources.landed import read_landed, read_landed_strict
from barloom.workspace import new_scratch_path


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate daily bars, forward-fill prices, drop tickers with no prices, and add returns and outlier flags."""
    return cleaning.clean_and_report(read_landed(spark, data_dir, "daily_bars"))


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, prices and tickers affected by each step of cleaning the landed daily bars."""
    return cleaning.compute_cleaning_counts(read_landed(spark, data_dir, "daily_bars"))


def distinct_value_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each ticker's daily bars by OHLCV values, keeping the earliest date."""
    return cleaning.deduplicate_bars_by_value(
        cleaning.latest_bars(read_landed(spark, data_dir, "daily_bars"))
    )


def momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing weekly, monthly, quarterly and annual returns, plus two variants that skip the latest days."""
    return _build_feature_family(
        spark, data_dir, features.momentum() | features.skip_momentum()
    )


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over one-month and one-quarter windows, and the daily high-low range."""
    return _build_feature_family(
        spark, data_dir, features.volatility() | features.high_low_range()
    )


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of daily volume to its one-month moving average."""
    return _build_feature_family(spark, data_dir, features.volume_activity(), "volume")


def mean_reversion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 21- and 50-day moving averages of the close and its relative distance from each."""
    return _build_feature_family(spark, data_dir, features.mean_reversion())


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the research panel of cleaned bars with all fifteen features."""
    return features.add_daily_features(load_cleaned_panel(spark, data_dir))


def download_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature panel for the downloaded tickers that pass strict validation."""
    downloads = read_landed_strict(spark, data_dir, "price_downloads")
    return screen_and_build_features(
        downloads, new_scratch_path(spark, "verdicts")
    ).features


def security_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model inputs from the research vendor's file, keyed by PERMNO so histories span symbol changes."""
    panel = securities.build_security_panel(load_vendor_days(spark, data_dir))
    return features.add_close_features(panel, SECURITY_DAYS).select(
        "permno",
        "trade_date",
        F.col("close_px").alias("prc"),
        "ret",
        *features.MODEL_INPUTS
    )


def macro_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the macroeconomic series and compute each observation's relative change."""
    return macro.forward_fill_with_change(
        macro.get_latest_observations(
            read_landed(spark, data_dir, "macro_observations")
        )
    )


def _build_feature_family(
    spark: SparkSession, data_dir: str, family: features.Features, *shown: str
) -> DataFrame:
    panel = load_cleaned_panel(spark, data_dir)
    return features.add_features(panel, family).select(
        "ticker", "trade_date", *shown, *family
    )
