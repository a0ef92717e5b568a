"""Data profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import profiling
from barloom.operators.cleaning import clean_head_tail_tickers
from barloom.operators.features import WEEK, add_daily_features, forward_return
from barloom.operators.ordering import preview
from barloom.plans.ingestion import macro_group_ingest
from barloom.plans.inputs import load_cleaned_panel, load_vendor_days
from barloom.schemas import SECURITY_FIELDS, SECURITY_NUMERIC_FIELDS
from barloom.sources.landed import read_landed

CORRELATED = ("mom_21d", "mom_63d", "vol_21d", "dist_from_ma_21d", "future_return_5d")
PREVIEW_ROWS = 5
SECURITY_MEASURES = ("prc", "ret", "dlret", "vol", "shrout")


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, ticker count, date range and years of history of each universe's cleaned panel."""
    return profiling.summarize_universes(
        load_cleaned_panel(spark, data_dir), read_landed(spark, data_dir, "universes")
    )


def observation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of observation counts, null closes and coverage across tickers."""
    return profiling.profile_coverage(
        profiling.compute_ticker_coverage(load_cleaned_panel(spark, data_dir))
    )


def coverage_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers with 100%, at least 95% and under 50% coverage relative to the longest history."""
    return profiling.count_coverage_bands(
        profiling.compute_ticker_coverage(load_cleaned_panel(spark, data_dir))
    )


def thinnest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers with under 50% coverage relative to the longest history, lowest coverage first."""
    return profiling.find_low_coverage_tickers(
        profiling.compute_ticker_coverage(load_cleaned_panel(spark, data_dir))
    )


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the cleaned panel."""
    return preview(
        clean_head_tail_tickers(
            read_landed(spark, data_dir, "daily_bars"), PREVIEW_ROWS
        ),
        PREVIEW_ROWS,
    )


def sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count index constituents per sector, largest first."""
    counts = profiling.count_by_category(
        read_landed(spark, data_dir, "constituents"), "sector"
    )
    return counts.withColumnRenamed("n_categories", "n_sectors")


def macro_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each column of the ingested macroeconomic series."""
    observations = macro_group_ingest(spark, data_dir)
    return profiling.count_distinct_values(observations, observations.columns)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of four features and the one-week forward return, pooled across tickers."""
    return profiling.compute_correlations(
        _with_future_return(spark, data_dir), CORRELATED
    )


def ticker_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``feature_correlations`` separately for each ticker."""
    return profiling.compute_correlations(
        _with_future_return(spark, data_dir), CORRELATED, by=["ticker"]
    )


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of every feature over the whole panel, with approximate quartiles."""
    cleaned = load_cleaned_panel(spark, data_dir)
    panel = add_daily_features(cleaned)
    profile = profiling.approximate_profile(
        panel, [name for name in panel.columns if name not in cleaned.columns]
    )
    return profile.withColumnRenamed("column_name", "feature")


def security_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct symbol and security counts, and date range of the cleaned vendor file."""
    security_days = load_vendor_days(spark, data_dir)
    return profiling.summarize_panel(
        security_days, distinct={"n_tickers": "ticker", "n_permnos": "permno"}
    )


def security_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each measure column in the cleaned vendor file."""
    return profiling.compute_null_rates(
        load_vendor_days(spark, data_dir), SECURITY_MEASURES
    )


def non_numeric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find letter codes and malformed strings in the numeric fields of the raw vendor file."""
    return profiling.find_non_numeric_tokens(
        read_landed(spark, data_dir, "security_days"), SECURITY_NUMERIC_FIELDS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct strings in each retained column of the raw vendor file."""
    return profiling.estimate_distinct_counts(
        read_landed(spark, data_dir, "security_days"), SECURITY_FIELDS
    )


def _with_future_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_daily_features(load_cleaned_panel(spark, data_dir)).withColumn(
        "future_return_5d", forward_return(WEEK)
    )
