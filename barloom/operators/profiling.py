"""Profile a table's size, coverage, missing values, cardinality and distributions, each in a single scan."""

import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import TRADING_DAYS_PER_YEAR
from barloom.functions.numeric import percent
from barloom.functions.parsing import parse_number
from barloom.operators.ordering import number_rows
from barloom.operators.panels import explode_cases
from barloom.workspace import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarize_universes(panel: DataFrame, universes: DataFrame) -> DataFrame:
    """Summarize ``panel`` by universe: row count, ticker count, date range and average years of history."""
    per_ticker = panel.groupBy("ticker").agg(
        F.count("*").alias("n_rows"), *_date_range("trade_date")
    )
    return (
        universes.select("universe", "ticker")
        .distinct()
        .join(per_ticker, "ticker", "left")
        .groupBy("universe")
        .agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.count("n_rows").alias("n_tickers"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn(
            "n_years",
            F.try_divide("n_rows", TRADING_DAYS_PER_YEAR * F.col("n_tickers")),
        )
    )


def summarize_panel(
    panel: DataFrame, distinct: Mapping[str, str], time_col: str = "trade_date"
) -> DataFrame:
    """Return one row with the row count, the exact distinct counts named in ``distinct`` and the date range."""
    # Pre-aggregate to one row per combination, because Spark replicates its input for each distinct count.
    combinations = panel.groupBy(*distinct.values()).agg(
        F.count("*").alias("n_rows"), *_date_range(time_col)
    )
    return combinations.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.count_distinct(column).alias(name) for name, column in distinct.items()),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def compute_ticker_coverage(panel: DataFrame) -> DataFrame:
    """Count non-null (``n_obs``) and null (``n_null``) closes per ticker.

    ``coverage_pct`` is ``n_obs`` as a percentage of the longest history, ``max_obs``.
    """
    n_closes = F.count("close_px")
    counts = checkpoint(
        panel.groupBy("ticker").agg(
            n_closes.alias("n_obs"), (F.count("*") - n_closes).alias("n_null")
        )
    )
    max_obs = counts.agg(F.max("n_obs")).scalar()
    return counts.withColumn("max_obs", max_obs).withColumn(
        "coverage_pct", percent("n_obs", "max_obs")
    )


def profile_coverage(coverage: DataFrame) -> DataFrame:
    """Describe the distribution of each ``compute_ticker_coverage`` metric across tickers, with exact quartiles.

    Exact quartiles store a count per distinct value, but these metrics' cardinality is bounded by the number of dates.
    """
    metrics = coverage.selectExpr(
        "n_obs AS observations", "n_null AS null_closes", "coverage_pct"
    )
    profile = _describe(
        metrics,
        metrics.columns,
        lambda value: F.percentile(value, list(QUARTILES.values())),
    )
    return profile.withColumnsRenamed({"column_name": "figure", "n": "n_tickers"})


def count_coverage_bands(coverage: DataFrame) -> DataFrame:
    """Count tickers with 100%, at least 95% and under 50% of the longest history. The first two bands overlap."""
    return coverage.selectExpr(
        "count(*) AS n_tickers",
        "coalesce(max(n_obs), 0) AS max_obs",
        "count_if(n_obs = max_obs) AS n_full",
        "count_if(100 * n_obs >= 95 * max_obs) AS n_at_least_95",
        "count_if(2 * n_obs < max_obs) AS n_below_50",
    )


def find_low_coverage_tickers(coverage: DataFrame) -> DataFrame:
    """Return tickers with under half of the longest history, numbered by ascending coverage."""
    low_coverage = coverage.where("2 * n_obs < max_obs").select(
        "ticker", "n_obs", "coverage_pct"
    )
    return number_rows(low_coverage, ["n_obs", "ticker"])


def count_by_category(df: DataFrame, category_col: str) -> DataFrame:
    """Count rows per non-null category, numbered by descending count, and add the total number of categories."""
    counts = (
        df.where(F.isnotnull(category_col))
        .groupBy(category_col)
        .agg(F.count("*").alias("n_members"))
    )
    numbered = number_rows(counts, [F.desc("n_members"), category_col])
    return numbered.withColumn("n_categories", numbered.agg(F.count("*")).scalar())


def compute_null_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and percentage of nulls in each column."""
    counts = _aggregate_per_column(
        df,
        columns,
        lambda value: {"n_rows": F.count("*"), "n_null": F.count_if(value.isNull())},
    )
    return counts.withColumn("null_pct", percent("n_null", "n_rows"))


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""
    return _aggregate_per_column(
        df, columns, lambda value: {"n_distinct": F.count_distinct(value)}
    )


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct non-null values in each column with HyperLogLog.

    Each sketch has ``2 ** precision`` buckets, which gives an error of about 1% by default.
    """

    def build_aggregates(value: Column) -> dict[str, Column]:
        # Hash the values first, because the sketch ignores empty strings and supports few input types.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), precision
        )
        return {
            "n_non_null": F.count(value),
            "n_distinct": F.hll_sketch_estimate(sketch),
        }

    return _aggregate_per_column(df, columns, build_aggregates)


def approximate_profile(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Compute each column's exact count, mean, stddev, min and max, and quartiles with rank error ``1 / accuracy``."""
    return _describe(
        df,
        columns,
        lambda value: F.percentile_approx(value, list(QUARTILES.values()), accuracy),
    )


def find_non_numeric_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the raw non-blank strings that fail to parse as numbers, with their counts per column."""
    return (
        df.unpivot([], list(columns), "column_name", "token")
        .where((F.trim("token") != "") & parse_number("token").isNull())
        .groupBy("column_name", "token")
        .agg(F.count("*").alias("n"))
    )


def compute_correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation matrix in long format, using pairwise-complete observations."""
    aggregates, cells = [], []
    for index, (a, b) in enumerate(itertools.combinations_with_replacement(columns, 2)):
        aggregates.append(_safe_corr(f"`{a}`", f"`{b}`").alias(f"_entry_{index}"))
        for first, second in dict.fromkeys([(a, b), (b, a)]):
            labels = [
                F.lit(first).alias("variable_a"),
                F.lit(second).alias("variable_b"),
            ]
            cells.append(F.struct(*labels, F.col(f"_entry_{index}").alias("entry")))
    matrix = df.groupBy(*by).agg(*aggregates)
    return matrix.select(*by, F.inline(F.array(*cells))).select(
        *by, "variable_a", "variable_b", "entry.*"
    )


def _safe_corr(a: str, b: str) -> Column:
    """Return the pair count and correlation, which is null for constant input, where Spark's ``corr`` fails.

    Constants are detected by comparing min and max, because moments are subject to rounding error.
    """
    masked_a = f"if({b} IS NULL, NULL, {a})"
    masked_b = f"if({a} IS NULL, NULL, {b})"
    both_vary = (
        f"min({masked_a}) < max({masked_a}) AND min({masked_b}) < max({masked_b})"
    )
    corr_sql = (
        "1D"
        if a == b
        else f"try_divide(covar_pop({a}, {b}), stddev_pop({masked_a}) * stddev_pop({masked_b}))"
    )
    return F.expr(
        f"struct(count({masked_a}) AS n_pairs, if({both_vary}, {corr_sql}, NULL) AS correlation)"
    )


def _date_range(time_col: str) -> list[Column]:
    return [F.min(time_col).alias("first_date"), F.max(time_col).alias("last_date")]


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return one row of aggregates per ``column_name``, all computed in a single aggregation."""
    summaries = [
        F.struct(
            *(agg.alias(name) for name, agg in build_aggregates(F.col(column)).items())
        ).alias(column)
        for column in columns
    ]
    cases = {column: {"summary": column} for column in columns}
    return (
        df.agg(*summaries)
        .select(explode_cases("column_name", cases))
        .select("column_name", "summary.*")
    )


def _describe(
    df: DataFrame, columns: Sequence[str], quartiles_fn: Callable[[Column], Column]
) -> DataFrame:
    def build_aggregates(value: Column) -> dict[str, Column]:
        value = value.cast("double")
        return {
            "n": F.count(value),
            "mean_value": F.avg(value),
            "std_value": F.stddev_samp(value),
            "min_value": F.min(value),
            "quartiles": quartiles_fn(value),
            "max_value": F.max(value),
        }

    quartile_cols = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return _aggregate_per_column(df, columns, build_aggregates).select(
        "column_name",
        "n",
        "mean_value",
        "std_value",
        "min_value",
        *quartile_cols,
        "max_value",
    )
