"""Market-neutral long/short portfolios built from ranked cross-sections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.panels import explode_cases
from barloom.operators.ranking import (
    QUINTILES,
    CrossSections,
    centred_rank,
    with_bands,
    with_quantiles,
)

LEG_EXPOSURE = 0.5

# Weighting schemes for each portfolio type, mapped to their weight columns.
QUANTILE_SCHEMES = {"equal": "w_eq", "zscore": "w_stdz"}
BAND_SCHEMES = {"band_equal": "weight_eq", "band_rank": "weight_rank"}


def with_sides(
    sections: CrossSections, bucket_col: str, long: int, short: int
) -> CrossSections:
    """Add ``side``: 1 in bucket ``long``, -1 in bucket ``short``, otherwise 0."""
    return sections.with_columns(
        side=F.when(F.col(bucket_col) == long, 1)
        .when(F.col(bucket_col) == short, -1)
        .otherwise(0)
    )


def with_leg_weights(sections: CrossSections, **raw_weights: Column) -> CrossSections:
    """Add one weight column per keyword, normalized to sum to 0.5 on the long leg and -0.5 on the short leg."""
    is_long = F.col("side") == 1
    is_short = F.col("side") == -1
    totals, weights = {}, {}
    for name, raw_weight in raw_weights.items():
        totals[f"_long_{name}"] = F.sum(F.when(is_long, raw_weight))
        totals[f"_short_{name}"] = F.sum(F.when(is_short, raw_weight))
        weights[name] = (
            F.when(is_long, F.try_divide(LEG_EXPOSURE * raw_weight, f"_long_{name}"))
            .when(is_short, F.try_divide(-LEG_EXPOSURE * raw_weight, f"_short_{name}"))
            .otherwise(0.0)
        )
    return sections.with_totals(**totals).with_columns(**weights).without(*totals)


def build_quantile_portfolio(
    sections: CrossSections, long_leg: int = QUINTILES, n_buckets: int = QUINTILES
) -> DataFrame:
    """Go long extreme bucket ``long_leg`` and short the opposite, with equal (``w_eq``) and z-score (``w_stdz``) weights."""
    if long_leg not in (1, n_buckets):
        raise ValueError(
            f"The long leg must be bucket 1 or {n_buckets}, not {long_leg}"
        )
    positions = with_sides(
        with_quantiles(sections, n_buckets),
        "quintile",
        long=long_leg,
        short=n_buckets + 1 - long_leg,
    )
    # The z-score's standard deviation is constant within a leg, so it cancels out during normalization.
    return with_leg_weights(positions, w_eq=F.lit(1.0), w_stdz=centred_rank()).rows


def build_band_portfolio(
    sections: CrossSections, n_bands: int = QUINTILES
) -> DataFrame:
    """Go long the top percentile band and short the bottom, with equal (``weight_eq``) and rank (``weight_rank``) weights.

    Percentile-rank weighting is asymmetric: the lowest-ranked instrument gets the smallest short position.
    """
    positions = with_sides(
        with_bands(sections, n_bands), "band", long=n_bands - 1, short=0
    )
    return with_leg_weights(
        positions, weight_eq=F.lit(1.0), weight_rank=F.col("pct_rank")
    ).rows


def unpivot_weights(
    portfolio_df: DataFrame, schemes: Mapping[str, str], time_col: str = "trade_date"
) -> DataFrame:
    """Unpivot the weight columns to one row per position and ``scheme``, with its ``side`` and ``weight``."""
    return portfolio_df.select(
        time_col,
        "side",
        explode_cases("scheme", {name: {"weight": schemes[name]} for name in schemes}),
    )


def exposure_aggregates() -> list[Column]:
    """Return aggregate expressions for one date's position count per leg and its net, long and short weight."""
    is_long = F.col("side") == 1
    is_short = F.col("side") == -1
    weight = F.col("weight")
    return [
        F.count_if(is_long).alias("n_long"),
        F.count_if(is_short).alias("n_short"),
        F.sum(weight).alias("net_weight"),
        F.sum(F.when(is_long, weight)).alias("long_weight"),
        F.sum(F.when(is_short, weight)).alias("short_weight"),
    ]


def summarize_exposures(
    daily_exposures_df: DataFrame, by: Sequence[str] = ("scheme",), decimals: int = 9
) -> DataFrame:
    """Summarize per-date ``exposure_aggregates``. A market-neutral portfolio has 0 net, 0.5 long and -0.5 short."""
    exposures = {
        "mean_net": F.avg("net_weight"),
        "min_net": F.min("net_weight"),
        "max_net": F.max("net_weight"),
        "mean_long": F.avg("long_weight"),
        "mean_short": F.avg("short_weight"),
    }
    return daily_exposures_df.groupBy(*by).agg(
        F.count("*").alias("n_dates"),
        F.sum("n_long").alias("n_long"),
        F.sum("n_short").alias("n_short"),
        *(
            F.round(exposure, decimals).alias(name)
            for name, exposure in exposures.items()
        ),
    )
