"""Per-instrument features for a cleaned panel. No feature depends on future rows or on other instruments.

A feature family is a dict from column name to definition. Combine families with ``|`` and pass them to
``add_features``, which computes them all using the panel's existing shuffle and sort.
"""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import TRADING_DAYS_PER_YEAR
from barloom.functions.numeric import growth, relative_gap
from barloom.functions.timeline import CONTRACT_INTERVALS, TICKER_DAYS, Timeline
from barloom.operators.cleaning import add_returns
from barloom.operators.long_series import apply_with_look_back
from barloom.operators.rolling import Rolling, RollingMean, RollingStd, add_rolling

Features = dict[str, Column | Rolling]

# Trading days in a week, month, quarter and year.
WEEK = 5
MONTH = 21
QUARTER = 63
YEAR = TRADING_DAYS_PER_YEAR

# Input features for the price direction models.
MODEL_INPUTS = (
    "mom_5d",
    "mom_21d",
    "mom_63d",
    "vol_21d",
    "vol_63d",
    "volume_ratio",
    "dist_from_ma_21d",
    "dist_from_ma_50d",
    "mom_21_252",
    "mom_1_21",
)


def trailing_return(look_back: int, timeline: Timeline = TICKER_DAYS) -> Column:
    """Compute the return over the last ``look_back`` bars."""
    if look_back < 1:
        raise ValueError("A past return needs a look-back of at least one bar")
    return growth("close_px", timeline.earlier("close_px", look_back))


def forward_return(horizon: int, timeline: Timeline = TICKER_DAYS) -> Column:
    """Compute the return over the next ``horizon`` bars. Use it only as a target, never as a feature."""
    if horizon < 1:
        raise ValueError("A forward return needs a horizon of at least one bar")
    return growth(timeline.later("close_px", horizon), "close_px")


def skip_return(skip: int, look_back: int, timeline: Timeline = TICKER_DAYS) -> Column:
    """Compute the return from ``look_back`` bars ago to ``skip`` bars ago."""
    if not 0 <= skip < look_back:
        raise ValueError(
            f"The skip ({skip}) must be at least 0 and shorter than the look-back ({look_back})"
        )
    return relative_gap(
        timeline.earlier("close_px", skip), timeline.earlier("close_px", look_back)
    )


def momentum(
    look_backs: Sequence[int] = (WEEK, MONTH, QUARTER, YEAR),
    timeline: Timeline = TICKER_DAYS,
) -> Features:
    """Define ``mom_{n}d``: the trailing return for each look-back."""
    return {
        f"mom_{look_back}d": trailing_return(look_back, timeline)
        for look_back in look_backs
    }


def skip_momentum(
    spans: Sequence[tuple[int, int]] = ((MONTH, YEAR), (1, MONTH)),
    timeline: Timeline = TICKER_DAYS,
) -> Features:
    """Define ``mom_{skip}_{look_back}``: trailing returns that skip the latest bars to avoid short-term reversal."""
    return {
        f"mom_{skip}_{look_back}": skip_return(skip, look_back, timeline)
        for skip, look_back in spans
    }


def volume_activity(window_size: int = MONTH) -> Features:
    """Define ``volume_ma_{n}d`` and ``volume_ratio``: moving average volume and the bar's volume relative to it."""
    average_col = f"volume_ma_{window_size}d"
    return {
        average_col: RollingMean("volume", window_size),
        "volume_ratio": F.try_divide("volume", average_col),
    }


def volatility(
    window_sizes: Sequence[int] = (MONTH, QUARTER), bars_per_year: int = YEAR
) -> Features:
    """Define ``vol_{n}d``: the annualised rolling standard deviation of returns."""
    return {
        f"vol_{size}d": RollingStd("ret", size, math.sqrt(bars_per_year))
        for size in window_sizes
    }


def high_low_range() -> Features:
    """Define ``range_hl``: the bar's high-low range as a fraction of its close."""
    return {"range_hl": F.try_divide(F.col("high_px") - F.col("low_px"), "close_px")}


def mean_reversion(window_sizes: Sequence[int] = (MONTH, 50)) -> Features:
    """Define ``ma_{n}d`` and ``dist_from_ma_{n}d``: the close's moving averages and its relative distance from each."""
    averages = {f"ma_{size}d": RollingMean("close_px", size) for size in window_sizes}
    return averages | {
        f"dist_from_{name}": relative_gap("close_px", name) for name in averages
    }


def add_features(
    panel: DataFrame,
    features: Mapping[str, Column | Rolling],
    timeline: Timeline = TICKER_DAYS,
) -> DataFrame:
    """Append ``features``, replacing same-named columns. Expressions may use rolling features listed before them."""
    rolling = {
        name: feature
        for name, feature in features.items()
        if isinstance(feature, Rolling)
    }
    # Spark collapses these leading expressions into the window operator that computes the returns.
    pre_rolling = dict(
        itertools.takewhile(lambda feature: feature[0] not in rolling, features.items())
    )
    post_rolling = {
        name: feature
        for name, feature in features.items()
        if name not in rolling | pre_rolling
    }
    passthrough_cols = [name for name in panel.columns if name not in features]
    return (
        add_rolling(panel.withColumns(pre_rolling), rolling, timeline)
        .withColumns(post_rolling)
        .select(*passthrough_cols, *features)
    )


def add_daily_features(panel: DataFrame) -> DataFrame:
    """Add the fifteen features used by the research and production panels."""
    features = (
        momentum()
        | skip_momentum()
        | volume_activity()
        | volatility()
        | high_low_range()
        | mean_reversion()
    )
    return add_features(panel, features)


def add_close_features(panel: DataFrame, timeline: Timeline = TICKER_DAYS) -> DataFrame:
    """Add the daily features that need only ``close_px``, ``volume`` and ``ret``, including all ``MODEL_INPUTS``."""
    momentum_features = momentum(timeline=timeline) | skip_momentum(timeline=timeline)
    return add_features(
        panel,
        momentum_features | volume_activity() | volatility() | mean_reversion(),
        timeline,
    )


def add_intraday_features(
    bars: DataFrame,
    look_backs: Sequence[int] = (5, 21),
    window_size: int = 21,
    timeline: Timeline = CONTRACT_INTERVALS,
) -> DataFrame:
    """Add momentum, volatility, volume and mean reversion features to intraday bars.

    Windows are measured in bars and span overnight gaps and inactive periods. Values are not annualised.
    """

    def add_columns(df: DataFrame, segment_timeline: Timeline) -> DataFrame:
        features: Features = {
            **{
                f"mom_{look_back}": trailing_return(look_back, segment_timeline)
                for look_back in look_backs
            },
            f"std_{window_size}": RollingStd("ret", window_size),
            f"volume_ma_{window_size}": RollingMean("volume", window_size),
            "volume_ratio": F.try_divide("volume", f"volume_ma_{window_size}"),
            f"ma_{window_size}": RollingMean("close_px", window_size),
            f"dist_from_ma_{window_size}": relative_gap(
                "close_px", f"ma_{window_size}"
            ),
        }
        return add_features(
            add_returns(df, timeline=segment_timeline), features, segment_timeline
        )

    return apply_with_look_back(
        bars, timeline, max((window_size, *look_backs)), add_columns
    )
