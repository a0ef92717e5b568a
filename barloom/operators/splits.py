"""Train/test splits and walk-forward folds.

Time-based splits use date boundaries, so all instruments share a cutoff and no date is in both train and test.
Only the distinct dates are collected; the rows are then labelled by comparing with literals, without a shuffle.
Shares are converted to exact fractions: in floating point, ``1 - 0.6 - 0.1`` would shift some cutoffs by a day.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.timeline import TICKER_DAYS, Timeline
from barloom.operators.panels import explode_cases

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
SEED = 42
_HASH_BUCKETS = 2**32


def split_dataset(
    dataset: DataFrame,
    test_share: float = 0.2,
    method: str = "time",
    seed: int = SEED,
    timeline: Timeline = TICKER_DAYS,
) -> DataFrame:
    """Add a ``split`` column using the "time" or "random" method."""
    if method == "time":
        return time_split(dataset, test_share, timeline)
    if method == "random":
        return random_split(dataset, test_share, seed, timeline)
    raise ValueError(f"Unknown split method {method!r}; use 'time' or 'random'")


def time_split(
    dataset: DataFrame, test_share: float = 0.2, timeline: Timeline = TICKER_DAYS
) -> DataFrame:
    """Assign the latest ``test_share`` of the dates, rounded up, to test and all earlier dates to train."""
    train_share = 1 - _to_fraction(test_share)
    dates = _collect_distinct_dates(dataset, timeline)
    first_test_date = dates[int(len(dates) * train_share)] if dates else None
    return _with_split(dataset, F.col(timeline.time) < F.lit(first_test_date))


def time_split_per_instrument(
    dataset: DataFrame, test_share: float = 0.2, timeline: Timeline = TICKER_DAYS
) -> DataFrame:
    """Split each instrument's rows by time independently, for models that are fitted per instrument."""
    is_training = F.col("_position") < _fraction_to_row_count(
        1 - _to_fraction(test_share)
    )
    return _with_split(
        _number_rows_per_instrument(dataset, timeline), is_training
    ).drop("_position", "_length")


def random_split(
    dataset: DataFrame,
    test_share: float = 0.2,
    seed: int = SEED,
    timeline: Timeline = TICKER_DAYS,
) -> DataFrame:
    """Assign about ``test_share`` of the rows to test by key hash, which is stable across partitioning and retries."""
    log.warning(
        "A random split looks ahead in time: it trains on days later than those it tests on"
    )
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), timeline.key, timeline.time), F.lit(_HASH_BUCKETS)
    )
    return _with_split(
        dataset, hash_bucket >= int(_to_fraction(test_share) * _HASH_BUCKETS)
    )


@dataclass(frozen=True)
class Fold:
    """Inclusive date bounds of one walk-forward fold. The test bounds are None if there are too few dates."""

    number: int
    train_start: dt.date
    train_end: dt.date
    test_start: dt.date | None
    test_end: dt.date | None

    def split(self, time_col: str = "trade_date") -> Column:
        """Return each row's train/test label for this fold, or null for rows outside it."""
        row_date = F.col(time_col)
        is_test = row_date.between(F.lit(self.test_start), F.lit(self.test_end))
        return F.when(row_date.between(self.train_start, self.train_end), TRAIN).when(
            is_test, TEST
        )


def build_walk_forward_folds(
    dataset: DataFrame,
    n_folds: int = 5,
    train_share: float = 0.6,
    test_share: float = 0.1,
    timeline: Timeline = TICKER_DAYS,
) -> list[Fold]:
    """Build rolling folds, each with a test period directly after its training period, and log their bounds.

    The step between folds is the number of dates outside a single fold divided by ``n_folds``, so test periods may
    overlap and the latest dates are not in any fold.
    """
    train, test, step = _fold_fractions(n_folds, train_share, test_share)
    dates = _collect_distinct_dates(dataset, timeline)
    n_train = int(len(dates) * train)
    n_test = int(len(dates) * test)
    if not n_train:
        return []
    folds = []
    for index in range(n_folds):
        fold_dates = dates[int(index * step * len(dates)) :][: n_train + n_test]
        test_bounds = (fold_dates[n_train], fold_dates[-1]) if n_test else (None, None)
        folds.append(
            Fold(index + 1, fold_dates[0], fold_dates[n_train - 1], *test_bounds)
        )
        log.info(
            "Fold %d trains on %s to %s and tests on %s to %s", *astuple(folds[-1])
        )
    return folds


def assign_folds(
    dataset: DataFrame, folds: Sequence[Fold], timeline: Timeline = TICKER_DAYS
) -> DataFrame:
    """Explode each row into one row per fold it belongs to, adding ``fold`` and ``split`` columns."""
    if not folds:
        return dataset.withColumns({"fold": F.lit(0), "split": F.lit(TRAIN)}).where(
            F.lit(False)
        )
    splits_by_fold = {
        fold.number: {"split": fold.split(timeline.time)} for fold in folds
    }
    return dataset.select("*", explode_cases("fold", splits_by_fold)).where(
        F.isnotnull("split")
    )


def assign_folds_per_instrument(
    dataset: DataFrame,
    n_folds: int = 5,
    train_share: float = 0.6,
    test_share: float = 0.1,
    timeline: Timeline = TICKER_DAYS,
) -> DataFrame:
    """Assign folds as ``assign_folds`` does, but with separate bounds for each instrument, for per-instrument models."""
    train, test, step = _fold_fractions(n_folds, train_share, test_share)
    splits_by_fold = {}
    for index in range(n_folds):
        offset = F.col("_position") - _fraction_to_row_count(index * step)
        split = F.when(offset < _fraction_to_row_count(train), TRAIN).when(
            offset < _fraction_to_row_count(train) + _fraction_to_row_count(test), TEST
        )
        splits_by_fold[index + 1] = {"split": F.when(offset >= 0, split)}
    numbered_df = _number_rows_per_instrument(dataset, timeline)
    return numbered_df.select(
        *dataset.columns, explode_cases("fold", splits_by_fold)
    ).where(F.isnotnull("split"))


def _fold_fractions(
    n_folds: int, train_share: float, test_share: float
) -> tuple[Fraction, Fraction, Fraction]:
    """Return the training size, test size and step between folds as fractions of the history."""
    train = _to_fraction(train_share)
    test = _to_fraction(test_share)
    if n_folds < 1 or train + test > 1:
        raise ValueError(
            "Walk-forward needs at least one fold and shares that add up to at most 1"
        )
    return train, test, (1 - train - test) / n_folds


def _number_rows_per_instrument(dataset: DataFrame, timeline: Timeline) -> DataFrame:
    position = F.row_number().over(timeline.window) - 1
    return dataset.withColumns(
        {"_position": position, "_length": timeline.overall(F.count("*"))}
    )


def _fraction_to_row_count(fraction: Fraction) -> Column:
    """Return ``fraction`` of the ``_length`` column added by ``_number_rows_per_instrument``, rounded down."""
    return F.expr(f"_length * {fraction.numerator} div {fraction.denominator}")


def _to_fraction(share: float) -> Fraction:
    if not 0 < share < 1:
        raise ValueError(f"A share must lie strictly between 0 and 1, not {share}")
    return Fraction(share).limit_denominator(10**9)


def _collect_distinct_dates(dataset: DataFrame, timeline: Timeline) -> list[dt.date]:
    return sorted(day for (day,) in dataset.select(timeline.time).distinct().collect())


def _with_split(dataset: DataFrame, is_training: Column) -> DataFrame:
    return dataset.withColumn("split", F.when(is_training, TRAIN).otherwise(TEST))
