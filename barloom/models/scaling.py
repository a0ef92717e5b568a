"""Standardise features using statistics from the training split only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.splits import TRAIN

# A feature with a smaller standard deviation is constant up to rounding error, so it is centred but not scaled.
MIN_STDDEV = 1e-12


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation. MLlib's scaler uses the sample standard deviation."""

    inputs: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def columns(self) -> dict[str, Column]:
        """Return a centred and scaled column expression for each feature."""
        statistics = zip(self.inputs, self.means, self.deviations, strict=True)
        return {
            name: (F.col(name) - mean) / stddev for name, mean, stddev in statistics
        }


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with the counts and scaling statistics that every fit needs, computed in a single pass."""

    rows: DataFrame
    n_rows: int
    n_up: int
    scaler: Scaler

    @classmethod
    def of(cls, df: DataFrame, inputs: Sequence[str]) -> "TrainingSet":
        """Build a training set from ``df``, which must contain the ``inputs`` columns and ``target``."""
        n_rows, n_up, *moments = df.agg(
            F.count("*"), F.count_if(F.col("target") == 1), *_moments(inputs)
        ).first()
        return cls(df, n_rows, n_up, _build_scaler(inputs, *moments))

    @property
    def has_both_classes(self) -> bool:
        """Whether the training rows include both positive and negative examples."""
        return 0 < self.n_up < self.n_rows


def build_training_set(dataset: DataFrame, inputs: Sequence[str]) -> TrainingSet:
    """Build a ``TrainingSet`` from the training split of ``dataset``."""
    return TrainingSet.of(dataset.where(F.col("split") == TRAIN), inputs)


def standardize(dataset: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Standardise ``inputs`` using the training split's statistics. Return no rows if that split is empty."""
    n_rows, *moments = (
        dataset.where(F.col("split") == TRAIN)
        .agg(F.count("*"), *_moments(inputs))
        .first()
    )
    return dataset.withColumns(_build_scaler(inputs, *moments).columns()).where(
        F.lit(n_rows > 0)
    )


def _moments(inputs: Sequence[str]) -> tuple[Column, Column]:
    return F.array(*map(F.avg, inputs)), F.array(*map(F.stddev_pop, inputs))


def _build_scaler(
    inputs: Sequence[str],
    means: Sequence[float | None],
    stddevs: Sequence[float | None],
) -> Scaler:
    scales = (stddev if stddev and stddev >= MIN_STDDEV else 1.0 for stddev in stddevs)
    return Scaler(tuple(inputs), tuple(mean or 0.0 for mean in means), tuple(scales))
