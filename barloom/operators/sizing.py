"""Size checks that choose between a cheap execution plan and a scalable one. They never affect results."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.workspace import checkpoint

MAX_ROWS_PER_WINDOW = 250_000
MAX_ROWS_PER_TASK = 500_000
MAX_BROADCAST_ROWS = 200_000
SHARES_PER_TASK = 4


def groups_fit_single_task(rows: DataFrame, by: Sequence[str]) -> bool:
    """Return whether every group fits in a single task. This scans ``rows``, so checkpoint it first."""
    return (
        rows.groupBy(*by).count().where(F.col("count") > MAX_ROWS_PER_WINDOW).isEmpty()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table for the right side of a join, and broadcast it if its row count is small.

    Larger tables rely on Spark's skew join optimization to split hot keys. That only applies when the other side is
    a plain shuffle rather than an aggregation, which the checkpoint guarantees.
    """
    lookup = checkpoint(lookup)
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def skew_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the row count above which a group is split. Fewer than ``SHARES_PER_TASK`` groups per task exceed it."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(n_rows / (SHARES_PER_TASK * n_partitions)), MAX_ROWS_PER_WINDOW
    )


def task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the task count for ``n_rows`` at ``rows_per_task`` each, rounded up to a multiple of the core count.

    Rounding up keeps every core busy in each wave of tasks.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_rows / (n_cores * rows_per_task)), 1)


class Spread(NamedTuple):
    """A plan for partitioning a table by ``key`` so that each task holds at most about ``MAX_ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes, which is a poor estimate of memory use for steps that widen or explode
    rows. ``n_tasks`` is None if the table is too small to need repartitioning.
    """

    key: str
    n_tasks: int | None = None
    has_hot_key: bool = False

    @classmethod
    def of(cls, rows: DataFrame, key: str = "ticker") -> "Spread":
        """Build a partitioning plan from the row counts per ``key``, reading only that column."""
        n_rows, max_group_size = (
            rows.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
        )
        if (n_rows or 0) <= MAX_ROWS_PER_TASK:
            return cls(key)
        return cls(
            key,
            task_count(rows.sparkSession, n_rows, MAX_ROWS_PER_TASK),
            max_group_size > MAX_ROWS_PER_WINDOW,
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by the key if needed, for windows partitioned on it. ``rows`` must already be deduplicated."""
        return (
            rows if self.n_tasks is None else rows.repartition(self.n_tasks, self.key)
        )

    def collapse(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``aggregate(rows)``, repartitioned by the key if needed. The key must be a grouping column.

        This normally takes one shuffle. With a hot key, rows are aggregated first to avoid overloading a single task.
        """
        if self.n_tasks is None:
            return aggregate(rows)
        if self.has_hot_key:
            return aggregate(rows).repartition(self.n_tasks, self.key)
        return aggregate(rows.repartition(self.n_tasks, self.key))
