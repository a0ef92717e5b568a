"""Pack training rows into array blocks for iterative training on large datasets.

MLlib caches several objects per row. Blocks store only the numeric values, so far more rows fit in memory and tasks
can use vectorized operations. Tasks return only aggregates.
"""

import contextlib
import operator
import pickle
import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from barloom.operators.sizing import task_count

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 30_000
ROWS_PER_TASK = 2_000_000
BYTES_PER_TASK = 2**26

# Above this many partitions, partial sums are first merged on the executors with treeReduce.
_MAX_COLLECTED_SUMS = 128


def build_array_blocks(
    examples: DataFrame,
    n_rows: int,
    pack_fn: Callable[[np.ndarray, np.ndarray], tuple],
    value_bytes: int = 1,
) -> RDD:
    """Split ``examples``, whose last column is the target, into blocks and apply ``pack_fn`` to each.

    ``pack_fn`` receives the feature matrix (one row per feature) and the targets. Partitions hold up to about
    ``ROWS_PER_TASK`` rows, or fewer if that would exceed ``BYTES_PER_TASK`` at ``value_bytes`` per packed value.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_to_tables(batches):
            columns = np.stack(
                [column.to_numpy() for column in table.columns], dtype=float
            )
            if not (np.isfinite(columns).all() and np.isin(columns[-1], (0, 1)).all()):
                raise ValueError(
                    "Training rows need finite inputs and a target of 0 or 1"
                )
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(
                            pack_fn(columns[:-1], columns[-1].astype(np.uint8))
                        )
                    ]
                }
            )

    row_bytes = (len(examples.columns) - 1) * value_bytes + 1
    n_tasks = task_count(
        examples.sparkSession, n_rows, min(ROWS_PER_TASK, BYTES_PER_TASK // row_bytes)
    )
    renamed = examples.toDF(*(f"_{index}" for index in range(len(examples.columns))))
    blocks = renamed.coalesce(n_tasks).mapInArrow(pack_batches, "block binary")
    if 2 * blocks.rdd.getNumPartitions() <= n_tasks:
        blocks = blocks.repartition(n_tasks)
    return blocks.rdd.map(lambda row: pickle.loads(row.block))


@contextlib.contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist ``blocks`` for the duration of a ``with`` statement and unpersist them on exit."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def total(
    blocks: RDD,
    map_fn: Callable[..., Any],
    reduce_fn: Callable[[Any, Any], Any] = operator.add,
) -> Any:
    """Apply ``map_fn`` to each block's arrays and combine the results with ``reduce_fn`` (a sum by default)."""
    partials = blocks.map(lambda block: map_fn(*block))
    return (
        partials.treeReduce(reduce_fn)
        if blocks.getNumPartitions() > _MAX_COLLECTED_SUMS
        else partials.reduce(reduce_fn)
    )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = margin * 0.5
    np.tanh(result, out=result)
    result *= 0.5
    result += 0.5
    return result


def summed_log_loss(margin: np.ndarray, target: np.ndarray) -> float:
    """Return the total log loss of ``sigmoid(margin)`` against ``target``."""
    return np.sum(
        np.maximum(margin, 0) - target * margin + np.log1p(np.exp(-np.abs(margin))),
        dtype=float,
    )


def _rebatch_to_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup ``batches`` into tables of ``BLOCK_ROWS`` rows. The last table may be smaller."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= BLOCK_ROWS:
            yield table[:BLOCK_ROWS]
            table = table[BLOCK_ROWS:]
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)
