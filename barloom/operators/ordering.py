"""Global row numbering and previews that avoid moving the whole table to a single partition."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.timeline import TICKER_DAYS, Timeline
from barloom.operators.panels import union_sources
from barloom.workspace import checkpoint

# The lower 33 bits of monotonically_increasing_id() hold the row offset within a partition.
_ROW_OFFSET_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, sort_keys: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number ordered by ``sort_keys``, which should uniquely identify each row.

    After a global sort, rows are numbered within each partition and offset by the sizes of the preceding partitions.
    The sort samples its range boundaries, so it is checkpointed to ensure that both passes see the same partitions.
    """
    indexed = checkpoint(
        df.orderBy(*sort_keys).withColumns(
            {
                "_partition": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id().bitwiseAND(
                    _ROW_OFFSET_MASK
                ),
            }
        )
    )
    row_counts = dict(indexed.groupBy("_partition").count().collect())
    offsets = itertools.accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]"
    )
    return indexed.withColumn(output_col, partition_offset + F.col(output_col)).drop(
        "_partition"
    )


def preview(
    panel: DataFrame, rows: int = 5, timeline: Timeline = TICKER_DAYS
) -> DataFrame:
    """Return the first and last ``rows`` rows by key and time, labelled "head" and "tail" in ``panel_end``."""
    sort_keys = [timeline.key, timeline.time]
    head_and_tail = {
        "head": panel.orderBy(*sort_keys).limit(rows),
        "tail": panel.orderBy(*map(F.desc, sort_keys)).limit(rows),
    }
    row_no = F.row_number().over(Window.partitionBy("panel_end").orderBy(*sort_keys))
    return union_sources(head_and_tail, "panel_end").select(
        "panel_end", row_no.alias("row_no"), *panel.columns
    )
