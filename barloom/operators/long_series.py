"""Backward-looking windows over series that may be too large for a single task.

A daily series has a few hundred rows a year, but a busy contract has an intraday bar for every minute or second, and
far more ticks. For a bounded look-back, the series is partitioned by calendar week, and each week gets a copy of the
preceding rows as warm-up. For an unbounded forward fill, the last values are propagated across range partitions.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.dates import to_calendar_date
from barloom.functions.timeline import Timeline
from barloom.operators.cleaning import forward_fill
from barloom.operators.sizing import groups_fit_single_task, skew_threshold
from barloom.workspace import checkpoint


def apply_with_look_back(
    df: DataFrame,
    timeline: Timeline,
    look_back: int,
    add_columns: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply ``add_columns``, partitioning by week if any series is too large for a single task.

    Equivalent to ``add_columns(df, timeline)`` as long as no value depends on more than ``look_back`` preceding rows.
    """
    df = checkpoint(df)
    if groups_fit_single_task(df, timeline.series):
        return add_columns(df, timeline)

    with_week = df.withColumns(
        {
            "_week": F.trunc(to_calendar_date(timeline.time), "week"),
            "_is_warm_up": F.lit(False),
        }
    )
    reverse_row_no = F.row_number().over(
        Window.partitionBy(*timeline.series, "_week").orderBy(F.desc(timeline.time))
    )
    tail_rows = with_week.withColumn("_from_the_end", reverse_row_no).where(
        F.col("_from_the_end") <= look_back
    )
    # Weeks shorter than the look-back are fully included in tail_rows, so a row can be warm-up for several weeks.
    weeks_ahead = F.collect_set("_week").over(timeline.window.rowsBetween(1, look_back))
    warm_up_rows = tail_rows.withColumn(
        "_weeks_ahead", F.array_remove(weeks_ahead, F.col("_week"))
    ).select(
        *df.columns,
        F.explode("_weeks_ahead").alias("_week"),
        F.lit(True).alias("_is_warm_up")
    )
    weekly_timeline = timeline.cut_by("_week")
    return (
        add_columns(with_week.unionByName(warm_up_rows), weekly_timeline)
        .where("NOT _is_warm_up")
        .drop("_week", "_is_warm_up")
    )


def forward_fill_long_series(
    df: DataFrame, columns: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Forward-fill series of any length. Rows with equal series and sort keys must be identical and are deduplicated.

    A first pass over the key columns counts rows per series, including duplicates. Series within ``skew_threshold``
    are shuffled once. Skewed series are filled by a two-phase scan; there are few of them, so both broadcasts are small.
    """
    series_key = F.struct(*timeline.series).alias("_series")
    series_counts = checkpoint(
        df.groupBy(*timeline.series).count().select(series_key, "count")
    )
    threshold = skew_threshold(
        df.sparkSession, series_counts.agg(F.sum("count")).first()[0] or 0
    )
    skewed_keys = series_counts.where(F.col("count") > threshold)
    n_skewed_rows = skewed_keys.agg(F.sum("count")).first()[0]
    if not n_skewed_rows:
        return _fill_by_window(df, columns, timeline)
    keyed = df.select("*", series_key)
    non_skewed, skewed = (
        keyed.join(F.broadcast(skewed_keys), "_series", how).drop("_series")
        for how in ("anti", "semi")
    )
    n_partitions = math.ceil(2 * n_skewed_rows / threshold)
    return _fill_by_window(non_skewed, columns, timeline).unionByName(
        _fill_by_range_partition(skewed, columns, timeline, n_partitions)
    )


def _fill_by_window(
    df: DataFrame, columns: Sequence[str], timeline: Timeline
) -> DataFrame:
    is_first_occurrence = F.row_number().over(timeline.window) == F.rank().over(
        timeline.window
    )
    filled = forward_fill(
        df.withColumn("_is_first_copy", is_first_occurrence), columns, timeline
    )
    return filled.where("_is_first_copy").drop("_is_first_copy")


def _fill_by_range_partition(
    df: DataFrame, columns: Sequence[str], timeline: Timeline, n_partitions: int
) -> DataFrame:
    """Forward-fill within each range partition, then fill leading nulls with the last values of preceding partitions.

    Even rows with the same timestamp can be split across partitions. Range boundaries are sampled, so a checkpoint
    ensures that both phases see the same partitions.
    """
    sort_keys = [*timeline.series, *timeline.order]
    partitioned = df.dropDuplicates(sort_keys).repartitionByRange(
        n_partitions, *sort_keys
    )
    segments = checkpoint(partitioned.withColumn("_stretch", F.spark_partition_id()))
    segment_timeline = timeline.cut_by("_stretch")

    last_values = (
        F.max_by(name, F.when(F.isnotnull(name), F.struct(*timeline.order))).alias(name)
        for name in columns
    )
    preceding_window = (
        Window.partitionBy(*timeline.series)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_values = F.struct(
        *(
            F.last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in columns
        )
    )
    join_key = F.struct(*segment_timeline.series).alias("_key")
    boundary_values = (
        segments.groupBy(*segment_timeline.series)
        .agg(*last_values)
        .select(join_key, previous_values.alias("_carried"))
    )

    locally_filled = (
        forward_fill(segments, columns, segment_timeline)
        .select("*", join_key)
        .join(F.broadcast(boundary_values), "_key")
    )
    filled = locally_filled.withColumns(
        {name: F.coalesce(name, F.col("_carried")[name]) for name in columns}
    )
    return filled.drop("_key", "_stretch", "_carried")
