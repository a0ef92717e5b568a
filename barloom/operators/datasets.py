"""Build supervised learning datasets from daily features, with labels derived from forward returns."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.timeline import TICKER_DAYS, Timeline
from barloom.operators.features import MODEL_INPUTS, forward_return
from barloom.operators.panels import drop_incomplete
from barloom.workspace import checkpoint, get_observed_metrics

log = logging.getLogger(__name__)


def add_target(
    panel: DataFrame,
    horizon: int = 1,
    target_type: str = "binary",
    unknown_as_down: bool = False,
    timeline: Timeline = TICKER_DAYS,
) -> DataFrame:
    """Add ``forward_return`` over the instrument's next ``horizon`` rows, and ``target``.

    A "continuous" target is the forward return; a "binary" target is 1 if that return is positive, else 0. A null
    return gives a null target, unless ``unknown_as_down`` is set, which makes the binary target 0.
    """
    if target_type == "continuous":
        target = F.col("forward_return")
    elif target_type == "binary":
        target = F.coalesce(
            (F.col("forward_return") > 0).cast("int"),
            F.lit(0 if unknown_as_down else None),
        )
    else:
        raise ValueError(
            f"Unknown target type {target_type!r}; use 'binary' or 'continuous'"
        )
    return panel.withColumn(
        "forward_return", forward_return(horizon, timeline)
    ).withColumn("target", target)


def drop_incomplete_examples(
    labelled: DataFrame, feature_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Drop rows of an ``add_target`` result that are missing a feature or the target."""
    return drop_incomplete(labelled, [*feature_cols, "target"])


def build_dataset(
    panel: DataFrame,
    feature_cols: Sequence[str] = MODEL_INPUTS,
    horizon: int = 1,
    target_type: str = "binary",
    unknown_as_down: bool = False,
    timeline: Timeline = TICKER_DAYS,
) -> DataFrame:
    """Label a feature panel, drop incomplete examples, and log the removed and remaining row counts.

    The result is checkpointed because splitting, scaling, fitting and scoring each read it.
    """
    labelled = add_target(panel, horizon, target_type, unknown_as_down, timeline)
    labelled = labelled.select(
        timeline.key, timeline.time, *feature_cols, "forward_return", "target"
    )
    row_count = F.count("*").alias("rows")
    examples = drop_incomplete_examples(
        labelled.observe("labelled", row_count), feature_cols
    ).observe("complete", row_count)
    dataset = checkpoint(examples)
    total, remaining = (
        get_observed_metrics(examples, step)["rows"]
        for step in ("labelled", "complete")
    )
    log.info(
        "Dataset: %d incomplete rows removed, %d remain", total - remaining, remaining
    )
    return dataset


def compute_class_balance(dataset: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count down and up labels and compute the fraction of up labels, per group or for the whole dataset."""
    return dataset.groupBy(*by).agg(
        F.count_if(F.col("target") == 0).alias("n_down"),
        F.count_if(F.col("target") == 1).alias("n_up"),
        F.avg("target").alias("up_ratio"),
    )
