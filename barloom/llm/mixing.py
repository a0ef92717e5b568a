"""Mix data sources to target weights using balanced sampling.

A source with a sampling rate of 2.3 contributes two copies of every document, and a third with probability 0.3.
Sampling the extra copies independently would miss the target by a few long documents. The cube method preserves both
the token and document totals of each source, except for the last two documents. If those are long enough to matter,
shorter documents compensate for the token difference.
"""

import functools
import itertools
import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.cube import flight, fly_and_land
from barloom.llm.frames import (
    document_key,
    skew_safe_join,
    get_unused_column_name,
    with_lookup,
)
from barloom.llm.words import WORD_PATTERN
from barloom.operators.ordering import number_rows
from barloom.workspace import checkpoint

Weighting = Callable[[DataFrame], DataFrame]

REPEATS_PER_RUN = 2**16


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a source mix.

    ``weighting`` adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``. The mix
    targets ``share`` times the corpus word count and includes each document at most ``max_repeats`` times. Each task
    balances about ``block_units`` documents at a time. A document's copy count is its source's sampling rate rounded
    up or down, unless the relative error from the target could then exceed ``tolerance``.
    """

    weighting: Weighting
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_units: int = 512
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        if self.share < 0 or self.tolerance < 0:
            raise ValueError("share and tolerance can't be negative")
        if self.max_repeats < 1 or self.block_units < 4:
            raise ValueError(
                "max_repeats must be at least 1 and block_units at least 4"
            )


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, defaulting to 0."""
    if min(weights.values(), default=0) < 0:
        raise ValueError("weights can't be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.asc_nulls_last("source")], "weight")
        weight_index = ((F.col("weight") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        )

    return add_weights


def with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add a ``target`` column that allocates ``share`` times the total ``source_size`` in proportion to ``weight``.

    Each target is capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight until
    no target exceeds its cap. If every source with a positive weight is capped, the targets fall short of the total.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    scale = 0.0
    while True:
        is_capped = weight * scale > max_repeats * size
        sums = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        total_size, capped_size, uncapped_weight = (value or 0 for value in sums)
        next_scale = (
            (share * total_size - max_repeats * capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(weight * scale, max_repeats * size)
            )
        scale = next_scale


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each document's copy count in the mix. Deterministic regardless of input order or partitioning.

    Returns one row per document: ``doc_id``, ``text_hash``, ``source``, ``size`` (word count), ``n_rows``,
    ``source_size``, the source's ``target``, ``copies`` and ``taken`` (word count across all copies). All other
    columns of ``docs`` are dropped.

    A null source is treated as its own source. Null and empty texts have size 0 and are sampled normally, but a source
    with no words contributes nothing. Rows with the same id, source and text are grouped into one document with
    ``n_rows`` above 1; each row counts toward the sampling rate, and ``copies`` is their total. Documents are never
    truncated and their expected copy count doesn't depend on length. A source with too few short documents to
    compensate can therefore miss its target by more than the tolerance, but never by more than its longest document.
    Empty input returns no rows.

    Texts are scanned once and never shuffled. Sources of any size are balanced in blocks, each leaving at most two
    documents undecided. These are regrouped into new blocks until a single block remains for the landing phase.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    rows = docs.select(document_key().alias("key"), "source", word_count.alias("size"))
    units = checkpoint(
        rows.groupBy("key.doc_id", "key.text_hash", "source", "size").agg(
            F.count("*").alias("n_rows")
        )
    )
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
        F.ceil(F.count("*") / config.block_units).alias("n_blocks"),
    )
    sources = with_targets(
        config.weighting(checkpoint(sources)), config.share, config.max_repeats
    )
    join_key = F.struct("source").alias("key")
    source_totals = sources.select(join_key, "source_size", "target", "n_blocks")
    units = skew_safe_join(units.select("*", join_key), source_totals, ["key"]).drop(
        "key"
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * F.col(
        "n_rows"
    )
    units = units.withColumns({"copies": F.floor(rate), "chance": rate - F.floor(rate)})
    sampled = _sample_extra_copies(
        units, sources.agg(F.max("n_blocks")).first()[0] or 1, config
    )
    columns = [
        "doc_id",
        "text_hash",
        "source",
        "size",
        "n_rows",
        "source_size",
        "target",
        "copies",
    ]
    return sampled.select(*columns, (F.col("copies") * F.col("size")).alias("taken"))


def expand_plan_to_rows(plan: DataFrame) -> DataFrame:
    """Expand each document in a ``plan_mix`` result into ``n_rows`` rows, distributing its copies evenly."""
    copies = F.expr("(copies + n_rows - repeat) div n_rows")
    rows = _repeat_rows(plan, F.col("n_rows"), "repeat").withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    )
    return rows.drop("repeat", "n_rows")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs``, unchanged, replicated according to ``plan_mix``."""
    plan_key = F.struct(
        F.struct("doc_id", "text_hash").alias("document"), "source"
    ).alias("key")
    copy_counts = F.expr(
        "struct(int(copies div n_rows) AS each, copies % n_rows AS extra) AS value"
    )
    plan = (
        plan_mix(docs, config).where("copies != n_rows").select(plan_key, copy_counts)
    )
    copies_col = get_unused_column_name(docs, "copies")
    doc_key = F.struct(document_key().alias("document"), "source")
    with_counts = with_lookup(docs, doc_key, plan, copies_col)
    copies_per_row = F.coalesce(F.col(copies_col)["each"], F.lit(1))
    remainder = F.col(copies_col)["extra"]
    mixed = with_counts.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), copies_per_row))
    ).drop(copies_col)
    if plan.where("value.extra > 0").isEmpty():
        return mixed
    # Duplicate rows are indistinguishable, so one row per key supplies the copies that don't divide evenly.
    temp_col = get_unused_column_name(with_counts, "repeat")
    deduplicated = (
        with_counts.where(remainder > 0)
        .withColumn(temp_col, doc_key)
        .dropDuplicates([temp_col])
    )
    return mixed.union(
        _repeat_rows(deduplicated, remainder, temp_col).drop(copies_col, temp_col)
    )


def _repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times (at least 1), numbered from 1 in ``index_col``. Batching bounds array size."""
    batches = df.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), times, F.lit(REPEATS_PER_RUN)))
    )
    return batches.withColumn(
        index_col,
        F.explode(
            F.sequence(
                index_col, F.least(F.col(index_col) + REPEATS_PER_RUN - 1, times)
            )
        ),
    )


def _sample_extra_copies(
    units: DataFrame, max_blocks: int, config: MixConfig
) -> DataFrame:
    """Sample an extra copy of each unit with probability ``chance`` and update ``copies`` with the result."""

    def balance(block: pa.Table) -> pa.Table:
        return _balance_block(block, config)

    is_undecided = F.col("chance") > 0
    decided_dfs = []
    for stage in itertools.count():
        units = units.withColumn(
            "lot", F.xxhash64(F.lit(config.seed), F.lit(stage), "doc_id", "text_hash")
        )
        blocks = units.groupBy("source", F.pmod("lot", "n_blocks").alias("block"))
        balanced = checkpoint(blocks.applyInArrow(balance, units.schema))
        decided_dfs.append(balanced.where(~is_undecided))
        if max_blocks == 1:
            return functools.reduce(DataFrame.union, decided_dfs)
        units = balanced.where(is_undecided).withColumn(
            "n_blocks", F.ceil(2 * F.col("n_blocks") / config.block_units)
        )
        max_blocks = math.ceil(2 * max_blocks / config.block_units)


def _balance_block(block: pa.Table, config: MixConfig) -> pa.Table:
    """Run the cube method's flight phase on a block, plus the landing phase if it is the source's last block.

    The random seed depends only on the block's contents.
    """
    block = block.sort_by("lot")
    balancing_vars = np.column_stack([block["size"].to_numpy(), np.ones(len(block))])
    copies = block["copies"].to_numpy()
    probabilities = block["chance"].to_numpy()
    rng = random.Random(block["lot"][0].as_py())
    if block["n_blocks"][0].as_py() == 1:
        max_copies = config.max_repeats * block["n_rows"].to_numpy()
        max_error = config.tolerance * block["target"][0].as_py()
        counts = fly_and_land(
            copies + probabilities, balancing_vars, rng, max_copies, max_error
        )
    else:
        counts = copies + flight(probabilities, balancing_vars, rng)
    for name, values in (("copies", counts.astype(np.int64)), ("chance", counts % 1)):
        block = block.set_column(block.column_names.index(name), name, pa.array(values))
    return block
