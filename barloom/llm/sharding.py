"""Partition a corpus into shards, minimising the largest shard's size, using only built-in Spark functions.

Identical texts form a group that is never split across shards. Groups are sorted by MD5 digest, a deterministic
pseudorandom order that makes every shard an unbiased sample, and each shard is one contiguous range of groups.
"""

import bisect
import itertools
import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.frames import get_unused_column_name
from barloom.workspace import checkpoint

BOUNDARIES_PER_PASS = 4_096

_DIGEST_PREFIXES = 16**4


def assign_shards(docs: DataFrame, n_shards: int, scatter: bool = False) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1) and zero-based ``group_no``, ``shard`` and ``slot`` columns to ``docs``.

    Binary search finds the smallest shard capacity for which greedy packing needs at most ``n_shards`` shards. Within
    that capacity, split points are spaced as evenly as the groups allow, and shards are empty only if there are too
    few groups. Slots are contiguous and ordered by ``group_no``, then ``doc_id`` with nulls first; duplicate rows get
    consecutive slots. Null and empty texts form one group. With ``scatter``, otherwise adjacent rows are spread across
    their shard, so that a training job reading it sequentially doesn't see copies of a text back to back.

    Texts are scanned twice and shuffled once, or never shuffled if the caller drops them. To avoid skew, each group is
    divided into pieces by id range, so even a group containing much of the corpus is distributed across all tasks.

    Texts are never truncated, and empty input returns no rows. Other columns are preserved unless an output column has
    the same name.
    """
    if n_shards < 1:
        raise ValueError(f"at least one shard is needed, not {n_shards}")
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_bounds = sorted(
        {
            int(bound)
            for bound in docs.approxQuantile(
                "doc_id", _fractions(n_partitions), 0.1 / n_partitions
            )
        }
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    key_col = get_unused_column_name(docs, "piece")
    piece_key = F.struct(
        F.md5(text_bytes).alias("digest"),
        _count_at_most(id_bounds, F.col("doc_id")).alias("id_range"),
    )
    size = F.length(text_bytes).cast("long") + 1
    keyed = docs.drop("size", "group_no", "shard", "slot").withColumns(
        {"size": size, key_col: piece_key}
    )

    sizes = keyed.groupBy(F.col(key_col).alias("piece")).agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    pieces, n_groups = _number_pieces(sizes, min(16 * n_partitions, _DIGEST_PREFIXES))
    splits = (
        _find_minimax_splits(pieces, n_groups, min(n_shards, n_groups))
        if n_groups
        else []
    )
    pieces = pieces.withColumn("shard", _count_at_most(splits, F.col("group_no")))
    rows_per_shard = [
        n_rows for _, n_rows in sorted(pieces.groupBy("shard").sum("rows").collect())
    ]
    first_slot = F.col("rows_before") - F.get(
        _long_array_literal(itertools.accumulate(rows_per_shard, initial=0)), "shard"
    )
    sharded_docs = keyed.join(
        pieces.select(
            F.col("piece").alias(key_col), "group_no", "shard", first_slot.alias("slot")
        ),
        key_col,
    )
    slot = (
        F.col("slot")
        + F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
        - 1
    )
    if scatter:
        stride, n_slots = (
            F.get(_long_array_literal(values), "shard")
            for values in (map(_golden_ratio_stride, rows_per_shard), rows_per_shard)
        )
        slot = (slot.cast("decimal(19, 0)") * stride % n_slots).cast("long")
    return sharded_docs.withColumn("slot", slot).drop(key_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet to the new directory ``path``, partitioned by shard, in slot order."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _number_pieces(pieces: DataFrame, n_ranges: int) -> tuple[DataFrame, int]:
    """Return ``pieces`` with ``group_no`` and ``rows_before`` computed in digest order, and the number of groups.

    Each digest range is numbered independently, then offset by the cumulative totals of the preceding ranges.
    """
    prefix = F.conv(F.substring("piece.digest", 1, 4), 16, 10).cast("long")
    range_window = Window.partitionBy("range")
    counters = {
        "group_no": F.dense_rank().over(range_window.orderBy("piece.digest")) - 1,
        "rows_before": F.sum("rows").over(range_window.orderBy("piece"))
        - F.col("rows"),
    }
    pieces = pieces.withColumn(
        "range", (prefix * n_ranges / _DIGEST_PREFIXES).cast("int")
    )
    pieces = checkpoint(pieces.withColumns(counters))
    totals = {
        row[0]: row[1:]
        for row in pieces.groupBy("range")
        .agg(F.max("group_no") + 1, F.sum("rows"))
        .collect()
    }
    group_counts, row_counts = zip(
        *(totals.get(range_id, (0, 0)) for range_id in range(n_ranges))
    )
    global_counters = {
        counter: F.col(counter)
        + F.get(_long_array_literal(itertools.accumulate(counts, initial=0)), "range")
        for counter, counts in zip(counters, (group_counts, row_counts))
    }
    return pieces.withColumns(global_counters), sum(group_counts)


class _GroupBoundaries:
    """Starting byte offsets of groups, computed in Spark on demand near candidate split points.

    A range whose individual group offsets haven't been computed is assumed to be splittable anywhere. This can only
    underestimate the required capacity, so split points that avoid all such ranges are both valid and optimal.
    """

    def __init__(self, pieces: DataFrame, group_numbers: Iterable[int]):
        self._pieces = pieces
        self._measure(group_numbers)

    def _measure(self, group_numbers: Iterable[int]) -> None:
        self._groups = sorted(set(group_numbers))
        range_sizes = self._pieces.groupBy(
            _count_at_most(self._groups, F.col("group_no"))
        ).sum("bytes")
        self._offsets = list(
            itertools.accumulate(
                (size for _, size in sorted(range_sizes.collect())), initial=0
            )
        )
        self.total = self._offsets[-1]
        self.guessed: set[tuple[int, int]] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate split points at or before ``offset`` and at or after it."""
        offset = min(max(offset, 0), self.total)
        index = bisect.bisect_left(self._offsets, offset)
        if self._offsets[index] != offset:
            if self._groups[index] == self._groups[index - 1] + 1:
                return self._offsets[index - 1], self._offsets[index]
            self.guessed.add((self._groups[index - 1], self._groups[index]))
        return offset, offset

    def measure_guessed(self) -> None:
        n_parts = max(BOUNDARIES_PER_PASS // len(self.guessed), 8)
        subdivisions = (
            range(start, end, math.ceil((end - start) / n_parts))
            for start, end in self.guessed
        )
        self._measure(itertools.chain(self._groups, *subdivisions))

    def group_at(self, offset: int) -> int:
        return self._groups[bisect.bisect_left(self._offsets, offset)]


def _find_minimax_splits(pieces: DataFrame, n_groups: int, n_shards: int) -> list[int]:
    """Return the starting group number of each shard after the first, minimising the largest shard's size."""
    initial_groups = range(0, n_groups, math.ceil(n_groups / BOUNDARIES_PER_PASS))
    boundaries = _GroupBoundaries(
        pieces, [*initial_groups, *range(n_groups - n_shards, n_groups + 1)]
    )

    def is_feasible(capacity: int) -> bool:
        packed_bytes = 0
        for _ in range(n_shards):
            packed_bytes, _ = boundaries.around(packed_bytes + capacity)
        return packed_bytes == boundaries.total

    while True:
        capacity = bisect.bisect_left(range(boundaries.total), True, key=is_feasible)
        boundaries.guessed.clear()
        splits = _find_even_splits(boundaries, n_shards, capacity)
        if not boundaries.guessed:
            return [boundaries.group_at(split) for split in splits]
        boundaries.measure_guessed()


def _find_even_splits(
    boundaries: _GroupBoundaries, n_shards: int, capacity: int
) -> list[int]:
    """Return split offsets for non-empty shards of at most ``capacity`` bytes.

    Each shard is as close as possible to an equal share of the remaining bytes.
    """
    min_offsets = [boundaries.total]
    max_offsets = [boundaries.total]
    for _ in range(n_shards - 1):
        min_offsets.append(boundaries.around(min_offsets[-1] - capacity)[1])
        max_offsets.append(boundaries.around(max_offsets[-1] - 1)[0])
    splits = [0]
    for remaining_shards in range(n_shards - 1, 0, -1):
        start = splits[-1]
        target = start + max((boundaries.total - start) // (remaining_shards + 1), 1)
        nearest = min(
            (split for split in boundaries.around(target) if split > start),
            key=lambda split: abs(split - target),
        )
        capacity_bound, _ = boundaries.around(start + capacity)
        splits.append(
            min(
                max(nearest, min_offsets[remaining_shards]),
                capacity_bound,
                max_offsets[remaining_shards],
            )
        )
    return splits[1:]


def _golden_ratio_stride(n_slots: int) -> int:
    """Return a stride coprime to ``n_slots``, so that it visits every slot exactly once.

    The stride is close to ``n_slots`` divided by the golden ratio, which spreads consecutive steps evenly.
    """
    ideal_stride = round(n_slots * (math.sqrt(5) - 1) / 2)
    return next(
        stride
        for stride in itertools.count(ideal_stride)
        if math.gcd(stride, n_slots) == 1
    )


def _fractions(n_parts: int) -> list[float]:
    return [part / n_parts for part in range(n_parts)]


def _long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array column from a single JSON literal, regardless of the array's length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


def _count_at_most(sorted_bounds: Sequence[int], value: Column) -> Column:
    """Count the ``sorted_bounds`` less than or equal to ``value`` using binary search. Returns 0 for null."""
    steps = F.lit(
        [2**power for power in range(len(sorted_bounds).bit_length(), -1, -1)]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(_long_array_literal(sorted_bounds), count + step - 1) <= value,
            count + step,
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
