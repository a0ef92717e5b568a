"""Link 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, SODA 2016), which has no false negatives.

Each bit is assigned a non-zero binary vector of length radius + 1. Each such vector v defines a mask that keeps the
bits whose vectors have an odd dot product with v. The vectors of any ``radius`` bits cannot span the whole space, so
some mask excludes all of those bits, and two fingerprints that differ only there share a bucket under that mask.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.workspace import checkpoint

FINGERPRINT_BITS = 64
MAX_RADIUS = 7
MAX_BUCKET_SIZE = 128

_ALL_BITS = 2**FINGERPRINT_BITS - 1


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks that keep the ``base_mask`` bits, such that any ``radius`` other bits are all excluded by some mask.

    Masks are signed to match Spark's integer types.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}, not {radius}")
    # Sort unit vectors first so that every mask keeps at least one of the first radius + 1 free bits.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = list(
        zip(
            (bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1),
            itertools.cycle(vectors),
        )
    )
    masks = {
        base_mask
        | sum(
            ((bit_vector & vector).bit_count() & 1) << bit
            for bit, bit_vector in free_bits
        )
        for vector in vectors
    }
    return sorted(
        (mask + 2 ** (FINGERPRINT_BITS - 1) & _ALL_BITS) - 2 ** (FINGERPRINT_BITS - 1)
        for mask in masks
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges that connect distinct, near-duplicate ``fingerprint`` values.

    The edges form the same connected components as all pairs within Hamming distance ``radius`` would.

    A bucket of up to ``max_bucket_size`` values is verified in one task and yields at most one edge per member. An
    oversized bucket is rehashed on the bits in which its members can still differ. Each round more than halves those
    bits, so a few rounds split any bucket without losing a pair.
    """
    max_bucket_size = max(max_bucket_size, 2 ** (radius + 1))
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    pending_masks = [0]
    buckets = []
    while pending_masks:
        entries = _explode_by_mask(pending, pending_masks, radius)
        if buckets:
            entries = checkpoint(entries.distinct())
        bucket_sizes = checkpoint(
            entries.groupBy("mask", "bucket").count().where(F.col("count") > 1)
        )
        within_limit = F.col("count") <= max_bucket_size
        members = entries.join(
            bucket_sizes.where(within_limit), ["mask", "bucket"], "semi"
        )
        # Group by a new key so Spark can still split skewed partitions of the join, which also reads oversized buckets.
        buckets.append(
            members.groupBy(F.struct("mask", "bucket")).agg(
                F.collect_list("fingerprint").alias("members")
            )
        )
        pending = entries.join(
            bucket_sizes.where(~within_limit), ["mask", "bucket"], "semi"
        )
        pending_masks = (
            bucket_sizes.where(~within_limit).agg(F.collect_set("mask")).first()[0]
        )

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if edges := [
                edge
                for members in batch["members"].to_pylist()
                for edge in _find_spanning_edges(members, radius)
            ]:
                yield pa.record_batch(
                    [pa.array(side, pa.int64()) for side in zip(*edges)],
                    ["one", "other"],
                )

    return (
        functools.reduce(DataFrame.union, buckets)
        .select("members")
        .mapInArrow(find_bucket_edges, "one long, other long")
    )


def _explode_by_mask(df: DataFrame, masks: Iterable[int], radius: int) -> DataFrame:
    """Explode each row into one row per covering mask that refines its ``mask``, which must be in ``masks``."""
    map_entries = (
        f"{mask}L, array({', '.join(f'{refined}L' for refined in build_covering_masks(radius, mask))})"
        for mask in masks
    )
    exploded = df.select(
        "fingerprint",
        F.explode(F.expr(f"map({', '.join(map_entries)})[mask]")).alias("mask"),
    )
    return exploded.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_spanning_edges(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Yield an edge to the smallest member of each connected component from each of its other members.

    Two members are adjacent if their Hamming distance is at most ``radius``.
    """
    unvisited = set(members)
    while unvisited:
        root = min(unvisited)
        unvisited.remove(root)
        frontier = [root]
        while frontier and unvisited:
            current = frontier.pop()
            neighbours = [
                other
                for other in unvisited
                if ((current ^ other) & _ALL_BITS).bit_count() <= radius
            ]
            unvisited.difference_update(neighbours)
            frontier += neighbours
            yield from ((other, root) for other in neighbours)
