"""Near-duplicate detection using SimHash fingerprints of word shingles."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import Columns, as_bytes, compute_text_struct
from barloom.llm.components import find_component_roots
from barloom.llm.covering import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    find_near_duplicate_edges,
)
from barloom.llm.frames import (
    document_key,
    skew_safe_join,
    get_unused_column_name,
    with_lookup,
)
from barloom.workspace import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: the bits set in over half of its shingles' XXH64 hashes, including duplicates.

    Words are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        packed = b"".join(_simhash(text, shingle_words) for text in as_bytes(texts))
        return {"fingerprint": np.frombuffer(packed, "<i8")}

    return compute_text_struct(compute_fingerprints, "fingerprint long")[
        "fingerprint"
    ].alias("fingerprint")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(HASH_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add a ``root`` column holding the smallest ``fingerprint`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated before
    comparison, so any number of identical fingerprints becomes a single node.
    """
    fingerprints = checkpoint(fingerprints)
    edges = find_near_duplicate_edges(
        checkpoint(fingerprints.select("fingerprint").distinct()),
        max_distance,
        max_bucket_size,
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    with_roots = skew_safe_join(fingerprints, roots, ["fingerprint"])
    return checkpoint(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for every row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and empty texts have fingerprint 0 and are matched normally.
    Duplicate rows are preserved. ``component_id`` ignores null ids, so it is null only if all ids in the component are.

    Texts are scanned once, without truncation; only ids and fingerprints are shuffled. Empty input returns no rows.
    """
    with_roots = group_fingerprints(
        docs.select("doc_id", fingerprint(shingle_words)), max_distance
    )
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    return skew_safe_join(
        with_roots, components.where(F.col("size") > 1), ["root"]
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per component from ``find_near_duplicates``.

    Keeps the row with the smallest ``doc_id``, nulls last. Ties are broken by text hash, then arbitrarily among rows
    with the same id and hash.
    """
    with_roots = group_fingerprints(
        docs.select(document_key().alias("key"), fingerprint(shingle_words)),
        max_distance,
    )
    key_counts = checkpoint(with_roots.groupBy("root", "key").count())
    canonical_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key")).alias(
        "first"
    )
    components = (
        key_counts.groupBy("root")
        .agg(canonical_key, F.sum("count").alias("size"))
        .where(F.col("size") > 1)
    )
    is_canonical = F.col("key") == F.col("first")
    duplicates = skew_safe_join(key_counts, components, ["root"], "inner").where(
        ~is_canonical | (F.col("count") > 1)
    )
    duplicates = checkpoint(duplicates.select("key", is_canonical.alias("value")))

    # The flag is null for rows to keep as is, false for rows to drop, and true for rows that share a canonical key.
    flag_col = get_unused_column_name(docs, "stays_once")
    flagged = with_lookup(docs, document_key(), duplicates, flag_col)
    unique_docs = flagged.where(F.isnull(flag_col)).drop(flag_col)
    if duplicates.where("value").isEmpty():
        return unique_docs
    return unique_docs.union(
        flagged.where(flag_col)
        .withColumn(flag_col, document_key())
        .dropDuplicates([flag_col])
        .drop(flag_col)
    )
