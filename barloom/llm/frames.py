"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators import sizing
from barloom.session import temporary_settings
from barloom.workspace import checkpoint

SALTS_PER_TASK = 8

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Return a non-null join key built from ``doc_id`` and a hash of the text.

    Used to join narrow results back to their documents, even when ids are null or duplicated.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name``, which must be lowercase, until it matches no column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have the executors delete its upstream shuffle files.

    Otherwise those files stay on disk alongside those of later stages until the JVM runs garbage collection.
    """
    # A DataFrame captures this setting when it is created, so the session only needs it temporarily.
    with temporary_settings(df.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        df = df.select("*")
    return checkpoint(df)


def with_lookup(
    docs: DataFrame, join_key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``docs`` to ``lookup`` on ``join_key``, adding its ``value`` as ``output_col`` (null if unmatched)."""
    key_col = get_unused_column_name(docs, f"{output_col}_key")
    lookup = sizing.broadcast_if_small(
        lookup.select(F.col("key").alias(key_col), F.col("value").alias(output_col))
    )
    return (
        docs.withColumn(key_col, join_key)
        .drop(output_col)
        .join(lookup, key_col, "left")
        .drop(key_col)
    )


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` ("left" or "inner") on non-null ``keys`` to a narrow ``lookup`` table with one row per key.

    No single task receives all rows of a hot key. ``lookup`` is broadcast if its row count is small enough. Otherwise
    hot keys are salted, and their ``lookup`` rows are replicated for each salt. Fewer than ``SALTS_PER_TASK`` keys per
    task can be hot, which bounds the size of the hot key broadcast. ``df`` must be materialized, because it is read
    several times and salted by row position.
    """
    keys, lookup = list(keys), checkpoint(lookup)
    if lookup.count() <= sizing.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), keys, how)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = df.count() // (SALTS_PER_TASK * n_partitions) + 1
    hot_keys = (
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("n_salts"))
        .where(F.col("n_salts") > 1)
    )
    hot_keys = F.broadcast(checkpoint(hot_keys))
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted = df.withColumn("salt", F.xxhash64(F.monotonically_increasing_id())).join(
        hot_keys, keys, "left"
    )
    salted = salted.withColumn("salt", F.pmod("salt", n_salts)).drop("n_salts")
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.drop("n_salts"), [*keys, "salt"], how).drop("salt")


def get_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest ``count``.

    Tied rows are all dropped if keeping them would exceed the limit. The cutoff comes from a histogram of the counts,
    so the rows are never sorted. ``counts`` is read twice.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("rows"))
    within_limit = (
        F.sum("rows").over(Window.partitionBy(F.lit(0)).orderBy(F.desc("count")))
        <= max_rows
    )
    top_counts = histogram.select(
        F.when(within_limit, F.col("count")).alias("admitted")
    )
    return counts.where(F.col("count") >= top_counts.agg(F.min("admitted")).scalar())
