"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import functools
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory, which is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="barloom-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that setting unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = _get_local_temp_dir().name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that several steps can read it without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back, for compression, pruning and size stats."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_observed_metrics(df: DataFrame, name: str) -> dict:
    """Return the metrics of an ``observe(name, ...)`` step in ``df``. Call this after checkpointing ``df``.

    This avoids the usual ``Observation`` API, which leaves the session unserialisable in Spark 4.1. That breaks scoring
    for any MLlib model that keeps a training summary, including the caller's own.
    """
    return json.loads(df._jdf.queryExecution().observedMetrics().apply(name).json())
