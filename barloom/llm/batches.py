"""Apply vectorized functions to the text column inside Spark tasks, in Arrow batches of a few megabytes."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**21
BATCH_BYTES = 2**22

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Sequence]


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return contiguous slices of whole texts, each at most ``SLICE_BYTES`` excluding its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1)).tolist()
    return [
        slice(start, end) for start, end in itertools.pairwise([*starts, len(texts)])
    ]


def compute_text_struct(func: Callable[[pa.Array], Columns], schema: str) -> Column:
    """Compute a struct column of ``schema``. ``func`` maps an array of texts to one value per text for each field."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch(func(texts[span]), schema=arrow_schema)
            for span in slice_by_bytes(texts)
        ]
        return pa.chunked_array(
            [part.to_struct_array() for part in parts], pa.struct(arrow_schema)
        ).combine_chunks()

    return F.arrow_udf(process_batch, StructType.fromDDL(schema))(sanitize_text())


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the fields of ``compute_text_struct`` to ``docs`` as columns. Only ``text`` is serialized to Python."""
    # Wrapping the UDF in a generator evaluates it once, however many downstream filters and projections use its fields.
    fields = F.inline(F.array(compute_text_struct(func, schema)))
    return docs.drop(*StructType.fromDDL(schema).names).select("*", fields)


def map_slices(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the batch slices of each partition of ``rows`` and return its output with ``schema``."""
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch[span] for batch in batches for span in slice_by_bytes(batch["text"])
        ):
            yield pa.record_batch(columns, schema=arrow_schema)

    return rows.withColumn("text", sanitize_text()).mapInArrow(
        process_partition, schema
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, as the JVM and Python each buffer several batches."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
