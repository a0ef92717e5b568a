"""Exact token counts for texts of any length.

Encoding a very long text would create a straggler task and use many times the text's size in memory. Such texts are
split into overlapping chunks and encoded across the cluster. Adjacent chunks are spliced within their overlap, at a
boundary that is also a boundary in the full text's encoding (see ``encoders`` for the proof). If an overlap has no such
boundary, it is widened and its chunks are re-encoded.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
    sanitize_text,
    with_text_columns,
)
from barloom.llm.encoders import Encoder
from barloom.llm.frames import get_unused_column_name
from barloom.workspace import materialize_to_parquet

CHUNK_CHARS = 2**15
OVERLAP_CHARS = 256
WIDENING = 8

# A chunk overlaps the previous one up to ``head_end`` and the next from ``tail_start``. Offsets are in code points.
_SPAN = ["start", "head_end", "tail_start", "end"]
_PLACE = ["text_no", "length", *_SPAN]
_PLACE_SCHEMA = ", ".join(f"{name} long" for name in _PLACE)
_ENCODED = f"{_PLACE_SCHEMA}, n_tokens long, head map<long, long>, tail map<long, long>"


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens``, which exactly matches ``encoder``'s count for the unsplit text.

    Texts of up to ``chunk_chars`` bytes are counted map-side, without a shuffle. Longer texts are materialized once
    and encoded in chunks of that many code points. ``chunk_chars`` and ``overlap_chars`` affect only the execution
    plan. A span with no valid splice point, such as a long run of one character, ends up in a single chunk. If the
    encoder doesn't support splicing (e.g. a unigram model), all texts are counted map-side without chunking.

    Rows are counted independently, regardless of id. Null and empty texts have zero bytes and tokens, and empty input
    produces no rows. Existing ``n_bytes`` and ``n_tokens`` columns are replaced; all others pass through.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be from 1 to chunk_chars")
    docs = docs.drop("n_bytes", "n_tokens")
    docs = docs.withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    is_large = F.col("n_bytes") > chunk_chars

    def count_batch(texts: pa.Array) -> Columns:
        return {"n_tokens": encoder.count(texts.to_pylist())}

    if not encoder.can_splice():
        return with_text_columns(docs, count_batch, "n_tokens long")
    id_col = get_unused_column_name(docs, "text_no")
    large_docs = materialize_to_parquet(
        docs.where(is_large).withColumn(id_col, F.monotonically_increasing_id()),
        "huge-texts",
    )
    texts = large_docs.select(F.col(id_col).alias("text_no"), sanitize_text())
    counts = _spliced_counts(texts, encoder, chunk_chars, overlap_chars).toDF(
        id_col, "n_tokens"
    )
    return with_text_columns(docs.where(~is_large), count_batch, "n_tokens long").union(
        large_docs.join(counts, id_col).drop(id_col)
    )


def _spliced_counts(
    texts: DataFrame, encoder: Encoder, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Count tokens per ``text_no``. Each window partition holds one text's chunks, so text length bounds its size."""
    lengths = texts.select("text_no", F.length("text").cast("long").alias("length"))
    starts = F.sequence(
        F.lit(chunk_chars), F.col("length") + chunk_chars - 1, F.lit(chunk_chars)
    )
    overlaps = lengths.withColumn("low", F.explode(starts)).withColumn(
        "high", F.col("low") + overlap_chars
    )
    encoded = _encode(texts, _build_chunks(overlaps), encoder)
    completed, padding = [], overlap_chars
    while True:
        spliced = materialize_to_parquet(_splice_chunks(encoded), "spliced-chunks")
        completed.append(spliced.where("is_aligned").select("text_no", "share"))
        unaligned = spliced.where("NOT is_aligned")
        if unaligned.isEmpty():
            return (
                functools.reduce(DataFrame.union, completed)
                .groupBy("text_no")
                .sum("share")
            )
        padding *= WIDENING
        retry_chunks = _build_chunks(_widen_overlaps(unaligned, padding))
        unchanged = unaligned.select(*encoded.columns).join(
            retry_chunks, _PLACE, "semi"
        )
        encoded = unchanged.unionByName(
            _encode(texts, retry_chunks.join(unaligned, _PLACE, "anti"), encoder)
        )


def _build_chunks(overlaps: DataFrame) -> DataFrame:
    """Build chunk spans from disjoint ``overlaps`` (``low`` to ``high``). The last chunk extends to the text's end."""
    reaches_end = F.col("high") >= F.col("length")
    bounds = {"tail_start": "low", "end": "high"}
    tails = overlaps.withColumns(
        {
            name: F.when(reaches_end, F.col("length")).otherwise(F.col(bound))
            for name, bound in bounds.items()
        }
    )
    text_window = Window.partitionBy("text_no").orderBy("low")
    head_cols = {
        "start": F.lag("tail_start", 1, 0).over(text_window),
        "head_end": F.lag("end", 1, 0).over(text_window),
    }
    return tails.withColumns(head_cols).where("start < length").select(*_PLACE)


def _widen_overlaps(chunks: DataFrame, padding: int) -> DataFrame:
    """Widen overlaps that have no splice point by ``padding`` on each side, then merge any that intersect."""
    growth = F.when(F.isnull("share"), padding).otherwise(0)
    low = F.greatest(F.col("tail_start") - growth, F.lit(0)).alias("low")
    high = (F.col("end") + growth).alias("high")
    text_window = Window.partitionBy("text_no").orderBy("low", "high")
    prev_max_high = F.max("high").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = chunks.select("text_no", "length", low, high).withColumn(
        "is_apart", F.col("low") >= prev_max_high
    )
    grouped = overlaps.withColumn(
        "run", F.count_if("is_apart").over(text_window)
    ).groupBy("text_no", "length", "run")
    return grouped.agg(F.min("low").alias("low"), F.max("high").alias("high"))


def _encode(texts: DataFrame, chunks: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode ``chunks``, adding ``n_tokens`` and the ``head`` and ``tail`` maps from overlap unit to token offset."""
    limit_arrow_batch_size(texts.sparkSession)
    chunk_schema = f"{_PLACE_SCHEMA}, text string"
    chunk_arrow_schema = ddl_to_arrow_schema(chunk_schema)
    encoded_arrow_schema = ddl_to_arrow_schema(_ENCODED)

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for chunk in row["chunks"]:
                text = row["text"][chunk["start"] : chunk["end"]]
                yield pa.RecordBatch.from_pylist(
                    [{**chunk, "text": text}], chunk_arrow_schema
                )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_encode_chunk(chunk, encoder) for chunk in batch.to_pylist()],
                encoded_arrow_schema,
            )

    chunks_by_text = chunks.groupBy("text_no").agg(
        F.collect_list(F.struct(*_PLACE)).alias("chunks")
    )
    # Slice in Python: Spark's substring scans from the start of the text for each chunk, which takes quadratic time.
    chunk_texts = texts.join(chunks_by_text, "text_no").mapInArrow(
        slice_texts, chunk_schema
    )
    return chunk_texts.repartition("text_no", "start").mapInArrow(
        encode_batches, _ENCODED
    )


def _encode_chunk(chunk: dict, encoder: Encoder) -> dict:
    units = encoder.units(chunk["text"])
    starts = units.starts + chunk["start"]
    ends = units.ends + chunk["start"]

    def get_token_offsets(low: int, high: int) -> list[tuple[int, int]]:
        in_range = (starts >= low + encoder.edge_chars) & (
            ends <= high - encoder.edge_chars
        )
        keys, first_indices = np.unique(
            starts[in_range] << 32 | ends[in_range], return_index=True
        )
        return list(
            zip(keys.tolist(), units.tokens_before[in_range][first_indices].tolist())
        )

    head = get_token_offsets(chunk["start"], chunk["head_end"])
    tail = get_token_offsets(chunk["tail_start"], chunk["end"])
    return {**chunk, "n_tokens": units.n_tokens, "head": head, "tail": tail}


def _splice_chunks(encoded: DataFrame) -> DataFrame:
    """Add each chunk's ``share`` of its text's token count, or null if it has no unit in common with the next chunk.

    The share is the chunk's token offset at the splice point minus the next chunk's offset at the same point.
    ``is_aligned`` flags texts in which every chunk has a non-null share.
    """
    text_window = Window.partitionBy("text_no")
    paired = encoded.withColumn(
        "next_head", F.lead("head").over(text_window.orderBy("end"))
    )
    splice_unit = F.get(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head")), 0
    )
    net_tokens = F.try_element_at("tail", splice_unit) - F.try_element_at(
        "next_head", splice_unit
    )
    shares = paired.withColumn(
        "share", F.when(F.isnull("next_head"), F.col("n_tokens")).otherwise(net_tokens)
    )
    return shares.drop("next_head").withColumn(
        "is_aligned", F.bool_and(F.isnotnull("share")).over(text_window)
    )
