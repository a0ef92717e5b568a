"""A text quality classifier based on two zstandard dictionaries.

A text compresses better with the dictionary of the class it resembles. The margin is the number of bytes saved by the
good dictionary over the bad one, per byte of text. A logistic function maps the margin to a probability.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import (
    Columns,
    as_bytes,
    map_slices,
    sanitize_text,
    with_text_columns,
)
from barloom.llm.compression import COMPRESSION_LEVEL, chunks, make_compressed_size_fn
from barloom.workspace import checkpoint

MAX_ROWS_PER_CLASS = 2_000
DICTIONARY_BYTES = 2**16
TRAINING_BLOCK_BYTES = 2**24
# Long texts mostly match their own content instead of the dictionary, so they are compressed in independent chunks.
CHUNK_BYTES = 512
FOLDS = 4


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries for bad and good text, and logistic coefficients that map the margin to a probability."""

    bad: bytes
    good: bytes
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``margin`` and ``score``, the probability of good quality, using only each document's full text.

        Rows are scored independently, without a shuffle. Null and empty texts have a margin of 0, and an empty input
        returns no rows. Other columns pass through unless an output column has the same name.
        """
        logit = self.slope * F.col("margin") + self.intercept
        return _with_margin(docs, self.bad, self.good).withColumn(
            "score", 1 / (1 + F.exp(-logit))
        )


def fit_compression_classifier(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int = MAX_ROWS_PER_CLASS
) -> CompressionClassifier:
    """Fit a classifier on the texts in ``docs`` and ``labels`` (``doc_id``, and ``quality``: 1 is good, 0 is bad).

    At most ``max_rows_per_class`` documents per class are sampled by hash, and the intercept is corrected to the class
    priors of the full label set. The dictionaries are trained on the full sampled texts in Spark tasks. The logistic
    function is fitted on out-of-fold margins.

    Other label values, null ids and labels with no matching document are ignored. Labels are deduplicated, and if
    several texts share an id, the lexicographically smallest is used. If either class has no examples, every text is
    scored with the smoothed prior of the good class.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    valid_labels = checkpoint(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    )
    class_sizes = dict(valid_labels.groupBy("quality").count().collect())
    if len(class_sizes) < 2:
        return CompressionClassifier(
            b"",
            b"",
            0.0,
            math.log((class_sizes.get(1, 0) + 1) / (class_sizes.get(0, 0) + 1)),
        )

    sample = checkpoint(_sample_labelled_docs(docs, valid_labels, max_rows_per_class))
    dictionaries = _train_dictionaries(sample)

    def get_dictionaries(held_out_fold: int | None) -> list[bytes]:
        return [dictionaries.get((held_out_fold, quality), b"") for quality in (0, 1)]

    scored = []
    for fold in range(FOLDS):
        held_out = _with_margin(
            sample.where(F.col("fold") == fold), *get_dictionaries(fold)
        )
        scored += held_out.select("quality", "margin").collect()
    sample_labels, margins = (np.array(column) for column in zip(*sorted(scored)))
    sample_sizes = np.bincount(sample_labels)
    slope, intercept = _fit_platt_scaling(margins, sample_labels)
    prior_shift = np.log(class_sizes[1] / sample_sizes[1]) - np.log(
        class_sizes[0] / sample_sizes[0]
    )
    return CompressionClassifier(
        *get_dictionaries(None), float(slope), float(intercept + prior_shift)
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample each class by lowest id hash, returning ``quality``, ``text`` and ``fold``. Duplicates share a fold."""
    bad_labels, good_labels = (
        labels.where(F.col("quality") == quality)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        for quality in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(bad_labels.union(good_labels)), "doc_id"
    )
    texts = sampled_docs.groupBy("doc_id", "quality").agg(
        F.min(sanitize_text()).alias("text")
    )
    return texts.withColumn("fold", F.crc32(F.col("text").cast("binary")) % FOLDS)


def _train_dictionaries(sample: DataFrame) -> dict[tuple[int | None, int], bytes]:
    """Train one dictionary per held-out fold and quality label. A fold of None means that nothing is held out.

    Each task trains on about ``TRAINING_BLOCK_BYTES``. Larger inputs are reduced hierarchically: the per-block
    dictionaries become the training data for the next pass, so all text contributes regardless of document length.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "quality": batch["quality"],
                "fold": batch["fold"],
                "pieces": [
                    chunks(text, DICTIONARY_BYTES) for text in as_bytes(batch["text"])
                ],
            }

    def train_block(block: pa.Table) -> pa.Table:
        return block.select(keys)[:1].append_column(
            "data", [[_train_dictionary(set(block["data"].to_pylist()))]]
        )

    keys = ["without_fold", "quality"]
    folds = F.lit([*range(FOLDS), None]).cast("array<long>")
    pieces = (
        map_slices(sample, split_texts, "quality int, fold long, pieces array<binary>")
        .withColumn("data", F.explode("pieces"))
        .select(
            F.explode(F.array_remove(folds, F.col("fold"))).alias("without_fold"),
            "quality",
            "data",
        )
    )
    while True:
        sizes = pieces.groupBy(*keys).agg(F.sum(F.length("data")).alias("bytes"))
        n_blocks = math.ceil(
            (sizes.agg(F.max("bytes")).first()[0] or 1) / TRAINING_BLOCK_BYTES
        )
        pieces = pieces.groupBy(
            *keys, F.pmod(F.xxhash64("data"), F.lit(n_blocks))
        ).applyInArrow(train_block, pieces.schema)
        if n_blocks == 1:
            return {
                (fold, quality): bytes(data) for fold, quality, data in pieces.collect()
            }
        pieces = checkpoint(pieces)


def _train_dictionary(pieces: set[bytes]) -> bytes:
    """Train a dictionary on ``pieces``, falling back to their raw content if there is too little training data."""
    ordered = sorted(pieces, key=lambda piece: (zlib.crc32(piece), piece))
    samples = [chunk for piece in ordered for chunk in chunks(piece, CHUNK_BYTES)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _with_margin(
    docs: DataFrame, bad_dictionary: bytes, good_dictionary: bytes
) -> DataFrame:
    """Add ``margin``: the bytes saved by the good dictionary over the bad one, per byte of ``text``."""

    def compute_margins(texts: pa.Array) -> Columns:
        bad_size_fn = make_compressed_size_fn(bad_dictionary)
        good_size_fn = make_compressed_size_fn(good_dictionary)
        margins = []
        for text in as_bytes(texts):
            text_chunks = chunks(text, CHUNK_BYTES)
            bytes_saved = sum(map(bad_size_fn, text_chunks)) - sum(
                map(good_size_fn, text_chunks)
            )
            margins.append(bytes_saved / max(sum(map(len, text_chunks)), 1))
        return {"margin": margins}

    return with_text_columns(docs, compute_margins, "margin double")


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling. Smoothed targets keep them finite if the classes are separable."""
    n_bad, n_good = np.bincount(labels)
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(2)
    while True:
        predicted = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T @ (features * (predicted * (1 - predicted))[:, None])
        newton_step = np.linalg.pinv(hessian) @ features.T @ (targets - predicted)
        new_weights = min(
            (weights + newton_step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(new_weights) > loss(weights) - 1e-10:
            return tuple(new_weights)
        weights = new_weights
