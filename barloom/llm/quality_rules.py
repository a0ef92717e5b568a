"""Filter out texts whose compression ratio is outside the expected range for prose.

The compression ratio of prose lies in a narrow band that decreases with text length. Repeated text, padding and
templated spam fall below it; encoded or random data lies above it. A text containing both can have a normal overall
ratio, so its chunks are checked too.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.batches import (
    Columns,
    as_bytes,
    compute_text_struct,
    with_text_columns,
)
from barloom.llm.compression import chunks, make_compressed_size_fn
from barloom.llm.text_statistics import STATISTICS_SCHEMA, compute_text_statistics

Bands = tuple[tuple[float, float, float], ...]

# (length in bytes, min ratio, max ratio) for prose, where the ratio is compressed size divided by raw size.
PROSE_BANDS = (
    (64, 0.50, 1.00),
    (128, 0.42, 1.00),
    (256, 0.34, 0.90),
    (1_024, 0.26, 0.75),
    (4_096, 0.21, 0.67),
    (16_384, 0.17, 0.60),
    (65_536, 0.14, 0.56),
    (1_048_576, 0.10, 0.52),
)

_SCHEMA = f"""{STATISTICS_SCHEMA}, base_failed boolean, kept boolean, verdict string, compression_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``judge_quality``. Ratio limits are interpolated on a log scale between the lengths in ``bands``.

    ``bands`` are wide enough for prose in any language. ``fit_bands`` populates ``measured`` with narrower bands,
    fitted to a corpus for each ``compute_bytes_per_char`` value, which then override ``bands`` for whole texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Bands = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_odd_chunk_percent: int = 30
    measured: Mapping[int, Bands] = field(default_factory=dict)

    def judge(self, texts: pa.Array) -> Columns:
        stats = compute_text_statistics(texts)
        verdicts = self._compression_verdicts(
            as_bytes(texts), compute_bytes_per_char(texts)
        )
        too_short = stats["n_words"] < self.min_words
        base_failed = too_short | (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * stats["n_words"]
        )
        return {
            **stats,
            "base_failed": base_failed,
            "kept": ~base_failed & (verdicts["verdict"] == "ok"),
            **verdicts,
        }

    def _compression_verdicts(
        self, texts: np.ndarray, bytes_per_char: np.ndarray
    ) -> Columns:
        sizes, ratios = compute_compression_ratios(texts)
        limits = interpolate_band_limits(self.bands, sizes)
        for char_width, bands in self.measured.items():
            limits = np.where(
                bytes_per_char == char_width,
                interpolate_band_limits(bands, sizes),
                limits,
            )
        chunk_lists = [chunks(text, self.chunk_bytes) for text in texts]
        n_chunks = np.array([len(text_chunks) for text_chunks in chunk_lists])
        text_indices = np.repeat(np.arange(len(texts)), n_chunks)
        chunk_sizes, chunk_ratios = compute_compression_ratios(
            [chunk for text_chunks in chunk_lists for chunk in text_chunks]
        )
        min_ratios, max_ratios = interpolate_band_limits(self.bands, chunk_sizes)
        outlier_masks = chunk_ratios < min_ratios, chunk_ratios > max_ratios
        n_below, n_above = (
            np.bincount(text_indices[mask], minlength=len(texts))
            for mask in outlier_masks
        )
        too_many_outliers = (
            100 * (n_below + n_above) > self.max_odd_chunk_percent * n_chunks
        )
        failure_masks = {
            "empty": n_chunks == 0,
            "repetitive": ratios < limits[0],
            "incompressible": ratios > limits[1],
            "repetitive_chunks": too_many_outliers & (n_below >= n_above),
            "incompressible_chunks": too_many_outliers,
        }
        return {
            "verdict": np.select(
                list(failure_masks.values()), list(failure_masks), "ok"
            ),
            "compression_ratio": pa.array(ratios, mask=n_chunks == 0),
            "n_chunks": n_chunks,
            "n_repetitive_chunks": n_below,
            "n_incompressible_chunks": n_above,
        }


def compute_compression_ratios(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's raw size, clamped to at least 1, and its ratio of compressed to raw size."""
    sizes = np.maximum(np.fromiter(map(len, texts), np.int64), 1)
    return sizes, np.fromiter(map(make_compressed_size_fn(), texts), np.int64) / sizes


def interpolate_band_limits(bands: Bands, sizes: np.ndarray) -> np.ndarray:
    """Return a two-row array of the minimum and maximum ratios that ``bands`` allow at each of ``sizes``."""
    lengths, *limits = zip(*bands)
    return np.array(
        [np.interp(np.log(sizes), np.log(lengths), limit) for limit in limits]
    )


def compute_bytes_per_char(texts: pa.Array) -> np.ndarray:
    """Return each text's UTF-8 bytes per code point, rounded: 1 for Latin letters, 2 for Cyrillic, 3 for Chinese."""
    n_bytes = pc.binary_length(texts).to_numpy()
    n_characters = pc.utf8_length(texts).to_numpy()
    return np.rint(n_bytes / np.maximum(n_characters, 1)).astype(np.int32)


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and verdicts to ``docs`` in one pass without a shuffle. Rows are evaluated independently.

    ``n_words`` counts words split on ASCII whitespace and ``word_chars`` their code points. ``n_symbols`` counts
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the words in
    trigrams that occur more than once. ``base_failed`` flags texts with too few words or too many repeated words.

    ``verdict`` is "ok" or the first of "empty", "repetitive", "incompressible", "repetitive_chunks" and
    "incompressible_chunks" that applies; ratio limits are inclusive. ``kept`` is true if both the base and compression
    checks pass. A null or empty text has zero counts and a null ``compression_ratio``, and is rejected.

    Texts are never truncated, and empty input returns no rows. Other columns are preserved unless an output column has
    the same name.
    """
    return with_text_columns(docs, rules.judge, _SCHEMA)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``judge_quality``, unchanged."""
    return docs.where(compute_text_struct(rules.judge, _SCHEMA)["kept"])
