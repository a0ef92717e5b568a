"""Unsupervised fitting of compression ratio bands to a corpus.

Most of a corpus is prose, so at each length the median ratio and the median absolute deviation (MAD) describe prose.
Menus, tables and padded words have lower ratios than any prose, yet fall well within the default bands.
Only lower bounds are tightened, because numbers, names and a rich vocabulary can make valid prose less compressible
than average.
"""

import dataclasses
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import Columns, as_bytes, with_text_columns
from barloom.llm.quality_rules import (
    QualityRules,
    interpolate_band_limits,
    compute_compression_ratios,
    compute_bytes_per_char,
)
from barloom.llm.words import hash_ngrams, run_positions, split_words

NUM_STD_DEVS = 3.5
MIN_MARGIN = 0.08
MIN_TEXTS_PER_BIN = 20

_BINS_PER_DOUBLING = 2
_BIN_LENGTHS = 2 ** (np.arange(32 * _BINS_PER_DOUBLING) / _BINS_PER_DOUBLING)
_SHINGLE_WORDS = 5
# Converts a MAD to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    deviations: float = NUM_STD_DEVS,
) -> QualityRules:
    """Return ``rules`` with ``measured`` bands fitted to all of ``docs``, per character width and 1.4x length bin.

    Each lower bound is ``deviations`` robust standard deviations below the median ratio, with a relative margin of at
    least ``MIN_MARGIN``. It never drops below the bound in ``rules.bands``, which is also the fallback for bins with
    fewer than ``MIN_TEXTS_PER_BIN`` texts. Exact duplicates and most near-duplicates are counted once, so a heavily
    duplicated text can't skew the limits for its bin.

    Texts are read in full in a single pass, and only a histogram is collected to the driver. The result is independent
    of row order. Null and empty texts are skipped, and an empty input yields no measured bands.
    """
    stats = with_text_columns(
        docs.select("text"),
        _measure,
        "width int, bin int, least_shingle long, permille int",
    )
    minhash_groups = stats.where("width > 0").groupBy("width", "bin", "least_shingle")
    deduplicated = minhash_groups.agg(F.max("permille").alias("permille"))
    histograms = defaultdict(dict)
    for width, length_bin, permille, count in (
        deduplicated.groupBy("width", "bin", "permille").count().collect()
    ):
        histograms[width, length_bin][permille / 1_000] = count

    limits = defaultdict(lambda: interpolate_band_limits(rules.bands, _BIN_LENGTHS))
    for (width, length_bin), histogram in histograms.items():
        ratios = np.array(list(histogram))
        counts = np.array(list(histogram.values()))
        if counts.sum() >= MIN_TEXTS_PER_BIN:
            median = _weighted_median(ratios, counts)
            robust_std = _MAD_SCALE_FACTOR * _weighted_median(
                np.abs(ratios - median), counts
            )
            lower, upper = limits[width]
            if median < upper[length_bin]:
                lower[length_bin] = max(
                    lower[length_bin],
                    median - max(deviations * robust_std, MIN_MARGIN * median),
                )
    measured = {
        width: tuple(zip(_BIN_LENGTHS.tolist(), *bounds.tolist()))
        for width, bounds in limits.items()
    }
    return dataclasses.replace(rules, measured=measured)


def _measure(texts: pa.Array) -> Columns:
    """Compute each text's histogram keys and its minimum shingle hash, which near-duplicates usually share."""
    sizes, ratios = compute_compression_ratios(as_bytes(texts))
    words = split_words(texts)
    *_, (_, shingles) = hash_ngrams(words.hashes(), _SHINGLE_WORDS)
    is_full_shingle = run_positions(words.lengths())[1] >= _SHINGLE_WORDS - 1
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        words.owners[is_full_shingle],
        shingles[is_full_shingle].view(np.int64),
    )
    bins, permille = np.rint(
        [_BINS_PER_DOUBLING * np.log2(sizes), 1_000 * ratios]
    ).astype(np.int32)
    return {
        "width": compute_bytes_per_char(texts),
        "bin": bins,
        "least_shingle": min_hashes,
        "permille": permille,
    }


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=counts, method="inverted_cdf")
