"""Group rare spelling variants under a more frequent word at edit distance 1.

Candidate pairs are generated by blocking: each block holds words of two consecutive lengths. A block owns the pairs
whose first difference lies in its *core*, initially the whole word. Such a pair matches before and after the edit, so
an oversized block can be split on each half of its core, with the other half added to the blocking key. Every pair thus
belongs to exactly one block, block sizes are bounded regardless of vocabulary size, and pairs are never shuffled.
"""

import functools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import (
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
    sanitize_text,
)
from barloom.llm.frames import skew_safe_join
from barloom.llm.letter_gram import find_one_edit_pairs
from barloom.workspace import checkpoint, materialize_to_parquet

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10
MAX_BLOCK_WORDS = 2_048

_BLOCKING_KEYS = ["prefix", "suffix", "width"]
_NEIGHBOURS_SCHEMA = "word string, n_near long, form string, form_n long"


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``LETTERS``, lowercasing A-Z.

    Texts are never truncated. Null and empty texts produce no rows, and input rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    form_ratio: int = FORM_RATIO,
    max_block_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` rows in ``occurrences``.

    ``n`` is the word's row count and ``n_near`` its number of neighbours: words that differ by one inserted, deleted or
    replaced code point. ``form`` is the most frequent neighbour (ties broken by code point order), provided it occurs
    at least ``form_ratio`` times as often, and ``form_n`` is its count; otherwise both are null. ``root`` is the last
    word in the chain of forms, or the word itself if it has no form.

    Words may be of any script and length. Null words are skipped, duplicate rows are counted, other columns are
    ignored, and empty input produces no rows.
    """
    if min_length < 1 or min_count < 1 or form_ratio < 2:
        raise ValueError(
            "min_length and min_count must be at least 1, and form_ratio at least 2"
        )
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = materialize_to_parquet(
        counts.where(F.col("n") >= min_count), "vocabulary"
    )

    neighbours = _find_neighbours(
        _build_candidate_blocks(vocabulary, min_length, max_block_words), form_ratio
    )
    best = F.min(
        F.when(
            F.isnotnull("form"), F.struct((-F.col("form_n")).alias("rarity"), "form")
        )
    )
    count_aggs = F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias(
        "n_near"
    )
    words = vocabulary.unionByName(neighbours, allowMissingColumns=True).groupBy("word")
    words = materialize_to_parquet(
        words.agg(
            *count_aggs, best["form"].alias("form"), (-best["rarity"]).alias("form_n")
        ),
        "forms",
    )

    root_lookup = _resolve_root_forms(words, min_count, form_ratio).toDF("form", "root")
    variants = skew_safe_join(words.where(F.isnotnull("form")), root_lookup, ["form"])
    resolved = variants.unionByName(
        words.where(F.isnull("form")), allowMissingColumns=True
    )
    return resolved.select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _build_candidate_blocks(
    vocabulary: DataFrame, min_length: int, max_words: int
) -> DataFrame:
    """Return the ``members`` of each block that may contain a pair. ``width`` is the core length of its shorter words.

    A single-letter core can't be split further, but the alphabet size then bounds the block size.
    """
    length = F.length("word")
    initial_cols = [
        F.lit("").alias("prefix"),
        F.lit("").alias("suffix"),
        F.col("word").alias("core"),
        "n",
    ]
    entries = vocabulary.select(
        *initial_cols, F.explode(F.array(length, length - 1)).alias("width")
    )
    entries = entries.where(F.col("width") >= min_length)
    completed = []
    while True:
        block_sizes = (
            entries.where(F.col("width") > 1)
            .groupBy(*_BLOCKING_KEYS)
            .agg(F.count("*").alias("crowd"))
        )
        oversized_blocks = checkpoint(block_sizes.where(F.col("crowd") > max_words))
        if oversized_blocks.isEmpty():
            break
        flagged = materialize_to_parquet(
            skew_safe_join(entries, oversized_blocks, _BLOCKING_KEYS), "spelling-blocks"
        )
        completed.append(flagged.where(F.isnull("crowd")).drop("crowd"))
        entries = flagged.where(F.isnotnull("crowd")).select(_split_core(), "n")

    entries = functools.reduce(DataFrame.unionByName, completed, entries)
    members = F.collect_list(F.struct("core", "n")).alias("members")
    blocks = entries.groupBy(*_BLOCKING_KEYS).agg(
        members, F.min(F.length("core")).alias("shortest")
    )
    return blocks.where("size(members) > 1 AND shortest = width").drop("shortest")


def _split_core() -> Column:
    """Explode an entry into two: one for edits in the first half of its core and one for edits in the second."""
    core = F.col("core")
    left = F.shiftright("width", 1)
    right = F.col("width") - left
    children = (
        (
            F.col("prefix"),
            F.concat(F.right(core, right), "suffix"),
            left,
            F.left(core, F.length(core) - right),
        ),
        (
            F.concat("prefix", F.left(core, left)),
            F.col("suffix"),
            right,
            F.substr(core, left + 1),
        ),
    )
    entry_schema = "struct<prefix: string, suffix: string, width: int, core: string>"
    return F.inline(
        F.array(*(F.struct(*fields).cast(entry_schema) for fields in children))
    )


def _find_neighbours(blocks: DataFrame, form_ratio: int) -> DataFrame:
    """Return each word's neighbour count per block, and its most frequent neighbour if that qualifies as a form."""
    limit_arrow_batch_size(blocks.sparkSession)
    arrow_schema = ddl_to_arrow_schema(_NEIGHBOURS_SCHEMA)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in pc.unique(batch["width"]).to_pylist():
                same_width_blocks = batch.filter(pc.equal(batch["width"], width))
                yield pa.record_batch(
                    _compare_blocks(same_width_blocks, width, form_ratio),
                    schema=arrow_schema,
                )

    return blocks.mapInArrow(compare_batches, _NEIGHBOURS_SCHEMA)


def _compare_blocks(
    blocks: pa.RecordBatch, width: int, form_ratio: int
) -> dict[str, pa.Array]:
    block_ids = pc.list_parent_indices(blocks["members"])
    cores, counts = blocks["members"].flatten().flatten()
    suffixes = blocks["suffix"].take(block_ids)
    words = pc.binary_join_element_wise(
        blocks["prefix"].take(block_ids), cores, suffixes, pa.scalar("", cores.type)
    )
    sort_order = pc.sort_indices(
        pa.table({"n": counts, "word": words}),
        [("n", "descending"), ("word", "ascending")],
    )
    sort_order = sort_order.to_numpy()
    ranks = np.argsort(sort_order)
    is_suffix_empty = pc.equal(suffixes, "").to_numpy(zero_copy_only=False)

    n_near = np.zeros(len(words), np.int64)
    best_ranks = np.full(len(words), len(words))
    for left, right, edit_position in find_one_edit_pairs(
        cores, block_ids.to_numpy(), width
    ):
        # A pair that differs only after the core belongs to a later block, unless the suffix is empty.
        in_block = (edit_position < width) | is_suffix_empty[left]
        for word_idx, neighbour_idx in (
            (left[in_block], right[in_block]),
            (right[in_block], left[in_block]),
        ):
            np.add.at(n_near, word_idx, 1)
            np.minimum.at(best_ranks, word_idx, ranks[neighbour_idx])

    matched = np.flatnonzero(n_near)
    best_idx = sort_order[best_ranks[matched]]
    forms = pa.array(
        best_idx,
        mask=counts.to_numpy()[best_idx] < form_ratio * counts.to_numpy()[matched],
    )
    return {
        "word": words.take(matched),
        "n_near": n_near[matched],
        "form": words.take(forms),
        "form_n": counts.take(forms),
    }


def _resolve_root_forms(words: DataFrame, min_count: int, form_ratio: int) -> DataFrame:
    """Return ``word`` and ``root`` for words that have a form and are frequent enough to be a form themselves.

    Uses pointer jumping, doubling the steps on each pass. Counts grow by at least a factor of ``form_ratio`` per step,
    which bounds the chain length.
    """
    min_form_count = min_count * form_ratio
    chains = words.where(F.isnotnull("form") & (F.col("n") >= min_form_count))
    max_form_count = chains.agg(F.max("form_n")).first()[0] or min_form_count
    chains = chains.select("word", F.col("form").alias("root"))
    steps = 1
    while min_form_count * form_ratio ** (steps + 1) <= max_form_count:
        joined = skew_safe_join(chains, chains.toDF("root", "further"), ["root"])
        chains = materialize_to_parquet(
            joined.select("word", F.coalesce("further", "root").alias("root")), "roots"
        )
        steps = 2 * steps
    return chains
