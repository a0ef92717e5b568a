"""Detect benchmark contamination in documents by approximate matching.

An item matches a span of a document if their word-level edit distance is within an edit budget. If the item is split
into budget + 1 pieces, at least one piece must be unedited. Exact piece hits therefore find every match, and only the
words around a hit need to be verified by edit distance.

Benchmarks are generated from templates, so thousands of items may share a piece. Those items are prefiltered in bulk
against the words around the hit: each item word missing from that window requires a separate edit.
"""

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import compute_text_struct, sanitize_text
from barloom.llm.edit_distance import find_closest_substring, find_substring_start
from barloom.llm.frames import document_key, get_unused_column_name, with_lookup
from barloom.llm.words import split_normalized_words, hash_ngrams, run_positions
from barloom.workspace import checkpoint

ERROR_PERCENT = 20
MAX_BLOCK_BYTES = 2**24

# Longer pieces are looked up by only this many trailing words, which causes no false negatives.
_LOOKUP_WORDS = 8
_CROWD_ITEMS = 4
_CROWDS_KEPT = 8


@dataclass(frozen=True)
class _PieceIndex:
    """Index of benchmark items, holding their word hashes and their pieces sorted by ``piece_keys``."""

    item_ids: list
    item_words: np.ndarray
    item_bounds: np.ndarray
    budgets: np.ndarray
    piece_keys: np.ndarray
    piece_items: np.ndarray
    piece_ends: np.ndarray
    key_lengths: frozenset[int]

    @classmethod
    def of(cls, items: pa.Table, error_percent: int) -> "_PieceIndex":
        words = split_normalized_words(items["text"].combine_chunks())
        hashes, lengths = words.hashes(), words.lengths()
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        budgets = lengths * error_percent // 100
        item_indices, piece_numbers = run_positions(np.minimum(budgets + 1, lengths))
        starts, ends = (
            (piece_numbers + offset)
            * lengths[item_indices]
            // (budgets[item_indices] + 1)
            for offset in (0, 1)
        )
        key_lengths = np.minimum(ends - starts, _LOOKUP_WORDS)
        keys = np.zeros(len(item_indices), np.uint64)
        for n, ngram_hashes in hash_ngrams(hashes, key_lengths.max(initial=0)):
            keys = np.where(
                key_lengths == n, ngram_hashes[bounds[item_indices] + ends - 1], keys
            )
        order = np.argsort(keys)
        pieces = (
            keys[order],
            item_indices[order],
            ends[order],
            frozenset(key_lengths.tolist()),
        )
        return cls(items["item_id"].to_pylist(), hashes, bounds, budgets, *pieces)

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return the best match of every item found within its edit budget."""
        words = split_normalized_words(texts)
        hashes = words.hashes()
        bounds = np.concatenate([[0], np.cumsum(words.lengths())]).tolist()
        hits = [defaultdict(list) for _ in range(len(texts))]
        for n, keys in hash_ngrams(hashes, max(self.key_lengths, default=0)):
            if n in self.key_lengths:
                positions = np.flatnonzero(pc.is_in(keys, pa.array(self.piece_keys)))
                for position, text_index, key in zip(
                    positions.tolist(),
                    words.owners[positions].tolist(),
                    keys[positions],
                ):
                    hits[text_index][key].append(position + 1 - bounds[text_index])
        get_shared_index = functools.lru_cache(_CROWDS_KEPT)(
            functools.partial(_SharedPieceIndex, self)
        )
        return [
            list(self._verify(hashes[start:end], text_hits, get_shared_index))
            for start, end, text_hits in zip(bounds, bounds[1:], hits)
        ]

    def _verify(
        self,
        text: np.ndarray,
        hits: dict[np.uint64, list[int]],
        get_shared_index: Callable,
    ) -> Iterator[tuple]:
        """Yield the verified matches in ``text``, given ``hits`` mapping each piece key to its end positions."""
        candidates = defaultdict(set)
        for key, ends in hits.items():
            pieces = range(
                self.piece_keys.searchsorted(key),
                self.piece_keys.searchsorted(key, "right"),
            )
            for end in ends:
                for piece in (
                    get_shared_index(pieces).plausible(text, end)
                    if len(pieces) > _CROWD_ITEMS
                    else pieces
                ):
                    candidates[self.piece_items[piece]].add(
                        end - int(self.piece_ends[piece])
                    )
        for item, starts in candidates.items():
            pattern = self.item_words[
                self.item_bounds[item] : self.item_bounds[item + 1]
            ].tolist()
            if match := min(
                _matches(pattern, int(self.budgets[item]), text, sorted(starts)),
                default=None,
            ):
                yield self.item_ids[item], len(pattern), *match


class _SharedPieceIndex:
    """Inverted word index over the items that share a piece."""

    def __init__(self, index: _PieceIndex, pieces: range):
        self._pieces = np.arange(pieces.start, pieces.stop)
        items = index.piece_items[self._pieces]
        piece_ends = index.piece_ends[self._pieces]
        starts = index.item_bounds[items]
        budgets = index.budgets[items]
        lengths = index.item_bounds[items + 1] - starts
        item_indices, positions = run_positions(lengths)
        words = index.item_words[starts[item_indices] + positions]
        order = np.argsort(words)
        self._words = words[order]
        self._owners = item_indices[order]
        self._words_needed = lengths - budgets
        self._before = np.max(piece_ends + budgets)
        self._after = np.max(lengths - piece_ends + budgets)

    def plausible(self, text: np.ndarray, end: int) -> np.ndarray:
        """Return pieces whose items have at most their edit budget of words missing near the hit ending at ``end``."""
        window_words = np.unique(text[max(end - self._before, 0) : end + self._after])
        postings = zip(
            self._words.searchsorted(window_words),
            self._words.searchsorted(window_words, "right"),
        )
        item_indices = np.concatenate(
            [self._owners[low:high] for low, high in postings]
        )
        return self._pieces[
            np.bincount(item_indices, minlength=len(self._pieces)) >= self._words_needed
        ]


def _matches(
    pattern: list[int], budget: int, text: np.ndarray, starts: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (distance, start, end) for the best match in each region around ``starts``, if within ``budget``."""
    regions: list[list[int]] = []
    for start in starts:
        low = max(start - budget, 0)
        high = start + len(pattern) + budget
        if regions and low <= regions[-1][1]:
            regions[-1][1] = high
        else:
            regions.append([low, high])
    for low, high in regions:
        region = text[low:high].tolist()
        distance, end = find_closest_substring(pattern, region)
        if distance <= budget:
            yield distance, low + find_substring_start(pattern, region, end), low + end


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    max_block_bytes: int = MAX_BLOCK_BYTES,
    name: str = "leaks",
) -> DataFrame:
    """Add a sorted array column ``name`` of the ``benchmark`` items (``item_id``, ``text``) found in each document.

    An item of n words has leaked if its word-level edit distance to a span of the text is at most ``error_percent``
    percent of n, rounded down. Case, punctuation, whitespace and Unicode form are ignored. Each entry has ``item_id``,
    ``item_words`` and the ``distance``, ``start_word`` and ``end_word`` (exclusive) of the closest span. Ties go to
    the first span.

    Null or empty texts and items without words never match. Every other item is searched, so exclude those too short
    to indicate contamination. Items are deduplicated; duplicate documents each get their own result.

    A benchmark of up to ``max_block_bytes`` is broadcast, and the documents are scanned once without a shuffle. A
    larger one is split into blocks, with one pass over the documents per block.

    Texts of any length are searched in full, and empty input returns no rows. Other columns pass through, unless they
    share a name with an output column.
    """
    if not 0 <= error_percent < 100:
        raise ValueError(f"error_percent must be from 0 to 99, not {error_percent}")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    blocks = _split_into_blocks(
        benchmark.select("item_id", sanitize_text()).distinct(), max_block_bytes
    )
    if len(blocks) == 1:
        return docs.withColumn(
            name,
            F.sort_array(
                _search_leaks(_broadcast_index(blocks[0], error_percent), id_type)
            ),
        )
    block_results = []
    for block in blocks:
        index = _broadcast_index(block, error_percent)
        leaks = docs.select(
            document_key().alias("key"),
            F.explode(_search_leaks(index, id_type)).alias("leak"),
        )
        block_results.append(checkpoint(leaks))
        index.destroy()
    leaks_by_doc = (
        functools.reduce(DataFrame.union, block_results)
        .groupBy("key")
        .agg(F.collect_set("leak").alias("value"))
    )
    joined = with_lookup(docs, document_key(), leaks_by_doc, name)
    return joined.withColumn(name, F.sort_array(F.coalesce(name, F.array())))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_leaks`` finds a match, leaving the others unchanged."""
    name = get_unused_column_name(docs, "leaks")
    return (
        find_leaks(docs, benchmark, error_percent, max_block_bytes, name)
        .where(F.size(name) == 0)
        .drop(name)
    )


def _split_into_blocks(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition ``items`` until each block's measured size, minus its longest item, is at most ``max_bytes``."""
    text_bytes = F.octet_length("text")
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(text_bytes) - F.max(text_bytes)).alias("bytes")
        )
        if block_sizes.where(F.col("bytes") > max_bytes).isEmpty():
            return [items.where(block_id == i) for i in range(n_blocks)]
        n_blocks *= 2


def _broadcast_index(items: DataFrame, error_percent: int) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        vars(_PieceIndex.of(items.toArrow(), error_percent))
    )


def _search_leaks(index: Broadcast, id_type: str) -> Column:
    leak_fields = f"item_id: {id_type}, item_words: int, distance: int, start_word: long, end_word: long"
    schema = f"leaks array<struct<{leak_fields}>>"
    return compute_text_struct(
        lambda texts: {"leaks": _PieceIndex(**index.value).search(texts)}, schema
    )["leaks"]
