"""Word and character n-gram feature extraction for text batches, and language scoring against an in-memory index."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barloom.llm.batches import Columns, as_bytes
from barloom.llm.words import (
    factorize,
    split_alphabetic_words,
    hash_ngrams,
    run_positions,
)

# Feature tables are numbered by character n-gram length; table 0 holds whole words.
WORD_TABLE = 0
# This seed makes word keys match Spark's ``xxhash64``.
_SPARK_SEED = 42


@dataclass(frozen=True)
class FeatureIndex:
    """In-memory feature index sorted by key, with one entry for each language a feature occurs in."""

    n_languages: int
    longest_ngram: int
    keys: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def score_words(self, texts: pa.Array) -> Columns:
        """Return each text's ``gains`` from indexed words, and its unmatched words with counts as ``other_words``."""
        words = split_alphabetic_words(texts)
        is_indexed, positions, entries = self._look_up(_hash_words(words.distinct))
        gains = np.zeros((len(texts), self.n_languages))
        for language in range(self.n_languages):
            in_language = self.languages[entries] == language
            word_gains = np.bincount(
                positions[in_language],
                self.gains[entries[in_language]],
                len(is_indexed),
            )
            gains[:, language] = words.sum_per_text(word_gains[words.codes])
        unmatched = ~is_indexed[words.codes]
        pair_keys, counts = np.unique(
            words.owners[unmatched] * len(is_indexed) + words.codes[unmatched],
            return_counts=True,
        )
        text_ids, codes = np.divmod(pair_keys, len(is_indexed))
        unmatched_words = pa.StructArray.from_arrays(
            [words.distinct.take(codes), counts], ["text", "times"]
        )
        return {
            "has_letter": pc.match_substring_regex(texts, r"\pL"),
            "gains": _to_list_array(gains),
            "other_words": _group_by_owner(unmatched_words, text_ids, len(texts)),
        }

    def back_off(self, words: pa.Array) -> Iterator[tuple[np.ndarray, Columns]]:
        """Look up each word's n-grams from longest to shortest, stopping at the first length with a match.

        For each length ``n``, yields the positions of the words looked up and, per word, the number of matched n-grams
        (``known``), their summed ``gains``, and the keys of the unmatched n-grams (``other_ngrams``).
        """
        unscored = np.ones(len(words), bool)
        for n, keys, word_ids in reversed(
            list(_hash_character_ngrams(words, self.longest_ngram))
        ):
            keys = keys[unscored[word_ids]]
            word_ids = word_ids[unscored[word_ids]]
            distinct_word_ids, rows = np.unique(word_ids, return_inverse=True)
            is_indexed, positions, entries = self._look_up(keys)
            gains = np.zeros((len(distinct_word_ids), self.n_languages))
            np.add.at(
                gains, (rows[positions], self.languages[entries]), self.gains[entries]
            )
            unscored[word_ids[is_indexed]] = False
            columns = {
                "n": np.full(len(distinct_word_ids), n),
                "known": np.bincount(
                    rows[is_indexed], minlength=len(distinct_word_ids)
                ),
                "gains": _to_list_array(gains),
                "other_ngrams": _group_by_owner(
                    keys[~is_indexed].view(np.int64),
                    rows[~is_indexed],
                    len(distinct_word_ids),
                ),
            }
            yield distinct_word_ids, columns

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the indexed ``keys``, and each matching entry's position in ``keys`` and in the index."""
        distinct, codes = np.unique(keys, return_inverse=True)
        start, end = (
            self.keys.searchsorted(distinct, side)[codes] for side in ("left", "right")
        )
        positions, offsets = run_positions(end - start)
        return end > start, positions, start[positions] + offsets


def count_features(
    texts: pa.Array, longest_ngram: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Count the features in ``texts``, yielding the table number, distinct keys and counts for each feature table."""
    words = split_alphabetic_words(texts)
    counts = np.bincount(words.codes)
    yield WORD_TABLE, _hash_words(words.distinct), counts
    for n, keys, word_ids in _hash_character_ngrams(words.distinct, longest_ngram):
        distinct, codes = factorize(keys)
        yield n, distinct, np.bincount(codes, counts[word_ids])


def _hash_words(words: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh64_intdigest, as_bytes(words), itertools.repeat(_SPARK_SEED))
    return np.fromiter(hashes, np.uint64, len(words))


def _hash_character_ngrams(
    words: pa.Array, longest_ngram: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram length, the hashed n-grams of the space-padded ``words``, and each n-gram's word index."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    encoded = "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    code_points = np.frombuffer(encoded, "<u4").astype(np.uint64)
    word_ids, positions = run_positions(pc.utf8_length(padded).to_numpy())
    for n, keys in hash_ngrams(code_points, longest_ngram):
        is_valid = positions >= n - 1 if n > 1 else code_points != ord(" ")
        yield n, keys[is_valid], word_ids[is_valid]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _group_by_owner(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_parents: int
) -> pa.ListArray:
    """Group ``values`` into one list per parent row. ``parent_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        parent_indices.searchsorted(np.arange(n_parents + 1)), values
    )
