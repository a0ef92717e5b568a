"""Extract n-grams from a batch of texts and compute smoothed probabilities from quantised counts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.batches import Columns
from barloom.llm.bloom import COUNT_OF_LEVEL
from barloom.llm.words import hash_strings, hash_ngrams, run_positions, split_words


class TokenBatch:
    """A batch of texts tokenized into ASCII-lowercased words, with an end token appended to each text.

    The end token also serves as the context for a text's first word. ``keys[n - 1]`` holds the hash of the n-gram
    ending at each token, with the lowest bit set for unigrams only.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(pc.ascii_lower(texts))
        end_token = hash_strings(pa.array([""]))
        self.lengths = words.lengths() + 1
        self.owners, self.positions = run_positions(self.lengths)
        hashes = np.insert(words.hashes(), np.cumsum(self.lengths - 1), end_token)
        self.keys = [
            keys >> 1 << 1 | np.uint64(n == 1) for n, keys in hash_ngrams(hashes, order)
        ]

    def within_text(self, n: int) -> np.ndarray:
        """Return a mask of the tokens whose n-gram doesn't extend back past the start of their text."""
        return self.positions >= n - 2

    def ngrams(self) -> np.ndarray:
        """Return the n-gram keys of every order, including duplicates."""
        return np.concatenate(
            [keys[self.within_text(n)] for n, keys in enumerate(self.keys, 1)]
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values)


@dataclass(frozen=True)
class SmoothingParams:
    """Scoring parameters used with the Bloom filter. ``common_words`` are sorted keys; ``common_counts`` are exact."""

    order: int
    context_weight: float
    denominator: int
    common_words: np.ndarray
    common_counts: np.ndarray

    def score(
        self, tokens: TokenBatch, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> Columns:
        """Return each text's model score, exact common-word counts, and the rare words that still need a lookup."""
        # Look up keys in ascending order so that the sorted tables and the shards are read sequentially.
        unique_words, inverse = np.unique(tokens.keys[0], return_inverse=True)
        levels = lookup_levels(unique_words)[inverse]
        counts = self._common_count(unique_words)[inverse]
        is_rare = (counts == 0) & (levels > 0)
        rare_end_offsets = np.cumsum(is_rare)[np.cumsum(tokens.lengths) - 1]
        return {
            "n_tokens": tokens.lengths,
            "score": tokens.sum_per_text(
                np.log10(self._probabilities(tokens, levels, lookup_levels))
            ),
            "n_known": tokens.sum_per_text(counts > 0),
            "log_counts": tokens.sum_per_text(np.log10(counts + 1)),
            "rare_words": pa.ListArray.from_arrays(
                [0, *rare_end_offsets], tokens.keys[0][is_rare].view(np.int64)
            ),
        }

    def _probabilities(
        self,
        tokens: TokenBatch,
        levels: np.ndarray,
        lookup_levels: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Apply Jelinek-Mercer interpolation over all observed contexts, starting from add-one smoothed unigrams."""
        probabilities = np.minimum((COUNT_OF_LEVEL[levels] + 1) / self.denominator, 1)
        for n, keys in enumerate(tokens.keys[1:], 2):
            context_levels = np.where(tokens.within_text(n), np.roll(levels, 1), 0)
            # An n-gram is no more frequent than its prefix or suffix. This bound reduces lookups and false positives.
            levels = np.minimum(levels, context_levels)
            is_candidate = levels > 0
            unique_keys, inverse = np.unique(keys[is_candidate], return_inverse=True)
            levels[is_candidate] = np.minimum(
                levels[is_candidate], lookup_levels(unique_keys)[inverse]
            )
            conditional_probs = COUNT_OF_LEVEL[levels] / np.maximum(
                COUNT_OF_LEVEL[context_levels], 1
            )
            probabilities += (
                (context_levels > 0)
                * self.context_weight
                * (conditional_probs - probabilities)
            )
        return probabilities

    def _common_count(self, words: np.ndarray) -> np.ndarray:
        if not len(self.common_words):
            return np.zeros(len(words), np.int64)
        indices = self.common_words.searchsorted(words) % len(self.common_words)
        return np.where(
            self.common_words[indices] == words, self.common_counts[indices], 0
        )
