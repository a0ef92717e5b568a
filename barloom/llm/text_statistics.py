"""Per-text word, symbol and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.batches import Columns
from barloom.llm.words import Words, factorize, split_words

STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3


def compute_text_statistics(texts: pa.Array) -> Columns:
    """Compute the ``STATISTICS_SCHEMA`` columns. See ``judge_quality`` for their definitions."""
    words = split_words(texts)
    return {
        "n_words": words.lengths(),
        "word_chars": words.sum_per_text(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).to_numpy(),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": words.sum_per_text(_repeated_window_mask(words)),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    _, first_indices = np.unique(
        lines.owners * len(lines.distinct) + lines.codes, return_index=True
    )
    return lines.lengths() - np.bincount(
        lines.owners[first_indices], minlength=len(texts)
    )


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Return a mask of the words in n-grams repeated within their text. N-grams are compared exactly, not by hash."""
    end_text_ids = words.owners[WINDOW_WORDS - 1 :]
    starts = np.flatnonzero(words.owners[: len(end_text_ids)] == end_text_ids)
    prefix_ids = words.owners[starts]
    for offset in range(WINDOW_WORDS):
        _, prefix_ids = factorize(
            prefix_ids * len(words.distinct) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    mask = np.zeros(len(words.codes), bool)
    mask[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask
