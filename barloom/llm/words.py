"""Words, n-grams and their 64-bit hashes, stored as flat arrays for a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barloom.llm.batches import as_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order: word ``i`` is ``distinct[codes[i]]`` and is in text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Build from one list of strings per text, dropping blank strings."""
        strings = lists.flatten()
        is_non_blank = pc.and_not(
            pc.greater(pc.binary_length(strings), 0), pc.ascii_is_space(strings)
        )
        encoded = strings.filter(is_non_blank).dictionary_encode()
        text_ids = pc.list_parent_indices(lists).filter(is_non_blank)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_ids.to_numpy(),
            len(lists),
        )

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per word, by text."""
        return np.bincount(self.owners, values, self.n_texts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, which is equivalent to matching ``WORD_PATTERN``."""
    return Words.from_lists(pc.ascii_split_whitespace(texts))


def split_alphabetic_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and combining marks."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase, NFKD-normalized alphanumeric runs. In unspaced scripts each character is a word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(pc.utf8_normalize(texts, "NFKD")), r"[^\pL\pM\pN ]+", " "
    )
    return split_words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(items: np.ndarray, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n up to ``max_n`` with the hash of the n-gram ending at each position, wrapping at the start."""
    hashes = np.zeros_like(items)
    for n in range(1, max_n + 1):
        hashes = mix64(np.roll(hashes, 1) + items)
        yield n, hashes


def run_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset within that run, given consecutive run lengths."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(lengths) - lengths)[run_ids]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)
