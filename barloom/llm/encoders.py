"""Load tokenizer files as encoders that count tokens and find where overlapping encodings can be spliced.

Two overlapping chunks can be spliced at the start of a *unit* that appears in both at the same offsets:

* For SentencePiece BPE, a unit is a token. A token sequence is the encoding of its text if and only if every adjacent
  pair encodes to itself (Berglund and van der Merwe, NCMA 2023). After splicing at a shared token, every adjacent pair
  comes from one of the two encodings, so the spliced sequence is the encoding of the full text.
* For a ``tokenizers`` or tiktoken file, a unit is a pre-token, which the model encodes independently. Pre-tokenizers
  scan from left to right, so two scans that start a pre-token at the same offset agree from there on.

A SentencePiece unigram model scores whole segmentations, so a shared token does not guarantee a valid splice.
"""

import base64
import functools
from abc import ABC, abstractmethod
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex
import sentencepiece
import tiktoken
import tokenizers

# Normalisers and patterns use a few characters of context, so units this close to a chunk boundary are unreliable.
EDGE_CHARS = 32

# tiktoken's regex engine overflows its stack on a pre-token of about twice this length.
_MAX_MATCH_CHARS = 2**19


class EncodingUnits(NamedTuple):
    """The units of an encoding: their offsets in code points, and the number of tokens before each."""

    n_tokens: int
    starts: np.ndarray
    ends: np.ndarray
    tokens_before: np.ndarray


class Encoder(ABC):
    """A tokenizer that adds no special tokens, truncation or padding. It is pickled as the bytes of its model file."""

    edge_chars = EDGE_CHARS

    def __init__(self, model: bytes, *settings: str):
        self._arguments = model, *settings

    def __reduce__(self) -> tuple:
        return type(self), self._arguments

    def can_splice(self) -> bool:
        """Return whether a unit shared by two chunks is guaranteed to be a unit of the full text."""
        return True

    @abstractmethod
    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""

    @abstractmethod
    def units(self, text: str) -> EncodingUnits:
        """Encode ``text`` and return its units with their offsets."""


class SentencePieceEncoder(Encoder):
    def __init__(self, model: bytes):
        super().__init__(model)
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def can_splice(self) -> bool:
        """Return False for a unigram model, the only model type that supports n-best encoding."""
        try:
            return not self._processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return True

    def count(self, texts: list[str]) -> list[int]:
        return [
            len(ids) for ids in self._processor.encode_as_numpy(texts, num_threads=1)
        ]

    def units(self, text: str) -> EncodingUnits:
        offsets = _as_offsets(self._processor.encode_as_offset_mapping(text)["offsets"])
        return EncodingUnits(len(offsets), *offsets.T, np.arange(len(offsets)))


class TokenizersEncoder(Encoder):
    def __init__(self, model: bytes):
        super().__init__(model)
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode = functools.partial(
            self._tokenizer.encode, add_special_tokens=False
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.edge_chars = EDGE_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, texts: list[str]) -> list[int]:
        return [len(self._encode(text)) for text in texts]

    def units(self, text: str) -> EncodingUnits:
        encoding = self._encode(text)
        offsets = _as_offsets(encoding.offsets)
        word_ids = np.array(encoding.word_ids, np.int64)
        first_tokens = np.flatnonzero(np.diff(word_ids, prepend=-1))
        last_tokens = np.flatnonzero(np.diff(word_ids, append=-1))
        return EncodingUnits(
            len(offsets),
            offsets[first_tokens, 0],
            offsets[last_tokens, 1],
            first_tokens,
        )


class TiktokenEncoder(Encoder):
    def __init__(self, model: bytes, pattern: str):
        super().__init__(model, pattern)
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, model.strip().splitlines())
        }
        self._with_pattern = functools.partial(
            tiktoken.Encoding, "ranks", mergeable_ranks=ranks, special_tokens={}
        )
        self._encoding = self._with_pattern(pat_str=pattern)
        self._pre_token = regex.compile(pattern)

    def count(self, texts: list[str]) -> list[int]:
        return [len(self._tokens(text)) for text in texts]

    def units(self, text: str) -> EncodingUnits:
        """Recompute the pre-tokens, which tiktoken doesn't expose, and keep those aligned with token boundaries."""
        tokens = self._encoding.decode_tokens_bytes(self._tokens(text))
        token_starts = np.cumsum([0, *map(len, tokens)])
        is_continuation = np.frombuffer(f"{text}\0".encode(), np.uint8) >> 6 == 0b10
        offsets = _as_offsets(
            [match.span() for match in self._pre_token.finditer(text)]
        )
        byte_offsets = np.flatnonzero(~is_continuation)[offsets]
        is_aligned = np.isin(byte_offsets, token_starts).all(axis=1)
        return EncodingUnits(
            len(tokens),
            *offsets[is_aligned].T,
            token_starts.searchsorted(byte_offsets[is_aligned, 0]),
        )

    def _tokens(self, text: str) -> list[int]:
        pre_tokens = (
            [match[0] for match in self._pre_token.finditer(text)]
            if len(text) > _MAX_MATCH_CHARS
            else []
        )
        if all(len(pre_token) <= _MAX_MATCH_CHARS for pre_token in pre_tokens):
            return self._encoding.encode_ordinary(text)
        no_split_encoding = self._with_pattern(pat_str="(?s).+")
        return [
            token
            for pre_token in pre_tokens
            for token in no_split_encoding.encode_ordinary(pre_token)
        ]


def load_encoder(path: str | Path, pattern: str | None = None) -> Encoder:
    """Load an encoder from a SentencePiece ``.model``, ``tokenizers`` ``.json`` or ``.tiktoken`` file.

    A ``.tiktoken`` file holds only ranks, so it requires a pre-tokenization ``pattern``. Executors don't need the file.
    """
    path = Path(path)
    if (path.suffix == ".tiktoken") != (pattern is not None):
        raise ValueError(
            f"a .tiktoken file needs a pattern, and no other takes one: {path}"
        )
    match path.suffix:
        case ".model":
            return SentencePieceEncoder(path.read_bytes())
        case ".json":
            return TokenizersEncoder(path.read_bytes())
        case ".tiktoken":
            return TiktokenEncoder(path.read_bytes(), pattern)
    raise ValueError(f"{path} is neither a .model, a .json nor a .tiktoken file")


def _as_offsets(pairs: list[tuple[int, int]]) -> np.ndarray:
    return np.array(pairs, np.int64).reshape(-1, 2)
