"""Tests that token counts from spliced chunks match tokenizing each full text directly."""

import base64
import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers

from barloom.llm import queries, token_counts
from barloom.llm.encoders import load_encoder
from barloom.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_table_rows,
    with_extra_columns,
    make_docs_df,
)

# Synthetic fragments that tokenizers merge, normalise or treat specially.
FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "'ll",
    "the",
    "é",
    "İ",
    "😀",
    "𒀀",
    "漢字",
    "▁",
    "<s>",
    "<|endoftext|>",
    "12345",
    "--",
]
# Pre-tokenization regex for the tiktoken rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKENIZER_FILES = [
    "piece_bpe_32k.model",
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "byte_bpe_multi_50k.tiktoken",
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(path: str, texts) -> list[int]:
    if path.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return [
            len(tokenizer.encode(text or "", add_special_tokens=False).ids)
            for text in texts
        ]
    if path.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "whole",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return [len(encoding.encode_ordinary(text or "")) for text in texts]
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    return [len(processor.encode(text or "")) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_spliced_token_counts_match_full_text_counts(spark, name):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(3_000, 1),
        "é" * 300,
        "x" * 400,
        "x" * 401,
        " " * 3_001,
        "b" + "a" * 5_000,
    ]
    texts += [
        "".join(rng.choices("ACGT", k=4_000)),
        f"{prose(99, 2)} {'=' * 2_345} {prose(400, 3)}",
    ]
    for repeat_counts in ([1], [1, 1, 1, 2, 7, 150]):
        texts += [
            "".join(
                rng.choice(FRAGMENTS) * rng.choice(repeat_counts)
                for _ in range(rng.randrange(900))
            )
            for _ in range(15)
        ]
    encoder = load_encoder(
        get_tokenizer_path(name),
        PRETOKENIZER_PATTERN if name.endswith(".tiktoken") else None,
    )
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, texts), encoder, 400, 128)
    )
    assert encoder.can_splice()
    assert [row.n_tokens for row in rows] == reference_token_counts(
        get_tokenizer_path(name), texts
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_reencodes_only_chunks_adjacent_to_failed_overlap(spark, monkeypatch):
    spans_per_pass = []
    original_encode = token_counts._encode

    def encode_spy(texts, chunks, encoder):
        spans_per_pass.append(
            sorted((chunk.start, chunk.end) for chunk in chunks.collect())
        )
        return original_encode(texts, chunks, encoder)

    monkeypatch.setattr(token_counts, "_encode", encode_spy)
    text = prose(9_000, 1)[:14_900] + "=" * 500 + prose(9_000, 2)[:24_600]
    path = get_tokenizer_path("byte_bpe_50k.json")
    counts_df = count_tokens(documents(spark, [text]), load_encoder(path), 5_000, 200)
    assert [counts_df.first().n_tokens] == reference_token_counts(path, [text])
    assert len(spans_per_pass[0]) == 8 and spans_per_pass[1:] == [
        [(10_000, 16_800), (13_400, 20_200)]
    ]


def test_rank_file_encoder_handles_whitespace_run_too_long_for_tiktoken():
    text = f"Before{' ' * 1_200_000}and after."
    encoder = load_encoder(
        get_tokenizer_path("byte_bpe_50k.tiktoken"), PRETOKENIZER_PATTERN
    )
    expected = reference_token_counts(get_tokenizer_path("byte_bpe_50k.json"), [text])
    assert encoder.count([text]) == [encoder.units(text).n_tokens] == expected


def test_handles_null_ids_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = prose(300_000, 1)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, "short"),
        (2, "short"),
        (3, None),
        (None, long_text[5:]),
    ]
    docs = with_extra_columns(
        make_docs_df(spark, rows), "n_tokens", "text_no", "start", "N_BYTES"
    )
    counts_df = count_tokens(docs, load_encoder(get_tokenizer_path()))
    assert counts_df.columns == [
        "doc_id",
        "text",
        "odd.name",
        "text_no",
        "start",
        "n_bytes",
        "n_tokens",
    ]
    expected = zip(
        rows, reference_token_counts(get_tokenizer_path(), [text for _, text in rows])
    )
    assert [
        (row[:2], row.text_no, row.n_tokens) for row in collect_sorted_by_id(counts_df)
    ] == [(row, "text_no", count) for row, count in expected]


def test_token_counts_query_matches_reference_for_all_documents(spark, data_dir):
    rows = collect_sorted_by_id(queries.token_counts(spark, data_dir))
    input_rows = read_table_rows(data_dir, "documents")
    expected_counts = reference_token_counts(
        get_tokenizer_path(), [document.text for document in input_rows]
    )
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (count, count > 4_096) for count in expected_counts
    ]
    assert any(row.over_limit for row in rows)


def test_unigram_model_counts_long_texts_without_splicing(spark, tmp_path, monkeypatch):
    # Protobuf merges repeated occurrences of a message field, so appending these bytes sets the model type to unigram.
    unigram_override = b"\x12\x02\x18\x01"
    (tmp_path / "unigram.model").write_bytes(
        Path(get_tokenizer_path()).read_bytes() + unigram_override
    )
    monkeypatch.delattr(token_counts, "_spliced_counts")
    texts = [*EDGE_CASE_TEXTS, prose(3_000, 1)]
    path = f"{tmp_path}/unigram.model"
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, texts), load_encoder(path), 400, 128)
    )
    assert [row.n_tokens for row in rows] == reference_token_counts(path, texts)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    encoder = load_encoder(get_tokenizer_path())
    assert count_tokens(documents(spark, []), encoder).collect() == []
    with pytest.raises(ValueError, match="overlap_chars"):
        count_tokens(documents(spark, []), encoder, 100, 101)
    with pytest.raises(ValueError, match="neither"):
        load_encoder("vocabulary.txt")
    with pytest.raises(ValueError, match="needs a pattern"):
        load_encoder(get_tokenizer_path("byte_bpe_50k.tiktoken"))
