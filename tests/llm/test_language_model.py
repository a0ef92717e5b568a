"""Tests for Bloom filter error bounds, and for language model scores against exact n-gram counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import batches, bloom, language_model, queries, shard_packets
from barloom.llm.bloom import build_filter, probe_levels
from barloom.llm.language_model import fit_language_model, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_ascii,
    prose,
    read_table_rows,
    with_extra_columns,
    make_docs_df,
    split_words,
)

END = ""


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), END]


def ngrams_by_token(text: str | None, order: int) -> list[list[tuple[str, ...]]]:
    """Return the n-grams ending at each token, shortest first."""
    padded = [END, *tokenize(text)]
    return [
        [tuple(padded[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in range(2, len(padded) + 1)
    ]


def reference_scores(
    texts, train_texts, order: int
) -> list[tuple[int, int, float, float]]:
    """Return the expected ``score_texts`` output, assuming no Bloom filter false positives."""
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in ngrams_by_token(text, order)
        for ngram in ngrams
    )
    denominator = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def quantised_count(ngram: tuple[str, ...]) -> float:
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return lower_bound and (lower_bound + 2 * lower_bound - 1) / 2

    def interpolated_probability(
        unigram: tuple[str], *higher_order_ngrams: tuple[str, ...]
    ) -> float:
        smoothed = (quantised_count(unigram) + 1) / denominator
        for ngram in higher_order_ngrams:
            if counts[ngram[:-1]]:
                smoothed = (
                    quantised_count(ngram) / quantised_count(ngram[:-1]) + smoothed
                ) / 2
        return smoothed

    def compute_scores(text: str | None) -> tuple[int, int, float, float]:
        token_counts = [counts[token,] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        model_score = sum(
            math.log10(interpolated_probability(*ngrams))
            for ngrams in ngrams_by_token(text, order)
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram_score,
            model_score,
        )

    return [compute_scores(text) for text in texts]


def test_bloom_levels_are_never_underestimated_and_rarely_overestimated():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.concatenate([rng.zipf(1.8, 20_000), np.zeros(20_000, np.int64)])
    bloom_filter = build_filter(keys[:20_000], counts[:20_000])
    levels = probe_levels(
        bloom_filter,
        np.array([0, len(bloom_filter)]),
        np.zeros(len(keys), np.int64),
        keys,
    )
    errors = levels - np.array([int(count).bit_length() for count in counts])
    assert (
        errors.min() == 0
        and np.mean(errors > 0) < 0.015
        and np.mean(errors > 1) < 0.001
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_with_oversized_filter_match_exact_quantised_counts(
    spark, monkeypatch, order
):
    monkeypatch.setattr(bloom, "BITS_PER_ENTRY", 4_096)
    monkeypatch.setattr(shard_packets, "MIN_GROUPS", 256 // order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(prose(150, seed) for seed in range(20)),
        prose(150, 0),
    ]
    texts = [*train_texts, *(prose(100, seed) for seed in range(30, 35))]
    rows = collect_sorted_by_id(
        score_texts(
            documents(spark, texts),
            fit_language_model(documents(spark, train_texts), order),
        )
    )
    np.testing.assert_allclose(
        [row[1:] for row in rows],
        reference_scores(texts, train_texts, order),
        rtol=1e-9,
    )


def test_query_returns_exact_baselines_and_scores_within_tolerance(spark, data_dir):
    rows = collect_sorted_by_id(queries.language_model_scores(spark, data_dir))
    texts = [document.text for document in read_table_rows(data_dir, "documents")]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    train_texts = [
        text for text, row in zip(texts, rows, strict=True) if not row.held_out
    ]
    expected = np.array(reference_scores(texts, train_texts, language_model.ORDER))
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize(text)) for text in train_texts)
    }
    np.testing.assert_allclose(
        [(row.n_tokens, row.n_known, row.base_score) for row in rows],
        expected[:, :3],
        rtol=1e-9,
    )
    assert sum(row.score for row in rows) == pytest.approx(
        expected[:, 3].sum(), rel=0.005
    )


def test_packet_overhead_stays_bounded_as_shard_count_grows():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 1_200_000, np.uint64))
    few_shard_packets, many_shard_packets = (
        pa.table(shard_packets.ShardGroups(n_shards).pack(keys))
        for n_shards in (256, 100_000)
    )
    assert (
        len(many_shard_packets) < len(keys) / 90
        and many_shard_packets.nbytes < 1.15 * few_shard_packets.nbytes
    )


@pytest.mark.parametrize("min_groups", [256, 50])
def test_sharded_probing_and_joined_counts_match_broadcast_result(
    spark, monkeypatch, many_partitions, min_groups
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(language_model, "_BUNDLE_BYTES", 5_000)
    monkeypatch.setattr(shard_packets, "MIN_GROUPS", min_groups)
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 64)
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, *(prose(150, seed) for seed in range(40))]
    )
    model = fit_language_model(docs_df.where("doc_id < 9"), order=3)
    assert model.filters.count() < model.n_shards
    sharded_df = score_texts(docs_df, model, max_broadcast_bytes=0, max_common_words=5)
    np.testing.assert_allclose(
        collect_sorted_by_id(sharded_df),
        collect_sorted_by_id(score_texts(docs_df, model)),
        rtol=1e-12,
    )


def test_word_order_affects_model_score_but_not_unigram_baseline(spark):
    rng = random.Random(1)
    phrases = [prose(6, seed) for seed in range(30)]
    *train_texts, ordered_text = (
        " ".join(rng.choices(phrases, k=20)) for _ in range(40)
    )
    shuffled_text = " ".join(rng.sample(ordered_text.split(), 120))
    model = fit_language_model(documents(spark, train_texts))
    in_order, out_of_order = collect_sorted_by_id(
        score_texts(documents(spark, [ordered_text, shuffled_text]), model)
    )
    assert in_order.unigram_score == pytest.approx(out_of_order.unigram_score)
    assert (
        in_order.score > in_order.unigram_score + 50
        and in_order.score > out_of_order.score + 50
    )


def test_scores_duplicate_rows_null_ids_and_long_texts(spark):
    rows = [(1, "a b"), (1, "a b"), (2, prose(400_000, 1)), (None, "a b")]
    docs_df = with_extra_columns(
        make_docs_df(spark, rows), "score", "row", "word", "shard"
    )
    scored = collect_sorted_by_id(
        score_texts(docs_df, fit_language_model(docs_df), max_common_words=100)
    )
    assert [(row.doc_id, row.n_tokens, row.n_known) for row in scored] == [
        (1, 3, 3),
        (1, 3, 3),
        (2, 400_001, 400_001),
        (None, 3, 3),
    ]
    assert scored[0].score == scored[1].score == scored[3].score


def test_handles_empty_inputs_and_rejects_invalid_order(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, ["a b", None])
    assert collect_sorted_by_id(score_texts(docs_df, fit_language_model(empty_df))) == [
        (0, 3, 0, 0, 0),
        (1, 1, 0, 0, 0),
    ]
    assert score_texts(empty_df, fit_language_model(docs_df)).collect() == []
    with pytest.raises(ValueError, match="order"):
        fit_language_model(docs_df, order=0)
