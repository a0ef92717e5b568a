"""Tests for text statistics and quality verdicts based on compression ratio bands."""

import base64
import inspect
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.llm import batches, queries
from barloom.llm.band_fit import fit_bands
from barloom.llm.compression import chunks
from barloom.llm.quality_rules import QualityRules, drop_low_quality, judge_quality
from barloom.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
    read_table_rows,
    with_extra_columns,
    make_docs_df,
    split_words,
)


def reference_text_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def noise(n_words: int) -> str:
    """Generate space-separated words of random base64 data."""
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def verdicts(*texts: str, rules: QualityRules = QualityRules()) -> list[str]:
    return list(rules.judge(pa.array(texts))["verdict"])


@settings(deadline=None)
@given(st.lists(st.text("ab É#\n\r\x0b\u00a0😀", max_size=40), min_size=1, max_size=5))
def test_text_statistics_match_reference(texts):
    assert list(zip(*compute_text_statistics(pa.array(texts)).values())) == [
        reference_text_counts(text) for text in texts
    ]


def test_quality_query_computes_statistics_and_keeps_high_quality_documents(
    spark, data_dir
):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, data_dir))
    input_rows = read_table_rows(data_dir, "documents")
    assert [row[1:6] for row in rows] == [
        reference_text_counts(document.text) for document in input_rows
    ]
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    high_quality_ids = {
        label.doc_id
        for label in read_table_rows(data_dir, "labels")
        if label.quality == 1
    }
    assert all(
        row.kept != row.base_failed for row in rows if row.doc_id in high_quality_ids
    )
    low_quality_ids = {
        label.doc_id
        for label in read_table_rows(data_dir, "labels")
        if label.quality == 0
    }
    assert (
        np.mean(
            [
                row.kept
                for row in rows
                if row.doc_id in low_quality_ids
                and not row.base_failed
                and row.n_words > 300
            ]
        )
        < 0.5
    )


def reference_compression_result(text: str, rules: QualityRules) -> tuple:
    def compare_to_band(data: bytes, bands) -> tuple[float, int]:
        frame = zstandard.ZstdCompressor(3, write_content_size=False).compress(data)
        ratio = min(
            len(frame) - zstandard.frame_header_size(frame) - 3, len(data)
        ) / len(data)
        prev_band = max([bands[0], *(band for band in bands if band[0] <= len(data))])
        next_band = min(band for band in bands if band[0] > len(data))
        fraction = (
            math.log(len(data) / prev_band[0], next_band[0] / prev_band[0])
            if next_band != prev_band
            else 0
        )
        min_ratio, max_ratio = (
            a + fraction * (b - a) for a, b in zip(prev_band[1:], next_band[1:])
        )
        return ratio, (ratio > max_ratio) - (ratio < min_ratio)

    data = text.encode()
    ratio, text_comparison = compare_to_band(
        data, rules.measured.get(round(len(data) / len(text)), rules.bands)
    )
    starts = [
        min(start, max(len(data) - 1_024, 0)) for start in range(0, len(data), 1_024)
    ]
    chunk_comparisons = [
        compare_to_band(data[start : start + 1_024], rules.bands)[1] for start in starts
    ]
    n_low = chunk_comparisons.count(-1)
    n_high = chunk_comparisons.count(1)
    chunk_verdict = (
        "ok"
        if n_low + n_high <= 0.3 * len(chunk_comparisons)
        else "repetitive_chunks" if n_low >= n_high else "incompressible_chunks"
    )
    return (
        {-1: "repetitive", 0: chunk_verdict, 1: "incompressible"}[text_comparison],
        ratio,
        len(chunk_comparisons),
        n_low,
        n_high,
    )


def menu(n_words: int, seed: int) -> str:
    """Generate synthetic navigation boilerplate: ordinary words padded with separators."""
    return prose(n_words, seed).replace(" ", " ||| ")


def to_cyrillic(text: str) -> str:
    return text.translate(
        {code_point: code_point + 0x3CF for code_point in range(ord("a"), ord("z") + 1)}
    )


@pytest.fixture(scope="module")
def mostly_prose() -> list[str]:
    texts = [prose(int(100 * 1.006**seed), seed) for seed in range(600)]
    return [
        *texts,
        *(menu(200 + 9 * seed, seed) for seed in range(40)),
        *EDGE_CASE_TEXTS,
    ]


def test_compression_ratios_chunk_counts_and_verdicts_match_reference(
    spark, mostly_prose
):
    rules = fit_bands(documents(spark, mostly_prose))
    rng = random.Random(2)
    text_factories = [
        prose,
        prose,
        menu,
        lambda n, seed: noise(n // 3),
        lambda n, seed: "buy now " * n,
    ]
    texts = [
        " ".join(
            make_text(rng.randrange(3, 900), seed)
            for make_text in rng.choices(text_factories, k=seed % 3 + 1)
        )
        for seed in range(200)
    ]
    rows = collect_sorted_by_id(
        judge_quality(documents(spark, [*texts, to_cyrillic(texts[0])]), rules)
    )
    assert [row[-5:] for row in rows] == [
        reference_compression_result(row.text, rules) for row in rows
    ]
    assert len({row.verdict for row in rows}) == 5


def test_fitted_bands_reject_boilerplate_but_accept_unseen_scripts_and_lengths(
    spark, mostly_prose
):
    rules = fit_bands(documents(spark, mostly_prose))
    assert verdicts(menu(600, 1_000)) + verdicts(menu(600, 1_000), rules=rules) == [
        "ok",
        "repetitive",
    ]
    unseen_texts = [
        *(prose(60 * seed, 1_000 + seed) for seed in range(1, 99)),
        to_cyrillic(prose(600, 1)),
        prose(200_000, 1),
    ]
    assert set(
        verdicts(
            *unseen_texts,
            inspect.getdoc(fit_bands),
            inspect.getdoc(judge_quality),
            rules=rules,
        )
    ) == {"ok"}


def test_fitted_bands_are_robust_to_duplicates_and_row_order(spark, mostly_prose):
    rules = fit_bands(documents(spark, mostly_prose))
    boilerplate = mostly_prose[620]
    assert (
        fit_bands(documents(spark, [*mostly_prose[::-1], *[boilerplate] * 500]))
        == rules
    )
    near_duplicate_rules = fit_bands(
        documents(spark, [*mostly_prose, *(f"{boilerplate} {i}" for i in range(500))])
    )
    np.testing.assert_allclose(
        near_duplicate_rules.measured[1], rules.measured[1], atol=0.02
    )
    assert fit_bands(documents(spark, [])) == QualityRules()


@pytest.mark.parametrize("n_words", [50, 200, 2_000, 200_000])
def test_only_prose_is_within_compression_band_for_its_length(n_words):
    templated_text = " ".join(f"catalogue-entry-number-{i}" for i in range(n_words))
    assert verdicts(prose(n_words, 1), templated_text, noise(n_words)) == [
        "ok",
        "repetitive",
        "incompressible",
    ]


def test_real_prose_is_accepted():
    assert (
        verdicts(
            inspect.getdoc(judge_quality),
            inspect.getdoc(random),
            inspect.getdoc(inspect),
        )
        == ["ok"] * 3
    )


def test_chunk_ratios_detect_anomalies_missed_by_document_ratio():
    partly_repetitive = prose(2_000, 1) + " buy now" * 1_000
    partly_encoded = f"{prose(3_000, 1)} {noise(500)}"
    assert verdicts(partly_repetitive, partly_encoded) == [
        "repetitive_chunks",
        "incompressible_chunks",
    ]
    assert verdicts(
        partly_repetitive, partly_encoded, rules=QualityRules(max_odd_chunk_percent=60)
    ) == ["ok", "ok"]


def test_chunks_have_equal_size_and_cover_entire_input():
    assert [chunks(data, 3) for data in (b"", b"ab", b"abcdef", b"abcdefg")] == [
        [],
        [b"ab"],
        [b"abc", b"def"],
        [b"abc", b"def", b"efg"],
    ]


def test_base_rules_accept_values_exactly_at_thresholds():
    unique_words = [f"w{i}" for i in range(50)]
    half_repeated = unique_words[:25] * 2 + [f"u{i}" for i in range(50)]
    texts = [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words,
            half_repeated,
            half_repeated[:-1],
        )
    ]
    assert list(QualityRules().judge(pa.array(texts))["base_failed"]) == [
        True,
        False,
        False,
        True,
    ]


def test_edge_case_and_long_texts_are_fully_counted_across_batch_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 16)
    texts = [*EDGE_CASE_TEXTS, prose(400_000, 1), *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(judge_quality(documents(spark, texts)).drop("text"))
    assert [row[1:6] for row in rows] == [reference_text_counts(text) for text in texts]
    assert [row.doc_id for row in rows if row.kept] == [len(EDGE_CASE_TEXTS)]
    assert [(row.verdict, row.compression_ratio) for row in rows[:2]] == [
        ("empty", None)
    ] * 2


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    corrupt_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a \xff\xfe b").cast("string").alias("text")
    )
    assert judge_quality(corrupt_df).select("n_words", "word_chars").first() == (3, 4)


def test_filter_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    valid_text = prose(100, 1)
    docs = with_extra_columns(
        make_docs_df(
            spark,
            [
                (1, valid_text),
                (1, valid_text),
                (None, valid_text),
                (2, None),
                (3, "spam " * 99),
            ],
        ),
        "kept",
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.kept) for row in collect_sorted_by_id(filtered_df)] == [
        (1, "kept"),
        (1, "kept"),
        (None, "kept"),
    ]
    assert [row.kept for row in collect_sorted_by_id(judge_quality(docs))] == [
        True,
        True,
        False,
        False,
        True,
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert (
        judge_quality(documents(spark, [])).collect()
        == drop_low_quality(documents(spark, [])).collect()
        == []
    )


def test_quality_query_runs_udf_once_without_shuffle_and_pushes_down_filters(
    spark, data_dir
):
    plan = get_physical_plan(
        queries.quality_verdicts(spark, data_dir).where("kept AND doc_id > 5")
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "GreaterThan(doc_id,5)" in plan
    )
