"""Tests for language identification: word-to-n-gram backoff against a reference, and held-out accuracy."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.language_id import (
    MAX_BROADCAST_ENTRIES,
    fit_language_profiles,
    identify_languages,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    read_table_rows,
    with_extra_columns,
    make_docs_df,
)

SENTENCES = [
    ("the children are walking through the garden and singing, in the morning", "en"),
    ("Die Kinder gehen durch den Garten und singen in der Dämmerung", "de"),
    ("les enfants se promènent dans le jardin et chantent doucement", "fr"),
]


def make_training_df(spark, samples):
    return make_docs_df(
        spark,
        [(doc_id, *sample) for doc_id, sample in enumerate(samples)],
        ", lang string",
    )


def features(word: str, order: int) -> list[str]:
    """Return the word's character n-grams of length ``order``, or the word itself if ``order`` is 0."""
    ngrams = [
        f" {word} "[start : start + order] for start in range(len(word) + 3 - order)
    ]
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def reference_posterior(text: str, samples) -> tuple[str, float]:
    languages = sorted({language for _, language in samples})
    counts = defaultdict(Counter)
    for sentence, language in samples:
        for order in range(5):
            counts[order, language].update(
                ngram
                for word in re.findall(r"\w+", sentence.lower())
                for ngram in features(word, order)
            )
    log_scores = np.zeros(len(languages))
    for word in re.findall(r"\w+", text.lower()):
        for order in (0, 4, 3, 2, 1):
            freq_tables = [counts[order, language] for language in languages]
            unseen_prob = (
                min(min(freqs.values()) / freqs.total() for freqs in freq_tables) / 2
            )
            if known_ngrams := [
                ngram
                for ngram in features(word, order)
                if any(ngram in freqs for freqs in freq_tables)
            ]:
                log_scores += np.mean(
                    [
                        [
                            math.log(freqs[ngram] / freqs.total() or unseen_prob)
                            for freqs in freq_tables
                        ]
                        for ngram in known_ngrams
                    ],
                    axis=0,
                )
                break
    return (
        languages[log_scores.argmax()],
        1 / np.exp(log_scores - log_scores.max()).sum(),
    )


def collect_predictions(docs_df, profiles) -> list[tuple[str, float]]:
    return [
        (row.lang_pred, row.score)
        for row in collect_sorted_by_id(identify_languages(docs_df, profiles))
    ]


@pytest.fixture(
    scope="module",
    params=[MAX_BROADCAST_ENTRIES, 150],
    ids=["broadcast", "partly joined"],
)
def profiles(request, spark):
    return fit_language_profiles(
        make_training_df(spark, SENTENCES), max_broadcast_entries=request.param
    )


def test_scores_match_reference_backoff(spark, profiles):
    rng = random.Random(1)
    words = (
        "in the garden Kinder jardin talking Wanderung lentement ä zzq ng hx".split()
    )
    texts = [" ".join(rng.choices(words, k=rng.randint(2, 4))) for _ in range(60)]
    for prediction, text in zip(
        collect_predictions(documents(spark, texts), profiles), texts, strict=True
    ):
        assert prediction == pytest.approx(reference_posterior(text, SENTENCES)), text


def test_unseen_words_fall_back_to_character_ngrams(spark, profiles):
    predictions = collect_predictions(
        documents(spark, ["talking", "Wanderung", "lentement", "zäz"]), profiles
    )
    assert [language for language, _ in predictions] == ["en", "de", "fr", "de"]


def test_held_out_predictions_are_accurate(spark, data_dir):
    rows = collect_sorted_by_id(queries.language_predictions(spark, data_dir))
    doc_rows = read_table_rows(data_dir, "documents")
    assert (
        np.mean(
            [
                row.lang_pred == document.lang
                for row, document in zip(rows, doc_rows)
                if row.held_out
            ]
        )
        > 0.97
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows(spark, profiles):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 😀 \u0301"),
        (3, "привет"),
        (4, "the " * 2_000 + "und " * 300_000),
    ]
    docs_df = with_extra_columns(
        make_docs_df(spark, [*rows, (5, "e" * 100_000), (None, "les"), (None, "les")]),
        "score",
        "lang_pred",
    )
    predictions = collect_predictions(docs_df, profiles)
    assert predictions[:5] == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("de", 1 / 3),
        ("de", 1),
    ]
    assert predictions[-1] == predictions[-2] and predictions[-1][0] == "fr"


def test_profiles_respect_broadcast_limit_and_ignore_invalid_rows(spark):
    samples = [
        (" ".join([sentence.split()[1]] * 9 + [sentence]), language)
        for sentence, language in SENTENCES
    ]
    docs_df = with_extra_columns(
        make_training_df(
            spark, [*samples, (None, "es"), ("123", "it"), ("words", None)]
        ),
        "key",
        "count",
    )
    capped_profiles = fit_language_profiles(docs_df, max_broadcast_entries=150)
    assert (
        capped_profiles.languages == ["de", "en", "fr"]
        and 0 < len(capped_profiles.common.keys) <= 150
    )
    assert [
        language
        for language, _ in collect_predictions(
            documents(spark, ["child", "Kind", "enfant"]), capped_profiles
        )
    ] == ["en", "de", "fr"]


def test_singleton_words_determine_prediction_without_broadcast(spark, many_partitions):
    samples = [("abab baba ababa", "xx"), ("cdcd dcdc babab", "yy")]
    joined_profiles = fit_language_profiles(
        make_training_df(spark, samples), max_broadcast_entries=0
    )
    texts = ["babab", "babab babab abab", "bababa", "dq", *["cdcdc"] * 20]
    predictions = collect_predictions(
        with_extra_columns(documents(spark, texts), "gains", "key", "row"),
        joined_profiles,
    )
    assert len(joined_profiles.common.keys) == 0 and [
        language for language, _ in predictions[:3]
    ] == ["yy", "yy", "xx"]
    assert predictions == [
        pytest.approx(reference_posterior(text, samples)) for text in texts
    ]


def test_handles_empty_inputs(spark, profiles):
    assert collect_predictions(documents(spark, []), profiles) == []
    assert collect_predictions(
        documents(spark, ["text"]), fit_language_profiles(make_training_df(spark, []))
    ) == [("und", 0)]
