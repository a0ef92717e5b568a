"""Tests for the compression classifier's held-out accuracy, calibration and behaviour with few labels."""

import random
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from barloom.llm import compression_classifier, queries
from barloom.llm.compression_classifier import fit_compression_classifier
from barloom.reporting import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_table_rows,
    with_extra_columns,
    make_docs_df,
)


def spam(n_words: int, seed: int) -> str:
    """Generate synthetic low-quality text."""
    return prose(n_words, seed).upper().replace(" ", "!!! ")


def labelled(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples(spark):
    """Return document and label DataFrames with a 3:1 ratio of good to bad documents."""
    labels = [int(i % 4 > 0) for i in range(200)]
    texts = [
        (prose if quality else spam)(200, seed) for seed, quality in enumerate(labels)
    ]
    return documents(spark, texts), labelled(spark, enumerate(labels))


def test_held_out_scores_are_accurate_and_calibrated_without_label_leakage(
    spark, data_dir, tmp_path
):
    rows = collect_sorted_by_id(queries.quality_scores(spark, data_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [
        (label.quality, rows[label.doc_id])
        for label in read_table_rows(data_dir, "labels")
        if rows[label.doc_id].held_out
    ]
    assert np.mean([quality == row.predicted for quality, row in held_out]) > 0.93
    assert np.mean([(quality - row.score) ** 2 for quality, row in held_out]) < 0.05

    is_held_out = F.col("doc_id").isin([row.doc_id for _, row in held_out])
    flipped_quality = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    queries.read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_quality
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_by_id(queries.quality_scores(spark, str(tmp_path))) == rows


def test_scores_full_text_and_handles_edge_case_rows(spark, examples):
    classifier = fit_compression_classifier(*examples)
    rows = [
        (0, prose(300, 900)),
        (1, f"{prose(2_000, 900)} {spam(200_000, 901)}"),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    scored = collect_sorted_by_id(
        classifier.score(
            with_extra_columns(
                make_docs_df(spark, [*rows, (None, ""), (None, "")]), "score", "margin"
            )
        )
    )
    assert scored[0].score > 0.9 and scored[1].score < 0.1
    assert all(0 <= row.score <= 1 for row in scored)
    assert (
        len({(row.margin, row.score) for row in scored if not row.text}) == 1
        and scored[-1].margin == 0
    )


def reference_margin(text: str | None, bad_dict: bytes, good_dict: bytes) -> float:
    data = (text or "").encode()
    starts = [min(start, max(len(data) - 512, 0)) for start in range(0, len(data), 512)]

    def compressed_size(chunk: bytes, dictionary: bytes) -> int:
        flags = {"write_content_size": False, "write_dict_id": False}
        frame = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **flags
        ).compress(chunk)
        return min(len(frame) - zstandard.frame_header_size(frame) - 3, len(chunk))

    bytes_saved = sum(
        compressed_size(data[start : start + 512], bad_dict)
        - compressed_size(data[start : start + 512], good_dict)
        for start in starts
    )
    return bytes_saved / max(len(starts) * min(len(data), 512), 1)


def test_margins_and_scores_match_reference(spark, examples):
    classifier = fit_compression_classifier(*examples)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(n_words, 7)} {spam(300 - n_words, 8)}"
            for n_words in range(0, 300, 20)
        ),
    ]
    margins = np.array(
        [reference_margin(text, classifier.bad, classifier.good) for text in texts]
    )
    scored = collect_sorted_by_id(classifier.score(documents(spark, texts)))
    assert [row.margin for row in scored] == pytest.approx(margins)
    odds = np.exp(classifier.slope * margins + classifier.intercept)
    assert [row.score for row in scored] == pytest.approx(odds / (1 + odds))


def test_platt_scaling_fits_at_least_as_well_as_grid_search():
    rng = np.random.default_rng(1)
    labels = np.repeat([0, 1], [30, 70])
    margins = rng.normal(0.1 * labels, 0.05)
    targets = np.repeat([1 / 32, 71 / 72], [30, 70])

    def log_loss(slope: float, intercept: float) -> float:
        scores = 1 / (1 + np.exp(-slope * margins - intercept))
        return -np.sum(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    grid_losses = [
        log_loss(slope, intercept / 10)
        for slope in range(90)
        for intercept in range(-50, 20)
    ]
    assert log_loss(*compression_classifier._fit_platt_scaling(margins, labels)) <= min(
        grid_losses
    )


def test_dictionary_includes_text_from_late_in_long_documents(spark):
    markers = [random.Random(i).randbytes(8).hex() for i in range(3)]
    texts = [
        f"{prose(100_000, seed)} {f'{marker} ' * 400}{prose(9_000, 9)}"
        for seed, marker in enumerate(markers)
    ]
    docs_df = documents(spark, [*texts, spam(500, 1)])
    labels_df = labelled(spark, enumerate([1, 1, 1, 0]))
    classifier = fit_compression_classifier(docs_df, labels_df)
    assert all(marker.encode() in classifier.good for marker in markers)


def test_texts_longer_than_one_training_block_are_not_truncated(spark, monkeypatch):
    monkeypatch.setattr(compression_classifier, "TRAINING_BLOCK_BYTES", 2**18)
    suffixes = [spam(30_000, 2), prose(30_000, 2)[::-1]]
    docs_df = documents(spark, [f"{prose(100_000, 1)} {suffix}" for suffix in suffixes])
    classifier = fit_compression_classifier(docs_df, labelled(spark, enumerate([0, 1])))
    bad_margin, good_margin = (
        reference_margin(text, classifier.bad, classifier.good)
        for text in (spam(300, 3), prose(300, 3)[::-1])
    )
    assert bad_margin < -0.05 and good_margin > 0.05


def test_capped_sample_is_reweighted_to_class_priors(spark):
    docs_df = documents(spark, ["the same text"] * 400)
    labels_df = labelled(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    )
    classifier = fit_compression_classifier(docs_df, labels_df, max_rows_per_class=20)
    assert classifier.score(docs_df).first().score == pytest.approx(0.75)


def test_ignores_duplicate_null_invalid_and_unmatched_labels(spark, examples):
    docs_df, labels_df = examples
    noisy_labels_df = labels_df.union(labels_df).union(
        labelled(spark, [(None, 1), (3, None), (4, 7), (999, 0)])
    )
    assert fit_compression_classifier(
        with_extra_columns(docs_df.union(docs_df), "quality"),
        with_extra_columns(noisy_labels_df, "text"),
    ) == (fit_compression_classifier(docs_df, labels_df))


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 1 / 2),
        ([(0, 1), (1, 1)], 3 / 4),
        ([(0, 0)], 1 / 3),
        ([(0, 0), (1, 1)], 1 / 2),
    ],
)
def test_falls_back_to_smoothed_prior_with_few_labels(spark, labels, score):
    docs_df = documents(spark, [None, "", "some text"])
    scored_df = fit_compression_classifier(docs_df, labelled(spark, labels)).score(
        docs_df
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    assert (
        fit_compression_classifier(docs_df, labelled(spark, [(0, 1)]))
        .score(docs_df)
        .collect()
        == []
    )
