"""Tests comparing pigeonhole matching with a full dynamic-programming edit-distance table."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm import decontamination, queries
from barloom.llm.decontamination import drop_contaminated, find_leaks
from barloom.llm.edit_distance import find_closest_substring, find_substring_start
from barloom.reporting import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
    read_table_rows,
    with_extra_columns,
    make_docs_df,
)

# Synthetic benchmark question.
QUESTION = "Which of the seven bridges of Valdora was rebuilt twice after the great flood of 1871?"


def substring_edit_distances(pattern, text, start_anywhere=True) -> list[int]:
    """Return the minimum edit distance from ``pattern`` to a substring ending at each position of ``text``."""
    row = [0 if start_anywhere else end for end in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def benchmark(spark, texts):
    return create_small_df(spark, enumerate(texts), "item_id long, text string")


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        n_deleted, n_inserted = rng.choice([(1, 0), (0, 1), (1, 1)])
        words[position : position + n_deleted] = ["changed"] * n_inserted
    return words


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    distances = substring_edit_distances(pattern, text)
    distance, end = find_closest_substring(pattern, text)
    assert (distance, end) == (min(distances), distances.index(min(distances)))
    assert (
        substring_edit_distances(
            pattern,
            text[find_substring_start(pattern, text, end) : end],
            start_anywhere=False,
        )[-1]
        == distance
    )


@pytest.mark.parametrize(
    "error_percent, max_block_bytes", [(20, 10**6), (0, 10**6), (45, 10**6), (20, 400)]
)
def test_finds_exactly_the_items_within_edit_threshold(
    spark, error_percent, max_block_bytes
):
    rng = random.Random(3)
    items = [
        prose(length, length).split() for length in (1, 2, 4, 5, 9, 10, 14, 23, 40, 70)
    ]
    texts = []
    for i in range(120):
        item = rng.choice(items)
        prefix, suffix = (
            prose(rng.choice([0, 1, 30]), 1_000 * side + i).split() for side in (1, 2)
        )
        texts.append(
            prefix
            + apply_random_edits(item, rng.randint(0, len(item) // 2), rng)
            + suffix
        )
    docs_df = documents(spark, map(" ".join, texts))
    benchmark_df = benchmark(spark, map(" ".join, items))
    for row, text in zip(
        collect_sorted_by_id(
            find_leaks(docs_df, benchmark_df, error_percent, max_block_bytes)
        ),
        texts,
        strict=True,
    ):
        distances = [
            (i, min(substring_edit_distances(item, text)), len(item))
            for i, item in enumerate(items)
        ]
        expected = [
            (i, distance)
            for i, distance, n_words in distances
            if 100 * distance <= error_percent * n_words
        ]
        assert [(leak.item_id, leak.distance) for leak in row.leaks] == expected


def test_finds_all_items_with_shared_phrase_within_edit_threshold(spark):
    rng = random.Random(8)
    shared_phrase = "which of the following is".split()
    items = [
        rng.choices("abcdefg", k=length % 2 * 5)
        + shared_phrase
        + rng.choices("abcdefg", k=length)
        for length in [5, 10, 15] * 20
    ]
    texts = [
        rng.choices("abc", k=i % 9)
        + apply_random_edits(rng.choice(items), i % 6, rng)
        + shared_phrase
        for i in range(80)
    ]
    rows = collect_sorted_by_id(
        find_leaks(
            documents(spark, map(" ".join, texts)),
            benchmark(spark, map(" ".join, items)),
        )
    )
    for row, text in zip(rows, texts, strict=True):
        distances = enumerate(
            min(substring_edit_distances(item, text)) for item in items
        )
        expected = [
            (i, distance) for i, distance in distances if 5 * distance <= len(items[i])
        ]
        assert [(leak.item_id, leak.distance) for leak in row.leaks] == expected


def test_prunes_candidates_before_verification_when_many_items_share_a_phrase(
    monkeypatch,
):
    items = [f"which of the following is {prose(15, seed)}" for seed in range(5_000)]
    index = decontamination._PieceIndex.of(
        pa.table({"item_id": range(len(items)), "text": items}), 20
    )
    verified = []
    monkeypatch.setattr(
        decontamination,
        "_matches",
        lambda pattern, *_: verified.append(pattern) or [(0, 0, 0)],
    )
    texts = [
        f"{prose(150, 9_001)} {middle} {prose(150, 9_002)}"
        for middle in ("which of the following is", items[77])
    ]
    assert [[leak[0] for leak in leaks] for leaks in index.search(pa.array(texts))] == [
        [],
        [77],
    ] and len(verified) == 1


def test_matching_ignores_case_punctuation_unicode_form_and_whitespace(spark):
    benchmark_df = benchmark(spark, [QUESTION, "café crème", "今天天气很好我们去公园"])
    texts = [
        QUESTION.upper().replace(" ", " |\n"),
        "a CAFE\u0301—“crème”",
        "他说今天天气真好我们去公园吧",
        "cafe creme",
    ]
    actual = [
        [(leak.item_id, leak.distance) for leak in row.leaks]
        for row in collect_sorted_by_id(
            find_leaks(documents(spark, texts), benchmark_df)
        )
    ]
    assert actual == [[(0, 0)], [(1, 0)], [(2, 1)], []]


def test_reports_first_tied_match_in_long_text(spark):
    text = f"{prose(300_000, 1)} {QUESTION} {prose(100, 2)} {QUESTION}"
    assert find_leaks(
        documents(spark, [text]), benchmark(spark, [QUESTION])
    ).first().leaks == [(0, 16, 0, 300_000, 300_016)]


@pytest.mark.parametrize("max_block_bytes", [10**6, 30])
def test_handles_edge_case_rows_in_documents_and_benchmark(spark, max_block_bytes):
    items = [
        (0, None),
        (1, ""),
        (2, "?!"),
        (3, QUESTION),
        (3, QUESTION),
        (None, QUESTION),
    ]
    benchmark_df = with_extra_columns(
        create_small_df(spark, items, "item_id long, text string"), "doc_id"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, QUESTION),
        (10, QUESTION),
        (10, "clean"),
        (None, QUESTION),
        (None, "clean"),
    ]
    docs_df = with_extra_columns(
        make_docs_df(spark, rows), "leaks", "item_id", "key", "value"
    )
    for row in find_leaks(
        docs_df, benchmark_df, max_block_bytes=max_block_bytes
    ).collect():
        assert [leak.item_id for leak in row.leaks] == (
            [None, 3] if row.text == QUESTION else []
        )
    clean_df = drop_contaminated(docs_df, benchmark_df, max_block_bytes=max_block_bytes)
    assert clean_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_by_id(clean_df)] == [
        row for row in rows if row[1] != QUESTION
    ]


def test_handles_empty_inputs_and_rejects_invalid_error_percent(spark):
    assert (
        drop_contaminated(documents(spark, [QUESTION]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [QUESTION])).collect() == []
    )
    with pytest.raises(ValueError, match="error_percent"):
        find_leaks(documents(spark, []), benchmark(spark, []), error_percent=100)


def test_query_flags_verbatim_matches_without_shuffling_documents(spark, data_dir):
    def extract_ngrams(text: str) -> set[tuple[str, ...]]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(6))))

    result_df = queries.benchmark_leaks(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    items = [item.text for item in read_table_rows(data_dir, "benchmark")]
    item_ngrams = set().union(*map(extract_ngrams, items))
    doc_rows = read_table_rows(data_dir, "documents")
    flagged_ids = {row.doc_id for row in result_df.where("contaminated").collect()}
    verbatim_ids = {
        document.doc_id
        for document in doc_rows
        if any(item in document.text for item in items)
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids <= {
        document.doc_id
        for document in doc_rows
        if extract_ngrams(document.text) & item_ngrams
    }
