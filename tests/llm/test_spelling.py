"""Tests for spelling variant groups against an exhaustive single-edit search. All test words are synthetic."""

import itertools
import random
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import spelling
from barloom.llm.letter_gram import find_one_edit_pairs
from barloom.llm.spelling import group_variants, extract_words
from barloom.operators import sizing
from barloom.reporting import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    with_extra_columns,
    make_docs_df,
)


def reference_variant_groups(
    occurrences: Iterable[str], min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = {word: set() for word in counts}
    for word in counts:
        for position, letter in itertools.product(range(len(word)), ["", *alphabet]):
            candidate = word[:position] + letter + word[position + 1 :]
            if candidate != word and candidate in counts:
                neighbors[word].add(candidate)
                neighbors[candidate].add(word)
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word in sorted(counts)
    ]


def collect_variant_groups(spark, occurrences, **options) -> list[tuple]:
    words_df = with_extra_columns(
        create_small_df(spark, [(word,) for word in occurrences], "word string"),
        "n",
        "form",
        "core",
    )
    return sorted(
        map(tuple, group_variants(words_df.repartition(3), **options).collect()),
        key=lambda row: row[0],
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.text("abé", min_size=3, max_size=4)), min_size=1, max_size=6)
)
def test_gram_matrices_find_all_one_edit_pairs_within_each_block(blocks):
    members = [
        (block_id, word)
        for block_id, block in enumerate(blocks)
        for word in sorted(block | {"aaa"})
    ]
    block_ids, words = zip(*members)
    pair_batches = find_one_edit_pairs(pa.array(words), np.array(block_ids), 3)
    actual = [
        sorted(pair) for left, right, _ in pair_batches for pair in zip(left, right)
    ]

    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(longer) == 3:
            return sum(map(str.__ne__, shorter, longer)) == 1
        return any(
            longer[:position] + longer[position + 1 :] == shorter
            for position in range(4)
        )

    assert sorted(actual) == [
        [left, right]
        for left, right in itertools.combinations(range(len(words)), 2)
        if block_ids[left] == block_ids[right]
        and is_one_edit_apart(*sorted((words[left], words[right]), key=len))
    ]


@pytest.mark.parametrize("max_block_words, broadcast_rows", [(10_000, 1_000), (6, 0)])
def test_neighbors_are_counted_once_regardless_of_block_splitting(
    spark, monkeypatch, max_block_words, broadcast_rows
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    words = ["".join(rng.choices("aab😀", k=rng.randint(1, 7))) for _ in range(700)]
    occurrences = [word for word in words for _ in range(int(rng.paretovariate(1.2)))]
    actual = collect_variant_groups(
        spark,
        occurrences,
        min_length=1,
        min_count=1,
        form_ratio=3,
        max_block_words=max_block_words,
    )
    assert actual == reference_variant_groups(
        occurrences, min_length=1, min_count=1, ratio=3
    )
    assert any(root not in (word, form) for word, form, root, *_ in actual)


def test_words_with_common_prefix_are_split_into_bounded_blocks(spark):
    word_counts = [
        (f"commonstem{''.join(suffix)}", 2)
        for suffix in itertools.product("abcdefg", repeat=4)
    ]
    blocks_df = spelling._build_candidate_blocks(
        create_small_df(spark, word_counts, "word string, n long"), 7, 50
    )
    assert blocks_df.selectExpr("max(size(members))").first()[0] <= 50


def test_handles_ties_exact_ratio_threshold_and_transitive_variants(spark):
    chain = {
        "abcdefg": 2,
        "abcdefgh": 20,
        "abcdefghi": 200,
        "abcdefghij": 2_000,
        "abcdefghijk": 20_000,
    }
    counts = chain | {
        "tiedone": 2,
        "tiedoné": 30,
        "tiedonz": 30,
        "nearlyy": 3,
        "nearlyx": 29,
        "oncelee": 1,
        "short": 9,
    }
    rows_by_word = {
        row[0]: row[1:]
        for row in collect_variant_groups(spark, Counter(counts).elements())
    }
    assert set(counts) - set(rows_by_word) == {"oncelee", "short"}
    assert {rows_by_word[word][1] for word in chain} == {"abcdefghijk"}
    assert rows_by_word["tiedone"] == ("tiedonz", "tiedonz", 2, 2, 30)
    assert rows_by_word["nearlyy"] == (None, "nearlyy", 3, 1, None)


def test_handles_null_words_long_words_and_large_alphabets(spark):
    long_word = "ab" * 100_000
    cjk_words = [f"stem-{chr(0x4E00 + i)}-x" for i in range(200)]
    rows = collect_variant_groups(
        spark,
        [
            None,
            None,
            "",
            *[long_word] * 20,
            *[long_word[1:], long_word[::-1]] * 2,
            *cjk_words * 2,
        ],
    )
    assert [(row[1] == long_word, *row[3:5]) for row in rows[:3]] == [
        (False, 20, 1),
        (True, 2, 2),
        (False, 2, 1),
    ]
    assert rows[3:] == reference_variant_groups(cjk_words * 2)


def test_extract_words_returns_whole_words_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉLÉPHANTS élé×phant sixlet SevenUp7Letters žlutoučkýkůň",
        "Long" * 100_000,
    ]
    docs = with_extra_columns(
        make_docs_df(spark, [*enumerate(texts), (None, texts[-2])]), "word"
    )
    words = [
        lower_ascii(word)
        for text in [*texts, texts[-2]]
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    assert sorted(row.word for row in extract_words(docs).collect()) == sorted(
        word for word in words if len(word) >= 7
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert group_variants(extract_words(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="form_ratio"):
        collect_variant_groups(spark, [], form_ratio=1)
