"""Tests for SimHash fingerprints, covering masks and connected components against brute-force references."""

import itertools
import random

import pytest
import xxhash

from barloom.llm import queries
from barloom.llm.components import find_component_roots
from barloom.llm.covering import build_covering_masks
from barloom.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
)
from barloom.reporting import create_small_df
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


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(bit_strings)))
            for column in zip(*bit_strings)
        ),
        2,
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints: dict, radius: int):
    pairs = itertools.combinations(fingerprints, 2)
    return (
        pair
        for pair in pairs
        if ((fingerprints[pair[0]] ^ fingerprints[pair[1]]) % 2**64).bit_count()
        <= radius
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_difference_within_radius_is_excluded_by_some_mask(radius):
    for shared_bits in (0, build_covering_masks(radius)[0]):
        masks, free_bits = build_covering_masks(radius, shared_bits), [
            1 << bit for bit in range(64) if not shared_bits >> bit & 1
        ]
        assert len(masks) == 2 ** (radius + 1) - 1 and all(
            mask & shared_bits == shared_bits for mask in masks
        )
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in itertools.combinations(free_bits, radius)
        )


@pytest.mark.parametrize("radius, max_bucket", [(2, 128), (2, 8), (3, 16), (0, 128)])
def test_oversized_buckets_preserve_connected_components(
    spark, many_partitions, radius, max_bucket
):
    rng = random.Random(radius)
    centres = [0, -1, -(2**63), rng.getrandbits(63)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(0, 6)))
        for _ in range(1_500)
    )
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    fingerprints_df = create_small_df(
        spark, enumerate(fingerprints), "doc_id long, fingerprint long"
    )
    expected = reference_connected_components(
        fingerprints,
        find_pairs_within_radius({value: value for value in fingerprints}, radius),
    )
    assert [
        row.root
        for row in collect_sorted_by_id(
            group_fingerprints(fingerprints_df, radius, max_bucket)
        )
    ] == [expected[value] for value in fingerprints]


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_components_match_reference_for_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("barloom.operators.sizing.MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    edges = list(itertools.pairwise(range(500))) + list(
        itertools.pairwise(rng.sample(range(1_000, 1_500), 500))
    )
    edges += [(2_999, leaf) for leaf in range(2_000, 2_500)] + [
        (-5, -5),
        (-7, -6),
        (-6, -7),
    ]
    edges += [
        (rng.randrange(3_000, 3_500), rng.randrange(3_000, 3_500)) for _ in range(300)
    ]
    expected = reference_connected_components(itertools.chain(*edges), edges)
    roots = find_component_roots(
        create_small_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_simhash_query_matches_all_pairs_comparison(spark, data_dir):
    fingerprints = {
        document.doc_id: reference_simhash(document.text)
        for document in read_table_rows(data_dir, "documents")
    }
    components = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert [
        row[:3]
        for row in collect_sorted_by_id(queries.simhash_components(spark, data_dir))
    ] == expected


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_short_and_long_texts(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "One TWO",
        "one two three four",
        "again " * 70_000 + prose(70_000, 1),
    ]
    rows = collect_sorted_by_id(
        find_near_duplicates(documents(spark, texts), shingle_words=width)
    )
    assert [row.fingerprint % 2**64 for row in rows] == [
        reference_simhash(text, width) for text in texts
    ]
    assert [(row.component_id, row.component_size) for row in rows[:4]] == [
        (0, 3),
        (0, 3),
        (0, 3),
        (3, 1),
    ]


def test_deduplication_keeps_one_row_per_component_with_null_or_duplicate_ids(
    spark, many_partitions
):
    text_a, text_b, text_c, text_d = (prose(3_000, seed) for seed in range(4))
    rows = [
        (5, text_a),
        (4, f"{text_a} more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (8, None),
        (9, ""),
    ]
    rows += [
        (None, text_d),
        (None, text_d.upper()),
        *((100 + i, "copy of a copy") for i in range(500)),
    ]
    docs = with_extra_columns(
        make_docs_df(spark, rows), "fingerprint", "root", "key", "stays_once"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        4,
        7,
        7,
        8,
        100,
        None,
    ]
    component_rows = collect_sorted_by_id(find_near_duplicates(docs))
    assert len(component_rows) == len(rows)
    assert sorted(
        (row.component_size, row.component_id)
        for row in component_rows
        if row.doc_id is None
    )[::2] == [(2, None), (3, 4)]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        find_near_duplicates(documents(spark, [])).collect()
        == drop_near_duplicates(documents(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError, match="radius"):
        build_covering_masks(8)
    with pytest.raises(ValueError, match="shingle"):
        find_near_duplicates(documents(spark, []), shingle_words=0)
