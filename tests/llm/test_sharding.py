"""Tests for minimax sharding against a dynamic programming reference over all split points."""

import functools
import hashlib
import itertools
import random
import zlib
from collections import Counter

import pytest

from barloom.llm import queries, sharding
from barloom.llm.sharding import assign_shards, write_shards
from barloom.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    read_table_rows,
    with_extra_columns,
    make_docs_df,
)


def digest(text: str | None) -> str:
    return hashlib.md5((text or "").encode()).hexdigest()


def min_shard_capacity(texts, n_shards: int) -> int:
    sizes = Counter()
    for text in texts:
        sizes[digest(text)] += len((text or "").encode()) + 1
    prefix_sums = list(
        itertools.accumulate((sizes[key] for key in sorted(sizes)), initial=0)
    )

    @functools.cache
    def min_capacity(n_groups: int, n_parts: int) -> int:
        if n_parts == 1:
            return prefix_sums[n_groups]
        return min(
            max(
                min_capacity(split, n_parts - 1),
                prefix_sums[n_groups] - prefix_sums[split],
            )
            for split in range(n_groups + 1)
        )

    return min_capacity(len(sizes), n_shards)


def assert_valid_sharding(rows, n_shards: int) -> Counter:
    """Validate row order, grouping, slots and capacity, and return each shard's size in bytes."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sort_keys = [(digest(row.text), row.doc_id is not None, row.doc_id) for row in rows]
    group_keys = sorted({key for key, *_ in sort_keys})
    assert sort_keys == sorted(sort_keys)
    assert sorted({(digest(row.text), row.group_no) for row in rows}) == list(
        zip(group_keys, itertools.count())
    )
    assert len({(row.group_no, row.shard) for row in rows}) == len(group_keys)
    shard_sizes = Counter()
    for shard, shard_rows in itertools.groupby(rows, lambda row: row.shard):
        slots, sizes = zip(*((row.slot, row.size) for row in shard_rows))
        assert slots == tuple(range(len(slots)))
        shard_sizes[shard] = sum(sizes)
    assert list(shard_sizes) == list(range(min(n_shards, len(group_keys))))
    assert max(shard_sizes.values()) == min_shard_capacity(
        [row.text for row in rows], n_shards
    )
    return shard_sizes


@pytest.mark.parametrize(
    "n_texts, shards, per_pass",
    [(200, 8, 4_096), (400, 8, 4), (150, 31, 4), (5, 8, 4), (9, 1, 4)],
)
def test_contiguous_sharding_minimizes_max_shard_size(
    spark, monkeypatch, n_texts, shards, per_pass
):
    monkeypatch.setattr(sharding, "BOUNDARIES_PER_PASS", per_pass)
    rng = random.Random(n_texts)
    texts = [f"{i}" + "é" * int(rng.lognormvariate(3, 1.2)) for i in range(n_texts)]
    assert_valid_sharding(
        assign_shards(documents(spark, texts + texts[:20]), shards).collect(), shards
    )


def test_spare_capacity_is_distributed_evenly_across_shards(spark):
    shard_sizes = assert_valid_sharding(
        assign_shards(documents(spark, [f"{i:03d}" for i in range(17)]), 8).collect(), 8
    )
    assert sorted(shard_sizes.values()) == [8] * 7 + [12]


def test_skewed_group_is_not_split_and_result_is_independent_of_partitioning(
    spark, many_partitions
):
    docs = documents(
        spark, ["a very common text" if i % 3 else f"text {i}" for i in range(900)]
    )
    rows = collect_sorted_by_id(assign_shards(docs, 8))
    assert_valid_sharding(rows, 8)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert collect_sorted_by_id(assign_shards(docs.repartition(5), 8)) == rows


def test_scatter_separates_duplicates_within_their_shard(spark):
    docs = make_docs_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(300)] * 3
    )
    rows = sorted(
        assign_shards(docs, 4, scatter=True).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert Counter(row[:-1] for row in rows) == Counter(
        row[:-1] for row in assign_shards(docs, 4).collect()
    )
    for _, shard_rows in itertools.groupby(rows, lambda row: row.shard):
        slots, ids = zip(*((row.slot, row.doc_id) for row in shard_rows))
        assert slots == tuple(range(len(slots)))
        assert all(
            doc_id not in ids[slot + 1 : slot + 40] for slot, doc_id in enumerate(ids)
        )


def test_edge_case_rows_get_unique_slots_and_round_trip_through_parquet(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "x"),
        (2**62, "y"),
        (2**62, "y"),
        (-3, "long " * 500_000),
    ]
    sharded_df = assign_shards(
        with_extra_columns(
            make_docs_df(spark, rows), "piece", "range", "Shard", "slot", "size"
        ),
        3,
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "odd.name",
        "piece",
        "range",
        "size",
        "group_no",
        "shard",
        "slot",
    ]
    assert Counter(row[:2] for row in sharded_df.collect()) == Counter(rows)
    assert_valid_sharding(sharded_df.collect(), 3)
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert_valid_sharding(spark.read.parquet(f"{tmp_path}/shards").collect(), 3)


def test_shard_query_balances_bytes_without_python_udfs_or_shuffling_text(
    spark, data_dir
):
    result_df = queries.shard_assignments(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and "text#" not in plan.partition("Exchange")[0]
    )
    rows = collect_sorted_by_id(result_df)
    texts = [
        document.text.encode() for document in read_table_rows(data_dir, "documents")
    ]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) < 1.1 * min(shard_sizes)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="shard"):
        assign_shards(documents(spark, []), 0)
