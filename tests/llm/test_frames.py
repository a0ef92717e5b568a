"""Tests for skew-safe joins that spread hot keys across tasks, and checkpoints that clean up shuffle files."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barloom.llm.frames import checkpoint_and_release, skew_safe_join
from barloom.llm.mixing import MixConfig, cycling_weights, plan_mix
from barloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from barloom.operators import sizing
from barloom.session import temporary_settings
from barloom.workspace import checkpoint
from tests.llm.corpus import collect_sorted_by_id, prose, make_docs_df


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_identical_hot_key_rows_are_spread_across_partitions_without_aqe(
    spark, many_partitions, monkeypatch, how, broadcast_rows
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", broadcast_rows)
    keys = [i if i % 3 == 0 else 0 for i in range(9_000)]
    skewed_df = checkpoint(
        spark.range(0, 9_000, 1, 8).selectExpr("if(id % 3 = 0, id, 0) AS key")
    )
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "id + 1 AS value")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = (
            skew_safe_join(skewed_df, lookup_df, ["key"], how)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    expected = [
        (key, None if key % 2 else key + 1)
        for key in keys
        if how == "left" or key % 2 == 0
    ]
    assert Counter((key, value) for key, value, _ in joined) == Counter(expected)
    assert max(Counter(row.task for row in joined).values()) < len(joined) / 3


def test_salted_join_results_match_broadcast_join(spark, many_partitions, monkeypatch):
    texts = [
        prose(3_000, 0) + " more" * (i % 3) if i % 2 else prose(60, i)
        for i in range(60)
    ]
    rows = [(i, text, None if i % 3 else f"site {i}") for i, text in enumerate(texts)]
    docs_df = make_docs_df(spark, rows + rows[:2], ", source string")

    def collect_results() -> list:
        mix_config = MixConfig(cycling_weights([1, 2]))
        return [
            collect_sorted_by_id(find_near_duplicates(docs_df)),
            collect_sorted_by_id(drop_near_duplicates(docs_df)),
            collect_sorted_by_id(plan_mix(docs_df, mix_config)),
        ]

    broadcast_results = collect_results()
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    assert collect_results() == broadcast_results


def test_checkpoint_and_release_removes_shuffle_files_and_preserves_conf(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    counts_df = spark.range(0, 1_000, 1, 4).groupBy(F.col("id") % 10).count()
    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    checkpoint_df = checkpoint_and_release(counts_df)
    assert (
        sorted(checkpoint_df.collect())
        == sorted(checkpoint_df.collect())
        == [(digit, 100) for digit in range(10)]
    )
    assert list_shuffle_files() <= files_before and spark.conf.getAll == conf_before
    assert sorted(checkpoint(counts_df).collect()) == sorted(checkpoint_df.collect())
    assert list_shuffle_files() - files_before
