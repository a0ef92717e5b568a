"""Tests that large tables are repartitioned based on row count without changing results."""

import datetime as dt
import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from barloom.models.per_ticker import score_per_ticker
from barloom.operators import sizing, splits
from barloom.operators.cleaning import clean_bars, latest_bars
from barloom.operators.features import add_daily_features
from barloom.operators.incremental import (
    forward_fill_before,
    forward_fill_point_in_time,
)
from barloom.operators.quality import aggregate_run_stats
from barloom.operators.sizing import Spread
from barloom.plans import inputs
from barloom.reporting import create_small_df
from barloom.schemas import STORED_BARS_SCHEMA
from barloom.sources.tables import PartitionedTable, SnapshotTable
from tests.builders import (
    make_bar,
    bars,
    make_price_history,
    make_random_walk_bars,
    collect_sorted_tuples,
    universe,
    weekday,
)
from tests.test_plan_shapes import get_explain_output, get_shuffle_keys


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def replacements(monkeypatch):
    """Capture the last DataFrame passed to each table's ``replace``, keyed by table directory name."""
    dfs_by_table = {}

    def make_spy(original_replace):
        def record_and_replace(table, df, *args, **kwargs):
            dfs_by_table[Path(table.path).name] = df
            return original_replace(table, df, *args, **kwargs)

        return record_and_replace

    for table_cls in (PartitionedTable, SnapshotTable):
        monkeypatch.setattr(table_cls, "replace", make_spy(table_cls.replace))
    return dfs_by_table


def test_features_are_computed_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    bars(spark, make_random_walk_bars(200, 10)).write.parquet(
        f"{tmp_path}/daily_bars.parquet"
    )
    expected = collect_sorted_tuples(inputs.load_close_panel(spark, str(tmp_path)))
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 200)
    panel_df = inputs.load_close_panel(spark, str(tmp_path))
    assert get_shuffle_keys(panel_df) == [["ticker"]]
    assert (
        max_partition_rows(panel_df) <= 2 * 200
        and collect_sorted_tuples(panel_df) == expected
    )


def test_skewed_ticker_is_deduplicated_before_shuffle_by_ticker(
    spark, monkeypatch, window_limit
):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 50)
    window_limit(50)
    raw_df = bars(
        spark, make_random_walk_bars(3, 5) + [make_bar("HOT", weekday(0))] * 100
    )
    deduplicated_df = Spread.of(raw_df).collapse(raw_df, latest_bars)
    assert get_shuffle_keys(deduplicated_df) == [["ticker", "trade_date"], ["ticker"]]
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        latest_bars(raw_df)
    )


def test_per_instrument_folds_reuse_bounded_partitions(spark, tmp_path, monkeypatch):
    bars(spark, make_random_walk_bars(200, 10)).write.parquet(
        f"{tmp_path}/daily_bars.parquet"
    )
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 200)
    folds_df = splits.assign_folds_per_instrument(
        inputs.load_close_panel(spark, str(tmp_path))
    )
    assert (
        get_shuffle_keys(folds_df) == [["ticker"]]
        and max_partition_rows(folds_df) <= 2 * 200 * 3.5
    )


def test_snapshot_tables_use_zstd_compression(spark, tmp_path):
    SnapshotTable(spark, tmp_path).replace(spark.range(9, numPartitions=1))
    (file,) = tmp_path.glob("*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_per_ticker_scores_have_low_storage_overhead(spark):
    key_exprs = (
        "concat('T', id div 500) AS ticker",
        "date_add(DATE '2024-01-01', int(id % 500)) AS trade_date",
    )
    train_df = spark.range(40_000).selectExpr(
        *key_exprs, "'train' AS split", "sin(id) AS cue", "int(id % 3 = 0) AS target"
    )
    scores_df = score_per_ticker(train_df, ["cue"]).rows
    n_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in scores_df.inputFiles()
    )
    assert scores_df.count() == 40_000 and 0 < n_bytes < 12 * 40_000


def shuffles_only_new_bars(panel_df) -> bool:
    """Return whether the plan's only shuffle precedes the union of new bars with a bucketed scan of stored bars."""
    plan = get_explain_output(panel_df)
    plan_nodes = re.findall(r"^\(\d+\) (Exchange|Union)$", plan, re.MULTILINE)
    return plan_nodes == ["Exchange", "Union"] and "Bucketed: true" in plan


def test_empty_bucketed_table_preserves_columns(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    empty_df = bars(spark, [])
    table.replace(empty_df, n_buckets=2)
    assert table.read().columns == empty_df.columns and table.read().isEmpty()


def test_forward_fill_before_cutoff_matches_full_table_fill(spark):
    closes_by_ticker = {
        "LATE": [None, None, 3],
        "GAP": [1, None, 3],
        "FULL": [1, 2, 3],
        "EMPTY": [None] * 3,
    }
    rows = [
        (*row[:-1], None)
        for ticker, prices in closes_by_ticker.items()
        for row in make_price_history(ticker, prices)
    ]
    rows += [(*row[:-1], row[1]) for row in make_price_history("ADDED", [None, 2, 3])]
    stored_df = create_small_df(spark, rows, f"{STORED_BARS_SCHEMA}, published_on date")
    expected = [
        row
        for row in collect_sorted_tuples(forward_fill_point_in_time(stored_df))
        if row[1] < weekday(2)
    ]
    assert (
        collect_sorted_tuples(forward_fill_before(stored_df, weekday(2))) == expected
        and len(expected) == 7
    )


def test_run_stats_skip_trade_date_shuffle_when_bars_have_no_duplicates(spark):
    rows = (
        make_price_history("A", [1, -2, None])
        + make_price_history("B", [float("inf")])
        + make_price_history("OUTSIDER", [1, 2, 3])
    )
    raw_df = bars(spark, rows).withColumn("run_date", F.lit(weekday(2)))
    members_df = universe(spark, "ABC")
    run_dates = [weekday(2), weekday(3)]
    stats_df = aggregate_run_stats(raw_df, members_df, run_dates, has_repeats=False)
    assert not any("trade_date" in keys for keys in get_shuffle_keys(stats_df))
    assert collect_sorted_tuples(stats_df) == collect_sorted_tuples(
        aggregate_run_stats(raw_df, members_df, run_dates)
    )
    assert collect_sorted_tuples(
        stats_df, "n_bars", "n_tickers", "n_all_null", "n_current"
    ) == [(0, 0, 0, 0), (4, 2, 2, 1)]
