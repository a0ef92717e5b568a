"""Tests for snapshot tables, partitioned tables and the shared workspace directory."""

import datetime as dt
from unittest import mock

import pytest
from pyspark.sql import functions as F

from barloom import workspace
from barloom.errors import MissingTableError
from barloom.reporting import create_small_df
from barloom.sources import tables
from barloom.sources.tables import PartitionedTable, SnapshotTable
from tests.builders import collect_sorted_tuples


def test_snapshot_table_can_be_overwritten_by_query_on_itself(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()
    previous_snapshot_df = table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"), label="shifted")
    assert (collect_sorted_tuples(table.read()), table.current().label) == (
        [(10,), (11,)],
        "shifted",
    )
    assert collect_sorted_tuples(previous_snapshot_df) == [(0,), (1,)]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [(0,)]
    table.replace(spark.range(5, 6))
    assert collect_sorted_tuples(table.read()) == [(5,)]


def test_replace_affects_only_written_and_cleared_partitions(spark, tmp_path):
    schema = "trade_date date, value int"
    table = PartitionedTable(spark, str(tmp_path), schema, F.year("trade_date"))
    table.replace(
        create_small_df(
            spark, [(dt.date(year, 5, 1), year) for year in (2022, 2023, 2024)], schema
        )
    )
    untouched_files = table.read([2023]).inputFiles()
    table.replace(
        create_small_df(spark, [(dt.date(2024, 6, 1), 3)], schema), clear=[2022]
    )
    assert collect_sorted_tuples(table.read(), "value") == [(3,), (2023,)]
    assert table.read([2023]).inputFiles() == untouched_files


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "name string, value int", F.col("name")
    )
    assert table.read().isEmpty()
    for batch_id, rows in [(0, [("a", 1), ("b", 1)]), (1, [("a", 2)]), (1, [("a", 2)])]:
        table.append(create_small_df(spark, rows, table.schema), batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 2), ("b", 1)]
    assert collect_sorted_tuples(table.read(before=1)) == [("a", 1), ("b", 1)]
    with pytest.raises(RuntimeError, match="checkpoint lost"):
        table.append(table.read(), 0)


def test_failed_write_leaves_partitioned_table_unchanged(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id long", F.col("id") % 2)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100, numPartitions=4).where(
                F.assert_true(F.col("id") < 99, "stopped").isNull()
            )
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_appends_are_compacted_and_superseded_folders_are_listed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 2)
    table = PartitionedTable(spark, str(tmp_path), "id long", F.lit("all"))
    for batch_id in range(6):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
        assert len(table.folders()["all"]) <= 2
    assert collect_sorted_tuples(table.read()) == [(batch_id,) for batch_id in range(6)]
    superseded_folders = table.superseded(keep=1)
    assert len(superseded_folders) == 6 and not any(
        folder in file
        for folder in superseded_folders
        for file in table.read().inputFiles()
    )


def make_mock_session(master, checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared/")
    assert workspace.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert workspace.get_shared_dir(make_mock_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_mock_session("yarn", None))
