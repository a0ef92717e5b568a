"""Tests that stream output is unaffected by micro-batch boundaries or a crash between write and commit."""

import itertools
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from barloom.operators.bars import trade_bars
from barloom.operators.cleaning import clean_bars
from barloom.operators.features import add_daily_features
from barloom.sources import tables
from barloom.sources.tables import PartitionedTable
from barloom.streaming.trade_bars import TradeBarsStream
from tests.builders import (
    NAN,
    at,
    make_bar,
    bars,
    column,
    make_fetch_time,
    make_tick,
    ticks,
    collect_sorted_tuples,
    universe,
    weekday,
    write_parquet_file,
)
from tests.comparison import assert_same_rows


class StreamFixture:
    """Landing and output directories for a stream under test."""

    def __init__(self, base_dir):
        self.landing = base_dir / "landing"
        self.folders = (str(self.landing), str(base_dir / "output"))
        self.arrivals = itertools.count()

    def land(self, df):
        write_parquet_file(
            df, self.landing / f"arrival-{next(self.arrivals)}" / "rows.parquet"
        )


@pytest.fixture
def site(tmp_path):
    return StreamFixture(tmp_path)


def simulate_crash_after_write(stream):
    store_batch = stream.store_batch

    def store_then_fail(batch_df, batch_id):
        store_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    stream.store_batch = store_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        stream.catch_up()


def make_delivered_bar(ticker, trade_day, close, delivery_day, hour=18):
    return make_bar(
        ticker, weekday(trade_day), close, make_fetch_time(weekday(delivery_day), hour)
    )


DELIVERIES = [
    [
        make_delivered_bar("A", 0, 1, 2),
        make_delivered_bar("A", 2, 2, 2, hour=1),
        make_delivered_bar("A", 2, 3, 2, hour=23),
        make_delivered_bar("A", 0, 1, 2),
    ],
    [
        make_delivered_bar("A", 1, 4, 3),
        make_delivered_bar("A", 2, 5, 3, hour=0),
        make_delivered_bar("A", 4, NAN, 3),
        make_delivered_bar("B", 0, 6, 3),
    ],
    [
        make_delivered_bar("A", 3, 7, 4),
        make_delivered_bar("A", 4, 8, 4, hour=23),
        make_delivered_bar("B", 4, 9, 4),
    ],
]


def test_stream_matches_batch_output_with_late_and_duplicate_ticks(spark, site):
    rng = np.random.default_rng(5)
    tick_rows = [
        make_tick(i, at(hour, minute), float(price), size=i)
        for i, (hour, minute, price) in enumerate(
            rng.integers([9, 28, 0], [12, 37, 50], (200, 3)).tolist()
        )
    ]
    for batch_rows in (
        tick_rows[120:],
        tick_rows[:60] + tick_rows[150:160] * 3,
        tick_rows[50:130],
        tick_rows[:5],
    ):
        site.land(ticks(spark, batch_rows))
    simulate_crash_after_write(
        TradeBarsStream(spark, *site.folders, max_files_per_batch=1)
    )
    stream = TradeBarsStream(spark, *site.folders, max_files_per_batch=1)
    stream.catch_up()
    assert len(list(Path(stream.bars.path).glob("manifests/*.json"))) == 4
    assert_same_rows(stream.read(), trade_bars(ticks(spark, tick_rows), "5 mins"))


def test_micro_batch_reads_only_affected_hourly_partitions(spark, site, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 2)
    folders_per_read = []
    original_read = PartitionedTable.read

    def read_and_record_folders(table, *args):
        df = original_read(table, *args)
        folders_per_read.append({file.rpartition("/")[0] for file in df.inputFiles()})
        return df

    tick_rows = [make_tick(i, at(10 + i // 5, i % 2), 1.0 + i) for i in range(11)] + [
        make_tick(11, at(10), 0.5)
    ]
    for tick_row in tick_rows:
        site.land(ticks(spark, [tick_row]))
    stream = TradeBarsStream(spark, *site.folders, max_files_per_batch=1)
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "read", read_and_record_folders)
        stream.catch_up()
    assert (
        len(folders_per_read) == 2 * len(tick_rows)
        and max(map(len, folders_per_read)) == 2
    )
    assert all(
        len({folder.rpartition("=")[2] for folder in folders}) <= 1
        for folders in folders_per_read
    )
    assert stream.bars.read().count() == 3
    assert_same_rows(stream.read(), trade_bars(ticks(spark, tick_rows), "5 mins"))


def test_running_stream_ingests_new_files(spark, site):
    site.land(ticks(spark, [make_tick(1, at(10), 5.0)]))
    stream = TradeBarsStream(spark, *site.folders)
    query = stream.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_parquet_file(
            ticks(spark, [make_tick(2, at(10, 1), 6.0)]),
            site.landing / "_unfinished.parquet",
        )
        (site.landing / "_unfinished.parquet").rename(site.landing / "finished.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(stream.read(), "open_px", "close_px") == [(5, 6)]
