"""Tests for physical plan properties that matter at scale, such as shuffle counts and predicate pushdown."""

import contextlib
import io
import re

import pytest

from barloom.operators import sizing
from barloom.operators.backtest import compute_signal_periods
from barloom.operators.cleaning import clean_closes
from barloom.operators.features import MODEL_INPUTS, add_close_features
from barloom.operators.incremental import filter_incremental_rows
from barloom.plans import (
    datasets,
    ingestion,
    intraday,
    panels,
    portfolios,
    profiles,
    validation,
)
from barloom.sources.landed import read_landed


def get_explain_output(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_nodes(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}$", plan, re.MULTILINE))


def test_all_features_share_one_shuffle_and_sort_after_deduplication(spark, data_dir):
    plan = get_explain_output(panels.feature_panel(spark, data_dir))
    assert [count_nodes(plan, node) for node in ("Exchange", "Sort", "Window")] == [
        2,
        1,
        4,
    ]
    assert "partial_max_by" in plan and "SortAggregate" not in plan


def test_holding_periods_for_multiple_signals_add_no_shuffle(spark, data_dir):
    panel = add_close_features(clean_closes(read_landed(spark, data_dir, "daily_bars")))
    plan = get_explain_output(
        compute_signal_periods(panel, {name: name for name in MODEL_INPUTS})
    )
    assert [count_nodes(plan, node) for node in ("Exchange", "Sort")] == [2, 1]


def test_momentum_signal_prunes_unused_columns(spark, data_dir):
    plan = get_explain_output(portfolios.approx_quintile_edges(spark, data_dir))
    assert (
        "ReadSchema: struct<ticker:string,trade_date:date,close_px:double,fetched_at:timestamp_ntz>"
        in plan
    )


def get_shuffle_keys(df) -> list[list[str]]:
    """Return the partitioning columns of each shuffle, in execution order."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(
            r"Arguments: (?:hash|range)partitioning(.*)", get_explain_output(df)
        )
    ]


def test_clean_panel_stays_lazy_after_reporting(spark, data_dir):
    assert "EqualTo(ticker,ABC)" in get_explain_output(
        panels.clean_panel(spark, data_dir).where("ticker = 'ABC'")
    )


def test_preview_cleans_at_most_ten_tickers(spark, data_dir):
    pushed_filters = re.findall(
        r"PushedFilters: \[In\(ticker, \[(.*?)\]",
        get_explain_output(profiles.panel_preview(spark, data_dir)),
    )
    assert [len(tickers.split(",")) for tickers in pushed_filters] == [10, 10]


@pytest.mark.parametrize(
    "query", [intraday.trade_bars_minute, intraday.quote_bars_five_minute]
)
def test_ticks_are_partially_aggregated_and_shuffled_once(spark, data_dir, query):
    tick_keys, partial_bar_keys = get_shuffle_keys(query(spark, data_dir))
    assert (
        tick_keys[:2] == ["con_id", "bar_start"]
        and len(tick_keys) == 3
        and "bar_start" in partial_bar_keys
    )
    assert "partial_collect_set" in get_explain_output(query(spark, data_dir))


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    assert "EqualTo(ticker,ABC)" in get_explain_output(
        panels.feature_panel(spark, data_dir).where("ticker = 'ABC'")
    )
    hourly_plan = get_explain_output(ingestion.broker_hourly_ingest(spark, data_dir))
    assert (
        "EqualTo(bar_size,1 hour)" in hourly_plan
        and "GreaterThanOrEqual(bar_time,2026-03-11T00:00)" in hourly_plan
    )
    assert "GreaterThanOrEqual(fetched_at,2026-03-10T00:00)" in get_explain_output(
        validation.validate_daily(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        intraday.intraday_features,
        intraday.session_bars_from_ticks,
        validation.daily_coverage_history,
        profiles.thinnest_tickers,
        portfolios.universe_backtests,
        datasets.classification_metrics,
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    spark, tiny_data_dir, many_partitions, query
):
    assert not re.search(
        "Cartesian|Broadcast|Python|InPandas|InArrow",
        get_explain_output(query(spark, tiny_data_dir)),
    )


def test_uses_skew_join_when_watermarks_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ticker_expr = "if(id % 10 > 0, 'HOT', string(id)) AS ticker"
    incoming_df = session.range(100_000, numPartitions=8).selectExpr(
        "id", ticker_expr, "DATE '2024-01-02' AS trade_date"
    )
    incremental_df = filter_incremental_rows(
        incoming_df, incoming_df.selectExpr("ticker", "trade_date - 1 AS trade_date")
    )
    assert incremental_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_explain_output(incremental_df)
