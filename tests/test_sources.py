"""Tests for the broker bar, price download, macro series, vendor extract and catalogue readers."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from barloom import schemas
from barloom.errors import UnknownNameError, ValidationError
from barloom.jobs.loads import (
    load_downloads,
    load_security_file,
    screen_and_build_features,
)
from barloom.reporting import create_small_df
from barloom.sources import broker, catalogues, constituents, macro, securities
from barloom.sources.tables import SnapshotTable
from tests.builders import (
    FETCHED_AT,
    MONDAY,
    NAN,
    at,
    make_bar,
    bars,
    collect_sorted_tuples,
    universe,
    weekday,
    write_parquet_file,
)

REFETCHED_AT = FETCHED_AT + dt.timedelta(hours=1)


def make_instrument(
    con_id,
    sec_type,
    symbol="ABC",
    exchange=None,
    currency=None,
    id_type=None,
    sec_id=None,
):
    return (
        con_id,
        sec_type,
        symbol,
        exchange,
        currency,
        None,
        NAN,
        None,
        id_type,
        sec_id,
    )


def make_contract_bar(bar_time, bar_size, close=1.0, fetched_at=FETCHED_AT, con_id=1):
    return (con_id, bar_size, "TRADES", bar_time, 1.0, 1.0, 1.0, close, 1.0, fetched_at)


def test_normalize_instruments_fills_defaults_and_derives_tickers(spark):
    rows = [
        make_instrument(1, "STK", exchange=""),
        make_instrument(2, "CASH", "EUR"),
        make_instrument(3, "OPT", id_type="ISIN"),
        make_instrument(4, "BOND", sec_id="X1"),
        make_instrument(5, "BOND", currency="EUR"),
        make_instrument(6, "bond", id_type="ISIN", sec_id="X2"),
    ]
    normalized_df = broker.normalize_instruments(
        create_small_df(spark, rows, schemas.INSTRUMENTS_SCHEMA)
    )
    assert collect_sorted_tuples(
        normalized_df,
        "con_id",
        "ticker",
        "exchange_code",
        "currency",
        "strike",
        "sec_id_type",
        "sec_id",
    ) == [
        (1, "ABC", "", "USD", None, None, None),
        (2, "EURUSD", "SMART", "USD", None, None, None),
        (3, "3", "SMART", "USD", None, None, None),
        (4, "BOND_X1", "SMART", "USD", None, None, None),
        (5, None, "SMART", "EUR", None, None, None),
        (6, "ABC", "SMART", "USD", None, "ISIN", "X2"),
    ]


def test_daily_broker_bars_are_deduplicated_by_latest_fetch_then_bar_time(
    spark, reports
):
    rows = [
        make_contract_bar(at(0), "1 day", 1.0, REFETCHED_AT),
        make_contract_bar(at(5), "1 day", 2.0, REFETCHED_AT),
        make_contract_bar(at(23), "1 day", 3.0),
        make_contract_bar(dt.datetime(2023, 1, 1, 23), "1 day"),
        make_contract_bar(dt.datetime(2023, 1, 2), "1 day", NAN),
        make_contract_bar(at(0), "1 day", con_id=99),
    ]
    instruments_df = create_small_df(
        spark,
        [make_instrument(1, "STK"), make_instrument(2, "FUT", "QUIET")],
        schemas.INSTRUMENTS_SCHEMA,
    )
    panel_df, skipped_df = broker.ingest_broker_bars(
        create_small_df(spark, rows, schemas.CONTRACT_BARS_SCHEMA),
        instruments_df,
        MONDAY,
    )
    assert collect_sorted_tuples(skipped_df) == [("FUT", "QUIET", 2)]
    assert collect_sorted_tuples(panel_df, "ticker", "trade_date", "close_px") == [
        ("ABC", dt.date(2023, 1, 2), None),
        ("ABC", MONDAY, 2),
    ]
    assert "1 instruments without 1 day TRADES bars" in reports.text
    empty_df, _ = broker.ingest_broker_bars(
        create_small_df(spark, [], schemas.CONTRACT_BARS_SCHEMA), instruments_df, MONDAY
    )
    assert (empty_df.count(), empty_df.dtypes) == (0, panel_df.dtypes)


@pytest.mark.parametrize(
    ("regular_hours", "kept"), [(True, slice(1, 3)), (False, slice(0, 4))]
)
def test_hourly_broker_bars_must_overlap_regular_hours(spark, regular_hours, kept):
    start_times = [at(8, 30), at(9), at(15, 59), at(16)]
    raw_df = create_small_df(
        spark,
        [make_contract_bar(start, "1 hour") for start in start_times],
        schemas.CONTRACT_BARS_SCHEMA,
    )
    instruments_df = create_small_df(
        spark, [make_instrument(1, "STK")], schemas.INSTRUMENTS_SCHEMA
    )
    panel_df, _ = broker.ingest_broker_bars(
        raw_df, instruments_df, MONDAY, "1 D", "1 hour", regular_hours=regular_hours
    )
    assert collect_sorted_tuples(panel_df, "bar_time") == [
        (start,) for start in start_times[kept]
    ]


def test_load_downloads_derives_ticker_from_path_and_overwrites_raw_table(
    spark, tmp_path
):
    rows = [
        ("", weekday(day), 1.0, 1.0, -1.0, NAN, None, 5, FETCHED_AT)
        for day in (0, 1, 1, 2)
    ]
    download_df = create_small_df(spark, rows, schemas.PRICE_DOWNLOADS_SCHEMA).drop(
        "ticker"
    )
    for ticker in ("007", "FALSE", "ABC B"):
        write_parquet_file(
            download_df, tmp_path / "landing" / f"ticker={ticker}" / "prices.parquet"
        )

    def load(tickers):
        return load_downloads(
            spark,
            str(tmp_path / "landing"),
            str(tmp_path / "raw"),
            weekday(1),
            weekday(2),
            tickers,
        )

    assert set(collect_sorted_tuples(load(None), "ticker")) == {
        ("007",),
        ("FALSE",),
        ("ABC B",),
    }
    assert (
        collect_sorted_tuples(load("007"), "ticker", "trade_date", "low_px", "close_px")
        == [("007", weekday(1), -1, None)] * 2
    )
    empty_df = load(["UNKNOWN"])
    assert (empty_df.count(), empty_df.columns) == (0, ["ticker", *download_df.columns])


DOWNLOAD_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def run_load_downloads(spark, base_dir, tickers=None):
    return load_downloads(
        spark, f"{base_dir}/landing", f"{base_dir}/raw", weekday(0), weekday(9), tickers
    )


def write_landing_file(base_dir, relative_path, text):
    (base_dir / "landing" / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (base_dir / "landing" / relative_path).write_text(text, "utf-8")


def test_load_downloads_maps_csv_columns_by_header(spark, tmp_path, reports):
    write_landing_file(
        tmp_path,
        "ABC B.csv",
        f"{DOWNLOAD_HEADER}\n2024-01-02,1,2,0.5,1.5,null,9007199254740993\n2025-01-02,1,1,1,1,1,1\n",
    )
    write_landing_file(
        tmp_path,
        "007+5%.DE.csv",
        '\ufeff"volume",Close,Low,Note,High,Open,DATE\r\n7,"NaN",-1,"a,b",2,,2024-01-03 00:00:00\r\n\r\n',
    )
    write_landing_file(
        tmp_path,
        "ticker=A%2FB/prices.csv",
        f"{DOWNLOAD_HEADER}\n2024-01-04,1,1,1,1,1,1",
    )
    write_landing_file(tmp_path, "QUIET.csv", DOWNLOAD_HEADER)
    assert collect_sorted_tuples(run_load_downloads(spark, tmp_path)) == [
        ("007+5%.DE", weekday(2), None, 2, -1, None, None, 7, None),
        ("A/B", weekday(3), 1, 1, 1, 1, 1, 1, None),
        ("ABC B", weekday(1), 1, 2, 0.5, 1.5, None, 2**53 + 1, None),
    ]
    assert "has 3 rows for 3 tickers" in reports.text
    assert collect_sorted_tuples(
        run_load_downloads(spark, tmp_path, tickers="ABC B"), "ticker"
    ) == [("ABC B",)]
    assert run_load_downloads(spark, tmp_path, tickers=["UNKNOWN"]).isEmpty()


def test_load_downloads_maps_source_column_names_in_parquet(spark, tmp_path):
    schema = "Volume long, `Adj Close` double, Close double, Low double, High double, Open double, Date timestamp_ntz"
    write_parquet_file(
        create_small_df(spark, [(7, 1.4, 1.5, 0.5, 2.0, 1.0, at(0))], schema),
        tmp_path / "landing" / "OFF.parquet",
    )
    assert collect_sorted_tuples(run_load_downloads(spark, tmp_path)) == [
        ("OFF", MONDAY, 1, 2, 0.5, 1.5, 1.4, 7, None)
    ]


@pytest.mark.parametrize(
    ("text", "error"),
    [
        (
            "Date,Open,High,Low,Volume\n2024-01-02,1,1,1,1",
            "BAD.csv lacks the columns Close",
        ),
        (
            f"{DOWNLOAD_HEADER}\n2024-01-02,1,234.5,1,1,1,1,1",
            "too few or too many fields",
        ),
        (f"{DOWNLOAD_HEADER}\n,BAD,BAD,BAD,BAD,BAD,BAD\n,1,1,1,1,1,1", "readable date"),
        (f"{DOWNLOAD_HEADER}\nsoon,1,1,1,1,1,1", "readable date"),
    ],
)
def test_malformed_download_raises_before_writing(spark, tmp_path, text, error):
    write_landing_file(
        tmp_path, "GOOD.csv", f"{DOWNLOAD_HEADER}\n2024-01-02,1,1,1,1,1,1"
    )
    write_landing_file(tmp_path, "BAD.csv", text)
    with pytest.raises(ValidationError, match=error):
        run_load_downloads(spark, tmp_path)
    assert not (tmp_path / "raw").exists()


def test_parquet_missing_required_columns_raises_before_writing(spark, tmp_path):
    write_parquet_file(
        create_small_df(spark, [(MONDAY, 1.0)], "day date, last double"),
        tmp_path / "landing" / "A.parquet",
    )
    with pytest.raises(
        ValidationError, match="lacks the columns Date, Open, High, Low, Close, Volume"
    ):
        run_load_downloads(spark, tmp_path)
    assert not (tmp_path / "raw").exists()


def test_missing_or_empty_landing_dir_produces_empty_table(spark, tmp_path):
    for _ in range(2):
        raw_df = run_load_downloads(spark, tmp_path)
        assert (raw_df.count(), raw_df.dtypes) == (
            0,
            create_small_df(spark, [], schemas.PRICE_DOWNLOADS_SCHEMA).dtypes,
        )
        (tmp_path / "landing").mkdir(exist_ok=True)


@pytest.fixture
def observations(spark):
    rows = [
        ("RATE", weekday(0), ".", FETCHED_AT),
        ("RATE", weekday(1), " -2 ", FETCHED_AT),
        ("RATE", weekday(2), "7", FETCHED_AT),
        ("RATE", weekday(2), ".", REFETCHED_AT),
        ("RATE", weekday(3), "0", FETCHED_AT),
        ("RATE", weekday(4), "1", FETCHED_AT),
        ("UNLISTED", weekday(1), "1", FETCHED_AT),
    ]
    return create_small_df(spark, rows, schemas.MACRO_OBSERVATIONS_SCHEMA)


def test_groups_expand_to_distinct_series(spark, observations, reports):
    groups_df = create_small_df(
        spark,
        [("a", "RATE"), ("b", "RATE"), ("b", "GONE")],
        schemas.MACRO_GROUPS_SCHEMA,
    )
    expected = [("RATE", weekday(1), -2), ("RATE", weekday(2), None)]
    ingested_df, skipped_df = macro.ingest_groups(
        observations, groups_df, ["a", "b"], weekday(1), weekday(2)
    )
    assert (collect_sorted_tuples(ingested_df), collect_sorted_tuples(skipped_df)) == (
        expected,
        [("GONE",)],
    )
    assert "1 series without data" in reports.text
    assert (
        collect_sorted_tuples(
            macro.ingest_series(observations, "RATE", weekday(1), weekday(2)).rows
        )
        == expected
    )
    with pytest.raises(UnknownNameError, match="'c'"):
        macro.ingest_groups(observations, groups_df, ["a", "c"])


def test_missing_series_values_are_forward_filled(observations):
    changes_df = macro.forward_fill_with_change(
        macro.get_latest_observations(observations)
    ).where("series_id = 'RATE'")
    assert [row[2:] for row in collect_sorted_tuples(changes_df)] == [
        (None, False, None),
        (-2, False, None),
        (-2, True, 0),
        (0, False, -1),
        (1, False, None),
    ]


def test_extracts_with_different_schemas_load_into_one_table(spark, tmp_path):
    # Synthetic vendor rows that deliberately include letter codes and invalid dates.
    (tmp_path / "old.csv").write_text(
        "PERMNO,date,SHRCD,EXCHCD,SICCD,TICKER,COMNAM,ISSUNO,PRC,VOL,RET,DLRET,SHROUT\r\n"
        '5000000001,20240102,11,3.0,Z,ABC,"ABC, INC. ""NEW""",9,-12.5,-99,C,,7\r\n'
        "5000000002,20240102,11,4,100,OUT,ELSEWHERE,9,1,1,0,,7\r\n"
    )
    (tmp_path / "new.csv").write_text(
        "date,permno,shrcd,exchcd,siccd,ticker,comnam,prc,vol,ret,dlret,shrout\n02/30/2024,PERMNO,,1,,,,,,.5,-1,\n"
    )
    extract_paths = [str(tmp_path / "old.csv"), str(tmp_path / "new.csv")]
    load_security_file(spark, extract_paths[0], str(tmp_path / "table"))
    assert collect_sorted_tuples(
        load_security_file(spark, extract_paths, str(tmp_path / "table")).rows
    ) == [
        (None, None, None, 1, None, None, None, None, None, 0.5, -1, None),
        (
            5000000001,
            weekday(1),
            11,
            3,
            None,
            "ABC",
            'ABC, INC. "NEW"',
            12.5,
            -99,
            None,
            None,
            7,
        ),
    ]


def test_extract_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "short.csv").write_text("permno,date\n1,20240102\n")
    with pytest.raises(ValidationError, match="shrcd"):
        securities.read_extracts(spark, str(tmp_path / "short.csv"))


def test_security_panel_merges_duplicates_and_forward_fills_only_prices(spark):
    rows = [
        (1, weekday(0), 5.0, None, 0.1),
        (1, weekday(0), 4.0, 9.0, 0.2),
        (1, weekday(1), None, None, None),
    ]
    rows += [(None, weekday(0), 1.0, 1.0, 1.0), (1, None, 1.0, 1.0, 1.0)]
    vendor_df = create_small_df(
        spark,
        rows,
        "permno bigint, trade_date date, prc double, vol double, ret double",
    )
    assert collect_sorted_tuples(securities.build_security_panel(vendor_df)) == [
        (1, weekday(0), 5, 9, 0.2),
        (1, weekday(1), 5, None, None),
    ]


edge_case_text = st.none() | st.text(
    alphabet=" \t\r\n\",\\#'aé漢\x00\ufeff", max_size=6
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(st.tuples(*[edge_case_text] * 4), min_size=40, max_size=60))
@example(rows=[(None,) * 4, (None,) * 4, ("symbol", "company", "sector", "notes")])
@example(rows=[("OFF", "007", "a\r\nb", "x" * 70_000)])
@example(rows=[])
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path, rows):
    constituents.export_constituents(
        create_small_df(spark, rows, schemas.CONSTITUENTS_SCHEMA), str(tmp_path)
    )
    expected_df = create_small_df(
        spark,
        [[text or None for text in row] for row in rows],
        schemas.CONSTITUENTS_SCHEMA,
    )
    assert collect_sorted_tuples(
        constituents.read_constituents_export(spark, str(tmp_path))
    ) == collect_sorted_tuples(expected_df)


def test_share_class_lookup_preserves_duplicates_without_join_fanout(spark):
    rows = [
        (symbol, None, None, None) for symbol in ("A.B", "A.B", "C.D.E", "PLAIN", None)
    ]
    universe_df = universe(spark, ["A B", "A B", None])
    members_df = constituents.find_share_class_members(
        create_small_df(spark, rows, schemas.CONSTITUENTS_SCHEMA), universe_df
    )
    assert collect_sorted_tuples(members_df, "broker_symbol", "in_universe") == [
        ("A B", True),
        ("A B", True),
        ("C D E", False),
    ]


def test_yaml_catalogues_parse_all_names_as_strings(spark, tmp_path):
    (tmp_path / "universes.yaml").write_text(
        "odd:\n  - ON\n  - 007\n  - ABC B\n  - NULL\n"
    )
    (tmp_path / "groups.yaml").write_text(
        "rates:\n  LONG:   # ten years\n  SHORT:  # two years\n"
    )
    universe_df = catalogues.read_universe_config(
        spark, str(tmp_path / "universes.yaml")
    )
    assert collect_sorted_tuples(
        catalogues.require_universe_tickers(universe_df, "odd")
    ) == [("007",), ("ABC B",), ("NULL",), ("ON",)]
    groups_df = catalogues.read_group_config(spark, str(tmp_path / "groups.yaml"))
    assert collect_sorted_tuples(groups_df) == [("rates", "LONG"), ("rates", "SHORT")]


def test_unknown_universe_raises(spark):
    universe_df = universe(spark, ["A", "A"])
    assert collect_sorted_tuples(
        catalogues.count_member_bars(universe_df, bars(spark, []), "test")
    ) == [("test", "A", 2, 0, True)]
    with pytest.raises(UnknownNameError, match="Test"):
        catalogues.require_universe_tickers(universe_df, "Test")
    with pytest.raises(UnknownNameError):
        catalogues.count_member_bars(universe_df, bars(spark, []), "other")


def test_every_skipped_instrument_and_series_is_returned_and_saved(
    spark, tmp_path, observations, reports
):
    names = [f"Q{i:03d}" for i in range(150)]
    instruments_df = create_small_df(
        spark,
        [make_instrument(i, "STK", name) for i, name in enumerate(names)],
        schemas.INSTRUMENTS_SCHEMA,
    )
    empty_bars_df = create_small_df(spark, [], schemas.CONTRACT_BARS_SCHEMA)
    results = {
        "symbol": broker.ingest_broker_bars(
            empty_bars_df, instruments_df, MONDAY, skipped_dir=f"{tmp_path}/symbol"
        ),
        "series_id": macro.ingest_series(
            observations, ["RATE", *names], skipped_dir=f"{tmp_path}/series_id"
        ),
    }
    for name, result in results.items():
        skipped_table = SnapshotTable(spark, f"{tmp_path}/{name}")
        assert (
            collect_sorted_tuples(result.skipped, name)
            == collect_sorted_tuples(skipped_table.read(), name)
            == [(skipped_name,) for skipped_name in names]
        )
        assert f"all listed in {skipped_table.current().path}" in reports.text


def test_every_rejected_ticker_is_reported_with_its_first_error(
    spark, tmp_path, reports
):
    rows = [
        make_bar(f"{prefix}{i}", MONDAY, close)
        for prefix, close in (("ZERO", 0), ("NULL", None))
        for i in range(120)
    ]
    result = screen_and_build_features(
        bars(spark, [*rows, make_bar("GOOD", MONDAY)]), str(tmp_path)
    )
    expected = sorted((f"ZERO{i}", "non_positive_open") for i in range(120))
    assert (
        collect_sorted_tuples(result.rejected)
        == collect_sorted_tuples(SnapshotTable(spark, f"{tmp_path}/rejected").read())
        == expected
    )
    assert result.with_nulls.count() == 120 and collect_sorted_tuples(
        result.features, "ticker"
    ) == [("GOOD",)]
    assert f"120 tickers rejected, all listed in {tmp_path}/rejected" in reports.text
