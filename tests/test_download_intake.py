"""Tests for ingesting downloads with mixed formats and schemas. All files are synthetic, some deliberately corrupt."""

import gzip
import itertools

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.cli import BAD_REQUEST, SUCCESS, main
from barloom.errors import ValidationError
from barloom.jobs.loads import intake_downloads, load_downloads
from barloom.session import temporary_settings
from barloom.sources.tables import SnapshotTable
from tests.builders import MONDAY, NAN, collect_sorted_tuples, weekday

SAMPLE_PRICE_ROW = {
    "Date": MONDAY,
    "Open": 1.0,
    "High": 2.0,
    "Low": 0.5,
    "Close": 1.5,
    "Volume": 7,
}


class LandingFixture:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "landing"
        self.place = (spark, str(self.folder), str(base_dir / "raw"))

    def file(self, name: str):
        (self.folder / name).parent.mkdir(parents=True, exist_ok=True)
        return self.folder / name

    def parquet(self, name: str, *drop_columns: str, **overrides) -> None:
        row = {
            header: value
            for header, value in (SAMPLE_PRICE_ROW | overrides).items()
            if header not in drop_columns
        }
        pq.write_table(pa.Table.from_pylist([row]), self.file(name))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFixture(spark, tmp_path)


def test_flattens_two_and_three_row_csv_headers(landing):
    headers = "Close,High,Low,Open,Volume"
    row = "2024-01-01,1.5,2,0.5,1,7"
    landing.file("TWO.csv").write_text(f"Date,{headers}\n{',TWO' * 5}\n{row}\n")
    landing.file("THREE.csv").write_text(
        f"Price,{headers}\r\nTicker{',THREE' * 5}\r\nDate,,,,,\r\n{row}\r\n"
    )
    landing.file("[A],B*.csv").write_text(
        f"Date,{headers}\n" + ',"[A],B*"' * 5 + f"\n{row}"
    )
    landing.file("ZIPPED.csv.gz").write_bytes(
        gzip.compress(f"Date,{headers}\n{',ZIPPED' * 5}\n{row}\n".encode())
    )
    landing.file("7.csv").write_text(f"Date,{headers}\n2024-01-01{',7' * 5}\n")
    landing.file("8.csv").write_text(f"Date,{headers}\n{',8' * 5}\n{row}\n")
    assert collect_sorted_tuples(load_downloads(*landing.place)) == [
        ("7", MONDAY, 7, 7, 7, 7, None, 7, None),
        *(
            (ticker, MONDAY, 1, 2, 0.5, 1.5, None, 7, None)
            for ticker in ("8", "THREE", "TWO", "ZIPPED", "[A],B*")
        ),
    ]


def test_reads_each_parquet_file_with_its_own_schema(landing):
    landing.parquet("A.parquet")
    landing.parquet("B.parquet", Volume=7.0, Open=1)
    landing.parquet("C.parquet", Date="01/01/2024", Close=" 1.5", Volume="7")
    landing.parquet("D.parquet", Date=20240101, Close=None, Volume=NAN, Note=[1])
    loaded = collect_sorted_tuples(
        load_downloads(*landing.place), "trade_date", "open_px", "close_px", "volume"
    )
    assert loaded == [(MONDAY, 1, None, None), *[(MONDAY, 1, 1.5, 7)] * 3]


def test_pandas_timestamps_preserve_date_across_units_and_time_zones(landing):
    for index, (unit, tz) in enumerate(
        itertools.product(["ns", "ms"], [None, "Asia/Tokyo", "UTC"])
    ):
        midnight = pd.DatetimeIndex([MONDAY], tz=tz, name="Date").as_unit(unit)
        pdf = (
            pd.DataFrame(SAMPLE_PRICE_ROW, midnight)
            .drop(columns="Date")
            .astype({"Volume": f"uint{8 << index % 4}"})
        )
        pdf.to_parquet(landing.file(f"{index}.parquet"))
    pdf.tz_localize(None).to_parquet(
        landing.file("legacy.parquet"), use_deprecated_int96_timestamps=True
    )
    assert (
        collect_sorted_tuples(load_downloads(*landing.place), "trade_date", "volume")
        == [(MONDAY, 7)] * 7
    )


def test_missing_column_fails_only_loads_that_include_the_file(spark, landing):
    landing.parquet("GOOD.parquet")
    landing.parquet("THIN.parquet", "Close")
    with pytest.raises(ValidationError, match="THIN.parquet lacks the columns Close"):
        load_downloads(*landing.place)
    assert not SnapshotTable(spark, landing.place[2]).exists()

    landing.file("TORN.parquet").write_bytes(b"PAR1" + b"\xff" * 50_000)
    # Spark fails on files over this size limit, so the corrupt file must be filtered out by name before it is read.
    with temporary_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "10000"}):
        assert collect_sorted_tuples(
            load_downloads(*landing.place, tickers="GOOD"), "ticker"
        ) == [("GOOD",)]


def test_intake_loads_complete_downloads_and_reports_missing_columns(
    spark, landing, reports
):
    landing.parquet("ticker=WHOLE/1.parquet")
    landing.parquet(
        "ticker=WHOLE/2.parquet", Date=weekday(3), Close=None, **{"Adj Close": 1.25}
    )
    landing.parquet("ticker=PARTLY/1.parquet")
    landing.parquet("ticker=PARTLY/2.parquet", "Volume")
    landing.parquet("ticker=PARTLY/3.parquet", "Low", "Date")
    landing.file("QUIET.csv").write_text(",".join(SAMPLE_PRICE_ROW))
    landing.file("TORN.parquet").write_bytes(b"PAR1 and no more")
    landing.file("PAGE.csv").write_text("<html>Too many requests</html>")
    raw_df, report_df, _ = intake_downloads(*landing.place)
    empty_stats = (0, *[None] * 8)
    required_columns = "Date,Open,High,Low,Close,Volume"
    assert collect_sorted_tuples(report_df) == [
        ("PAGE", required_columns, *empty_stats),
        ("PARTLY", "Date,Low,Volume", *empty_stats),
        ("QUIET", None, *empty_stats),
        ("TORN", required_columns, *empty_stats),
        ("WHOLE", None, 2, MONDAY, weekday(3), 1, 2, 0.5, None, 1.25, 7),
    ]
    assert collect_sorted_tuples(raw_df, "ticker") == [("WHOLE",)] * 2
    assert SnapshotTable(spark, f"{landing.place[2]}/incomplete").read().count() == 3
    assert "3 downloads without a required column" in reports.text


def test_cli_skips_incomplete_downloads_only_with_flag(spark, landing):
    landing.parquet("THIN.parquet", "Close")
    command = [
        "ingest-downloads",
        "--landing",
        landing.place[1],
        "--output",
        landing.place[2],
    ]
    assert [main(command), main([*command, "--skip-incomplete"])] == [
        BAD_REQUEST,
        SUCCESS,
    ]
    assert SnapshotTable(spark, landing.place[2]).read().isEmpty()


def test_ticker_header_row_accepts_alternate_share_class_notation(landing):
    headers = ",".join(SAMPLE_PRICE_ROW)
    row = "2024-01-01,1,2,0.5,1.5,7"
    landing.file("ABC B.csv").write_text(f"{headers}\n{',abc-B' * 5}\n{row}\n")
    assert collect_sorted_tuples(
        load_downloads(*landing.place), "ticker", "close_px"
    ) == [("ABC B", 1.5)]
    landing.file("ABC C.csv").write_text(f"{headers}\n{',ABC-B' * 5}\n{row}\n")
    with pytest.raises(
        ValidationError, match="ABC C.csv has rows without a readable date"
    ):
        load_downloads(*landing.place)


def test_corrupt_gzip_and_unsupported_column_types_count_as_incomplete(landing):
    lines = [
        ",".join(SAMPLE_PRICE_ROW),
        *(f"{weekday(day)},1,2,0.5,1.5,{day}" for day in range(5_000)),
    ]
    compressed = gzip.compress("\n".join(lines).encode())
    landing.file("WHOLE.csv.gz").write_bytes(compressed)
    landing.file("CUT.csv.gz").write_bytes(compressed[:-100])
    landing.file("FLIPPED.csv.gz").write_bytes(
        compressed[:-8] + bytes([compressed[-8] ^ 1]) + compressed[-7:]
    )
    landing.parquet("NESTED.parquet", Close=[1.5], Volume={"shares": 7})
    required_columns = ",".join(SAMPLE_PRICE_ROW)
    assert collect_sorted_tuples(
        intake_downloads(*landing.place).report, "ticker", "missing_columns", "n_loaded"
    ) == [
        ("CUT", required_columns, 0),
        ("FLIPPED", required_columns, 0),
        ("NESTED", "Close,Volume", 0),
        ("WHOLE", None, 5_000),
    ]


def test_quarantine_preserves_malformed_records_and_loads_valid_ones(
    spark, landing, reports
):
    headers = ",".join(SAMPLE_PRICE_ROW)
    valid_record = "2024-01-01,1,2,0.5,1.5,7"
    malformed = {
        ",A,A,A,A,A": "no_date",
        '2024-02-30," 1,5",2,0.5,1.5,7': "no_date",
        "1999-01-04,1,2,0.5,1.5,7,000": "too_long",
        '2024-01-03,"1,2,3,4,5,6"': "too_short",
    }
    landing.file("A.csv").write_text(
        "\r\n".join([headers, ",A" * 5, *malformed, valid_record, *malformed])
    )
    landing.file("B.csv").write_text(
        f"Price,Open,High,Low,Close,Volume\nTicker{',B' * 5}\nDate,,,,,\n{valid_record}\n"
    )
    landing.parquet("C.parquet", Date="soon")
    with pytest.raises(
        ValidationError, match="A.csv has records with too few or too many fields"
    ):
        intake_downloads(*landing.place)
    assert not (landing.folder.parent / "raw").exists()

    result = intake_downloads(*landing.place, start=MONDAY, quarantine=True)
    assert collect_sorted_tuples(result.rows) == [
        (ticker, MONDAY, 1, 2, 0.5, 1.5, None, 7, None) for ticker in "AB"
    ]
    assert collect_sorted_tuples(result.accounts()) == [
        *(
            ("A", reason, text, 1, 8)
            for text, reason in malformed.items()
            for _ in range(2)
        ),
        ("B", None, None, 1, 0),
        ("C", "no_date", "soon,1.0,2.0,0.5,1.5,7", 0, 1),
    ]
    assert "9 faulty records of downloads" in reports.text


def test_valid_load_clears_previously_rejected_records(spark, landing):
    landing.parquet("A.parquet", Date=None)
    command = [
        "ingest-downloads",
        "--landing",
        landing.place[1],
        "--output",
        landing.place[2],
    ]
    rejected = SnapshotTable(spark, f"{landing.place[2]}/rejected")
    assert [
        main(command),
        main([*command, "--quarantine"]),
        rejected.read().count(),
    ] == [BAD_REQUEST, SUCCESS, 1]
    landing.parquet("A.parquet")
    assert [main(command), rejected.read().count()] == [SUCCESS, 0]
