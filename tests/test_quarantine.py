"""Tests for quarantining malformed records in the research vendor's extracts. All records are synthetic."""

import bz2
import csv
import gzip
import io
import random

import pytest

from barloom.errors import ValidationError
from barloom.jobs.loads import load_security_file
from barloom.session import temporary_settings
from barloom.sources.tables import SnapshotTable
from tests.builders import collect_sorted_tuples

HEADER = "permno,date,shrcd,exchcd,siccd,ticker,comnam,prc,vol,ret,dlret,shrout,issuno"
SOUND = '1,20240102,11,1,100,ABC,"ABC, INC.",12.5,100,0.01,,7,9'
OTHER_EXCHANGE_RECORD = SOUND.replace(",11,1,", ",11,4,")
UNQUOTED_RECORD = SOUND.replace('"', "")


def as_line(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_malformed_records_are_quarantined_verbatim_and_counts_reconcile(
    spark, tmp_path, reports
):
    short_records = [" 1,20240102,11 ", SOUND[:-2], SOUND[:30]]
    (tmp_path / "old.csv").write_text(
        "\r\n".join(
            [
                HEADER,
                SOUND,
                UNQUOTED_RECORD,
                "",
                UNQUOTED_RECORD,
                *short_records,
                OTHER_EXCHANGE_RECORD,
                HEADER,
            ]
        )
    )
    (tmp_path / "new.csv").write_text("\n".join([HEADER, SOUND, SOUND, ""]))
    result = load_security_file(spark, f"{tmp_path}/*.csv", f"{tmp_path}/table")
    assert (
        collect_sorted_tuples(result.rows, "comnam", "vol", "ret")
        == [("ABC, INC.", 100, 0.01)] * 3
    )
    expected_rejects = [
        *[("too_long", UNQUOTED_RECORD)] * 2,
        *(("too_short", record) for record in sorted(short_records)),
    ]
    assert collect_sorted_tuples(result.report()) == [
        ("new", None, None, 2, 2, 0, 0),
        *(("old", *reject, 8, 1, 2, 5) for reject in expected_rejects),
    ]
    assert "10 records read: 3 loaded, 2 filtered and 5 rejected" in reports.text

    load_security_file(spark, f"{tmp_path}/new.csv", f"{tmp_path}/table")
    assert [
        SnapshotTable(spark, f"{tmp_path}/table{suffix}").read().count()
        for suffix in ("", "/rejected")
    ] == [2, 0]


@pytest.mark.parametrize("multiline", [False, True])
def test_each_extract_is_validated_against_its_own_header(spark, tmp_path, multiline):
    column_names, fields = csv.reader([HEADER, SOUND])
    wide_record = ["extra", *fields]
    narrow_record = fields[:-1]

    def make_extract(
        header: list[str], *records: list[str], line_end: str = "\n"
    ) -> bytes:
        return "".join(as_line(row) + line_end for row in (header, *records)).encode()

    extracts = {
        "usual.csv": make_extract(column_names, fields, wide_record),
        "wide [1] 100%+.csv": make_extract(
            ["EXTRA", *column_names], wide_record, fields
        ),
        "narrow.csv": b"\xef\xbb\xbf"
        + make_extract(column_names[:-1], narrow_record, fields, line_end="\r\n"),
        "reversed.csv.gz": gzip.compress(
            b"\n" + make_extract(column_names[::-1], fields[::-1])
        ),
        "source_file=packed/part.bz2": bz2.compress(
            make_extract(HEADER.upper().split(","), fields)
        ),
        "blank.csv": b"\n\n",
        "empty.csv": b"",
    }
    (tmp_path / "landing/source_file=packed").mkdir(parents=True)
    for name, content in extracts.items():
        (tmp_path / "landing" / name).write_bytes(content)
    paths = [f"{tmp_path}/landing", f"{tmp_path}/landing/u*.csv"]
    result = load_security_file(spark, paths, f"{tmp_path}/table", multiline)
    assert (
        collect_sorted_tuples(result.rows, "permno", "comnam", "vol", "ret", "shrout")
        == [(1, "ABC, INC.", 100, 0.01, 7)] * 5
    )
    assert collect_sorted_tuples(
        result.report(), "source_file", "reason", "record_text", "n_read"
    ) == [
        ("narrow", "too_long", SOUND, 2),
        ("packed", None, None, 1),
        ("reversed", None, None, 1),
        ("usual", "too_long", as_line(wide_record), 2),
        ("wide [1] 100%+", "too_short", SOUND, 2),
    ]


def test_missing_extract_or_required_column_raises_before_writing(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    with pytest.raises(ValidationError, match="no extract"):
        load_security_file(spark, f"{tmp_path}/*.csv", f"{tmp_path}/table")
    (tmp_path / "complete.csv").write_text("\n".join([HEADER, SOUND, SOUND]))
    (tmp_path / "partial.csv").write_text(HEADER.replace(",dlret", ""))
    with pytest.raises(ValidationError, match="partial.csv lacks the columns dlret"):
        load_security_file(spark, f"{tmp_path}/*.csv", f"{tmp_path}/table")
    assert not (tmp_path / "table").exists()


def test_fail_on_long_records_raises_before_writing(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "\n".join([HEADER, SOUND, f"{OTHER_EXCHANGE_RECORD},"])
    )
    with pytest.raises(ValidationError, match="long has a record with too many fields"):
        load_security_file(
            spark,
            f"{tmp_path}/long.csv",
            f"{tmp_path}/table",
            fail_on_long_records=True,
        )
    assert not (tmp_path / "table").exists()


def test_multiline_record_is_validated_as_one_record(spark, tmp_path):
    multiline_record = SOUND.replace(", INC", ",\nINC")
    (tmp_path / "breaks.csv").write_text(
        "\n".join(
            [
                HEADER,
                multiline_record,
                f"{multiline_record},extra",
                "1,2",
                multiline_record,
                "",
            ]
        )
    )
    result = load_security_file(
        spark, f"{tmp_path}/breaks.csv", f"{tmp_path}/table", multiline=True
    )
    assert collect_sorted_tuples(result.rows, "comnam") == [("ABC,\nINC.",)] * 2
    assert collect_sorted_tuples(result.rejected) == [
        ("breaks", "too_long", f"{multiline_record},extra"),
        ("breaks", "too_short", "1,2"),
    ]


def test_edge_case_records_follow_csv_rules_across_input_splits(spark, tmp_path):
    rng = random.Random(7)
    tokens = ["", "1", " ", ",", '"', '""', "\\", "#", "\t", "é漢", "x" * 300]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(n_fields)]
        for n_fields in rng.choices([2, 3, 12, 13, 13, 14, 30], k=1_500)
    ]
    records.append(["y" * 3_000_000, ","])
    (tmp_path / "awkward.csv").write_text(
        "\n".join([HEADER, *map(as_line, records)]), "utf-8"
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "400k"}):
        result = load_security_file(
            spark, f"{tmp_path}/awkward.csv", f"{tmp_path}/table"
        )
    expected_rejects = [
        ("too_long" if len(record) > 13 else "too_short", as_line(record))
        for record in records
        if len(record) != 13
    ]
    assert collect_sorted_tuples(result.rejected, "reason", "record_text") == sorted(
        expected_rejects
    )
    assert result.accounts.first().n_read == len(records)
