"""Detect the layout of a price download from its CSV header rows or Parquet footer."""

import csv
import gzip
import io
import itertools
import re
import sys
import zlib
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps the site's headers to raw table column names.
DOWNLOAD_COLUMN_MAPPING = {
    "Date": "trade_date",
    "Open": "open_px",
    "High": "high_px",
    "Low": "low_px",
    "Close": "close_px",
    "Adj Close": "adj_close",
    "Volume": "volume",
}
HEADER_BYTES = 2**14

_HEADER_TO_COLUMN = {
    header.lower(): column for header, column in DOWNLOAD_COLUMN_MAPPING.items()
} | {column: column for column in (*DOWNLOAD_COLUMN_MAPPING.values(), "fetched_at")}
_LAYOUT_SCHEMA = "file_format string, schema string, columns array<string>, zones array<string>, label_rows int"
_PARQUET_MAGIC = b"PAR1"
_GZIP_MAGIC = b"\x1f\x8b"
# Separators that vendors use between a symbol and its share class.
_SHARE_CLASS_SEPARATOR = re.compile("[ ./-]")


class FileLayout(NamedTuple):
    """A file's format and read ``schema``. ``columns`` maps each field to a raw table column, or "" if unmapped.

    ``zones`` holds each timestamp field's time zone, or "" for other fields. Nanosecond timestamps are read as
    integers. ``label_rows`` counts the extra header rows, which repeat the ticker or name the date column.
    """

    file_format: str
    schema: str
    columns: list[str]
    zones: list[str]
    label_rows: int = 0


def detect_layout(content: Column, ticker: Column) -> Column:
    """Detect a file's ``FileLayout`` from its binary ``content``.

    Only the footer or first ``HEADER_BYTES`` leave the JVM. Gzip files are passed in full to verify their checksum.
    """
    is_gzip = F.substring(content, 1, len(_GZIP_MAGIC)) == _GZIP_MAGIC
    is_parquet = F.substring(content, 1, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
    # A Parquet file ends with the footer, its 4-byte little-endian length, and the magic number.
    footer_length_hex = F.concat(
        *(F.hex(F.substring(content, -offset, 1)) for offset in range(5, 9))
    )
    footer_size = F.least(
        F.conv(footer_length_hex, 16, 10).cast("long") + 8, F.length(content)
    )
    footer = F.substring(content, -footer_size, footer_size)
    sample = (
        F.when(is_parquet, footer)
        .when(is_gzip, content)
        .otherwise(F.substring(content, 1, HEADER_BYTES))
    )
    return_type = StructType.fromDDL(_LAYOUT_SCHEMA)

    def read_layouts(
        parquet_flags: pa.Array, samples: pa.Array, tickers: pa.Array
    ) -> pa.Array:
        files = zip(parquet_flags.to_pylist(), samples.to_pylist(), tickers.to_pylist())
        layouts = [
            (
                detect_parquet_layout(data)
                if is_footer
                else detect_csv_layout(data, symbol)
            )
            for is_footer, data, symbol in files
        ]
        return pa.array(layouts, to_arrow_type(return_type))

    return F.arrow_udf(read_layouts, return_type)(is_parquet, sample, ticker)


def detect_parquet_layout(footer: bytes) -> FileLayout:
    """Build a layout from the known numeric, date/time and string columns, keeping their source types.

    An unreadable footer produces a layout with no columns.
    """
    try:
        arrow_schema = pq.ParquetFile(
            pa.BufferReader(_PARQUET_MAGIC + footer), coerce_int96_timestamp_unit="us"
        ).schema_arrow
    except (pa.ArrowException, OSError):
        arrow_schema = []
    fields = [
        field
        for field in arrow_schema
        if _resolve_column_name(field.name) and _is_convertible(field.type)
    ]
    schema = ", ".join(
        f"`{field.name}` {_to_spark_type(field.type)}" for field in fields
    )
    timezones = [
        field.type.tz or "UTC" if pa.types.is_timestamp(field.type) else ""
        for field in fields
    ]
    return FileLayout(
        "parquet",
        schema,
        [_resolve_column_name(field.name) for field in fields],
        timezones,
    )


def _is_convertible(arrow_type: pa.DataType) -> bool:
    if pa.types.is_dictionary(arrow_type):
        return _is_convertible(arrow_type.value_type)
    numeric_checks = (
        pa.types.is_integer,
        pa.types.is_float32,
        pa.types.is_float64,
        pa.types.is_decimal128,
    )
    other_checks = (
        pa.types.is_date,
        pa.types.is_timestamp,
        pa.types.is_string,
        pa.types.is_large_string,
        pa.types.is_null,
    )
    return any(check(arrow_type) for check in (*numeric_checks, *other_checks))


def _to_spark_type(arrow_type: pa.DataType) -> str:
    """Return the Spark SQL type used to read a Parquet column of this Arrow type."""
    if pa.types.is_timestamp(arrow_type):
        return "bigint" if arrow_type.unit == "ns" else "timestamp_ntz"
    if pa.types.is_unsigned_integer(arrow_type):
        return {64: "decimal(20, 0)", 32: "bigint"}.get(arrow_type.bit_width, "int")
    return (
        "int"
        if pa.types.is_null(arrow_type)
        else from_arrow_type(arrow_type).simpleString()
    )


def detect_csv_layout(head: bytes, ticker: str) -> FileLayout:
    """Build an all-string layout from the CSV header rows.

    The first row names the fields. A second may repeat the ticker, in which case a third may name the date column.
    """
    if head.startswith(_GZIP_MAGIC):
        head = _decompress_head(head)
    records = csv.reader(io.StringIO(head.decode("utf-8-sig", "replace"), newline=""))
    trimmed = ([field.strip(" ") for field in record] for record in records)
    headers, second_row, third_row = itertools.islice(
        itertools.chain(filter(any, trimmed), itertools.repeat([])), 3
    )
    repeats_ticker = set(map(_normalize_ticker, second_row[1:])) == {
        _normalize_ticker(ticker)
    }
    label_rows = int(repeats_ticker and not second_row[0][:1].isdigit())
    if (
        label_rows
        and third_row
        and _resolve_column_name(third_row[0]) == "trade_date"
        and not any(third_row[1:])
    ):
        headers[0], label_rows = third_row[0], 2
    schema = ", ".join(f"field_{index} string" for index in range(len(headers)))
    return FileLayout(
        "csv",
        schema,
        [_resolve_column_name(header) for header in headers],
        [""] * len(headers),
        label_rows,
    )


def _decompress_head(compressed: bytes) -> bytes:
    """Decompress the first ``HEADER_BYTES`` of a gzip file. Return empty bytes if it is truncated or corrupt."""
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(compressed)) as file:
            head = file.read(HEADER_BYTES)
            file.seek(0, io.SEEK_END)
    except (EOFError, OSError, zlib.error):
        return b""
    return head


def _normalize_ticker(ticker: str) -> str:
    return _SHARE_CLASS_SEPARATOR.sub(" ", ticker.strip(" ")).casefold()


def _resolve_column_name(header: str) -> str:
    return _HEADER_TO_COLUMN.get(header.strip().lower(), "")
