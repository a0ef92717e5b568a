"""Strict CSV reading: group files by header, preserve raw string values and retain corrupt records."""

import codecs
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barloom.sources.files import make_head_reader

CORRUPT_RECORD_COLUMN = "_ragged_record"
TOO_SHORT, TOO_LONG = "too_short", "too_long"
HEAD_BYTES = 2**16
MAX_CONCURRENT_READS = 32

# By default, Spark escapes with a backslash, trims values on write and auto-detects line endings on read.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}

# Matches a quoted field, including its closing quote if present.
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"?'


def group_files_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[bytes, list[str]]:
    """Group the distinct files in ``paths`` by their first non-blank line, including its line ending.

    ``paths`` may contain files, directories and globs. Whitespace-only files are skipped. A Spark scan cannot stop
    after a file's first line, so headers are read on the driver at planning time, like the file listing. Up to
    ``MAX_CONCURRENT_READS`` files are open at once, and at most ``HEAD_BYTES`` are read from each.
    """
    files = sorted(
        map(
            unquote, spark.read.text(list(paths), recursiveFileLookup=True).inputFiles()
        )
    )
    read_head = make_head_reader(spark, HEAD_BYTES)
    files_by_header = defaultdict(list)

    def read_header_line(file: str) -> bytes | None:
        head = read_head(file)
        lines = head.removeprefix(codecs.BOM_UTF8).splitlines(keepends=True)
        return next(
            filter(bytes.strip, lines), b"" if len(head) == HEAD_BYTES else None
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_READS) as pool:
        for file, header in zip(files, pool.map(read_header_line, files)):
            if header is not None:
                files_by_header[header].append(file)
    return dict(files_by_header)


def read_text_fields(
    spark: SparkSession, paths: str | list[str], columns: Sequence[str], **options
) -> DataFrame:
    """Read CSV data rows as strings, capturing records with the wrong field count in ``CORRUPT_RECORD_COLUMN``.

    The other fields of a corrupt record may be misaligned and must not be used. Blank lines are skipped.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, CORRUPT_RECORD_COLUMN)]
    )
    default_options = {
        "header": True,
        "escape": '"',
        "recursiveFileLookup": True,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        # Spark only checks the field count when it tokenizes every field, including those the query doesn't use.
        "columnPruning": False,
    }
    return spark.read.schema(schema).options(**default_options | options).csv(paths)


def field_count_error(n_expected: int) -> Column:
    """Classify a ``read_text_fields`` record as ``TOO_SHORT`` or ``TOO_LONG``; null if its field count is correct."""
    n_fields = (
        F.regexp_count(
            F.regexp_replace(CORRUPT_RECORD_COLUMN, _QUOTED_FIELD_PATTERN, ""),
            F.lit(","),
        )
        + 1
    )
    return F.when(n_fields > n_expected, TOO_LONG).when(
        F.isnotnull(CORRUPT_RECORD_COLUMN), TOO_SHORT
    )
