"""Ingestion of per-ticker daily price downloads from a public site whose file layout changes over time.

The layout of each requested file is detected first. Files with the same layout are then read together using Spark's
native reader and an explicit schema, so one file's columns or types cannot affect another's.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.errors import ValidationError
from barloom.functions.parsing import parse_date, parse_number, parse_whole
from barloom.operators.panels import nullify_non_finite, union_panels
from barloom.reporting import create_small_df
from barloom.schemas import PRICE_DOWNLOADS_SCHEMA
from barloom.session import temporary_settings
from barloom.sources.catalogues import as_name_list
from barloom.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    field_count_error,
    read_text_fields,
)
from barloom.sources.files import HadoopFileSystem, literal_path
from barloom.sources.layouts import DOWNLOAD_COLUMN_MAPPING, FileLayout, detect_layout
from barloom.sources.naming import file_path, extract_name_from_path
from barloom.sources.offenders import PartialResult
from barloom.workspace import checkpoint, materialize_to_parquet

REQUIRED_HEADERS = ("Date", "Open", "High", "Low", "Close", "Volume")
NO_DATE = "no_date"

_INVALID_RECORDS_SCHEMA = (
    "ticker string, path string, reason string, record_text string"
)
_VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TEXT_PARSERS = {
    "date": lambda text: parse_date(F.regexp_extract(F.trim(text), "^[^ T]*", 0)),
    "double": parse_number,
    "bigint": parse_whole,
}


def inspect_downloads(
    spark: SparkSession, landing_dir: str, tickers: str | Sequence[str] | None = None
) -> DataFrame:
    """Return each file's ``ticker``, ``path``, ``layout`` and ``missing`` required headers.

    Downloads do not identify their ticker, so it is taken from the path: ``<name>.csv``, ``<name>.parquet`` or any
    file in a ``ticker=<name>`` directory. The format is detected from the content. Columns are matched by header,
    using either the site's or the raw table's names, regardless of order or case. If ``tickers`` is given, files for
    other tickers are never opened. Zero-byte files and a missing directory are treated as not yet landed.
    """
    if HadoopFileSystem(spark, landing_dir).exists(landing_dir):
        files = spark.read.load(
            literal_path(landing_dir), "binaryFile", recursiveFileLookup=True
        )
        files = files.select(
            extract_name_from_path("ticker").alias("ticker"), "path", "content"
        )
    else:
        files = create_small_df(spark, [], "ticker string, path string, content binary")
    if tickers is not None:
        files = files.where(F.col("ticker").isin(as_name_list(tickers)))
    file_layouts = files.select(
        "ticker",
        "path",
        detect_layout(F.col("content"), F.col("ticker")).alias("layout"),
    )
    missing = (
        F.when(~F.array_contains("layout.columns", DOWNLOAD_COLUMN_MAPPING[name]), name)
        for name in REQUIRED_HEADERS
    )
    return checkpoint(file_layouts).withColumn(
        "missing", F.array_compact(F.array(*missing))
    )


def summarize_missing_headers(files: DataFrame) -> DataFrame:
    """Aggregate ``inspect_downloads`` output by ``ticker``. ``missing_columns`` lists missing headers, or is null."""
    missing = F.array_intersect(
        F.lit(list(REQUIRED_HEADERS)), F.flatten(F.collect_set("missing"))
    )
    return files.groupBy("ticker").agg(
        F.nullif(F.array_join(missing, ","), F.lit("")).alias("missing_columns")
    )


def parse_downloads(
    files: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> PartialResult:
    """Parse and union ``files`` from ``inspect_downloads`` for dates in ``[start, end)``, without cleaning the data.

    The adjusted close and fetch time are optional, but a missing required column raises ``ValidationError``.
    Invalid records are returned in ``skipped`` regardless of date, with their ``ticker``, ``path``, ``record_text``
    and a ``reason`` of "too_short", "too_long" or "no_date". Each file is parsed once.
    """
    spark = files.sparkSession
    if invalid_file := files.where(F.size("missing") > 0).orderBy("path").first():
        raise ValidationError(
            f"{invalid_file.path} lacks the columns {', '.join(invalid_file.missing)}"
        )
    # Spark plans a scan from a file list, so only the paths for each layout need to be collected to the driver.
    layout_groups = files.groupBy("layout").agg(F.collect_list("path")).collect()
    if not layout_groups:
        return PartialResult(
            create_small_df(spark, [], PRICE_DOWNLOADS_SCHEMA),
            create_small_df(spark, [], _INVALID_RECORDS_SCHEMA),
        )
    df = union_panels(
        _read_with_layout(spark, FileLayout(*layout), paths)
        for layout, paths in layout_groups
    )
    is_out_of_range = F.coalesce(
        (F.col("trade_date") < start) | (F.col("trade_date") >= end), F.lit(False)
    )
    with temporary_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        df = materialize_to_parquet(
            df.where(~is_out_of_range | F.isnotnull("suspect")), "downloads"
        )

    flagged = df.where(F.isnotnull("suspect")).select("ticker", "suspect.*")
    numbered = flagged.withColumn(
        "number", F.row_number().over(Window.partitionBy("path").orderBy("position"))
    )
    invalid_records = numbered.where(
        (F.col("number") > F.col("label_rows")) | (F.col("reason") != NO_DATE)
    )
    valid_records = df.where(F.isnull("suspect")).drop("suspect")
    return PartialResult(
        valid_records,
        invalid_records.select(StructType.fromDDL(_INVALID_RECORDS_SCHEMA).names),
    )


def raise_on_invalid_records(invalid_records: DataFrame) -> None:
    """Raise ``ValidationError`` if ``parse_downloads`` skipped any records, reporting the first file by path."""
    if (
        record := invalid_records.select("path", "reason")
        .orderBy("path", F.desc("reason"))
        .first()
    ):
        is_corrupt = record.reason != NO_DATE
        description = (
            "records with too few or too many fields"
            if is_corrupt
            else "rows without a readable date"
        )
        raise ValidationError(f"{record.path} has {description}")


def _read_with_layout(
    spark: SparkSession, layout: FileLayout, paths: Sequence[str]
) -> DataFrame:
    """Read files into the raw table's schema, flagging extra header rows and invalid records in ``suspect``."""
    paths = list(map(literal_path, paths))
    fields = StructType.fromDDL(layout.schema).fields
    reason = F.lit(NO_DATE)
    text = F.to_csv(
        F.struct(*(F.col(f"`{field.name}`").cast("string") for field in fields)),
        _VERBATIM_CSV_OPTIONS,
    )
    if layout.file_format == "csv":
        is_non_blank = F.trim(F.concat_ws("", *(field.name for field in fields))) != ""
        df = read_text_fields(
            spark, paths, [field.name for field in fields], multiLine=True
        ).where(is_non_blank)
        is_corrupt = F.isnotnull(CORRUPT_RECORD_COLUMN)
        reason = F.coalesce(field_count_error(len(fields)), reason)
        text = F.coalesce(CORRUPT_RECORD_COLUMN, text)
    else:
        df = spark.read.schema(layout.schema).parquet(*paths)
        is_corrupt = F.lit(False)

    def cast_column(column: str, target_type: str) -> Column:
        if column not in layout.columns:
            return F.lit(None).cast(target_type)
        index = layout.columns.index(column)
        source_column = F.col(f"`{fields[index].name}`")
        source_type = fields[index].dataType.simpleString()
        if timezone := layout.zones[index]:
            return _to_local_timestamp(source_column, source_type, timezone).try_cast(
                target_type
            )
        return _safe_cast(source_column, source_type, target_type)

    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(PRICE_DOWNLOADS_SCHEMA)[1:]
    }
    exprs = {
        column: cast_column(column, target_type)
        for column, target_type in dtypes.items()
    }
    error_details = F.struct(
        file_path().alias("path"),
        # Each CSV file is read by a single task, so its extra header rows get the lowest positions.
        F.monotonically_increasing_id().alias("position"),
        F.lit(layout.label_rows).alias("label_rows"),
        reason.alias("reason"),
        text.alias("record_text"),
    )
    exprs["suspect"] = F.when(is_corrupt | F.isnull(exprs["trade_date"]), error_details)
    output_exprs = {"ticker": extract_name_from_path("ticker"), **exprs}
    return nullify_non_finite(
        df.select(*(expr.alias(name) for name, expr in output_exprs.items()))
    )


def _to_local_timestamp(timestamp: Column, source_type: str, timezone: str) -> Column:
    """Convert a UTC timestamp to the file's ``timezone``, so midnight keeps its date in any session time zone."""
    if source_type == "bigint":
        microseconds = F.call_function("div", timestamp, F.lit(1_000))
        timestamp = F.timestamp_add(
            "MICROSECOND", microseconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        )
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), timestamp)


def _safe_cast(value: Column, source_type: str, target_type: str) -> Column:
    """Cast ``value`` to ``target_type``, returning null if it is malformed or an integer cast would truncate it."""
    needs_parsing = source_type == "string" or (
        target_type == "date" and source_type.endswith("int")
    )
    if needs_parsing and target_type in _TEXT_PARSERS:
        return _TEXT_PARSERS[target_type](value.cast("string"))
    if target_type == "bigint" and not source_type.endswith("int"):
        return F.when(value.try_cast(target_type) == value, value.try_cast(target_type))
    return value.try_cast(target_type)
