"""Reader for the research vendor's daily stock file: CSV extracts keyed by a permanent security number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.errors import ValidationError
from barloom.functions.parsing import (
    empty_to_null,
    parse_date,
    parse_number,
    parse_whole,
)
from barloom.functions.timeline import SECURITY_DAYS
from barloom.operators.cleaning import forward_fill
from barloom.operators.panels import union_panels
from barloom.schemas import SECURITY_FIELDS
from barloom.sources.catalogues import as_name_list
from barloom.sources.csv_files import (
    LOSSLESS_CSV_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    TOO_LONG,
    TOO_SHORT,
    group_files_by_header,
    field_count_error,
    read_text_fields,
)
from barloom.sources.files import literal_path
from barloom.sources.naming import extract_name_from_path

# The vendor's codes for the three main exchanges.
MAIN_EXCHANGES = (1, 2, 3)

LOADED, FILTERED = "loaded", "filtered"

_SPLITTABLE_CSV_OPTIONS = {
    name: value
    for name, value in LOSSLESS_CSV_OPTIONS.items()
    if name not in ("multiLine", "lineSep")
}


def read_extracts(
    spark: SparkSession, paths: str | Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read all extracts into ``source_file``, the twelve required fields as strings, ``reason`` and ``record_text``.

    The last two are null unless a record's field count differs from its header's. In that case ``reason`` is
    "too_short" or "too_long", ``record_text`` holds the raw record, and all fields are null, as they may be misaligned.

    Each path is a file, directory or glob, and a file matched by several paths is read once. Each file is parsed with
    its own header, so files may differ in column order, case and count, in line endings and in compression. Empty
    files are skipped. Raises ``ValidationError`` eagerly if a column is missing or no extract is found.

    An extract is named after its file, or after a ``source_file=<name>`` directory that groups several files. Spark
    splits large files across tasks unless ``multiline`` is set to allow line breaks inside values.
    """
    corrupt_record = F.col(CORRUPT_RECORD_COLUMN)

    def read_file_group(header_line: bytes, files: list[str]) -> DataFrame:
        options = _csv_options(header_line, multiline)
        literal_paths = list(map(literal_path, files))
        header = (
            spark.read.options(**_SPLITTABLE_CSV_OPTIONS).csv(literal_paths[0]).columns
        )
        column_by_field = {
            "date_text" if name.lower() == "date" else name.lower(): name
            for name in header
        }
        missing_fields = [
            field for field in SECURITY_FIELDS if field not in column_by_field
        ]
        if missing_fields:
            raise ValidationError(
                f"{files[0]} lacks the columns {', '.join(missing_fields)}"
            )
        return read_text_fields(spark, literal_paths, header, **options).select(
            extract_name_from_path("source_file").alias("source_file"),
            *(
                F.when(F.isnull(corrupt_record), F.col(column_by_field[field])).alias(
                    field
                )
                for field in SECURITY_FIELDS
            ),
            field_count_error(len(header)).alias("reason"),
            corrupt_record.alias("record_text"),
        )

    if not (files_by_header := group_files_by_header(spark, as_name_list(paths))):
        raise ValidationError(
            f"There is no extract in {', '.join(as_name_list(paths))}"
        )
    return union_panels(
        read_file_group(*file_group) for file_group in files_by_header.items()
    )


def _csv_options(header_line: bytes, multiline: bool) -> dict[str, str]:
    """Return CSV options. Multiline LF files set ``lineSep`` to preserve CRs in values; Spark detects other endings."""
    if multiline and not header_line.endswith((b"\r", b"\r\n")):
        return LOSSLESS_CSV_OPTIONS
    return _SPLITTABLE_CSV_OPTIONS | {"multiLine": str(multiline)}


def parse_security_days(
    extracts_df: DataFrame, exchanges: Sequence[int] = MAIN_EXCHANGES
) -> DataFrame:
    """Filter to ``exchanges`` and parse the fields. Letter codes and malformed values become null; their rows are kept.

    The vendor marks a quote midpoint with a negative price, so the absolute value is used.
    """
    return extracts_df.where(_is_listed(exchanges)).select(*_typed_fields())


def classify_records(
    records_df: DataFrame, exchanges: Sequence[int] = MAIN_EXCHANGES
) -> DataFrame:
    """Label each row from ``read_extracts`` with an ``outcome``: "loaded", "filtered" or its rejection reason.

    Loaded records carry their ``parse_security_days`` row in the ``day`` struct; rejected ones keep ``record_text``.
    """
    outcome = F.coalesce(
        "reason", F.when(_is_listed(exchanges), LOADED).otherwise(FILTERED)
    )
    day_struct = F.when(F.col("outcome") == LOADED, F.struct(*_typed_fields())).alias(
        "day"
    )
    return records_df.withColumn("outcome", outcome).select(
        "source_file", "outcome", "record_text", day_struct
    )


def count_outcomes(classified_df: DataFrame) -> DataFrame:
    """Count the read, loaded, filtered and rejected records per ``source_file`` in ``classify_records`` output."""
    outcomes_by_metric = {
        "n_loaded": [LOADED],
        "n_filtered": [FILTERED],
        "n_rejected": [TOO_SHORT, TOO_LONG],
    }
    counts = (
        F.count_if(F.col("outcome").isin(outcomes)).alias(name)
        for name, outcomes in outcomes_by_metric.items()
    )
    return classified_df.groupBy("source_file").agg(
        F.count("*").alias("n_read"), *counts
    )


def _is_listed(exchanges: Sequence[int]) -> Column:
    return parse_whole("exchcd", "int").isin(list(exchanges))


def _typed_fields() -> list[Column]:
    return [
        parse_whole("permno").alias("permno"),
        parse_date("date_text").alias("trade_date"),
        *(
            parse_whole(code, "int").alias(code)
            for code in ("shrcd", "exchcd", "siccd")
        ),
        *(empty_to_null(name).alias(name) for name in ("ticker", "comnam")),
        F.abs(parse_number("prc")).alias("prc"),
        *(
            parse_number(measure).alias(measure)
            for measure in ("vol", "ret", "dlret", "shrout")
        ),
    ]


def build_security_panel(security_days_df: DataFrame) -> DataFrame:
    """Build one row per security and day with ``close_px``, ``volume`` and ``ret``, for features and backtests.

    Extracts overlap and have no fetch timestamp, so duplicates are merged by taking each column's maximum. Only the
    price is forward-filled. ``ret`` remains the vendor's total return, which includes dividends.
    """
    # Filtering on an aggregate prevents predicate pushdown below the parsing, which would then run twice.
    has_valid_key = F.expr(
        "bool_and(permno IS NOT NULL AND trade_date IS NOT NULL) AS is_keyed"
    )
    deduplicated_df = (
        security_days_df.groupBy("permno", "trade_date")
        .agg(
            F.max("prc").alias("close_px"),
            F.max("vol").alias("volume"),
            F.max("ret").alias("ret"),
            has_valid_key,
        )
        .where("is_keyed")
        .drop("is_keyed")
    )
    return forward_fill(deduplicated_df, ["close_px"], SECURITY_DAYS)
