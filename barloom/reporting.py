"""Logging helpers and small result tables. All functions collect a bounded number of rows to the driver."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side settings or summaries, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def report_panel_size(panel: DataFrame, name: str) -> tuple[int, int]:
    """Log and return the row count and distinct ticker count of ``panel``."""
    n_rows, n_tickers = panel.agg(F.count("*"), F.count_distinct("ticker")).first()
    log.info("%s has %d rows for %d tickers", name, n_rows, n_tickers)
    return n_rows, n_tickers
