"""Readers for the landed Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.quality import require_bar_columns
from barloom.schemas import LANDED_TABLE_SCHEMAS


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) with its explicit schema."""
    return spark.read.schema(LANDED_TABLE_SCHEMAS[table]).parquet(
        _path(data_dir, table)
    )


def read_landed_strict(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like ``read_landed``, but fail on missing price or volume columns, which an explicit schema reads as null."""
    require_bar_columns(spark.read.parquet(_path(data_dir, table)).columns)
    return read_landed(spark, data_dir, table)


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
