"""Export, read and inspect index constituent lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.symbols import to_broker_symbol, has_share_class
from barloom.operators.sizing import broadcast_if_small
from barloom.schemas import CONSTITUENTS_SCHEMA
from barloom.sources.csv_files import LOSSLESS_CSV_OPTIONS
from barloom.sources.tables import VersionedFolder


def export_constituents(constituents: DataFrame, export_dir: str) -> str:
    """Write constituents as CSV with a header, replacing any previous export, and return the output directory."""
    columns = StructType.fromDDL(CONSTITUENTS_SCHEMA).names
    writer = (
        constituents.select(*columns)
        .write.format("csv")
        .options(**LOSSLESS_CSV_OPTIONS)
    )
    return VersionedFolder(constituents.sparkSession, export_dir).save(writer)


def read_constituents_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest export. Values round-trip exactly, except that CSV cannot distinguish empty strings from null."""
    latest = VersionedFolder(spark, export_dir).current()
    return (
        spark.read.schema(CONSTITUENTS_SCHEMA)
        .options(**LOSSLESS_CSV_OPTIONS)
        .csv(latest.path)
    )


def find_share_class_members(
    constituents: DataFrame, universes: DataFrame
) -> DataFrame:
    """Return constituents with a share class suffix, adding the broker symbol and whether it is in any universe."""
    universe_tickers = broadcast_if_small(
        universes.select(F.col("ticker").alias("listed_ticker")).distinct()
    )
    return (
        constituents.where(has_share_class("symbol"))
        .withColumn("broker_symbol", to_broker_symbol("symbol"))
        .join(universe_tickers, F.expr("broker_symbol = listed_ticker"), "left")
        .select(
            "symbol",
            "company",
            "broker_symbol",
            F.isnotnull("listed_ticker").alias("in_universe"),
        )
    )
