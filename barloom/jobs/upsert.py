"""Upsert new, late-arriving and revised bars into a table with one row per ticker and trade date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.incremental import merge_bars
from barloom.schemas import DAILY_BARS_SCHEMA
from barloom.sources.tables import PartitionedTable


def get_bar_table(spark: SparkSession, table_dir: str) -> PartitionedTable:
    """Return the bar table, partitioned by year. ``outcome`` comes from the last merge that rewrote the partition."""
    return PartitionedTable(
        spark, table_dir, f"{DAILY_BARS_SCHEMA}, outcome string", F.year("trade_date")
    )


def upsert_bars(incoming: DataFrame, table_dir: str) -> DataFrame:
    """Upsert ``incoming``, creating the table if needed, and return the table with this merge's ``outcome`` per bar.

    Only the year partitions present in ``incoming`` are read and rewritten, and they are committed atomically.
    """
    table = get_bar_table(incoming.sparkSession, table_dir)
    years = [
        year for (year,) in incoming.select(F.year("trade_date")).distinct().collect()
    ]
    table.replace(merge_bars(table.read(years).drop("outcome"), incoming))
    outcome = F.when(F.year("trade_date").isin(years), F.col("outcome")).otherwise(
        "kept"
    )
    return table.read().withColumn("outcome", outcome)
