"""Input loaders shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.backfill import run_backfill
from barloom.jobs.store import UniverseStore
from barloom.operators.cleaning import clean_bars, clean_closes
from barloom.operators.datasets import add_target, drop_incomplete_examples
from barloom.operators.features import add_close_features
from barloom.operators.sizing import Spread
from barloom.plans.parameters import BACKFILL_END, BACKFILL_START, UNIVERSE
from barloom.sources.landed import read_landed
from barloom.sources.securities import parse_security_days
from barloom.workspace import new_scratch_path


def load_cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the daily bars."""
    return clean_bars(read_landed(spark, data_dir, "daily_bars"))


def load_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned closes and volumes with their features, partitioned to limit the number of bars per task."""
    landed_df = read_landed(spark, data_dir, "daily_bars")
    return add_close_features(clean_closes(landed_df, Spread.of(landed_df)))


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows that have all model inputs and a next-day label, preserving the partitioning by ticker."""
    return drop_incomplete_examples(add_target(load_close_panel(spark, data_dir)))


def load_vendor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the research vendor's daily records for the main exchanges."""
    return parse_security_days(read_landed(spark, data_dir, "security_days"))


def backfilled(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, UniverseStore]:
    """Backfill a store in a new scratch directory and return the landed bars, the universes and the store."""
    landed_df = read_landed(spark, data_dir, "daily_bars")
    universes_df = read_landed(spark, data_dir, "universes")
    store = UniverseStore(spark, new_scratch_path(spark, "store"), UNIVERSE)
    run_backfill(
        landed_df, universes_df, store.root, UNIVERSE, BACKFILL_START, BACKFILL_END
    )
    return landed_df, universes_df, store
