"""Catalogues of ticker universes and economic series groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.errors import UnknownNameError
from barloom.reporting import create_small_df
from barloom.schemas import MACRO_GROUPS_SCHEMA, UNIVERSES_SCHEMA


def as_name_list(names: str | Sequence[str]) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def read_universe_config(spark: SparkSession, path: str) -> DataFrame:
    """Read the universes table from a manually maintained YAML file that maps each universe to a list of tickers."""
    return _read_config(spark, path, UNIVERSES_SCHEMA)


def read_group_config(spark: SparkSession, path: str) -> DataFrame:
    """Read series groups from a manually maintained YAML file. Each group is a list or mapping of series IDs."""
    return _read_config(spark, path, MACRO_GROUPS_SCHEMA)


def get_memberships(universes: DataFrame) -> DataFrame:
    """Return one row per universe and non-null ticker, with its occurrence count."""
    return (
        universes.where(F.isnotnull("ticker"))
        .groupBy("universe", "ticker")
        .agg(F.count("*").alias("n_listed"))
    )


def get_universe_tickers(universes: DataFrame, universe: str) -> DataFrame:
    """Return the distinct non-null tickers in ``universe``, or no rows if it is unknown."""
    return get_memberships(universes.where(F.col("universe") == universe)).select(
        "ticker"
    )


def require_universe_tickers(universes: DataFrame, universe: str) -> DataFrame:
    """Like ``get_universe_tickers``, but raise ``UnknownNameError`` if the universe does not exist."""
    _require_known_names(universes, "universe", [universe])
    return get_universe_tickers(universes, universe)


def require_group_series(
    groups: DataFrame, group_names: str | Sequence[str]
) -> DataFrame:
    """Return the distinct series IDs in the given groups. Raise ``UnknownNameError`` if any group does not exist."""
    names = as_name_list(group_names)
    _require_known_names(groups, "group_name", names)
    return groups.where(F.col("group_name").isin(names)).select("series_id").distinct()


def count_member_bars(
    universes: DataFrame, bars: DataFrame, universe: str | None = None
) -> DataFrame:
    """Count distinct trade dates per member of ``universe`` (default: all universes) and flag members with none."""
    if universe is not None:
        _require_known_names(universes, "universe", [universe])
        universes = universes.where(F.col("universe") == universe)
    bar_counts = bars.groupBy("ticker").agg(
        F.count_distinct("trade_date").alias("n_bars")
    )
    return (
        get_memberships(universes)
        .join(bar_counts, "ticker", "left")
        .selectExpr(
            "universe",
            "ticker",
            "n_listed",
            "coalesce(n_bars, 0) AS n_bars",
            "n_bars IS NULL AS is_missing",
        )
    )


def _require_known_names(
    catalogue: DataFrame, column: str, names: Sequence[str]
) -> None:
    known = {
        name
        for (name,) in catalogue.select(column)
        .where(F.col(column).isin(names))
        .distinct()
        .collect()
    }
    unknown = [name for name in names if name not in known]
    if unknown:
        raise UnknownNameError(
            f"Unknown {column.replace('_', ' ')}: {', '.join(map(repr, unknown))}"
        )


def _read_config(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        import yaml
    except ImportError as error:
        raise ImportError("Reading a YAML catalogue needs PyYAML") from error
    document = spark.read.text(path, wholetext=True).first()
    # BaseLoader keeps all scalars as strings. Other loaders would parse the ticker ON as a boolean.
    config = yaml.load(document.value if document else "", Loader=yaml.BaseLoader) or {}
    return create_small_df(
        spark,
        [(name, entry) for name, entries in config.items() for entry in entries],
        schema,
    )
