"""Instrument keys and symbol normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.numeric import as_column

# Broker defaults for fields omitted from a contract specification.
DEFAULT_EXCHANGE = "SMART"
DEFAULT_CURRENCY = "USD"


def instrument_key() -> Column:
    """Build an instrument's panel key. The symbol alone is not unique for bonds, currency pairs and options."""
    sec_type = F.col("sec_type")
    return (
        F.when(sec_type == "BOND", F.concat(F.lit("BOND_"), "sec_id"))
        .when(
            sec_type == "CASH",
            F.concat("symbol", F.coalesce("currency", F.lit(DEFAULT_CURRENCY))),
        )
        .when(sec_type == "OPT", F.col("con_id").cast("string"))
        .otherwise(F.col("symbol"))
    )


def has_share_class(symbol: Column | str) -> Column:
    """Return whether an index provider's symbol has a share class suffix, as in "ABC.B"."""
    return as_column(symbol).contains(".")


def to_broker_symbol(symbol: Column | str) -> Column:
    """Convert an index provider's symbol to the broker's format by replacing dots with spaces."""
    return F.translate(symbol, ".", " ")
