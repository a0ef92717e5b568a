"""Columns derived from source file paths. Filters on these let Spark prune files before opening them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition directory names cannot hold an empty value, so Spark writes this placeholder instead.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def file_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return _url_decode(F.col("_metadata.file_path"))


def extract_name_from_path(partition_key: str) -> Column:
    """Extract ``<name>`` from a ``<partition_key>=<name>`` directory, falling back to ``<name>.<extension>[.gz]``."""
    value = F.regexp_extract(file_path(), f"(?s).*/{partition_key}=([^/]+)/", 1)
    stem = F.regexp_replace(
        _url_decode(F.col("_metadata.file_name")), r"\.[^.]*(\.gz)?\z", ""
    )
    return (
        F.when(value == _HIVE_DEFAULT_PARTITION, "")
        .when(value != "", _url_decode(value))
        .otherwise(stem)
    )


def _url_decode(encoded: Column) -> Column:
    return F.coalesce(
        F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), encoded
    )
