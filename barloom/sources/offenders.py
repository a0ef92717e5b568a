"""Quarantine for rejected or skipped records. All records are saved to a table, and its path is logged."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from barloom.sources.tables import SnapshotTable
from barloom.workspace import new_scratch_path

log = logging.getLogger(__name__)


class PartialResult(NamedTuple):
    """The output ``rows`` of an operation and the records ``skipped`` during processing."""

    rows: DataFrame
    skipped: DataFrame


def quarantine_records(
    records: DataFrame, description: str, table_dir: str | None = None
) -> DataFrame:
    """Save and return ``records``, using a scratch directory by default. If non-empty, warn with the count and path."""
    spark = records.sparkSession
    table = SnapshotTable(spark, table_dir or new_scratch_path(spark, "offenders"))
    quarantined = table.replace(records)
    if count := quarantined.count():
        log.warning("%d %s, all listed in %s", count, description, table.current().path)
    return quarantined
