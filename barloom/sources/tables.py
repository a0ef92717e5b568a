"""Versioned output tables that can be replaced while they are being read.

Overwriting a directory in place destroys the old data before the new write completes, and fails for a job that reads
the data it replaces. Each write therefore goes to a new subdirectory, which becomes visible only once committed. If a
job fails midway, readers still see the previous version. This module never deletes data; expire old versions with the
storage system's own tools. Each table supports only one writer at a time.
"""

import contextlib
import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from barloom.errors import MissingTableError
from barloom.reporting import create_small_df
from barloom.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

MAX_FOLDERS_PER_PARTITION = 16

# Fully rewritten tables contain mostly doubles, which Snappy compresses poorly.
SNAPSHOT_CODEC = "zstd"

_VERSION_NAME = re.compile(r"v([0-9]+)(?:_(.+))?")
_BUCKETS = re.compile("buckets([0-9]+)")


def get_max_buckets(spark: SparkSession) -> int:
    """Return the session's maximum number of buckets per table."""
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


@contextlib.contextmanager
def catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop it on exit. Dropping an external table leaves its files and readers intact."""
    table_name = f"barloom_panel_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _parse_bucket_count(name: str | None) -> int | None:
    match = _BUCKETS.search(name or "")
    return int(match[1]) if match else None


def _read_bucketed_table(
    spark: SparkSession, path: str, schema: str, n_buckets: int
) -> DataFrame:
    """Read a directory bucketed by ticker. Spark gets bucketing metadata only from its catalog."""
    with catalog_entry(spark) as table_name:
        bucket_spec = f"CLUSTERED BY (ticker) INTO {n_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION :path",
            {"path": path},
        )
        df = spark.table(table_name)
    # A union preserves its inputs' partitioning only if their columns have no table qualifier.
    return df.toDF(*df.columns)


class Version(NamedTuple):
    """A table version: its number, optional writer-supplied label and directory."""

    number: int
    label: str | None
    path: str


class VersionedFolder:
    """Numbered version directories under ``path``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = HadoopFileSystem(spark, self.path)

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in self._attempts():
            if self._files.exists(f"{version.path}/_SUCCESS"):
                yield version

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self.versions())

    def current(self) -> Version:
        """Return the latest committed version."""
        for version in self.versions():
            return version
        raise MissingTableError(f"No table has been written to {self.path}")

    def next_path(self, label: str | None = None) -> str:
        """Return the path for the next version."""
        number = 1 + max((version.number for version in self._attempts()), default=0)
        return f"{self.path}/v{number:08d}" + (f"_{label}" if label else "")

    def save(
        self,
        writer: DataFrameWriter,
        label: str | None = None,
        as_table: str | None = None,
    ) -> str:
        """Write the next version with ``writer`` and return its path. ``as_table`` also registers it in the catalog."""
        path = self.next_path(label)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).mode("errorifexists")
        if as_table:
            writer.saveAsTable(as_table, path=path)
        else:
            writer.save(path)
        log.info("Wrote %s", path)
        return path

    def _attempts(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME.fullmatch, self._files.children(self.path))
        )
        attempts = (
            Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        )
        return sorted(attempts, key=lambda version: version.number, reverse=True)


class SnapshotTable(VersionedFolder):
    """A Parquet table that each write fully replaces. A version's label records whether it is bucketed by ticker."""

    def n_buckets(self) -> int | None:
        """Return the current version's bucket count, or None if it is not bucketed."""
        return _parse_bucket_count(self.current().label)

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the current version, limited to the columns in ``schema`` if given."""
        version = self.current()
        df = self.spark.read.load(version.path, "parquet", schema)
        n_buckets = _parse_bucket_count(version.label)
        return (
            _read_bucketed_table(self.spark, version.path, df.schema.toDDL(), n_buckets)
            if n_buckets
            else df
        )

    def replace(
        self, df: DataFrame, label: str | None = None, n_buckets: int | None = None
    ) -> DataFrame:
        """Write ``df`` as the current version and return it read back from storage.

        If ``df`` is hash-partitioned by ticker into ``n_buckets``, it is stored bucketed so readers avoid that shuffle.
        """
        writer = df.write.format("parquet").option("compression", SNAPSHOT_CODEC)
        if not n_buckets or n_buckets > get_max_buckets(self.spark):
            return self.spark.read.schema(df.schema).parquet(self.save(writer, label))
        with catalog_entry(self.spark) as table_name:
            full_label = "_".join(filter(None, (label, f"buckets{n_buckets}")))
            path = self.save(
                writer.bucketBy(n_buckets, "ticker"), full_label, as_table=table_name
            )
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        # An empty bucketed write produces no file from which readers could infer the schema.
        return stored_df if stored_df.inputFiles() else self.replace(stored_df, label)


class PartitionedTable:
    """A Parquet table in which each write atomically updates a subset of the partitions.

    Each write commits a numbered manifest listing every partition's directories. Streams number writes by batch ID, so
    a batch can read the previous batch's table state without a directory listing, and replaying a committed batch is
    a no-op. Partitions are identified by the string value of the ``partition`` expression.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: Column):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.partition = partition
        self._files = HadoopFileSystem(spark, self.path)

    def folders(self, before: int | None = None) -> dict[str, list[str]]:
        """Return each partition's directories, as of now or just before write number ``before``."""
        number = self._next_number() if before is None else before
        return (
            json.loads(self._files.read_text(self._manifest(number - 1)))
            if number
            else {}
        )

    def read(
        self, partitions: Iterable | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given ``partitions`` (all by default) without opening any other data files."""
        manifest = self.folders(before)
        selected_partitions = (
            manifest if partitions is None else set(map(str, partitions))
        )
        return self._read(manifest.get(name, ()) for name in selected_partitions)

    def read_by_ticker(
        self, partitions: Iterable, before: int | None = None
    ) -> tuple[DataFrame, int | None]:
        """Read ``partitions`` and return the rows with their bucket count, or None if no partition is bucketed.

        The first bucketed partition is not shuffled; the rest are repartitioned by ticker to match it.
        """
        manifest = self.folders(before)
        selected_dirs = [
            data_dir
            for name in sorted(set(map(str, partitions)))
            for data_dir in manifest.get(name, ())
        ]
        for data_dir in selected_dirs:
            if n_buckets := _parse_bucket_count(data_dir.split("/")[1]):
                bucketed_df = _read_bucketed_table(
                    self.spark, f"{self.path}/{data_dir}", self.schema, n_buckets
                )
                remaining_df = self._read(
                    [
                        [
                            other_dir
                            for other_dir in selected_dirs
                            if other_dir != data_dir
                        ]
                    ]
                )
                return (
                    bucketed_df.unionByName(
                        remaining_df.repartition(n_buckets, "ticker")
                    ),
                    n_buckets,
                )
        return self._read([selected_dirs]), None

    def replace(
        self,
        df: DataFrame,
        number: int | None = None,
        clear: Iterable = (),
        n_buckets: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``clear``.

        If ``df`` is hash-partitioned by ticker into ``n_buckets``, it is stored bucketed for ``read_by_ticker``.
        """
        number = self._next_number() if number is None else number
        if self._is_new(number):
            retained_dirs = self._folders_without(clear, number)
            self._files.publish_text(
                self._manifest(number),
                json.dumps(retained_dirs | self._write(df, n_buckets)),
            )

    def append(self, df: DataFrame, number: int, clear: Iterable = ()) -> None:
        """Drop the partitions in ``clear``, append ``df``, and compact any exceeding ``MAX_FOLDERS_PER_PARTITION``."""
        if self._is_new(number):
            manifest = self._folders_without(clear, number)
            manifest |= {
                name: manifest.get(name, []) + new_dirs
                for name, new_dirs in self._write(df).items()
            }
            if fragmented_partitions := [
                dirs
                for dirs in manifest.values()
                if len(dirs) > MAX_FOLDERS_PER_PARTITION
            ]:
                manifest |= self._write(self._read(fragmented_partitions))
            self._files.publish_text(self._manifest(number), json.dumps(manifest))

    def keep(self, number: int) -> None:
        """Commit write ``number`` as a no-op, unless it is already committed."""
        if self._is_new(number):
            self._files.publish_text(
                self._manifest(number), json.dumps(self.folders(number))
            )

    def superseded(self, keep: int = 2) -> list[str]:
        """List data directories unreferenced by the last ``keep`` manifests. Expire them while no writer is running."""
        next_number = self._next_number()
        manifests = (
            self.folders(before)
            for before in range(max(next_number - keep, 0) + 1, next_number + 1)
        )
        in_use = {
            data_dir.split("/")[1]
            for manifest in manifests
            for dirs in manifest.values()
            for data_dir in dirs
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._files.children(f"{self.path}/data")
            if name not in in_use
        ]

    def _folders_without(
        self, partitions: Iterable, before: int
    ) -> dict[str, list[str]]:
        excluded_partitions = set(map(str, partitions))
        return {
            name: dirs
            for name, dirs in self.folders(before).items()
            if name not in excluded_partitions
        }

    def _read(self, partition_dirs: Iterable[Iterable[str]]) -> DataFrame:
        if paths := [
            f"{self.path}/{data_dir}" for dirs in partition_dirs for data_dir in dirs
        ]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return create_small_df(self.spark, [], self.schema)

    def _write(
        self, df: DataFrame, n_buckets: int | None = None
    ) -> dict[str, list[str]]:
        output_dir = f"data/{uuid.uuid4().hex}"
        writer = (
            df.withColumn("part", self.partition)
            .write.format("parquet")
            .partitionBy("part")
        )
        if n_buckets and n_buckets <= get_max_buckets(self.spark):
            output_dir += f"_buckets{n_buckets}"
            writer = writer.bucketBy(n_buckets, "ticker").option(
                "compression", SNAPSHOT_CODEC
            )
            with catalog_entry(self.spark) as table_name:
                writer.saveAsTable(table_name, path=f"{self.path}/{output_dir}")
        else:
            writer.save(f"{self.path}/{output_dir}")
        part_dirs = (
            name
            for name in self._files.children(f"{self.path}/{output_dir}")
            if name.startswith("part=")
        )
        return {
            name.removeprefix("part="): [f"{output_dir}/{name}"] for name in part_dirs
        }

    def _manifest(self, number: int) -> str:
        return f"{self.path}/manifests/{number:012d}.json"

    def _next_number(self) -> int:
        latest_manifest = self._files.last_child(f"{self.path}/manifests", ".json")
        return int(latest_manifest.removesuffix(".json")) + 1 if latest_manifest else 0

    def _is_new(self, number: int) -> bool:
        if self._files.exists(self._manifest(number + 1)):
            raise RuntimeError(
                f"{self.path} is ahead of write {number}; was the stream's checkpoint lost?"
            )
        return not self._files.exists(self._manifest(number))
