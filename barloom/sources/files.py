"""File system helpers for table operations other than reading and writing rows."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_head_reader(spark: SparkSession, n_bytes: int) -> Callable[[str], bytes]:
    """Return a function that reads the first ``n_bytes`` of any Spark-accessible file, decompressing by extension."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    to_hadoop_path = hadoop.fs.Path
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_head(path: str) -> bytes:
        hadoop_path = to_hadoop_path(path)
        stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
        try:
            if codec := codec_factory.getCodec(hadoop_path):
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    return read_head


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, which can be any location accessible to Spark."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def children(self, directory: str) -> list[str]:
        """List the entry names in ``directory``, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def last_child(self, directory: str, suffix: str) -> str | None:
        """Return the lexicographically last name ending in ``suffix``, without transferring the listing to Python."""
        matches = self._system.globStatus(
            self._path(f"{literal_path(directory)}/*{suffix}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")
