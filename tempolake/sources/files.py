"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Writer options that disable Hadoop's hidden checksum files on local or mounted file systems.
# They double the cost of small files, and Parquet pages already have their own checksums.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_LISTING_CONF_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def limit_listing_parallelism(
    spark: SparkSession, force_distributed: bool = False
) -> AbstractContextManager[None]:
    """Limit file listing parallelism. Spark's default of one task per path costs more than the listing itself."""
    threshold_conf = (
        {f"{_LISTING_CONF_PREFIX}.threshold": 1} if force_distributed else {}
    )
    return session_settings(
        spark,
        {f"{_LISTING_CONF_PREFIX}.parallelism": spark.sparkContext.defaultParallelism}
        | threshold_conf,
    )


def _cap_size_settings(
    spark: SparkSession, limits: Mapping[str, int]
) -> AbstractContextManager[None]:
    """Temporarily cap byte-size settings at `limits`, leaving lower values unchanged."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return session_settings(
        spark,
        {
            name: min(max_bytes, parse_bytes(spark.conf.get(name)))
            for name, max_bytes in limits.items()
        },
    )


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap scan partition size to avoid sort spills: the default 128 MB of Parquet expands to 2 GB of readings."""
    limits = {
        "spark.sql.files.maxPartitionBytes": 8 << 20,
        "spark.sql.files.openCostInBytes": 256 << 10,
    }
    return _cap_size_settings(spark, limits)


def limit_shuffle_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition size for sorts after a rebalance: Spark measures compressed bytes, a fifth of the in-memory size."""
    return _cap_size_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20}
    )


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    """Return Hadoop's Path class and live configuration. Cached because the lookup is slower than a rename."""
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _open(self) -> tuple[Any, Any]:
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path

    def uri(self) -> str:
        """Return a fully qualified URI that Arrow can open from any cluster node."""
        fs, path = self._open()
        return re.sub("^s3[an]:", "s3:", fs.makeQualified(path).toUri().toASCIIString())

    def allows_accents(self) -> bool:
        """Return whether non-ASCII paths work. False on local or mounted storage if the JVM has an ASCII locale."""
        fs, _ = self._open()
        encoding = self.spark._jvm.System.getProperty("sun.jnu.encoding")
        return fs.getUri().getScheme() != "file" or encoding not in (
            "ANSI_X3.4-1968",
            "US-ASCII",
        )

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def parquet_annotation(self, column: str) -> str:
        """Return a column's logical type annotation in this Parquet file, such as `TIMESTAMP(NANOS,true)`."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        schema = (
            reader.readFooter(self.spark._jsc.hadoopConfiguration(), self._open()[1])
            .getFileMetaData()
            .getSchema()
        )
        return str(
            schema.getFields()[schema.getFieldIndex(column)].getLogicalTypeAnnotation()
        )

    def names(self) -> list[str]:
        """Return the sorted names in this directory, excluding those that Spark treats as hidden."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        fs, path = self._open()
        if not fs.rename(path, target._open()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_json(self) -> Any:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Atomically write a JSON file to this directory."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        fs, path = temp_file._open()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)


class ManagedDirectory(Location):
    """A directory with a unique random name. This is the only kind of path the library deletes."""

    @classmethod
    def inside(cls, parent: Location, prefix: str) -> ManagedDirectory:
        """Return a unique path under `parent`. The directory is created on first write."""
        return cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it with Hadoop for deletion when the application exits."""
        self.make_folder()
        fs, path = self._open()
        fs.deleteOnExit(path)


@dataclass(frozen=True)
class Journal:
    """A small JSON document stored as numbered versions, so an interruption never leaves it partially written."""

    folder: Location

    def latest(self) -> Any | None:
        """Return the latest version, or None if the journal is empty."""
        versions = self.folder.names()
        return (self.folder / versions[-1]).read_json() if versions else None

    def append(self, document: Any) -> None:
        """Write a new version, retaining earlier versions as history."""
        versions = self.folder.names()
        next_version = int(versions[-1].removesuffix(".json")) + 1 if versions else 1
        self.folder.write_json(f"{next_version:010d}.json", document)
