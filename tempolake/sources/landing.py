"""Download archives to the landing directory and read them for ingestion.

Archives are named `2024.zip`, or `2024_17.zip` when a year has several, where 17 is the archive ID.
A failed download writes a marker file with the failure reason instead, such as `2024_17.missing`.
Ingestion keeps reporting the marker until it is removed manually.
"""

from __future__ import annotations

import hashlib
import io
import sys
import time
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from http.client import HTTPException, IncompleteRead
from typing import BinaryIO
from urllib.request import urlopen

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tempolake.operators.layout import TASK_BYTES, get_input_bytes, task_count
from tempolake.sources.files import Location
from tempolake.sources.scratch import materialize

# Serialize this module with the task so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a request row and returns a byte stream, or raises `OSError` or `HTTPException`.
Source = Callable[[dict], BinaryIO]

_CHUNK_BYTES = 1 << 20
_FILE_NAME_PATTERN = r"/(\d+)(?:_(-?\d+))?\.(?:zip|missing)\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_DOWNLOAD_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "archive_year": pa.int32(),
        "outcome": pa.string(),
        "byte_count": pa.int64(),
        "sha256": pa.string(),
        "failure_reason": pa.string(),
    }
)


class _RequestFailedError(Exception):
    """A request to the source failed. Landing directory errors, by contrast, propagate and fail the task."""


def url_source(url_template: str, timeout: float = 600) -> Source:
    """Return a source that fetches `url_template` with `{year}` replaced by the request's archive year."""
    return lambda request: urlopen(
        url_template.format(year=request["archive_year"]), timeout=timeout
    )


def create_download_requests(spark: SparkSession, years: range) -> DataFrame:
    """Create one request per year, each in its own partition and with a new unique archive ID.

    IDs decrease over time. Silver prefers the lowest ID, so a newer download supersedes earlier ones.
    """
    return spark.range(years.start, years.stop, years.step, max(len(years), 1)).select(
        (-10_000 * (time.time_ns() // 1_000_000) - col("id")).alias("archive_id"),
        col("id").cast("int").alias("archive_year"),
    )


def _stream_response(source: Source, request: dict) -> Iterator[bytes]:
    try:
        with source(request) as response:
            yield from iter(partial(response.read, _CHUNK_BYTES), b"")
            # When read in chunks, a truncated HTTP response ends early without raising an error.
            if remaining_bytes := getattr(response, "length", None):
                raise IncompleteRead(b"", remaining_bytes)
    except (OSError, HTTPException) as error:
        raise _RequestFailedError(f"{type(error).__name__}: {error}") from error


def _download_archive(
    request: dict, source: Source, fs: FileSystem, landing_path: str
) -> dict:
    """Download to a temporary file, then rename it so task retries and streaming readers never see partial files."""
    year = request["archive_year"]
    archive_id = request["archive_id"]
    temp_path = f"{landing_path}/_{uuid.uuid4().hex}"
    stem = f"{landing_path}/{year}" + f"_{archive_id}" * (archive_id != year)
    try:
        with fs.open_output_stream(temp_path) as file:
            for chunk in _stream_response(source, request):
                file.write(chunk)
    except _RequestFailedError as error:
        with fs.open_output_stream(temp_path) as file:
            file.write(str(error).encode())
        fs.move(temp_path, f"{stem}.missing")
        return {"outcome": "failed", "failure_reason": str(error)}
    fs.move(temp_path, f"{stem}.zip")
    digest, byte_count = hashlib.sha256(), 0
    with fs.open_input_file(f"{stem}.zip") as file:
        while chunk := file.read(_CHUNK_BYTES):
            digest.update(chunk)
            byte_count += len(chunk)
    return {"outcome": "landed", "byte_count": byte_count, "sha256": digest.hexdigest()}


def _map_downloads(requests: DataFrame, source: Source, landing_dir: str) -> DataFrame:
    landing = Location(requests.sparkSession, landing_dir)
    landing.make_folder()
    uri = landing.uri()

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, landing_path = FileSystem.from_uri(uri)
        for batch in batches:
            results = [
                request | _download_archive(request, source, fs, landing_path)
                for request in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _DOWNLOAD_SCHEMA)

    return requests.mapInArrow(download_batches, from_arrow_schema(_DOWNLOAD_SCHEMA))


def download_archives(
    requests: DataFrame, source: Source, landing_dir: str
) -> DataFrame:
    """Stream the archive for each request row (`archive_id`, `archive_year`) to the landing directory.

    Returns each request's `outcome`: `landed`, with the file's `byte_count` and `sha256`, or `failed`, with
    the `failure_reason`. A failed request doesn't affect the others.
    """
    return materialize(_map_downloads(requests, source, landing_dir), "downloads")


def _open_archive_bytes(archive: dict) -> BinaryIO:
    if not archive["zip_bytes"]:
        raise OSError("The download gave no bytes")
    return io.BytesIO(archive["zip_bytes"])


def land_archives(archives: DataFrame, landing_dir: str) -> int:
    """Write each row's `zip_bytes` to the landing directory from the executors and return the row count."""
    return _map_downloads(
        archives.select("archive_id", "archive_year", "zip_bytes"),
        _open_archive_bytes,
        landing_dir,
    ).count()


def _build_name_pattern(years: range | None) -> str:
    """Build a file name glob for `years`, so archives from other years are never read."""
    if years is None:
        return "*.{zip,missing}"
    return "{" + ",".join(map(str, years)) + "}{,_*}.{zip,missing}"


def to_archive_splits(
    files: DataFrame, landing_dir: str, total_bytes: int, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Convert the `path` and `length` of landed files into input splits for `tempolake.sources.archives`.

    Archives are never loaded whole: each has one split per `task_bytes`, and a task reads only the
    entries assigned to it. Files that don't match the archive naming pattern are skipped.
    """
    spark = files.sparkSession
    year, archive_id = (
        regexp_extract("path", _FILE_NAME_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    uri = concat(
        lit(Location(spark, landing_dir).uri()),
        regexp_extract("path", _FILE_NAME_PATTERN, 0),
    )
    return (
        files.withColumn("parts", greatest(ceil(col("length") / task_bytes), lit(1)))
        .withColumn(
            "part",
            expr("explode(sequence(0, if(endswith(path, '.zip'), parts - 1, 0)))"),
        )
        .select(
            coalesce(archive_id, year).alias("archive_id"),
            year.try_cast("int").alias("archive_year"),
            when(
                col("path").endswith(".zip"), struct(uri.alias("uri"), "part", "parts")
            ).alias("share"),
        )
        .where("archive_year IS NOT NULL")
        .repartition(task_count(spark, total_bytes, task_bytes))
    )


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    years: range | None,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return input splits for the landed archives of the given years."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _build_name_pattern(years))
        .load(landing_dir)
    )
    file_metadata = files.select("path", "length").coalesce(
        spark.sparkContext.defaultParallelism
    )
    return to_archive_splits(
        file_metadata, landing_dir, get_input_bytes(files), task_bytes
    )


def watch_landing(
    spark: SparkSession,
    landing_dir: str,
    years: range | None,
    max_files_per_trigger: int,
) -> DataFrame:
    """Stream the `path` and `length` of new landed files, up to `max_files_per_trigger` per micro-batch."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(
            pathGlobFilter=_build_name_pattern(years),
            maxFilesPerTrigger=max_files_per_trigger,
            maxFileAge="36500d",
        )
    )
    return reader.load(landing_dir).select("path", "length")
