"""Extract ZIP archives inside Spark tasks.

Spark has no ZIP reader, so this step runs in Python. It only decompresses and decodes, emitting text in
blocks of complete lines. All parsing happens in the JVM.

Each input row has `archive_id`, `archive_year` and either `zip_bytes` or `share`. A `share` describes one
split of a landed file's entries: the file's `uri`, the split index `part` and the split count `parts`.
"""

from __future__ import annotations

import io
import itertools
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tempolake.operators.columns import get_existing_columns
from tempolake.operators.joins import with_join_hint
from tempolake.schema import ENTRY_KEY
from tempolake.sources.scratch import IntermediateTables

# Serialize this module with the task so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENCODING = "latin-1"
PREAMBLE_LINES = 8
BLOCK_CHARS = 1 << 19

_BATCH_CHARS = 1 << 21
_BATCH_ROWS = 512
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "archive_year": pa.int32(),
        "entry_no": pa.int32(),
        "entry_name": pa.string(),
        "state": pa.string(),
        "preamble": pa.list_(pa.string()),
        "header": pa.string(),
        "first_line": pa.int32(),
        "text": pa.string(),
    }
)


class StorageError(Exception):
    """A storage failure while reading an archive. It fails the task and doesn't imply a corrupt archive."""


class _StorageReader(io.BufferedReader):
    """A reader that wraps I/O errors in `StorageError` so `zipfile` can't mistake them for corruption."""

    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(error) from error


def _iter_file_blocks(
    file: io.TextIOWrapper, block_chars: int | None
) -> Iterator[dict]:
    """Yield a station file in blocks of complete lines, or only its preamble and header if `block_chars` is None."""
    leading_lines = [
        line.removesuffix("\n") for line in itertools.islice(file, PREAMBLE_LINES + 1)
    ]
    file_metadata = {
        "state": "readable",
        "preamble": leading_lines[:PREAMBLE_LINES],
        "header": (
            leading_lines[PREAMBLE_LINES]
            if len(leading_lines) > PREAMBLE_LINES
            else None
        ),
    }
    if block_chars is None:
        while file.buffer.read(BLOCK_CHARS):
            pass
        yield file_metadata
        return
    line_no = len(leading_lines) + 1
    while True:
        text = file.read(block_chars) + file.readline()
        yield {**file_metadata, "first_line": line_no, "text": text}
        if len(text) < block_chars:
            return
        line_no += text.count("\n")


def _iter_entry_blocks(
    file: BinaryIO,
    split_index: int,
    num_splits: int,
    name_filter: str,
    block_chars: int | None,
) -> Iterator[dict]:
    """Yield blocks for the entries in one round-robin split. Only split 0 reports an empty or corrupt archive."""
    try:
        archive = zipfile.ZipFile(file)
        entries, fallback_state = archive.infolist(), "no_entries"
    except _ZIP_ERRORS:
        entries, fallback_state = [], "corrupt"
    if not entries and split_index == 0:
        yield {"entry_no": 0, "state": fallback_state}
    for index in range(split_index, len(entries), num_splits):
        entry = entries[index]
        entry_metadata = {"entry_no": index + 1, "entry_name": entry.filename}
        if name_filter not in entry.filename or entry.filename[-4:].lower() != ".csv":
            yield {**entry_metadata, "state": "filtered"}
            continue
        try:
            with io.TextIOWrapper(archive.open(entry), ENCODING) as text_stream:
                yield from (
                    {**entry_metadata, **block}
                    for block in _iter_file_blocks(text_stream, block_chars)
                )
        except _ZIP_ERRORS:
            yield {**entry_metadata, "state": "damaged"}


def _iter_archive_blocks(
    archive: dict, name_filter: str, block_chars: int | None
) -> Iterator[dict]:
    """Yield blocks from an archive row's file split or inline bytes, or a `missing` row if it has neither."""
    if split := archive.get("share"):
        fs, path = FileSystem.from_uri(split["uri"])
        with _StorageReader(fs.open_input_file(path), BLOCK_CHARS) as file:
            yield from _iter_entry_blocks(
                file, split["part"], split["parts"], name_filter, block_chars
            )
    elif archive.get("zip_bytes") is None:
        yield {"entry_no": 0, "state": "missing"}
    else:
        yield from _iter_entry_blocks(
            io.BytesIO(archive["zip_bytes"]), 0, 1, name_filter, block_chars
        )


def _unzip(archives: DataFrame, name_filter: str, block_chars: int | None) -> DataFrame:
    """Extract blocks from all archives and send them to the JVM in Arrow batches of a few megabytes."""

    def unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_chars = [], 0
        for archive in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            archive_metadata = {
                "archive_id": archive["archive_id"],
                "archive_year": archive["archive_year"],
            }
            for block in _iter_archive_blocks(archive, name_filter, block_chars):
                buffered_rows.append(archive_metadata | block)
                buffered_chars += len(block.get("text", ""))
                if buffered_chars >= _BATCH_CHARS or len(buffered_rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffered_rows, _BLOCK_SCHEMA)
                    buffered_rows, buffered_chars = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, _BLOCK_SCHEMA)

    input_df = archives.select(
        "archive_id",
        "archive_year",
        *get_existing_columns(archives, ["zip_bytes", "share"]),
    )
    return input_df.mapInArrow(unzip_batches, from_arrow_schema(_BLOCK_SCHEMA))


def list_entries(archives: DataFrame, name_filter: str = "") -> DataFrame:
    """Return one row per entry with its `state` and, if readable, its `preamble` lines and `header` line.

    Entries whose names contain `name_filter` and end in .csv are `readable` or `damaged`; the rest are
    `filtered`. An archive that is `missing`, `corrupt` or has `no_entries` produces one row with `entry_no` 0.
    """
    return _unzip(archives, name_filter, None).drop("first_line", "text")


def extract_blocks(
    archives: DataFrame, name_filter: str = "", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Return the `list_entries` columns plus the data lines, in `text` blocks starting at `first_line`.

    Each readable entry produces at least one block, and every block repeats the preamble and header, so no
    task needs a whole file in memory and blocks can be parsed independently without a join. An entry's
    checksum is verified last, so a large entry may emit blocks before the row that marks it as damaged.
    """
    return _unzip(archives, name_filter, block_chars)


def read_blocks(
    archives: DataFrame,
    name_filter: str = "",
    block_chars: int = BLOCK_CHARS,
    work: IntermediateTables | None = None,
) -> DataFrame:
    """Materialize `extract_blocks` once in shared storage and exclude the text blocks of damaged entries.

    The stored data lasts for the lifetime of `work`, or of the application if `work` is omitted.
    """
    work = work or IntermediateTables(archives.sparkSession, "blocks")
    is_damaged = col("state") == "damaged"
    blocks, damaged_count = work.store_and_count(
        extract_blocks(archives, name_filter, block_chars), is_damaged
    )
    damaged_keys = blocks.where(is_damaged).select(
        *ENTRY_KEY, "archive_year", lit("readable").alias("state")
    )
    return (
        blocks.join(
            with_join_hint(damaged_keys, damaged_count), damaged_keys.columns, "anti"
        )
        if damaged_count
        else blocks
    )
