"""Read and write WARC web archives, deduplicating payloads with revisit records.

Tasks stream files through Arrow's file systems, so memory use depends on record size rather than file size.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from tempolake.llm.warc_format import base32, encode_record, read_records
from tempolake.operators.joins import with_join_hint, materialize_join_side
from tempolake.sources.files import Location
from tempolake.sources.scratch import IntermediateTables

PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "status": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content_hash.hex()}').urn}>"


def _encode_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["payload"] is None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{base32(page['sha1'])}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original_id"], page["content"]) if is_revisit else None
        ),
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return encode_record(headers, http_headers.encode() + (page["payload"] or b""))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder_uri: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file and rename it, so task retries never duplicate output."""
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), 256)
        for page in batch.slice(start, 256).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    record_count = 1
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(_encode_page_record(first_page, date))
        for page in pages:
            file.write(_encode_page_record(page, date))
            record_count += 1
    fs.move(temp_path, f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [record_count]})


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per `page_id, url, html` row to an empty folder and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is written as a response
    and the rest as revisits of it. Rows sharing that ID are also responses, and null IDs sort lowest.
    Null HTML becomes an empty payload, a missing URL becomes `about:blank`, and spaces and control characters in
    URLs are percent-encoded. Pages are never truncated, empty input writes no files, and other columns are ignored.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS binary) AS payload"
    ).selectExpr("*", "length(payload) AS size", "unhex(sha2(payload, 256)) AS content")
    duplicates = (
        pages.where(col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    with IntermediateTables(pages.sparkSession, "payloads") as intermediates:
        records = pages.join(
            with_join_hint(*intermediates.store_and_count(duplicates)),
            "content",
            "left",
        ).selectExpr(
            "page_id",
            "url",
            "size",
            "content",
            "original_id",
            "unhex(sha1(payload)) AS sha1",
            "if(original_id IS NULL OR original_id = page_id, payload, NULL) AS payload",
        )
        record_counts = records.mapInArrow(
            partial(_write_file, folder_uri=target.uri(), date=date), "records long"
        )
        return record_counts.agg(F.sum("records")).first()[0] or 0


def _read_files(
    batches: Iterator[pa.RecordBatch], keep_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        fs, path = FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", quote(uri, safe="%/:@"))
        )
        with fs.open_input_file(path) as file:
            for record in read_records(file, keep_payloads):
                rows.append({"path": uri, **vars(record)})
                buffered_bytes += (
                    len(record.payload or b"")
                    + 4 * sum(map(len, record.headers.values()))
                    + 1000
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, folder: str, keep_payloads: bool = True
) -> DataFrame:
    """Read a folder's `*.warc.gz` files into one row per record. Each file is read sequentially by one task.

    `path, offset, length` locate the record's gzip member. `payload` is the block without its HTTP headers;
    `payload_bytes` and `payload_digest` (base32 SHA-1) are computed even if `keep_payloads` is false. `status` is
    `ok`, `bad_gzip`, `bad_header`, `bad_length`, `bad_block_digest` or `bad_payload_digest`; reading continues
    after a corrupt record. Missing headers produce nulls, and an empty file or folder produces no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    records = files.select(col("_metadata.file_path").alias("uri")).mapInArrow(
        partial(_read_files, keep_payloads=keep_payloads),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return records.selectExpr(
        f"try_cast(headers['{PAGE_ID_HEADER.lower()}'] AS long) AS page_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-refers-to'] AS refers_to_record",
        "*",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's `payload_bytes`, `payload_digest` and `refers_to` from the referenced response.

    The new `refers_to` column holds the response's page ID and is null for other record types. All three are null
    if no valid response matches. The input is scanned three times, so materialize it first.
    """
    is_revisit = col("record_type") == "revisit"
    referenced_ids = (
        records.where(is_revisit)
        .select(col("refers_to_record").alias("record_id"))
        .distinct()
    )
    originals = (
        records.where("record_type = 'response' AND status = 'ok'")
        .join(materialize_join_side(referenced_ids, "revisited"), "record_id", "semi")
        .groupBy(col("record_id").alias("original_id"))
        .agg(
            F.max(struct("page_id", "payload_bytes", "payload_digest")).alias(
                "original"
            )
        )
    )
    # Non-revisit records join on their own ID to avoid skew: a null key would send them all to one task.
    join_key = when(is_revisit, col("refers_to_record")).otherwise(col("record_id"))
    joined = records.join(
        materialize_join_side(originals, "originals"),
        join_key == col("original_id"),
        "left",
    )
    resolved_columns = {
        name: when(is_revisit, col("original")[name]).otherwise(col(name))
        for name in ("payload_bytes", "payload_digest")
    }
    resolved_columns["refers_to"] = when(is_revisit, col("original.page_id"))
    return joined.withColumns(resolved_columns).drop("original_id", "original")
