"""Remove blocks of lines from each document that also appear in an earlier document.

Documents are reduced to outlines of line hashes, and only the outlines are shuffled. Every document that contains a
shared passage of the minimum length is paired with the first document that contains it, so the pair count is linear
in the number of lines rather than quadratic in the group size. Each pair is aligned with patience diff, and the
aligned blocks are removed from the later document. Because a diff preserves line order, it misses shared passages
that were moved or repeated, so those are removed in a second step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    min_by,
    nullif,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tempolake.llm.patience import Pair, align, index_positions, runs
from tempolake.llm.rows import nest_columns, let, map_texts, unnest_columns
from tempolake.llm.words import group_into_lists, lengths_to_offsets, to_struct_array
from tempolake.operators.joins import (
    with_join_hint,
    salt_large_groups,
    materialize_join_side,
)
from tempolake.sources.scratch import IntermediateTables

_OUTLINE_SCHEMA = "struct<lines: array<struct<hash: long, number: int, chars: int>>, anchors: array<long>>"
_BLOCK_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "text_hash": pa.int64(),
        "first_line": pa.int32(),
        "last_line": pa.int32(),
        "source_id": pa.int64(),
    }
)
_BLOCKS_PER_BATCH = 10_000
_NULL_ID_SENTINEL = (1 << 63) - 1


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for detecting overlapping documents and removing their duplicate blocks.

    A shared block is removed if it has at least `block_chars` characters, regardless of how many documents contain
    it. To limit skew, a document in many pairs is replicated across tasks, each of which handles paired documents
    totaling about `fan_out` times its line count.
    """

    block_chars: int = 40
    fan_out: int = 32


def _hashes(values: Iterable[bytes], seed: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(value, seed) for value in values], np.uint64
    ).view(np.int64)


def _find_passages(line_lengths: np.ndarray, block_chars: int) -> np.ndarray:
    """Return the start and exclusive end index of each passage.

    A passage is the shortest block of at least `block_chars` characters that either ends at a given line, or starts
    at it and includes the next line. The passages within any block of `block_chars` or more cover all of its lines
    and all boundaries between them.
    """
    offsets = lengths_to_offsets(line_lengths)
    positions = np.arange(len(line_lengths))
    starts = np.minimum(
        np.searchsorted(offsets, offsets[1:] - block_chars, "right") - 1, positions
    )
    ends = np.maximum(
        np.searchsorted(offsets, offsets[:-1] + block_chars), positions + 2
    )
    bounds = np.column_stack([starts, positions + 1, positions, ends]).reshape(-1, 2)
    return bounds[(bounds[:, 0] >= 0) & (bounds[:, 1] <= len(line_lengths))]


def _build_outlines(texts: pa.Array, block_chars: int) -> pa.Array:
    """Build each text's outline: metadata for its non-blank lines, plus its anchors (passage hashes)."""
    non_blank_lines = [
        (text_index, line_number, content)
        for text_index, text in enumerate(texts.to_pylist())
        for line_number, line in enumerate((text or "").split("\n"))
        if (content := line.strip())
    ]
    contents = [content.encode() for _, _, content in non_blank_lines]
    metadata = np.array(
        [
            (text_index, line_number, len(content))
            for text_index, line_number, content in non_blank_lines
        ],
        np.int32,
    )
    text_indices, line_numbers, line_lengths = metadata.reshape(-1, 3).T
    lines = to_struct_array(
        hash=_hashes(contents, seed=0), number=line_numbers, chars=line_lengths
    )

    starts, ends = _find_passages(line_lengths, block_chars).T
    in_same_text = text_indices[starts] == text_indices[ends - 1]
    starts, ends = starts[in_same_text], ends[in_same_text]
    # Hash anchors independently of lines so that a false match requires two collisions.
    anchors = _hashes(
        (
            b"\n".join(contents[start:end])
            for start, end in zip(starts, ends, strict=True)
        ),
        seed=1,
    )
    return to_struct_array(
        lines=group_into_lists(lines, text_indices, len(texts)),
        anchors=group_into_lists(pa.array(anchors), text_indices[starts], len(texts)),
    )


def _document_key_columns() -> list[Column]:
    """Return the key columns that identify and order documents."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("text_hash"),
    ]


def _find_overlapping_pairs(
    outlines: DataFrame, scratch: IntermediateTables
) -> DataFrame:
    """Return pairs of overlapping documents as `host` (the one with more lines) and `guest`."""
    doc_anchors = outlines.select("doc", explode("anchors").alias("anchor"))
    shared_anchors = (
        doc_anchors.groupBy("anchor")
        .agg(F.min("doc").alias("first"), count("*").alias("holders"))
        .where("holders > 1")
        .select("anchor", "first")
    )
    pairs = doc_anchors.join(
        with_join_hint(*scratch.store_and_count(shared_anchors)), "anchor"
    ).where("doc > first")
    return pairs.selectExpr(
        "if(doc.n_lines > first.n_lines, doc, first) AS host",
        "if(doc.n_lines > first.n_lines, first, doc) AS guest",
    ).distinct()


@dataclass(frozen=True)
class _Outline:
    identity: tuple[int, int]
    hashes: list[int]
    numbers: list[int]
    chars: list[int]
    block_chars: int

    @cached_property
    def places(self) -> dict[int, list[int]]:
        return index_positions(self.hashes, 0, len(self.hashes))

    @cached_property
    def passages(self) -> dict[tuple[int, ...], list[int]]:
        """The start positions of each passage, keyed by its line hashes."""
        starts = defaultdict(list)
        for start, end in zip(
            *_find_passages(np.array(self.chars), self.block_chars).T.tolist(),
            strict=True,
        ):
            starts[tuple(self.hashes[start:end])].append(start)
        return starts


def _read_outlines(batch: pa.RecordBatch, block_chars: int) -> Iterator[_Outline]:
    offsets = lengths_to_offsets(batch["lines"].value_lengths().to_numpy()).tolist()
    fields = [field.to_numpy() for field in batch["lines"].flatten().flatten()]
    for doc, (start, end) in zip(
        batch["doc"].to_pylist(), pairwise(offsets), strict=True
    ):
        yield _Outline(
            (doc["id"], doc["text_hash"]),
            *(field[start:end].tolist() for field in fields),
            block_chars,
        )


def _align_shared_lines(
    later: _Outline, earlier: _Outline, shared_hashes: list[int]
) -> list[Pair]:
    """Align only the shared lines. Others cannot match, and skipping them avoids rescanning a long host per guest."""
    later_positions, earlier_positions = (
        sorted(pos for line_hash in shared_hashes for pos in doc.places[line_hash])
        for doc in (later, earlier)
    )
    aligned = align(
        [later.hashes[pos] for pos in later_positions],
        [earlier.hashes[pos] for pos in earlier_positions],
    )
    return [(later_positions[i], earlier_positions[j]) for i, j in aligned]


def _find_duplicate_lines(
    later: _Outline, earlier: _Outline, shared_hashes: list[int], block_chars: int
) -> set[int]:
    """Return the line positions in `later` covered by aligned blocks or by moved or repeated shared passages."""
    duplicates: set[int] = set()
    for block in runs(_align_shared_lines(later, earlier, shared_hashes)):
        if sum(later.chars[block.start : block.stop]) >= block_chars:
            duplicates.update(block)
    if len(duplicates) < sum(
        len(later.places[line_hash]) for line_hash in shared_hashes
    ):
        for passage in later.passages.keys() & earlier.passages.keys():
            for start in later.passages[passage]:
                duplicates.update(range(start, start + len(passage)))
    return duplicates


def _find_common_blocks(
    host: _Outline, guest: _Outline, block_chars: int
) -> Iterator[dict]:
    """Yield the blocks to remove from the later of two documents, merging adjacent blocks."""
    later, earlier = (guest, host) if guest.identity > host.identity else (host, guest)
    duplicates = _find_duplicate_lines(
        later,
        earlier,
        [line_hash for line_hash in guest.places if line_hash in host.places],
        block_chars,
    )
    for block in runs((pos, pos) for pos in sorted(duplicates)):
        values = (
            *later.identity,
            later.numbers[block[0]],
            later.numbers[block[-1]],
            earlier.identity[0],
        )
        yield dict(zip(_BLOCK_SCHEMA.names, values, strict=True))


def _align_document_pairs(
    batches: Iterator[pa.RecordBatch], block_chars: int
) -> Iterator[pa.RecordBatch]:
    """Align each document pair and yield batches of duplicate blocks.

    Each host row must be followed by its guests, so only two outlines are in use at a time.
    """

    def iter_blocks() -> Iterator[dict]:
        host = None
        for batch in batches:
            outlines = _read_outlines(batch, block_chars)
            for is_guest, outline in zip(
                batch["is_guest"].to_pylist(), outlines, strict=True
            ):
                if is_guest:
                    yield from _find_common_blocks(host, outline, block_chars)
                else:
                    host = outline

    blocks = iter_blocks()
    while rows := list(islice(blocks, _BLOCKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)


def _collect_blocks_by_document(
    docs: DataFrame, config: OverlapConfig, scratch: IntermediateTables
) -> DataFrame:
    outline = map_texts(
        partial(_build_outlines, block_chars=config.block_chars), _OUTLINE_SCHEMA
    )
    outlines = scratch.store(
        docs.select(*_document_key_columns(), outline.alias("outline"))
        .selectExpr(
            "struct(id, text_hash, size(outline.lines) AS n_lines) AS doc",
            "outline.lines",
            "array_distinct(outline.anchors) AS anchors",
        )
        .dropDuplicates(["doc"])
    )
    pairs = scratch.store(_find_overlapping_pairs(outlines, scratch))
    pairs = salt_large_groups(
        pairs, "host", "guest", expr("guest.n_lines / host.n_lines"), config.fan_out
    )
    blocks = (
        pairs.repartition("host", "part")
        .selectExpr(
            "host", "part", "stack(2, host, false, guest, true) AS (doc, is_guest)"
        )
        .distinct()
        .join(outlines.select("doc", "lines").hint("merge"), "doc")
        .repartition("host", "part")
        .sortWithinPartitions("host", "part", "is_guest")
        .mapInArrow(
            partial(_align_document_pairs, block_chars=config.block_chars),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
    )
    block = struct(
        "first_line",
        "last_line",
        nullif("source_id", lit(_NULL_ID_SENTINEL)).alias("source_id"),
    )
    return (
        blocks.groupBy("id", "text_hash", "first_line")
        .agg(min_by(block, struct(-col("last_line"), "source_id")).alias("longest"))
        .groupBy("id", "text_hash")
        .agg(sort_array(collect_list("longest")).alias("blocks"))
    )


def _strip_duplicate_blocks(docs: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each input row nested in a struct, alongside its deduplicated `text`.

    `blocks` holds the removed blocks and `gone` their line numbers. Both are null if nothing was removed.
    """
    with IntermediateTables(docs.sparkSession, "line-dedup") as scratch:
        blocks = materialize_join_side(
            _collect_blocks_by_document(docs, config, scratch),
            "repeated-blocks",
            size("blocks"),
        )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "gone")
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    line_numbers = transform(
        "blocks", lambda block: sequence(block.first_line, block.last_line)
    )
    text = when(isnull("blocks"), col("row.text")).otherwise(
        let(split("row.text", "\n"), join_remaining_lines)
    )
    joined = nest_columns(docs, *_document_key_columns()).join(
        blocks, ["id", "text_hash"], "left"
    )
    return joined.withColumn("gone", array_distinct(flatten(line_numbers))).withColumn(
        "text", text
    )


def remove_repeated_blocks(
    docs: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove blocks from `text` that also appear in a document with a lower `doc_id`.

    Adds `n_removed_lines` and `removed_blocks`, an array of `first_line, last_line, source_id` with zero-based line
    numbers, overwriting existing columns with those names. Line comparison ignores leading and trailing whitespace,
    and blank lines are removed only inside a block. Every occurrence of a block in the later document is removed,
    regardless of position.

    Null and empty texts are unchanged, and long texts are aligned without truncation. A text becomes empty if all
    its lines are removed. Rows with the same ID and text are treated as one document and get identical results.
    Different texts with the same ID are ordered by hash, and null IDs sort last. Empty input produces empty output.
    """
    return unnest_columns(
        _strip_duplicate_blocks(docs, config),
        text=col("text"),
        n_removed_lines=coalesce(array_size("gone"), lit(0)).cast("long"),
        removed_blocks=coalesce("blocks", array()),
    )


def deduplicate_blocks(
    docs: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove duplicate blocks like `remove_repeated_blocks`, but add no columns and drop rows that become blank."""
    deduplicated = _strip_duplicate_blocks(docs, config)
    return unnest_columns(
        deduplicated.where(isnull("blocks") | col("text").rlike(r"(?U)\S")),
        text=col("text"),
    )
