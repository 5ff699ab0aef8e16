"""Pack tokenized documents into fixed-length sequences using online, bounded-space bin packing.

Each task streams its documents through a fixed number of open windows (bins). Only the windows still open at the end
are sorted and shuffled, and they are merged across tasks in rounds with a bounded fan-in.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    isnull,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tempolake.llm.rows import shards
from tempolake.llm.tokens import ID_TYPE, Encoder, WordEncoder
from tempolake.sources.scratch import materialize

_ID_BYTES = ID_TYPE.itemsize
_PIECES_PER_BATCH = 1000
_SHARD_BYTES = 2 << 20
_INT_COLUMNS = (
    "packer",
    "sequence_id",
    "offset",
    "length",
    "doc_id",
    "doc_tokens",
    "start",
)
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_INT_COLUMNS, pa.int64()), "ids": pa.binary()}
)


@dataclass(frozen=True)
class Packing:
    """Settings for sequence packing.

    A sequence is closed with at most `max_padding` unused token slots. Each merge task repacks the leftover pieces
    of up to `merge_fan_in` tasks.
    """

    sequence_tokens: int = 4096
    open_windows: int = 64
    max_padding: int = 16
    merge_fan_in: int = 8

    def __post_init__(self) -> None:
        if min(self.sequence_tokens, self.open_windows, self.merge_fan_in - 1) < 1:
            raise ValueError(
                "Packing needs room for a token, an open window, and two tasks to merge"
            )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def fill(self, piece: _Piece) -> _Piece:
        """Copy as many tokens of `piece` as fit into this window and return a view of the remainder."""
        n_tokens = min(self.room, piece.length)
        token_ids = memoryview(piece.ids)
        self.room -= n_tokens
        # Store bytes because Arrow never releases a memoryview after converting it.
        self.pieces.append(
            piece._replace(ids=token_ids[: n_tokens * _ID_BYTES].tobytes())
        )
        return piece._replace(
            start=piece.start + n_tokens, ids=token_ids[n_tokens * _ID_BYTES :]
        )


class _BestFitPacker:
    """Bounded-space best-fit bin packer (Csirik and Johnson, 2001). Open windows are sorted fullest first."""

    def __init__(self, packing: Packing) -> None:
        self._packing = packing
        self._open: list[_Window] = []

    def pack(self, pieces: Iterable[_Piece]) -> Iterator[_Window]:
        """Pack all pieces and yield windows as they close. Use `leftovers` to drain those that remain open."""
        for piece in pieces:
            while piece.length:
                window, must_close = self._window_for(piece)
                if not must_close or window.room > self._packing.max_padding:
                    piece = window.fill(piece)
                if must_close or not window.room:
                    yield window
                else:
                    insort(self._open, window, key=attrgetter("room"))
        while self._open and self._open[0].room <= self._packing.max_padding:
            yield self._open.pop(0)

    def _window_for(self, piece: _Piece) -> tuple[_Window, bool]:
        """Return a window for `piece` and whether it must be closed.

        Prefers the best-fitting open window, then a new window, and otherwise evicts the fullest one.
        """
        best_fit_index = bisect_left(self._open, piece.length, key=attrgetter("room"))
        if best_fit_index < len(self._open):
            return self._open.pop(best_fit_index), False
        if (
            len(self._open) < self._packing.open_windows
            or piece.length >= self._packing.sequence_tokens
        ):
            return _Window(self._packing.sequence_tokens), False
        return self._open.pop(0), True

    def leftovers(self) -> Iterator[_Piece]:
        """Drain the open windows and yield their pieces."""
        while self._open:
            yield from self._open.pop(0).pieces

    def pack_all(self, pieces: Iterable[_Piece]) -> Iterator[_Window]:
        """Run `pack`, then repack the leftovers so that only the last window can exceed `max_padding`."""
        yield from self.pack(pieces)
        final_packer = _BestFitPacker(replace(self._packing, open_windows=1))
        yield from final_packer.pack(self.leftovers())
        yield from final_packer._open


def _pack_pieces(
    pieces: Iterable[_Piece], packer_id: int, packing: Packing, final: bool
) -> Iterator[pa.RecordBatch]:
    """Run one packer and yield its pieces as record batches.

    Sequence IDs encode `packer_id` in their upper bits. Leftover pieces have a null sequence ID.
    """
    packer = _BestFitPacker(packing)

    def iter_packed_pieces() -> Iterator[tuple[int, int, _Piece]]:
        for sequence_id, window in enumerate(
            packer.pack_all(pieces) if final else packer.pack(pieces), packer_id << 32
        ):
            offset = 0
            for piece in window.pieces:
                yield sequence_id, offset, piece
                offset += piece.length

    all_pieces = chain(
        iter_packed_pieces(), ((None, None, piece) for piece in packer.leftovers())
    )
    rows = (
        (packer_id, sequence_id, offset, piece.length, *piece)
        for sequence_id, offset, piece in all_pieces
    )
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch, strict=True))), schema=_PIECE_SCHEMA
        )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    by_word: bool,
    end_id: int,
    packing: Packing,
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[_Piece]:
        encoder = None
        end_token = end_id.to_bytes(_ID_BYTES, "little")
        for docs in (
            batch[shard]
            for batch in batches
            for shard in shards(batch["text"], _SHARD_BYTES)
        ):
            encoder = encoder or (WordEncoder if by_word else Encoder)(tokenizer.value)
            for doc_id, token_ids in zip(
                docs["doc_id"].to_pylist(), encoder.encode(docs["text"]), strict=True
            ):
                yield _Piece(
                    doc_id, len(token_ids) // _ID_BYTES + 1, 0, token_ids + end_token
                )

    return _pack_pieces(
        tokenize_documents(), TaskContext.get().partitionId(), packing, final=False
    )


def _repack_leftovers(
    leftovers: DataFrame, min_packer_id: int, max_packer_id: int, packing: Packing
) -> DataFrame:
    """Repack the leftovers from the given range of packers, longest first, using fewer packers with new IDs."""
    is_final = max_packer_id - min_packer_id < packing.merge_fan_in

    def repack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "descending") for name in ("length", *_Piece._fields)]
        )
        pieces = map(_Piece, *(table[name].to_pylist() for name in _Piece._fields))
        return pa.Table.from_batches(
            _pack_pieces(pieces, table["packer"][0].as_py(), packing, is_final),
            _PIECE_SCHEMA,
        )

    new_packer_id = expr(
        f"{max_packer_id + 1} + (packer - {min_packer_id}) DIV {packing.merge_fan_in}"
    )
    return (
        leftovers.withColumn("packer", new_packer_id)
        .groupBy("packer")
        .applyInArrow(repack_group, from_arrow_schema(_PIECE_SCHEMA))
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    packing: Packing = Packing(),
) -> DataFrame:
    """Tokenize `doc_id, text` rows, append `end_id` to each, and assign every token to exactly one sequence piece.

    Returns `doc_id, start, length, doc_tokens, sequence_id, offset, ids` per piece, with token IDs encoded as
    little-endian 32-bit integers. A document is split if it is longer than a sequence, or to fill a window that would
    otherwise close with more than `max_padding` unused slots. At most one sequence therefore exceeds that limit.
    `tokenizer_file` is read on the driver; see `WordEncoder` for `by_word`.

    A null or empty text produces only `end_id`, and long texts are never truncated. Every row is packed, including
    duplicates and rows with a null ID. Best-fit ties go to the least recently used window. Which documents share
    a sequence depends on the input partitioning. Empty input produces empty output, and other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    pack = partial(
        _pack_partition,
        tokenizer=tokenizer,
        by_word=by_word,
        end_id=end_id,
        packing=packing,
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    pieces = round_pieces = materialize(
        texts.mapInArrow(pack, from_arrow_schema(_PIECE_SCHEMA)), "pieces"
    )
    is_leftover = isnull("sequence_id")
    while True:
        min_packer_id, max_packer_id, n_leftovers = round_pieces.agg(
            F.min("packer"), F.max("packer"), count_if(is_leftover)
        ).first()
        if not n_leftovers:
            packed = pieces.where(~is_leftover)
            return packed.select(
                "doc_id",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
                "ids",
            )
        round_pieces = materialize(
            _repack_leftovers(
                round_pieces.where(is_leftover), min_packer_id, max_packer_id, packing
            ),
            "pieces",
        )
        pieces = pieces.union(round_pieces)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, packing: Packing = Packing()
) -> DataFrame:
    """Assemble pieces into one row per sequence: `sequence_id, n_tokens, doc_ids, offsets, ids`.

    Token IDs are padded to the full sequence length unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        token_ids,
        packing.sequence_tokens * _ID_BYTES,
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
    )
