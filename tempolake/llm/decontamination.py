"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task processes documents one shard at a time, building a suffix array and binary-searching it for every
benchmark suffix. The benchmark is broadcast in blocks based on its measured size, so documents are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. Positions and
lengths are measured in words, and positions are zero-based.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    col,
    desc,
    expr,
    greatest,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tempolake.llm.rows import nest_columns, map_texts, shards, unnest_columns
from tempolake.llm.suffix_array import NO_SYMBOL, Hits, SuffixArray
from tempolake.llm.words import (
    NOT_ALPHANUMERIC,
    TextBuffer,
    encode,
    group_into_lists,
    concat_ranges,
    to_struct_array,
)
from tempolake.operators.dedup import keep_first
from tempolake.sources.scratch import IterationCheckpoint


@dataclass(frozen=True)
class ContaminationConfig:
    """A document is contaminated if matching benchmark windows cover at least `least_percent` percent of its words.

    A window is `window_words` consecutive words of a benchmark item, or the entire item if it is shorter.
    """

    window_words: int = 13
    least_percent: int = 5
    shard_bytes: int = 2 << 20
    benchmark_block_bytes: int = 8 << 20


class _TerminatedWordIndex:
    """Index of word positions in concatenated texts, with a terminator after each text."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = TextBuffer.of(texts).ascii_lower().split(NOT_ALPHANUMERIC)
        self._firsts = self.words.bounds[:-1] + np.arange(len(texts))

    def symbols(self, codes: np.ndarray, terminators: np.ndarray | int) -> np.ndarray:
        return np.insert(codes, self.words.bounds[1:], terminators)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each global position to a text index and a word offset within that text."""
        text_indices = np.searchsorted(self._firsts, positions, "right") - 1
        return text_indices, positions - self._firsts[text_indices]


class _ShardSearch:
    """A suffix array over a document shard, plus a benchmark block encoded with the shard's vocabulary."""

    def __init__(self, texts: pa.Array, block: pa.Table) -> None:
        self.docs = _TerminatedWordIndex(texts)
        self.items = _TerminatedWordIndex(block["text"].combine_chunks())
        self.item_ids = block["item_id"].combine_chunks()
        doc_codes, vocabulary = encode(self.docs.words.values)
        self.index = SuffixArray(
            self.docs.symbols(doc_codes, len(vocabulary) + np.arange(len(texts)))
        )
        item_codes = pc.index_in(self.items.words.values, vocabulary).fill_null(
            NO_SYMBOL
        )
        self.pattern = self.items.symbols(item_codes.to_numpy(), NO_SYMBOL)


def _find_window_hits(
    search: _ShardSearch, window_words: int
) -> Iterator[tuple[Hits, np.ndarray]]:
    """Yield hits that span at least one full window of their benchmark item, along with the item indices."""
    window_sizes = np.minimum(search.items.words.counts(), window_words)
    for length, suffixes, low, high in search.index.search(
        search.pattern, window_words
    ):
        items, _ = search.items.locate(suffixes)
        if (spans_window := window_sizes[items] <= length).any():
            yield Hits(
                length, suffixes[spans_window], low[spans_window], high[spans_window]
            ), items[spans_window]


def _find_shard_matches(
    texts: pa.Array, block: Broadcast, window_words: int
) -> pa.Array:
    search = _ShardSearch(texts, block.value)
    max_lengths, item_positions = np.zeros((2, len(search.index.order)), np.int64)
    doc_item_pairs = [pd.DataFrame({"doc": [], "item": []}, dtype=np.int64)]
    for hits, items in _find_window_hits(search, window_words):
        # Identical phrases share a suffix array range, so deduplicate them to scan each range only once.
        low, first_idx, phrase_ids = np.unique(
            hits.low, return_index=True, return_inverse=True
        )
        sizes = hits.high[first_idx] - low
        positions = search.index.order[concat_ranges(low, sizes)]
        max_lengths[positions], item_positions[positions] = hits.length, np.repeat(
            hits.suffixes[first_idx], sizes
        )
        if hits.length <= window_words:
            doc_phrases = pd.DataFrame(
                {
                    "phrase": np.arange(len(low)).repeat(sizes),
                    "doc": search.docs.locate(positions)[0],
                }
            )
            item_phrases = pd.DataFrame({"phrase": phrase_ids, "item": items})
            doc_item_pairs.append(
                doc_phrases.drop_duplicates().merge(item_phrases.drop_duplicates())[
                    ["doc", "item"]
                ]
            )

    positions = np.flatnonzero(max_lengths)
    running_max_end = np.maximum.accumulate(positions + max_lengths[positions])
    positions = positions[np.diff(running_max_end, prepend=0) > 0]
    (docs, starts), (items, item_starts) = search.docs.locate(
        positions
    ), search.items.locate(item_positions[positions])
    matches = to_struct_array(
        start=starts,
        length=max_lengths[positions],
        item_id=search.item_ids.take(items),
        item_start=item_starts,
    )
    unique_pairs = pd.concat(doc_item_pairs).drop_duplicates().sort_values("doc")
    return to_struct_array(
        n_words=search.docs.words.counts(),
        matches=group_into_lists(matches, docs, len(texts)),
        item_ids=group_into_lists(
            search.item_ids.take(unique_pairs["item"].to_numpy()),
            unique_pairs["doc"].to_numpy(),
            len(texts),
        ),
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Hash-partition the benchmark items into blocks with a target size of `block_bytes` and broadcast each one."""
    items = benchmark.select("item_id", "text").where("text <> ''").distinct()
    n_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    for block_idx in range(n_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()
        yield items.sparkSession.sparkContext.broadcast(
            block.sort_by([(name, "ascending") for name in items.columns])
        )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.start + match["length"])
        return struct(
            (acc.words + end - greatest(acc.end, match.start)).alias("words"),
            end.alias("end"),
        )

    return aggregate(matches, expr("struct(0L AS words, 0L AS end)"), merge_match).words


def _get_item_id_type(benchmark: DataFrame) -> str:
    return benchmark.select("item_id").dtypes[0][1]


def _flag_contaminated_rows(
    rows: DataFrame, benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Flag contaminated `row, text` rows, searching one benchmark block at a time and checkpointing in between."""
    matches_type = f"array<struct<start: long, length: long, item_id: {_get_item_id_type(benchmark)}, item_start: long>>"
    result_type = f"struct<n_words: long, matches: {matches_type}, item_ids: array<{_get_item_id_type(benchmark)}>>"
    rows = rows.withColumns({"matches": array(), "item_ids": array()})
    checkpoint = IterationCheckpoint("searched")
    for block_idx, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, rule.benchmark_block_bytes)
    ):
        if block_idx:
            rows, _ = checkpoint.advance(rows)
        result = map_texts(
            partial(_find_shard_matches, block=block, window_words=rule.window_words),
            result_type,
            rule.shard_bytes,
        )
        rows = rows.withColumn("found", result).selectExpr(
            "row",
            "text",
            "found.n_words",
            "sort_array(concat(matches, found.matches)) AS matches",
            "sort_array(array_compact(array_union(item_ids, found.item_ids))) AS item_ids",
        )
    is_contaminated = expr(
        f"n_hit > 0 AND 100 * n_hit >= {rule.least_percent:d} * n_words"
    )
    return rows.withColumn("n_hit", _count_covered_words(col("matches"))).withColumn(
        "contaminated", is_contaminated
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id, n_words, n_hit, contaminated, item_ids, matches` for each `doc_id, text` row.

    `n_hit` counts the words covered by matching windows, and `item_ids` lists the items those windows come from.
    `matches` holds the longest exact matches spanning at least one window, as `start, length, item_id, item_start`.

    Null and empty texts in either table have no words. Texts are never truncated. Every row of `docs` produces an
    output row, including duplicates and rows with a null id. Benchmark rows sharing an id are treated as one item;
    those with a null id count toward `n_hit` but are omitted from `item_ids`. When several items match equally, the
    first in the block is reported. An empty benchmark produces no matches. Other columns are ignored.
    """
    flagged = _flag_contaminated_rows(
        nest_columns(docs.select("doc_id", "text"), "text"), benchmark, rule
    )
    return flagged.select(
        "row.doc_id", "n_words", "n_hit", "contaminated", "item_ids", "matches"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, preserving all columns."""
    return unnest_columns(
        _flag_contaminated_rows(nest_columns(docs, "text"), benchmark, rule).where(
            "NOT contaminated"
        )
    )


def _find_longest_matches_per_shard(
    batches: Iterator[pa.RecordBatch], block: Broadcast, rule: ContaminationConfig
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[shard]
        for batch in batches
        for shard in shards(batch["text"], rule.shard_bytes)
    ):
        docs = docs.sort_by("doc_id")
        search = _ShardSearch(docs["text"], block.value)
        longest_hits = np.zeros((4, len(search.item_ids)), np.int64)
        for hits in search.index.search(search.pattern, rule.window_words):
            items, first_idx = np.unique(
                search.items.locate(hits.suffixes)[0], return_index=True
            )
            longest_hits[0, items] = hits.length
            longest_hits[1:, items] = (
                hits.suffixes[first_idx],
                hits.low[first_idx],
                hits.high[first_idx],
            )
        lengths, suffixes, low, high = longest_hits[:, longest_hits[0] > 0]
        first_positions = np.array(
            [search.index.order[lo:hi].min() for lo, hi in zip(low, high, strict=True)],
            np.int64,
        )
        (rows, starts), (items, item_starts) = search.docs.locate(
            first_positions
        ), search.items.locate(suffixes)
        columns = [
            search.item_ids.take(items),
            lengths,
            item_starts,
            docs["doc_id"].take(rows),
            starts,
        ]
        yield pa.record_batch(
            columns, ["item_id", "length", "item_start", "doc_id", "start"]
        )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each benchmark item's longest exact match in the corpus as `item_id, length, item_start, doc_id, start`.

    There is no minimum match length. Ties are broken by the earliest position in the item, then in the corpus.
    Items that share no words with the corpus are omitted.
    """
    schema = f"item_id {_get_item_id_type(benchmark)}, length long, item_start long, doc_id long, start long"
    corpus = docs.select(col("doc_id").cast("long"), "text")
    matches_by_block = [
        corpus.mapInArrow(
            partial(_find_longest_matches_per_shard, block=block, rule=rule), schema
        )
        for block in _broadcast_benchmark_blocks(benchmark, rule.benchmark_block_bytes)
    ]
    order_by = [desc("length"), "item_start", asc_nulls_last("doc_id"), "start"]
    return keep_first(
        reduce(lambda acc, df: acc.union(df), matches_by_block), ["item_id"], order_by
    )
