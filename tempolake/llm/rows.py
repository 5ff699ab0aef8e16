"""Helpers for passing input columns through an operator and processing text in Python in size-bounded shards."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, md5, struct, transform, unhex

# A shard's intermediate arrays use up to 50 times as much memory as its text.
SHARD_BYTES = 1 << 19


def nest_columns(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and select `columns` alongside it."""
    return rows.select(struct("*").alias("row"), *columns)


def unnest_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct to top-level columns, adding or replacing the columns named in `results`."""
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return rows.select(row.alias("row")).select("row.*")


def text_key() -> Column:
    """Return the 128-bit MD5 hash of `text`, or null if the text is null."""
    return unhex(md5("text")).alias("key")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda x: func(x))[0]


def shards(texts: pa.Array, shard_bytes: int = SHARD_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of whole texts, each at most `shard_bytes` in size excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // shard_bytes, return_index=True)
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, end)
    # Python workers are reused across tasks, and the Arrow and NumPy allocators would otherwise retain shard memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply `func` to the `text` column in an Arrow UDF, one shard at a time."""

    def map_shards(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[shard]) for shard in shards(texts, shard_bytes)]
        )

    # Mark the UDF nondeterministic so Spark doesn't inline it into a downstream filter and evaluate it twice.
    return arrow_udf(map_shards, result_type).asNondeterministic()(
        col("text").cast("string")
    )
