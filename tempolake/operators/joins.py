"""Join strategy selection based on row counts, and salting for skewed groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, lit, pmod, xxhash64

from tempolake.sources.scratch import materialize_and_count

# Broadcast threshold for narrow rows, equivalent to about 100 MB in memory.
BROADCAST_ROWS = 500_000


def can_broadcast(rows: int) -> bool:
    """Return whether a row count is within the broadcast threshold, assuming narrow rows."""
    return rows <= BROADCAST_ROWS


def with_join_hint(join_side: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join if the row count `rows` is within the threshold, otherwise a sort-merge join.

    Spark would choose based on Parquet size, which for a table of keys is about 1% of the in-memory size.
    """
    return join_side.hint("broadcast" if can_broadcast(rows) else "merge")


def materialize_join_side(
    join_side: DataFrame, label: str, row_weight: Column | None = None
) -> DataFrame:
    """Materialize and count rows, then apply `with_join_hint`. Use `row_weight` to count array entries instead."""
    return with_join_hint(*materialize_and_count(join_side, label, row_weight))


def salt_large_groups(
    rows: DataFrame, key: str, hash_column: str, weight: Column, target_weight: int
) -> DataFrame:
    """Split each `key` into `parts` hash buckets of up to roughly `target_weight`, adding the salt as `part`."""
    skewed_groups = (
        rows.groupBy(key)
        .agg(ceil(F.sum(weight) / target_weight).alias("parts"))
        .filter("parts > 1")
    )
    salt_count = coalesce("parts", lit(1))
    joined = rows.join(
        materialize_join_side(skewed_groups, "heavy-groups"), key, "left"
    )
    return joined.select(
        *rows.columns,
        salt_count.alias("parts"),
        pmod(xxhash64(hash_column), salt_count).alias("part"),
    )
