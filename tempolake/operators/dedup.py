"""Deduplication and top-N selection per key with an explicit ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `place`.

    Spark also applies the `row_number` limit within each map task, so even a heavily skewed key
    shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {n:d}")


def keep_first(
    rows: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Unlike `dropDuplicates`, this uses `order_by` to choose it deterministically."""
    return top_n_per_key(rows, key, order_by, 1).drop("place")
