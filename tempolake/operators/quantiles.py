"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from tempolake.functions.numbers import value_bucket
from tempolake.sources.scratch import materialize


def exact_percentiles(
    rows: DataFrame,
    key: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the `readings` count and named, linearly interpolated percentiles per key. Values must be finite.

    Spark's `percentile` collects each group in a single task. This instead counts each distinct value,
    buckets the values by range, and computes ranks as the bucket offset plus the rank within the bucket.
    """
    value_counts = materialize(
        rows.groupBy(*key, value_column)
        .count()
        .withColumn("band", value_bucket(value_column, 16)),
        "value-counts",
    )
    key_window = Window.partitionBy(*key)
    bucket_offsets = (
        value_counts.groupBy(*key, "band")
        .agg(F.sum("count").alias("size"))
        .withColumn("readings", F.sum("size").over(key_window))
        .withColumn(
            "below_band", F.sum("size").over(key_window.orderBy("band")) - col("size")
        )
    )
    last_rank = (
        col("below_band")
        + F.sum("count").over(Window.partitionBy(*key, "band").orderBy(value_column))
        - 1
    )

    def interpolate_percentile(quantile: float) -> Column:
        rank = (col("readings") - 1) * quantile
        lower, upper = (
            F.min(when(col("last_rank") >= round_fn(rank), col(value_column)))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (rank - floor(rank))

    return (
        value_counts.join(bucket_offsets.hint("merge"), [*key, "band"])
        .withColumn("last_rank", last_rank)
        .groupBy(*key, "readings")
        .agg(
            *(
                interpolate_percentile(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )
