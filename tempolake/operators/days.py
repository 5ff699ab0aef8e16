"""Bitmasks that prefilter silver rows by source file and day without a shuffle, reducing join input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

from tempolake.functions.clock import month_index
from tempolake.operators.joins import can_broadcast


def _day_bit(time_column: str) -> Column:
    return expr(f"shiftleft(1L, day(`{time_column}`))")


def build_day_masks(rows: DataFrame, time_column: str = "timestamp_local") -> DataFrame:
    """Build a bitmask of the days present in a timestamp or date column, per `source_file` and month."""
    grouped = rows.groupBy("source_file", month_index(time_column).alias("mask_month"))
    return grouped.agg(bit_or(_day_bit(time_column)).alias("day_mask"))


def split_by_days(
    silver: DataFrame, masks: DataFrame, mask_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and definite non-matches, using materialized `build_day_masks` output.

    If the masks are too large to broadcast, all rows are candidates: filtering would need the shuffle it aims to avoid.
    """
    if not can_broadcast(mask_count):
        return silver, silver.limit(0)
    with_month = silver.withColumn("mask_month", month_index("timestamp_local"))
    joined = with_month.join(broadcast(masks), ["source_file", "mask_month"], "left")
    matches_mask = (
        coalesce(col("day_mask").bitwiseAND(_day_bit("timestamp_local")), lit(0)) != 0
    )
    return joined.filter(matches_mask).drop("mask_month", "day_mask"), joined.filter(
        ~matches_mask
    ).drop("mask_month", "day_mask")
