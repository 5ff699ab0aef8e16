"""Data profiling for the raw metric cells in the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, lit, posexplode, when

from tempolake.functions.numbers import (
    is_valid_measurement,
    is_within_limits,
    parse_number,
)
from tempolake.schema import METRICS, MISSING_VALUE_SENTINEL
from tempolake.settings import RANGE_RULES, RangeRule
from tempolake.sources.scratch import materialize
from tempolake.sources.tables import read_bronze

_IS_EMPTY = "coalesce(trim(cell_text), '') = ''"


def _parse_distinct_cells(bronze: DataFrame, *group_keys: str) -> DataFrame:
    """Return each distinct `cell_text` per group with its count (`cells`) and parsed `value`.

    A few distinct strings account for nearly all cells, so aggregating first avoids most of the parsing.
    """
    return (
        bronze.select(
            "partition_year",
            posexplode(array(*METRICS)).alias("metric_no", "cell_text"),
        )
        .groupBy(*group_keys, "cell_text")
        .agg(count("*").alias("cells"))
        .withColumn("value", parse_number("cell_text"))
    )


def profile_cells(
    bronze: DataFrame, rules: Sequence[RangeRule] = RANGE_RULES
) -> DataFrame:
    """Count cells by category and compute the min and max valid measurement, per year and metric."""
    is_in_range = is_within_limits("value", "metric_no", rules)
    categories = {
        "empty_cells": expr(_IS_EMPTY),
        "unparsable": expr(f"value IS NULL AND NOT {_IS_EMPTY}"),
        "out_of_range": ~is_in_range,
        "usable": is_in_range,
        "sentinels": is_in_range & (col("value") == MISSING_VALUE_SENTINEL),
    }
    valid_value = when(is_in_range & is_valid_measurement("value"), col("value"))
    return (
        _parse_distinct_cells(bronze, "partition_year", "metric_no")
        .groupBy("partition_year", get(lit(list(METRICS)), "metric_no").alias("metric"))
        .agg(
            *(
                F.sum(when(cond, col("cells")).otherwise(0)).alias(name)
                for name, cond in categories.items()
            ),
            F.min(valid_value).alias("lowest"),
            F.max(valid_value).alias("highest"),
        )
    )


def find_frequent_unparsable_values(
    bronze: DataFrame, min_support: float = 0.0075
) -> DataFrame:
    """Return exact counts of values that account for at least `min_support` of all unparsable cells."""
    unparsable_count = expr(f"if(value IS NULL AND NOT {_IS_EMPTY}, cells, 0)")
    counts = _parse_distinct_cells(bronze).select(
        "cell_text", unparsable_count.alias("estimated_count")
    )
    counts = materialize(counts.filter("estimated_count > 0"), "bad-texts")
    total = counts.agg(F.sum("estimated_count")).scalar()
    return counts.withColumn("bad_cells", total).filter(
        col("estimated_count") >= col("bad_cells") * min_support
    )


def metric_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw metric's empty, unparsable, out-of-range and usable cells per year."""
    return profile_cells(read_bronze(spark, data_dir))


def frequent_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unparsable values, to discover new error codes and number formats."""
    return find_frequent_unparsable_values(read_bronze(spark, data_dir))
