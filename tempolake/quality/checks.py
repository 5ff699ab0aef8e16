"""Single-pass checks that count range and internal consistency violations."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    lit,
    struct,
    when,
)

from tempolake import schema
from tempolake.functions.numbers import is_valid_measurement, nan_to_null
from tempolake.settings import RangeRule
from tempolake.sources.tables import read_rules, read_silver

log = logging.getLogger(__name__)

# Within a reading, the first metric of each pair must not exceed the second.
ORDERED_METRICS = {
    "low_air": (schema.AIR_TEMP_MIN, schema.AIR_TEMP),
    "air_high": (schema.AIR_TEMP, schema.AIR_TEMP_MAX),
    "dew_air": (schema.DEW_POINT, schema.AIR_TEMP),
    "humidity": (schema.HUMIDITY_MIN, schema.HUMIDITY_MAX),
    "pressure": (schema.PRESSURE_MIN, schema.PRESSURE_MAX),
    "wind": (schema.WIND_SPEED, schema.WIND_GUST),
}

_RANGE_COUNTS_TYPE = "array<struct<rule_name: string, metric: string, checked: long, too_low: long, too_high: long>>"


def check_ranges(silver: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Count the values checked and those outside each limit, per station, rule and matching metric."""
    unmatched_rules = sorted(
        rule.name for rule in rules if not any(map(rule.applies_to, schema.METRICS))
    )
    if unmatched_rules:
        log.warning("Range rules that match no metric: %s", ", ".join(unmatched_rules))

    def count_violations(metric: str, operator: str, limit: float | None) -> Column:
        is_unbounded = limit is None or math.isnan(limit)
        return expr(
            "0L"
            if is_unbounded
            else f"count_if({metric} {operator} double('{limit!r}'))"
        )

    counts = [
        struct(
            lit(rule.name),
            lit(metric),
            count(metric),
            count_violations(metric, "<", rule.lowest),
            count_violations(metric, ">", rule.highest),
        )
        for rule in rules
        for metric in filter(rule.applies_to, schema.METRICS)
    ]
    return (
        silver.withColumns({metric: nan_to_null(metric) for metric in schema.METRICS})
        .groupBy("station_id")
        .agg(array(*counts).cast(_RANGE_COUNTS_TYPE).alias("counts"))
        .select("station_id", inline_outer("counts"))
        .filter("rule_name IS NOT NULL")
    )


def check_consistency(silver: DataFrame) -> DataFrame:
    """Report rows tested, violations and the first violation time, per station and `ORDERED_METRICS` pair."""

    def summarize_check(
        check_name: str, lower_metric: str, upper_metric: str
    ) -> Column:
        both_valid = is_valid_measurement(lower_metric) & is_valid_measurement(
            upper_metric
        )
        is_violation = both_valid & expr(f"{lower_metric} > {upper_metric}")
        return struct(
            lit(check_name).alias("check_name"),
            count_if(both_valid).alias("tested"),
            count_if(is_violation).alias("violations"),
            F.min(when(is_violation, col("timestamp_local"))).alias("first_violation"),
        )

    check_results = array(
        *(summarize_check(name, *pair) for name, pair in ORDERED_METRICS.items())
    )
    return (
        silver.groupBy("station_id")
        .agg(check_results.alias("outcomes"))
        .select("station_id", inline_outer("outcomes"))
    )


def rule_driven_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check silver against `range_rules`, matching each rule to metrics by a substring of the metric name."""
    rules = [RangeRule(*row) for row in read_rules(spark, data_dir, "range_rules")]
    return check_ranges(read_silver(spark, data_dir), rules)


def internal_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's readings with inconsistent metrics, such as a minimum above the maximum."""
    return check_consistency(read_silver(spark, data_dir))
