"""Aggregate corrections into one patch per reading and apply the patches to silver rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, isnull, when

from tempolake.functions.numbers import is_within_limits, metric_index
from tempolake.operators.cleaning import has_measurement
from tempolake.operators.joins import with_join_hint
from tempolake.operators.tally import ObservedMetrics
from tempolake.schema import METRICS, SILVER_KEY
from tempolake.settings import RANGE_RULES, RangeRule
from tempolake.sources.scratch import IntermediateTables


def get_ignore_reason() -> Column:
    """Return the reason a correction is ignored, or null if it withdraws a row or sets a known metric."""
    change_kind = col("change_kind")
    return (
        when(
            (change_kind == "withdraw")
            | ((change_kind == "set") & col("metric").isin(*METRICS)),
            None,
        )
        .when(change_kind == "set", "unknown_metric")
        .otherwise("unknown_kind")
    )


def to_patches(
    corrections: DataFrame, rules: Sequence[RangeRule] = RANGE_RULES
) -> DataFrame:
    """Build one patch per corrected reading, with a `withdrawn` flag and the new metric values.

    Bit i of the `written` bitmask means metric i is set to `new_i`. The latest correction for each
    reading and metric is used; its value becomes null if it violates a range rule.
    """
    latest_corrections = (
        corrections.filter(get_ignore_reason().isNull())
        .groupBy(
            *SILVER_KEY,
            when(col("change_kind") == "set", metric_index()).alias("metric_no"),
        )
        .agg(
            expr("max(struct(issued_at, correction_id, new_value)).new_value AS value")
        )
        .withColumn(
            "value", when(is_within_limits("value", "metric_no", rules), col("value"))
        )
    )
    return latest_corrections.groupBy(*SILVER_KEY).agg(
        expr("bool_or(metric_no IS NULL) AS withdrawn"),
        expr("coalesce(bit_or(shiftleft(1, metric_no)), 0) AS written"),
        *(
            expr(f"max(if(metric_no = {index}, value, NULL)) AS new_{index}")
            for index in range(len(METRICS))
        ),
    )


def apply_patches(
    silver: DataFrame, patches: DataFrame, added_metrics: Sequence[str] = ()
) -> DataFrame:
    """Apply patches to silver, dropping withdrawn rows and patched rows with no remaining measurements.

    Metric columns missing from `silver` are added only if they are listed in `added_metrics`.
    """
    missing_metrics = [name for name in added_metrics if name not in silver.columns]
    silver = silver.selectExpr(
        "*", *(f"double(NULL) AS {name}" for name in missing_metrics)
    )
    new_values = {
        name: expr(f"if((written & {1 << index}) <> 0, new_{index}, {name})")
        for index, name in enumerate(METRICS)
        if name in silver.columns
    }
    patched = (
        silver.join(patches, list(SILVER_KEY), "left")
        .filter("withdrawn IS NOT TRUE")
        .withColumns(new_values)
    )
    return patched.filter(isnull("written") | has_measurement(patched)).select(
        *silver.columns
    )


class MaterializedPatches:
    """Patches materialized once for reuse, with their `count` and the metrics they set to non-null values."""

    def __init__(
        self,
        corrections: DataFrame,
        rules: Sequence[RangeRule],
        work: IntermediateTables,
    ) -> None:
        observed = ObservedMetrics(
            rows=count("*"),
            values=array(*(count(f"new_{index}") for index in range(len(METRICS)))),
        )
        self._rows = work.store(observed.on(to_patches(corrections, rules)))
        self._metrics = list(compress(METRICS, observed.get("values", [])))
        self.count = observed.get("rows", 0)

    def applied_to(self, silver: DataFrame) -> DataFrame:
        return apply_patches(
            silver, with_join_hint(self._rows, self.count), self._metrics
        )

    def keys(self) -> DataFrame:
        return with_join_hint(self._rows.select(*SILVER_KEY), self.count)
