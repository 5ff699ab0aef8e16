"""Apply late-arriving updates and deletes to silver readings, and compute their impact on gold."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    inline_outer,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from tempolake.functions.clock import local_date, month_of, with_adjacent_months
from tempolake.functions.text import normalize_town_name
from tempolake.operators.cleaning import with_fold
from tempolake.operators.dedup import keep_first
from tempolake.operators.joins import (
    BROADCAST_ROWS,
    with_join_hint,
    materialize_join_side,
)
from tempolake.operators.patches import MaterializedPatches, get_ignore_reason
from tempolake.operators.rollup import to_gold
from tempolake.operators.tally import ObservedMetrics
from tempolake.plans.lake import new_report_dir
from tempolake.plans.ledger import correction_ledger, read_ledger_entries
from tempolake.plans.silver import lake_with_silver
from tempolake.schema import (
    GOLD,
    GOLD_KEY,
    INSTANT_KEY,
    METRICS,
    SILVER,
    SILVER_KEY,
    SILVER_PARTITION,
    TABLES,
)
from tempolake.settings import DEFAULTS, Settings
from tempolake.sources.layers import FILE_PATH_COLUMN, Layer, silver_layer
from tempolake.sources.scratch import IntermediateTables, save
from tempolake.sources.tables import read_silver, read_table

log = logging.getLogger(__name__)

_KEY = list(SILVER_KEY)
_CHANGE_COLUMNS = [
    name for name in TABLES["reading_corrections"].names if name not in SILVER_KEY
]


@dataclass(frozen=True)
class CorrectionReport:
    """The `applied` corrections, and the rejected ones (`set_aside`) with their rejection `reason`."""

    applied: DataFrame
    set_aside: DataFrame
    report_dir: str


def _find_target_rows(layer: Layer, corrections: DataFrame) -> DataFrame:
    """Return the rows matching the correction keys, without metrics, with `FILE_PATH_COLUMN` and a join hint.

    Rows deleted by earlier corrections are read from the ledger and have a null file path.
    """
    correction_keys = corrections.select(*_KEY).dropna()
    key_count, local_months = correction_keys.agg(
        count("*"), collect_set(month_of("timestamp_local"))
    ).first()
    hinted_keys = with_join_hint(correction_keys, key_count)
    months = with_adjacent_months(local_months)
    rows = with_fold(layer.read_with_files(SILVER, months).drop(*METRICS)).join(
        hinted_keys, _KEY, "semi"
    )
    if (entries := read_ledger_entries(layer, months)) is not None:
        ledger_rows = entries.drop(*_CHANGE_COLUMNS).join(hinted_keys, _KEY, "semi")
        rows = keep_first(
            rows.unionByName(ledger_rows, allowMissingColumns=True),
            INSTANT_KEY,
            [desc(FILE_PATH_COLUMN)],
        )
    return with_join_hint(rows, key_count)


def _record_and_apply_corrections(
    layer: Layer, applied: DataFrame, stats: ObservedMetrics, settings: Settings
) -> None:
    """Append new corrections to the ledger, then apply the full correction history to the affected rows."""
    applied_count = stats.get("applied", 0)
    months = stats.get("months", [])
    files = stats.get("files", [])
    new_entries = all_entries = applied.drop("reason", FILE_PATH_COLUMN)
    rows = layer.read_files(files)
    if (prior_entries := read_ledger_entries(layer, months)) is not None:
        prior_entries = prior_entries.join(
            with_join_hint(applied, applied_count), _KEY, "semi"
        )
        new_entries = new_entries.join(
            prior_entries.hint("merge"), [*_KEY, "correction_id"], "anti"
        )
        all_entries = all_entries.unionByName(prior_entries, allowMissingColumns=True)
        deleted_rows = (
            applied.filter(isnull(FILE_PATH_COLUMN))
            .drop("reason", FILE_PATH_COLUMN, *_CHANGE_COLUMNS)
            .distinct()
        )
        rows = rows.unionByName(deleted_rows, allowMissingColumns=True)
    correction_ledger(layer).append(new_entries)
    with IntermediateTables(layer.spark, "patches") as work:
        writer = layer.as_dealt() if applied_count <= BROADCAST_ROWS else layer
        writer.swap_files(
            files,
            MaterializedPatches(all_entries, settings.range_rules, work).applied_to(
                rows
            ),
        )


def correct_silver(
    corrections: DataFrame,
    silver_dir: str,
    reports_dir: str,
    settings: Settings = DEFAULTS,
) -> CorrectionReport:
    """Apply corrections to the silver layer, rewriting only the files that contain a matching row.

    Corrections with an unknown kind or metric, or no matching row, are saved with a rejection reason. The rest are
    recorded in the ledger, so they survive rebuilds and merges, and the latest issued wins regardless of call order.
    """
    layer = silver_layer(corrections.sparkSession, silver_dir)
    layer.recover()
    corrections = corrections.select(*_KEY, *_CHANGE_COLUMNS)
    classified = (
        corrections.distinct()
        .join(_find_target_rows(layer, corrections), _KEY, "left")
        .withColumn(
            "reason",
            coalesce(get_ignore_reason(), when(isnull("partition_year"), "unmatched")),
        )
    )
    is_applicable = isnull("reason")
    stats = ObservedMetrics(
        applied=count_if(is_applicable),
        set_aside=count("reason"),
        months=collect_set(when(is_applicable, struct(*SILVER_PARTITION))),
        files=collect_set(when(is_applicable, col(FILE_PATH_COLUMN))),
    )
    report_dir = new_report_dir(reports_dir, "corrections")
    classified = save(stats.on(classified), report_dir)
    if rejected_count := stats.get("set_aside", 0):
        log.warning(
            "Set aside %d corrections. Their reasons are in %s",
            rejected_count,
            report_dir,
        )
    if stats.get("applied", 0):
        _record_and_apply_corrections(
            layer, classified.filter(is_applicable), stats, settings
        )
    return CorrectionReport(
        classified.filter(is_applicable), classified.filter(~is_applicable), report_dir
    )


def compute_gold_changes(
    silver: DataFrame, corrections: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per day, town and gold column whose published value the corrections change.

    Only days and towns with a row matching a correction are aggregated, before and after the corrections.
    """
    measures = [field.name for field in GOLD if isinstance(field.dataType, DecimalType)]
    patches = MaterializedPatches(
        corrections,
        settings.range_rules,
        IntermediateTables(silver.sparkSession, "patches"),
    )
    keyed = silver.select("*", local_date(), normalize_town_name().alias("label"))
    affected = (
        keyed.join(patches.keys(), _KEY, "semi")
        .select("data_local", "label")
        .distinct()
    )
    rows = keyed.join(
        materialize_join_side(affected, "corrected-days"), affected.columns, "semi"
    ).select(*silver.columns)

    def aggregate_daily(readings: DataFrame, alias: str) -> DataFrame:
        return to_gold(readings, settings.gold_rules).select(
            *GOLD_KEY, struct(*measures).alias(alias)
        )

    def build_diff(measure: str) -> Column:
        values = (
            col(side)[measure].cast("decimal(12, 2)").alias(f"{side}_value")
            for side in ("old", "new")
        )
        return struct(lit(measure).alias("gold_column"), *values)

    return (
        aggregate_daily(rows, "old")
        .join(aggregate_daily(patches.applied_to(rows), "new"), list(GOLD_KEY), "full")
        .select(
            *GOLD_KEY,
            inline_outer(array(*map(build_diff, measures))),
            isnull("new").alias("day_removed"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def silver_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `reading_corrections` to silver and return the layer with a count of corrected metrics per row."""
    lake = lake_with_silver(spark, data_dir)
    report = correct_silver(
        read_table(spark, data_dir, "reading_corrections"), lake.silver, lake.reports
    )
    cell_counts = (
        report.applied.filter("change_kind = 'set'")
        .groupBy(*SILVER_KEY)
        .agg(size(collect_set("metric")).alias("corrected_cells"))
    )
    silver = silver_layer(spark, lake.silver).read_as(SILVER)
    return silver.join(
        materialize_join_side(cell_counts, "written-cells"), _KEY, "left"
    ).fillna({"corrected_cells": 0})


def gold_changes_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each daily gold aggregate changed by `reading_corrections`."""
    return compute_gold_changes(
        read_silver(spark, data_dir), read_table(spark, data_dir, "reading_corrections")
    )
