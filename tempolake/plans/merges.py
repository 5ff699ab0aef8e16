"""Merge new bronze rows into an existing silver layer without overwriting whole month partitions.

Rows are matched on source file and instant, and the layer's corrections and retractions apply to them too.
Each job materializes its changes before applying them, so a rerun after an interruption applies only what remains.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    convert_timezone,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tempolake.functions.clock import Month, month_index, wall_clock
from tempolake.operators.cleaning import (
    LINE_ORDER,
    clean_for_merge,
    get_covered_days,
    get_line_order_columns,
    parse_silver_times,
    with_fold,
)
from tempolake.operators.columns import conform_to_schema
from tempolake.operators.days import build_day_masks, split_by_days
from tempolake.operators.joins import can_broadcast, with_join_hint
from tempolake.operators.layout import BalancedPartitioner, hash_file_and_day
from tempolake.operators.tally import ObservedMetrics
from tempolake.plans.lake import Lake, new_report_dir
from tempolake.plans.ledger import load_active_patches, exclude_retracted_files
from tempolake.plans.silver import lake_with_silver
from tempolake.schema import (
    DST_FOLD,
    INSTANT_KEY,
    SILVER,
    SILVER_KEY,
    SILVER_LOADED,
    SILVER_PARTITION,
)
from tempolake.settings import DEFAULTS, Settings
from tempolake.sources.files import Journal, session_settings, limit_scan_partition_size
from tempolake.sources.layers import FILE_PATH_COLUMN, Layer, silver_layer
from tempolake.sources.scratch import IntermediateTables, materialize_and_count, save
from tempolake.sources.tables import read_bronze

log = logging.getLogger(__name__)

_COMPARED = StructType([*SILVER]).add(DST_FOLD, "boolean")
# Without this, Spark reshuffles both sides of a join unless they are partitioned by all of the join keys.
_JOIN_WITHIN_LOTS = {"spark.sql.requireAllClusterKeysForCoPartition": False}


def _read_merge_candidates(
    layer: Layer,
    bronze: DataFrame,
    schema: StructType,
    zone: str,
    work: IntermediateTables,
) -> tuple[DataFrame, list[Month]]:
    """Return existing rows for just the batch's files and days (to limit the shuffle), and the affected months."""
    stats = ObservedMetrics(
        months=collect_set(when(isnotnull("data_local"), struct(*SILVER_PARTITION)))
    )
    masks, mask_count = work.store_and_count(
        build_day_masks(stats.on(get_covered_days(bronze, zone)), "data_local")
    )
    months = stats.get("months", [])
    candidates, _ = split_by_days(
        with_fold(layer.read_with_files(schema, months)), masks, mask_count
    )
    return candidates, months


def _apply_active_patches(
    rows: DataFrame,
    layer: Layer,
    months: list[Month],
    settings: Settings,
    work: IntermediateTables,
) -> DataFrame:
    patches = load_active_patches(layer, settings, work, months)
    return patches.applied_to(rows) if patches else rows


def _build_merge_partitioner(
    incoming: DataFrame, existing: DataFrame, zone: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that repartitions either side of a merge into single-month buckets (`lot`).

    Changes can then be written without another shuffle. A row's bucket depends only on its key.
    Using twice as many partitions as buckets reduces hash collisions.
    """
    month = month_index(convert_timezone(lit(zone), lit("UTC"), "timestamp_local"))
    buckets = BalancedPartitioner(
        incoming.select("timestamp_local").union(existing.select("timestamp_local")),
        month,
    )
    return lambda df: df.withColumn(
        "lot", buckets.number(month, hash_file_and_day())
    ).repartition(2 * buckets.count, "lot")


def _create_change_metrics() -> ObservedMetrics:
    return ObservedMetrics(
        changes=expr("count_if(merge_result <> 'same')"),
        updates=expr("count_if(merge_result = 'updated')"),
        files=expr(
            f"collect_set(if(merge_result = 'updated', {FILE_PATH_COLUMN}, NULL))"
        ),
    )


def _write_changes(
    layer: Layer,
    classified: DataFrame,
    stats: ObservedMetrics,
    work: IntermediateTables,
) -> None:
    """Write rows whose `merge_result` is inserted or updated, using `stats` from `_create_change_metrics`."""
    if not stats.get("changes", 0):
        return
    changes = classified.filter("merge_result <> 'same'").drop("merge_result")
    updated_keys = classified.filter("merge_result = 'updated'").select(*INSTANT_KEY)
    update_count = stats.get("updates", 0)

    def split_by_updated_days(existing: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_by_days(
            existing, *work.store_and_count(build_day_masks(updated_keys))
        )

    split = None if can_broadcast(update_count) else split_by_updated_days
    layer.upsert(
        changes,
        with_join_hint(updated_keys, update_count),
        stats.get("files", []),
        keyed=with_fold,
        split=split,
    )


def upsert_delivery(
    bronze: DataFrame, silver_dir: str, reports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean a batch of bronze rows and upsert them into silver by key.

    Returns the saved report: the cleaned rows with `merge_result` inserted, updated or same. Only
    files with updated rows are rewritten, and replaying a batch writes nothing to the layer.
    """
    layer = silver_layer(bronze.sparkSession, silver_dir)
    layer.recover()
    payload = struct(*(name for name in SILVER.names if name not in SILVER_KEY))
    merge_result = (
        when(isnull("stored"), "inserted")
        .when(payload == col("stored"), "same")
        .otherwise("updated")
    )
    bronze = exclude_retracted_files(bronze, layer)
    stats = _create_change_metrics()
    join_keys = ["lot", *INSTANT_KEY]
    with IntermediateTables(layer.spark, "merge") as work:
        existing, months = _read_merge_candidates(
            layer, bronze, _COMPARED, settings.zone, work
        )
        existing = conform_to_schema(
            existing, StructType([*_COMPARED]).add(FILE_PATH_COLUMN, "string")
        )
        repartition = _build_merge_partitioner(
            parse_silver_times(bronze, settings.zone), existing, settings.zone
        )
        incoming = _apply_active_patches(
            clean_for_merge(bronze, settings, repartition),
            layer,
            months,
            settings,
            work,
        )
        classified = (
            conform_to_schema(incoming, StructType([*_COMPARED]).add("lot", "integer"))
            .join(
                repartition(existing)
                .select(*join_keys, FILE_PATH_COLUMN, payload.alias("stored"))
                .hint("merge"),
                join_keys,
                "left",
            )
            .select(
                *incoming.drop("lot", *LINE_ORDER).columns,
                FILE_PATH_COLUMN,
                merge_result.alias("merge_result"),
            )
        )
        with session_settings(layer.spark, _JOIN_WITHIN_LOTS):
            report = save(
                stats.on(classified).drop(FILE_PATH_COLUMN),
                new_report_dir(reports_dir, "merge"),
            )
        with limit_scan_partition_size(layer.spark):
            _write_changes(layer.as_dealt(), report, stats, work)
    return report


def merge_incremental_load(
    layer: Layer, bronze: DataFrame, load_no: int, settings: Settings = DEFAULTS
) -> None:
    """Merge cleaned rows, keeping the earliest line per source file and timestamp across all loads.

    To support this, the layer stores each row's line number and `load_no`. An existing row without a
    line number is never replaced. The merge is idempotent.
    """
    layer.recover()
    bronze = exclude_retracted_files(bronze, layer)
    if layer.is_empty():
        layer.append(
            clean_for_merge(bronze, settings).withColumn("load_no", lit(load_no))
        )
        return

    with IntermediateTables(layer.spark, "load") as work:
        incoming = clean_for_merge(bronze, settings)
        existing, months = _read_merge_candidates(
            layer, bronze, incoming.schema, settings.zone, work
        )
        incoming = _apply_active_patches(incoming, layer, months, settings, work)
        line_order = struct(*get_line_order_columns(incoming))
        stats = _create_change_metrics()
        existing_lines = existing.select(
            *INSTANT_KEY, FILE_PATH_COLUMN, line_order.alias("stored_line")
        ).hint("merge")
        changes = (
            incoming.join(existing_lines, list(INSTANT_KEY), "left")
            .filter(isnull("stored_line") | (line_order < col("stored_line")))
            .withColumn(
                "merge_result",
                when(isnull("stored_line"), "inserted").otherwise("updated"),
            )
            .select(
                *incoming.columns,
                lit(load_no).alias("load_no"),
                FILE_PATH_COLUMN,
                "merge_result",
            )
        )
        _write_changes(
            layer, work.store(stats.on(changes).drop(FILE_PATH_COLUMN)), stats, work
        )


def load_new_rows(
    bronze: DataFrame,
    silver_dir: str,
    until: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> int | None:
    """Load rows ingested since the last load's watermark and before `until` (all pending rows by default).

    Returns the load number, or None if the watermark would not advance. The watermark is committed after
    the rows are written, so an interrupted load is retried on the next call.
    """
    layer = silver_layer(bronze.sparkSession, silver_dir)
    journal = Journal(layer.folder / "_loads")
    last_load = journal.latest()
    load_no, since = (
        (last_load["load_no"] + 1, datetime.fromisoformat(last_load["until"]))
        if last_load
        else (1, None)
    )
    pending = (
        bronze
        if since is None
        else bronze.filter(col("ingested_at") >= wall_clock(since))
    )
    if until is None:
        max_ingested_at = pending.agg(F.max("ingested_at")).first()[0]
        until = max_ingested_at and max_ingested_at + timedelta(microseconds=1)
    if until is None or (since is not None and until <= since):
        return None

    merge_incremental_load(
        layer, pending.filter(col("ingested_at") < wall_clock(until)), load_no, settings
    )
    journal.append({"load_no": load_no, "until": until.isoformat()})
    log.info("Load %d brought silver up to %s", load_no, until)
    return load_no


def silver_upsert_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert `bronze_readings` into the existing silver layer and return it with each row's `merge_result`."""
    lake = lake_with_silver(spark, data_dir)
    report = upsert_delivery(read_bronze(spark, data_dir), lake.silver, lake.reports)
    merged = with_fold(silver_layer(spark, lake.silver).read_as(_COMPARED))
    candidates, unaffected = split_by_days(
        merged, *materialize_and_count(build_day_masks(report), "merged-days")
    )
    return (
        candidates.join(
            with_join_hint(report.select(*INSTANT_KEY, "merge_result"), report.count()),
            list(INSTANT_KEY),
            "left",
        )
        .unionByName(unaffected, allowMissingColumns=True)
        .drop(DST_FOLD)
        .fillna({"merge_result": "untouched"})
    )


def silver_incremental_loads(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2024, 1, 3), datetime(2025, 1, 3)),
) -> DataFrame:
    """Build silver with one load per cutoff and one for the remaining rows; return it with each row's `load_no`."""
    lake = Lake.temporary(spark)
    bronze = read_bronze(spark, data_dir)
    for until in (*cutoffs, None):
        load_new_rows(bronze, lake.silver, until)
    return silver_layer(spark, lake.silver).read_as(SILVER_LOADED)
