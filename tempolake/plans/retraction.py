"""Delete the rows of retracted source files from silver and propagate the deletes to gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count

from tempolake.functions.clock import local_date, month_of, with_adjacent_months
from tempolake.functions.text import normalize_town_name
from tempolake.operators.joins import materialize_join_side
from tempolake.operators.rollup import to_gold
from tempolake.operators.tally import ObservedMetrics
from tempolake.plans.gold import build_gold
from tempolake.plans.lake import Lake
from tempolake.plans.ledger import (
    correction_ledger,
    retraction_ledger,
    exclude_retracted_files,
)
from tempolake.plans.silver import lake_with_silver
from tempolake.schema import GOLD, GOLD_KEY, SILVER
from tempolake.settings import DEFAULTS, Settings
from tempolake.sources.layers import FILE_PATH_COLUMN, Layer, gold_layer, silver_layer


def _delete_withdrawn_rows(
    layer: Layer, files: list[str], is_withdrawn: Column
) -> None:
    if files:
        layer.as_dealt().swap_files(
            files, layer.read_files(files).filter(~is_withdrawn)
        )


def retract_files(
    spark: SparkSession, lake: Lake, is_withdrawn: Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Delete the silver rows whose `source_file` is withdrawn, and return `retracted_readings` per day and town.

    Their corrections are deleted too. Only affected files are rewritten in either layer. Gold is updated first, so an
    interrupted run can derive the remaining work from silver. Bronze is unchanged, but the file names are recorded in
    the retraction ledger, so rebuilds, merges, loads and streams exclude them until `reinstate_files` is called.
    """
    silver = silver_layer(spark, lake.silver)
    gold = gold_layer(spark, lake.gold)
    silver.recover()
    is_withdrawn = is_withdrawn.eqNullSafe(True)
    stats = ObservedMetrics(
        files=collect_set(FILE_PATH_COLUMN),
        months=collect_set(month_of("timestamp_local")),
    )
    retracted_counts = materialize_join_side(
        stats.on(
            silver.read_with_files(SILVER)
            .filter(is_withdrawn)
            .select(FILE_PATH_COLUMN, "timestamp_local", "municipio")
        )
        .groupBy(local_date(), normalize_town_name().alias("municipio"))
        .agg(count("*").alias("retracted_readings")),
        "retracted-days",
    )
    if affected_files := stats.get("files", []):
        source_files = (
            silver.read_files(affected_files)
            .filter(is_withdrawn)
            .select("source_file")
            .distinct()
        )
        retraction_ledger(silver).append(exclude_retracted_files(source_files, silver))
        months = stats.get("months", [])
        gold_keys = retracted_counts.select(*GOLD_KEY)
        remaining = silver.read(with_adjacent_months(months)).filter(~is_withdrawn)
        rollup_input = remaining.select(
            "*", local_date(), normalize_town_name().alias("label")
        )
        rollup_input = rollup_input.join(
            gold_keys.toDF("data_local", "label"), ["data_local", "label"], "semi"
        )
        gold.upsert(
            to_gold(rollup_input, settings.gold_rules),
            gold_keys,
            gold.files_holding(gold_keys, months),
        )
        _delete_withdrawn_rows(silver, affected_files, is_withdrawn)
    ledger = correction_ledger(silver)
    ledger.recover()
    ledger_files = (
        ledger.read_with_files(SILVER)
        .filter(is_withdrawn)
        .select(FILE_PATH_COLUMN)
        .distinct()
        .collect()
    )
    _delete_withdrawn_rows(
        ledger, [row[FILE_PATH_COLUMN] for row in ledger_files], is_withdrawn
    )
    return retracted_counts.dropna()


def reinstate_files(spark: SparkSession, lake: Lake, is_reinstated: Column) -> None:
    """Remove each matching `source_file` from the retraction ledger. The next rebuild restores its rows."""
    ledger = retraction_ledger(silver_layer(spark, lake.silver))
    if not ledger.is_empty():
        ledger.rewrite(
            None,
            ledger.fixed_schema,
            lambda df: df.filter(~is_reinstated.eqNullSafe(True)),
        )


def retract_source_files(
    spark: SparkSession, data_dir: str, file_suffix: str = "_PARCIAL.CSV"
) -> DataFrame:
    """Retract partial exports from silver and gold, and return gold with each row's count of retracted readings."""
    lake = lake_with_silver(spark, data_dir)
    build_gold(spark, lake.silver, lake.gold)
    retracted_counts = retract_files(
        spark, lake, col("source_file").endswith(file_suffix)
    )
    gold = gold_layer(spark, lake.gold).read_as(GOLD)
    return gold.join(retracted_counts, list(GOLD_KEY), "left").fillna(
        {"retracted_readings": 0}
    )
