"""Stage 3: roll up hourly silver readings into the gold mart of daily aggregates per town."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from tempolake.functions.clock import Month, month_range, with_adjacent_months
from tempolake.functions.text import normalize_town_name
from tempolake.operators.joins import materialize_join_side
from tempolake.operators.rollup import (
    AGGREGATION_KINDS,
    compute_daily_results,
    get_applicable_rules,
    to_gold,
)
from tempolake.plans.lake import Lake
from tempolake.schema import GOLD, GOLD_PARTITION, METRICS
from tempolake.settings import DEFAULTS, RollupRule, Settings
from tempolake.sources.layers import gold_layer, silver_layer
from tempolake.sources.tables import read_rules, read_silver, table_path
from tempolake.sources.zoned import on_local_clock

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldReport:
    """The number of daily rows written, and the metrics required by the rules but missing from silver."""

    rows: int = 0
    absent_metrics: tuple[str, ...] = ()


def publish_gold(
    silver: DataFrame, gold_dir: str, settings: Settings = DEFAULTS
) -> GoldReport:
    """Aggregate silver rows and overwrite each gold partition (year, month, town) that receives rows."""
    daily = to_gold(silver, settings.gold_rules)
    missing_metrics = tuple(
        sorted({rule.metric for rule in settings.gold_rules} - set(silver.columns))
    )
    if missing_metrics:
        log.warning(
            "Silver lacks %s; the gold figures that need them are null",
            ", ".join(missing_metrics),
        )
    row_count = (
        gold_layer(silver.sparkSession, gold_dir).replace(daily)
        if get_applicable_rules(settings.gold_rules, silver)
        else 0
    )
    log.info("Gold: %d rows", row_count)
    return GoldReport(row_count, missing_metrics)


def build_gold(
    spark: SparkSession, silver_dir: str, gold_dir: str, settings: Settings = DEFAULTS
) -> GoldReport:
    """Recover any interrupted silver write, then publish gold from the entire silver layer.

    Timestamps stored as instants are converted to local time in `settings.zone`.
    """
    source = silver_layer(spark, silver_dir)
    source.recover()
    if source.folder.exists() and source.is_empty():
        return GoldReport()
    with on_local_clock(source, settings.zone) as silver:
        return publish_gold(silver, gold_dir, settings)


def refresh_gold_month(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    month: Month,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild only the gold partitions that depend on one silver month, and return their partition keys.

    Silver is partitioned by UTC month and gold by local month, so a silver month feeds two gold months,
    each of which also depends on an adjacent silver month. No other month is read.
    """
    source = silver_layer(spark, silver_dir)
    source.recover()
    with on_local_clock(source, settings.zone, with_adjacent_months([month])) as silver:
        month_rows = silver.filter(source.within([month]))
        partition_keys = month_rows.select(
            year("timestamp_local"), F.month("timestamp_local"), normalize_town_name()
        ).toDF(*GOLD_PARTITION)
        affected_partitions = materialize_join_side(
            partition_keys.dropna().distinct(), "refreshed-partitions"
        )
        daily = to_gold(silver, settings.gold_rules).join(
            affected_partitions, list(GOLD_PARTITION), "semi"
        )
        gold_layer(spark, gold_dir).replace(daily)
    return affected_partitions


def read_gold_slice(
    spark: SparkSession, gold_dir: str, town: str, first_day: date, last_day: date
) -> DataFrame:
    """Read one town's daily rows for an inclusive date range, listing only the matching partition directories."""
    town_label = town.replace(" ", "_").upper()
    partitions = [(*month, town_label) for month in month_range(first_day, last_day)]
    return (
        gold_layer(spark, gold_dir)
        .read_as(GOLD, partitions)
        .filter(col("data_local").between(first_day, last_day))
    )


def silver_to_gold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate `silver_readings` and return the gold layer: one row per local date and town label."""
    lake = Lake.temporary(spark)
    build_gold(spark, table_path(data_dir, "silver_readings"), lake.gold, settings)
    return gold_layer(spark, lake.gold).read_as(GOLD)


def gold_slice_read(
    spark: SparkSession,
    data_dir: str,
    town: str = "Porto Velumbra",
    first_day: date = date(2023, 12, 15),
    last_day: date = date(2025, 1, 15),
) -> DataFrame:
    """Publish gold, then run a dashboard query for one town and date range against the stored layer."""
    lake = Lake.temporary(spark)
    publish_gold(read_silver(spark, data_dir), lake.gold)
    return read_gold_slice(spark, lake.gold, town, first_day, last_day)


def rule_driven_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily aggregates defined in `rollup_rules`, with one row per day, town and rule.

    Rules with an unknown metric or kind, or with digits outside 0 to 4, are logged and skipped.
    """
    rules = [RollupRule(*row) for row in read_rules(spark, data_dir, "rollup_rules")]
    valid_rules = [
        rule
        for rule in rules
        if rule.metric in METRICS
        and rule.kind in AGGREGATION_KINDS
        and rule.digits in range(5)
    ]
    if len(valid_rules) < len(rules):
        log.warning(
            "Skipped rollup rules: %s",
            ", ".join(sorted(rule.output for rule in {*rules} - {*valid_rules})),
        )
    return compute_daily_results(read_silver(spark, data_dir), valid_rules)
