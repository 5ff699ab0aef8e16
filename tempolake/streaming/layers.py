"""Streaming bronze, silver and gold stages. Each matches its batch job's output, regardless of arrival order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tempolake.operators.joins import with_join_hint
from tempolake.operators.rollup import merge_partial_totals, day_totals, totals_to_gold
from tempolake.plans.bronze import filter_by_years, ingest
from tempolake.plans.lake import Lake
from tempolake.plans.merges import merge_incremental_load
from tempolake.schema import BRONZE, GOLD, GOLD_KEY, GOLD_PARTITION, SILVER
from tempolake.settings import DEFAULTS, Settings
from tempolake.sources.files import Location, limit_listing_parallelism
from tempolake.sources.landing import to_archive_splits, land_archives, watch_landing
from tempolake.sources.layers import bronze_layer, gold_layer, silver_layer
from tempolake.sources.scratch import IntermediateTables, get_scratch_path
from tempolake.sources.tables import read_archives, read_bronze, read_silver
from tempolake.streaming.batches import (
    HistoryStore,
    run_available_now,
    for_each_batch,
    get_distinct_months,
    with_month_columns,
)
from tempolake.streaming.replay import NUM_DELIVERIES, ReplayFeed


def bronze_stream(
    spark: SparkSession,
    lake: Lake,
    checkpoint_dir: str,
    settings: Settings = DEFAULTS,
    archives_per_batch: int = 1000,
) -> DataStreamWriter:
    """Ingest each newly landed archive into bronze exactly once, and report its entries as the batch stage does."""
    layer = bronze_layer(spark, lake.bronze).as_dealt()
    layer.recover()
    if not (layer.is_empty() or layer.is_stream_sink()):
        raise ValueError(
            f"Batches wrote {lake.bronze}, and a stream would add their archives again"
        )

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        stream_id = (Location(spark, checkpoint_dir) / "metadata").read_json()["id"]
        if layer.has_batch(batch_key := f"{stream_id}-{batch_id}"):
            return
        archives = to_archive_splits(
            files, lake.landing, files.agg(F.sum("length")).first()[0] or 0
        )
        ingest(
            archives,
            lake.reports,
            settings.name_filter,
            lambda rows: layer.swap_files([], rows, batch=batch_key),
        )

    landed_files = watch_landing(
        spark, lake.landing, settings.years, archives_per_batch
    )
    return for_each_batch(landed_files, ingest_batch, checkpoint_dir)


def silver_stream(
    bronze: DataFrame,
    silver_dir: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Clean each bronze micro-batch and merge it into silver, deduplicating against the stored layer."""
    layer = silver_layer(bronze.sparkSession, silver_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_incremental_load(layer, batch, batch_id + 1, settings)

    return for_each_batch(bronze, merge_batch, checkpoint_dir)


def gold_stream(
    silver: DataFrame, gold_dir: str, checkpoint_dir: str, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Upsert the daily aggregates affected by each silver micro-batch.

    Each batch's exact, unrounded totals per town and day are stored alongside the checkpoint, so any day
    can be recomputed and the streaming query itself is stateless.
    """
    layer = gold_layer(silver.sparkSession, gold_dir)
    history = HistoryStore(
        silver.sparkSession, f"{checkpoint_dir}/day_totals", "data_local"
    )

    def upsert_days(batch: DataFrame, batch_id: int) -> None:
        totals = day_totals(batch, settings.gold_rules)
        if not (days := history.remember(totals, batch_id)):
            return
        with IntermediateTables(layer.spark, "gold-batch") as intermediates:
            affected_keys = with_join_hint(
                *intermediates.store_and_count(
                    history.recall(totals.schema, days, batch_id).select(*GOLD_KEY)
                )
            )
            partial_totals = history.recall(totals.schema, days).join(
                affected_keys, list(GOLD_KEY), "semi"
            )
            files = layer.files_holding(
                with_month_columns(affected_keys, "data_local").select(*GOLD_PARTITION),
                get_distinct_months(days),
            )
            unchanged_rows = layer.read_files(files).join(
                affected_keys, list(GOLD_KEY), "anti"
            )
            layer.swap_files(
                files,
                totals_to_gold(
                    merge_partial_totals(partial_totals), settings.gold_rules
                ).unionByName(unchanged_rows),
            )

    return for_each_batch(silver, upsert_days, checkpoint_dir)


def ingest_new_archives(
    spark: SparkSession, lake: Lake, settings: Settings = DEFAULTS
) -> None:
    """Ingest archives landed since the last call into bronze and then silver, stopping once caught up."""
    checkpoint_root = f"{lake.reports}/_streams"
    with limit_listing_parallelism(spark):
        run_available_now(
            [bronze_stream(spark, lake, f"{checkpoint_root}/bronze", settings)]
        )
        layer = bronze_layer(spark, lake.bronze)
        if not layer.is_empty():
            bronze = spark.readStream.schema(layer.read().schema).parquet(lake.bronze)
            run_available_now(
                [
                    silver_stream(
                        bronze, lake.silver, f"{checkpoint_root}/silver", settings
                    )
                ]
            )


def stream_archives_to_bronze(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land the downloaded archives, ingest them in several micro-batches and return the bronze layer."""
    lake = Lake.temporary(spark)
    archive_count = land_archives(
        filter_by_years(read_archives(spark, data_dir), settings.years), lake.landing
    )
    writer = bronze_stream(
        spark,
        lake,
        get_scratch_path(spark, "progress"),
        settings,
        math.ceil(archive_count / NUM_DELIVERIES) or 1,
    )
    with limit_listing_parallelism(spark):
        run_available_now([writer])
    return bronze_layer(spark, lake.bronze).read_as(BRONZE)


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `bronze_readings` into silver in arrival order, including late rows, and return the layer."""
    lake = Lake.temporary(spark)
    feed = ReplayFeed(spark)
    bronze = feed.add_in_order(read_bronze(spark, data_dir), "ingested_at")
    feed.run(silver_stream(bronze, lake.silver, get_scratch_path(spark, "progress")))
    return silver_layer(spark, lake.silver).read_as(SILVER)


def stream_silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `silver_readings` into gold and return the layer. A day may span multiple micro-batches."""
    lake = Lake.temporary(spark)
    feed = ReplayFeed(spark)
    required_metrics = dict.fromkeys(rule.metric for rule in DEFAULTS.gold_rules)
    silver = read_silver(spark, data_dir).select(
        "timestamp_local", "municipio", *required_metrics
    )
    feed.run(
        gold_stream(
            feed.add_in_order(silver, "timestamp_local"),
            lake.gold,
            get_scratch_path(spark, "progress"),
        )
    )
    return gold_layer(spark, lake.gold).read_as(GOLD)
