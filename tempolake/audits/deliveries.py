"""Audits of ingestion latency and of changes between repeated downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, floor, struct

from tempolake.functions.clock import HOUR, to_micros, parse_utc
from tempolake.operators.cleaning import READING_KEY, validate_rows
from tempolake.operators.dedup import keep_first
from tempolake.operators.quantiles import exact_percentiles
from tempolake.plans.bronze import filter_by_years
from tempolake.schema import ENTRY_KEY, METRICS
from tempolake.settings import DEFAULTS, Settings
from tempolake.sources.archives import read_blocks
from tempolake.sources.scratch import materialize
from tempolake.sources.station_files import bronze_rows, repartition_blocks
from tempolake.sources.tables import read_archives, read_bronze


def measure_latency(bronze: DataFrame) -> DataFrame:
    """Compute the median, p95 and max ingestion latency in whole hours, per station and archive year."""
    hours = floor((to_micros("ingested_at") - parse_utc()) / HOUR).cast("double")
    keys = ["station_id", "partition_year"]
    latencies = bronze.select(*keys, hours.alias("hours")).filter("hours IS NOT NULL")
    return exact_percentiles(
        latencies,
        keys,
        "hours",
        {"median_hours": 0.5, "p95_hours": 0.95, "worst_hours": 1.0},
    )


def compare_downloads(bronze: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count new, repeated and revised readings per archive entry, relative to earlier downloads of the same file.

    `supplied` readings are the first for their timestamp and reach silver. The rest are dropped as duplicates:
    `repeated` readings match the first on every cleaned metric, while `revised` readings differ on at least one.
    """
    valid_rows = validate_rows(bronze, settings).filter("defect IS NULL")
    readings = keep_first(
        valid_rows, [*ENTRY_KEY, "utc_micros"], ["source_line"]
    ).select(
        *READING_KEY, struct(*ENTRY_KEY).alias("entry"), struct(*METRICS).alias("cells")
    )
    readings = materialize(readings, "downloaded-readings")
    first_readings = keep_first(readings, READING_KEY, ["entry"]).toDF(
        *READING_KEY, "first_entry", "first_cells"
    )
    return (
        readings.join(first_readings, list(READING_KEY))
        .groupBy("entry.archive_id", "entry.entry_no", "source_file")
        .agg(
            expr("count_if(entry = first_entry) AS supplied"),
            expr("count_if(entry <> first_entry AND cells = first_cells) AS repeated"),
            expr("count_if(cells <> first_cells) AS revised"),
        )
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency per station, which indicates how long its daily gold aggregates may still change."""
    return measure_latency(read_bronze(spark, data_dir))


def download_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find downloads with revised readings, which silver ignores because it keeps the first version."""
    blocks = read_blocks(
        filter_by_years(read_archives(spark, data_dir), settings.years),
        settings.name_filter,
    )
    return compare_downloads(bronze_rows(repartition_blocks(blocks)), settings)
