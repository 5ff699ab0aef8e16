"""Stage 2: transform raw bronze strings into the typed, range-checked and deduplicated silver layer."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    regexp_replace,
    struct,
    when,
)

from tempolake.functions.clock import Month
from tempolake.operators.cleaning import (
    project_to_silver,
    deduplicate_valid_rows,
    validate_and_repartition,
    select_known_columns,
    with_station_ids,
)
from tempolake.operators.joins import BROADCAST_ROWS, with_join_hint
from tempolake.operators.layout import plan_silver_partitions
from tempolake.operators.tally import ObservedMetrics
from tempolake.plans.lake import Lake
from tempolake.plans.ledger import load_active_patches, exclude_retracted_files
from tempolake.schema import SILVER, SILVER_PARTITION
from tempolake.settings import DEFAULTS, Settings
from tempolake.sources.layers import Layer, bronze_layer, silver_layer
from tempolake.sources.scratch import IntermediateTables
from tempolake.sources.tables import (
    read_bronze,
    read_silver,
    create_local_df,
    table_path,
)

log = logging.getLogger(__name__)

_URI_SCHEME_PATTERN = "^[^/]*/+"


@dataclass(frozen=True)
class SilverReport:
    """Counts of written and dropped rows, excluding retracted files. `withdrawn` counts rows removed by corrections."""

    rows: int = 0
    bad_time: int = 0
    no_measurement: int = 0
    duplicates: int = 0
    withdrawn: int = 0


def read_bronze_layer(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read a bronze layer. If `source_line` is missing, derive the row order from file paths and row indexes."""
    bronze = bronze_layer(spark, bronze_dir).read()
    if "source_line" in bronze.columns:
        return bronze
    files = sorted(re.sub(_URI_SCHEME_PATTERN, "", uri) for uri in bronze.inputFiles())
    file_index_df = with_join_hint(
        create_local_df(spark, enumerate(files), "entry_no int, parquet_file string"),
        len(files),
    )
    file_path = regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "")
    position_columns = {
        "source_line": col("_metadata.row_index"),
        "parquet_file": file_path,
    }
    return (
        bronze.withColumns(position_columns)
        .drop("entry_no")
        .join(file_index_df, "parquet_file")
        .drop("parquet_file")
    )


def _clean_and_write(
    layer: Layer, bronze: DataFrame, settings: Settings
) -> tuple[SilverReport, list[Month]]:
    """Clean bronze rows and overwrite the affected silver month partitions, with one shuffle from scan to write.

    Rows are counted after the shuffle so that task retries don't double-count them.
    """
    validated_df = validate_and_repartition(
        exclude_retracted_files(bronze, layer), settings
    )
    validation_counts = expr(
        "struct(count_if(defect = 'bad_time'), count_if(defect = 'no_measurement'), count(*))"
    )
    input_stats = ObservedMetrics(classes=validation_counts)
    output_stats = ObservedMetrics(months=collect_set(struct(*SILVER_PARTITION)))
    dedup_stats = ObservedMetrics(rows=count("*"))
    silver = dedup_stats.on(
        project_to_silver(
            deduplicate_valid_rows(input_stats.on(validated_df)), settings.zone
        )
    )
    with IntermediateTables(layer.spark, "patches") as intermediate_tables:
        patches = load_active_patches(layer, settings, intermediate_tables)
        writer = (
            layer if patches and patches.count > BROADCAST_ROWS else layer.as_dealt()
        )
        written_count = writer.replace(
            output_stats.on(patches.applied_to(silver) if patches else silver)
        )
    bad_time, no_measurement, input_count = input_stats.get("classes", (0, 0, 0))
    distinct_count = dedup_stats.get("rows", 0)
    duplicates = input_count - bad_time - no_measurement - distinct_count
    report = SilverReport(
        written_count,
        bad_time,
        no_measurement,
        duplicates,
        withdrawn=distinct_count - written_count,
    )
    return report, sorted(map(tuple, output_stats.get("months", [])))


def build_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    settings: Settings = DEFAULTS,
    links: DataFrame | None = None,
) -> SilverReport:
    """Clean the whole bronze layer, overwriting each silver month partition that receives rows.

    Existing corrections and retractions still apply. `links` maps each `source_file` to its `station_id`.
    """
    source = bronze_layer(spark, bronze_dir)
    if source.folder.exists() and source.is_empty():
        return SilverReport()
    bronze = read_bronze_layer(spark, bronze_dir)
    if links is not None:
        bronze = with_station_ids(bronze, links)
    report, _ = _clean_and_write(silver_layer(spark, silver_dir), bronze, settings)
    log.info("Silver: %s", report)
    return report


def reprocess_year(
    bronze: DataFrame, silver_dir: str, year: int, settings: Settings = DEFAULTS
) -> list[Month]:
    """Reprocess one UTC year across all bronze partitions and return the overwritten silver months."""
    year_df = select_known_columns(bronze).filter(
        col("data_utc").startswith(f"{year:04d}/")
    )
    _, months = _clean_and_write(
        silver_layer(bronze.sparkSession, silver_dir), year_df, settings
    )
    return months


def lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake seeded with `silver_readings`, for jobs that modify the silver layer."""
    lake = Lake.temporary(spark)
    silver = read_silver(spark, data_dir)
    silver_layer(spark, lake.silver).as_dealt().replace(
        silver.repartitionById(*plan_silver_partitions(silver))
    )
    return lake


def bronze_to_silver(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean `bronze_readings` and return the silver layer: one typed row per file and local timestamp."""
    lake = Lake.temporary(spark)
    build_silver(spark, table_path(data_dir, "bronze_readings"), lake.silver, settings)
    return silver_layer(spark, lake.silver).read_as(SILVER)


def silver_partition_replace(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Reprocess one year into the existing silver layer, and list each month's source files as new or old."""
    lake = lake_with_silver(spark, data_dir)
    replaced_months = reprocess_year(read_bronze(spark, data_dir), lake.silver, year)
    is_new = (col("partition_year") == year) & col("partition_month").isin(
        [month for _, month in replaced_months]
    )
    return (
        silver_layer(spark, lake.silver)
        .read_as(SILVER)
        .groupBy(
            *SILVER_PARTITION,
            "source_file",
            when(is_new, "new").otherwise("old").alias("origin"),
        )
        .agg(
            count("*").alias("row_count"),
            F.min("timestamp_local").alias("first_time"),
            F.max("timestamp_local").alias("last_time"),
        )
    )
