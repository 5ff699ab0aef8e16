"""Pipeline from raw archives to a daily report per station, via a silver layer linked to the registry."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    desc,
    get,
    isnull,
    lit,
    nullif,
    split,
    substring_index,
    upper,
    when,
)
from pyspark.sql.types import StructType

from tempolake.audits.archives import extract_station_metadata
from tempolake.functions.clock import local_date
from tempolake.functions.numbers import finite
from tempolake.operators.dedup import keep_first
from tempolake.operators.joins import with_join_hint, materialize_join_side
from tempolake.plans.bronze import create_lake_with_archives
from tempolake.plans.chain import BRONZE_STAGE, SILVER_STAGE, Stage, run_pipeline
from tempolake.plans.lake import Lake
from tempolake.plans.silver import build_silver
from tempolake.schema import (
    AIR_TEMP,
    AIR_TEMP_MAX,
    AIR_TEMP_MIN,
    ENTRY_KEY,
    RAIN,
    SILVER,
)
from tempolake.settings import DEFAULTS, Settings
from tempolake.sources.layers import Layer, overwrite_table, silver_layer
from tempolake.sources.tables import read_stations

log = logging.getLogger(__name__)

_LINKS_SCHEMA = "source_file string, station_code string, station_id long, uf string, problem string"


def station_links(catalog: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each file's `station_code`, its `station_id` and `uf` from the registry, and any lookup `problem`.

    Uses the first code found in the file's preambles, even if it is missing from the registry.
    If there is none, falls back to the fourth part of the file name.
    """
    file_name_code = get(split(substring_index("source_file", "/", -1), "_"), 3)
    station_code = nullif(upper(coalesce("station_code", file_name_code)), lit(""))
    files = keep_first(catalog, ["source_file"], [isnull("station_code"), *ENTRY_KEY])
    registry = keep_first(
        stations.select("station_code", "station_id", "uf"),
        ["station_code"],
        ["station_id"],
    )
    problem = when(isnull("station_code"), "no_code").when(
        isnull("station_id"), "unlisted_code"
    )
    return (
        files.select("source_file", station_code.alias("station_code"))
        .join(materialize_join_side(registry, "registry"), "station_code", "left")
        .select(
            "source_file", "station_code", "station_id", "uf", problem.alias("problem")
        )
    )


def read_station_links(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the links report written by the last `linked_silver_stage` run and apply a size-based join hint."""
    links = Layer(spark, f"{lake.reports}/station_links", ()).read_as(
        StructType.fromDDL(_LINKS_SCHEMA)
    )
    return with_join_hint(links, links.count())


def linked_silver_stage(stations: DataFrame) -> Stage:
    """Return a silver stage that enriches each row with its `station_id`, using preambles from the ingest reports."""

    def link_and_build(spark: SparkSession, lake: Lake, settings: Settings) -> int:
        catalog = extract_station_metadata(spark.read.parquet(f"{lake.reports}/ingest"))
        links = overwrite_table(
            station_links(catalog, stations), f"{lake.reports}/station_links"
        )
        if problem_counts := dict(
            links.dropna(subset="problem").groupBy("problem").count().collect()
        ):
            log.warning(
                "Files without a station: %s. Each is listed in %s/station_links",
                problem_counts,
                lake.reports,
            )
        return build_silver(
            spark, lake.bronze, lake.silver, settings, read_station_links(spark, lake)
        ).rows

    return replace(SILVER_STAGE, run=link_and_build)


def station_days(silver: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate reading counts, temperatures and rainfall per station code and day.

    Overlapping readings are deduplicated by keeping the one whose file name sorts last.
    """
    group_keys = ["station_code", "data_local"]
    readings = (
        silver.drop("station_id")
        .join(links.dropna(subset="station_code"), "source_file")
        .select("*", local_date())
    )
    return (
        keep_first(
            readings.repartition(*group_keys),
            [*group_keys, "timestamp_local"],
            [desc("source_file")],
        )
        .groupBy(*group_keys, "station_id", "uf")
        .agg(
            count("*").alias("readings"),
            F.max(finite(AIR_TEMP_MAX)).alias("high"),
            F.min(finite(AIR_TEMP_MIN)).alias("low"),
            avg(finite(AIR_TEMP)).alias("mean_temperature"),
            F.sum(finite(RAIN)).alias("rain_mm"),
        )
    )


def report_station_days(
    spark: SparkSession, lake: Lake, stations: DataFrame, settings: Settings
) -> DataFrame:
    """Load the landed archives into bronze and linked silver, then build the daily report from the stored silver layer."""
    run_pipeline(spark, lake, settings, (BRONZE_STAGE, linked_silver_stage(stations)))
    return station_days(
        silver_layer(spark, lake.silver).read_as(SILVER),
        read_station_links(spark, lake),
    )


def archives_to_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily report per station from the archives for all years and states."""
    unfiltered_settings = replace(DEFAULTS, years=None, name_filter="")
    lake = create_lake_with_archives(spark, data_dir, unfiltered_settings)
    return report_station_days(
        spark, lake, read_stations(spark, data_dir), unfiltered_settings
    )
