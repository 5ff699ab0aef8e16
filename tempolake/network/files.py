"""Map source files to stations. Layers built from archives are keyed by file, while reports are keyed by station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    upper,
    when,
)

from tempolake.audits.archives import extract_archive_station_metadata
from tempolake.operators.dedup import keep_first
from tempolake.schema import ENTRY_KEY
from tempolake.sources.tables import read_archives, read_stations

# File names consist of network, region, state and station code, followed by town and period.
_FILE_NAME_CODE_PATTERN = r"(?:^|/)(?:[^/_]*_){3}([^/_.]+)[^/]*\z"


def link_files(catalog: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each catalog file's preamble and file name codes, its `station_id` and the `evidence` for the match.

    Uses the first download with a code in its preamble. That code takes precedence over the one in the
    file name, unless it is missing from the registry.
    """
    registry = stations.groupBy("station_code").agg(F.min("station_id"))
    files = keep_first(
        catalog, ["source_file"], [isnull("station_code"), *ENTRY_KEY]
    ).select(
        "source_file",
        col("station_code").alias("preamble_code"),
        nullif(
            upper(regexp_extract("source_file", _FILE_NAME_CODE_PATTERN, 1)), lit("")
        ).alias("name_code"),
    )
    evidence = (
        when(col("by_preamble") == col("by_name"), "both")
        .when(col("by_preamble") != col("by_name"), "preamble_against_name")
        .when(isnotnull("by_preamble"), "preamble")
        .when(isnotnull("by_name"), "name")
        .otherwise("none")
    )
    return (
        files.join(
            registry.toDF("preamble_code", "by_preamble"), "preamble_code", "left"
        )
        .join(registry.toDF("name_code", "by_name"), "name_code", "left")
        .select(
            *files.columns,
            coalesce("by_preamble", "by_name").alias("station_id"),
            evidence.alias("evidence"),
        )
    )


def file_station_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every station file to the registry and flag mismatches between its preamble and file name."""
    return link_files(
        extract_archive_station_metadata(read_archives(spark, data_dir)),
        read_stations(spark, data_dir),
    )
