"""Station registry: upserts from file preambles, position history and station lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tempolake.audits.archives import extract_archive_station_metadata
from tempolake.operators.dedup import keep_first
from tempolake.operators.graph import find_chain_roots, connected_components
from tempolake.sources.layers import overwrite_table
from tempolake.sources.scratch import materialize, get_scratch_path
from tempolake.sources.tables import read_archives, read_stations

PREAMBLE_FIELDS = ("uf", "latitude", "longitude", "altitude")


def merge_preambles(stations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Upsert each code's latest preamble into the registry and add a `merge_result`. Nulls never overwrite values."""
    latest_first = [desc(name) for name in ("archive_year", "archive_id", "entry_no")]
    latest_preambles = keep_first(
        catalog.filter("station_code IS NOT NULL"), ["station_code"], latest_first
    )
    merged_cols = {name: coalesce(f"preamble.{name}", name) for name in PREAMBLE_FIELDS}
    merge_result = (
        when(isnull("is_listed"), "inserted")
        .when(isnull("preamble"), "untouched")
        .when(
            struct(*(value.alias(name) for name, value in merged_cols.items()))
            == struct(*merged_cols),
            "same",
        )
        .otherwise("updated")
    )
    return (
        stations.withColumn("is_listed", lit(True))
        .join(
            latest_preambles.select(
                "station_code", struct(*PREAMBLE_FIELDS).alias("preamble")
            ),
            "station_code",
            "full",
        )
        .withColumns({**merged_cols, "merge_result": merge_result})
        .select(
            *(name for name in stations.columns if name != "merge_result"),
            "merge_result",
        )
    )


def build_position_history(catalog: DataFrame) -> DataFrame:
    """Build an SCD Type 2 position history per station code. The current version has a null `until_year`."""
    geolocated = catalog.dropna(subset=["station_code", "latitude", "longitude"])
    yearly_positions = keep_first(
        geolocated,
        ["station_code", "archive_year"],
        [desc("archive_id"), desc("entry_no")],
    )
    window = Window.partitionBy("station_code").orderBy("archive_year")
    position = struct("latitude", "longitude")
    return (
        yearly_positions.withColumn(
            "stayed", position.eqNullSafe(lag(position).over(window))
        )
        .filter("NOT stayed")
        .select(
            "station_code",
            row_number().over(window).alias("version_no"),
            "latitude",
            "longitude",
            col("archive_year").alias("from_year"),
            lead("archive_year").over(window).alias("until_year"),
        )
    )


def trace_predecessors(stations: DataFrame) -> DataFrame:
    """Return each station's root predecessor, depth and lineage size, or flag it if its chain contains a cycle."""
    lineage = find_chain_roots(
        stations.selectExpr("station_id AS node", "replaces_station_id AS parent")
    )
    lineage_sizes = lineage.groupBy("origin").agg(count("*").alias("family_size"))
    return lineage.join(lineage_sizes, "origin", "left").selectExpr(
        "node AS station_id",
        "origin AS origin_id",
        "int(steps) AS generations",
        "family_size",
        "origin IS NULL AS in_loop",
    )


def station_registry_upsert(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Upsert stations from the latest preambles, then write and return the updated registry."""
    merged = merge_preambles(
        read_stations(spark, data_dir),
        extract_archive_station_metadata(read_archives(spark, data_dir)),
    )
    registry = overwrite_table(
        merged, registry_dir or get_scratch_path(spark, "registry")
    )
    return registry.select(
        "station_code", "station_id", *PREAMBLE_FIELDS, "merge_result"
    )


def station_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's position history, with validity years, from the preambles of its files."""
    return build_position_history(
        extract_archive_station_metadata(read_archives(spark, data_dir))
    )


def station_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every station back through its predecessors, so that replaced stations form one series."""
    return trace_predecessors(read_stations(spark, data_dir))
