"""Compact the small files that accumulate in a layer over repeated loads."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tempolake.operators.layout import deal_to_tasks, hash_file_and_day
from tempolake.schema import METRICS, SILVER, SILVER_PARTITION
from tempolake.sources.layers import Layer, Partition, silver_layer
from tempolake.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Just under one Parquet row group.
TARGET_FILE_BYTES = 100 << 20


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted rows differ from the original rows. The layer is left unchanged."""


def get_partition_file_stats(layer: Layer) -> DataFrame:
    """Return each partition's data file count (`files`) and size (`bytes`), using only the file listing."""
    if layer.is_empty():
        partition_ddl = ", ".join(f"{name} int" for name in layer.partition_by)
        return create_local_df(
            layer.spark, [], f"{partition_ddl}, files long, bytes long"
        )
    files = layer.spark.read.format("binaryFile").load(layer.path)
    return files.groupBy(*layer.partition_by).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _require_same_rows(
    old: DataFrame, new: DataFrame, partition_by: tuple[str, ...]
) -> None:
    """Validate that each partition's row count and order-independent checksum (sum of row hashes) match.

    Spark's `hash` skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in old.columns)

    def compute_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(
            *partition_by, f"{sign} AS sign", f"{sign}L * hash({hash_args}) AS digest"
        )

    deltas = (
        compute_hashes(old, 1)
        .unionByName(compute_hashes(new, -1))
        .groupBy(*partition_by)
        .sum("sign", "digest")
    )
    mismatched = [row[:-2] for row in deltas.collect() if any(row[-2:])]
    if mismatched:
        raise CompactionMismatchError(
            f"Compaction would change the rows of the partitions {sorted(mismatched)}"
        )


def compact(
    layer: Layer, spread: Column, target_bytes: int = TARGET_FILE_BYTES
) -> dict[Partition, int]:
    """Compact partitions with at least twice their target file count; return every partition's original count.

    The hash expression `spread` assigns rows to files when a partition needs more than one. Staged files
    are read back and validated against the originals before replacing them. Other partitions aren't read.
    """
    layer.recover()
    file_stats = {row[:-2]: row for row in get_partition_file_stats(layer).collect()}
    target_counts = {
        partition: math.ceil(row.bytes / target_bytes)
        for partition, row in file_stats.items()
    }
    compaction_plan = {
        key: count
        for key, count in target_counts.items()
        if file_stats[key].files >= 2 * count
    }
    if compaction_plan:
        existing = layer.read(compaction_plan)
        layer.as_dealt().rewrite(
            compaction_plan,
            existing.schema,
            lambda df: deal_to_tasks(df, layer.partition_by, compaction_plan, spread),
            lambda staged: _require_same_rows(existing, staged, layer.partition_by),
        )
    log.info("Compacted %d of %d partitions", len(compaction_plan), len(file_stats))
    return {partition: row.files for partition, row in file_stats.items()}


def compact_silver(
    spark: SparkSession, silver_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the silver layer and return partition statistics, including file counts before and after."""
    layer = silver_layer(spark, silver_dir)
    counts_before = create_local_df(
        spark,
        [
            (*month, file_count)
            for month, file_count in compact(
                layer, hash_file_and_day(), target_bytes
            ).items()
        ],
        "partition_year int, partition_month int, files_before long",
    )
    counts_after = get_partition_file_stats(layer).selectExpr(
        *SILVER_PARTITION, "files AS files_after"
    )
    non_null_count = expr(
        " + ".join(f"int({metric} IS NOT NULL)" for metric in METRICS)
    )
    return (
        layer.read_as(SILVER)
        .groupBy(*SILVER_PARTITION)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("station_id").alias("stations"),
            F.sum(non_null_count).alias("metric_cells"),
            F.min("timestamp_local").alias("first_time"),
            F.max("timestamp_local").alias("last_time"),
        )
        .join(counts_before, list(SILVER_PARTITION))
        .join(counts_after, list(SILVER_PARTITION))
    )
