"""Partitioning based on data sizes known before the shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, try_element_at

from tempolake.sources.tables import create_local_df

# Target on-disk bytes per task.
TASK_BYTES = 128 << 20
# Target rows per sort task. A reading takes about 300 bytes during a sort, but under 20 in Parquet.
TASK_ROWS = 400_000

_NULL_GROUP = -1


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's input files, based on Spark's file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(scan.relation().sizeInBytes() for scan in scans)


def task_count(spark: SparkSession, size: int, task_bytes: int = TASK_BYTES) -> int:
    """Return the number of tasks needed for `size` bytes, with the default parallelism as a minimum."""
    return max(math.ceil(size / task_bytes), spark.sparkContext.defaultParallelism)


def hash_file_and_day() -> Column:
    """Return a hash that distributes silver rows evenly while colocating rows from the same file and day."""
    return expr("xxhash64(source_file, date(timestamp_local))")


def deal_to_tasks(
    rows: DataFrame,
    key: Sequence[str],
    partition_counts: Mapping[tuple[int, ...], int],
    spread: Column,
) -> DataFrame:
    """Repartition by integer `key` according to `partition_counts`, splitting each key by the hash `spread`.

    Unlike hash partitioning, this never puts two key values in one partition, so each task writes one file.
    Rows whose key is not in `partition_counts` are dropped.
    """
    offsets = accumulate(partition_counts.values(), initial=0)
    partition_plan = create_local_df(
        rows.sparkSession,
        [
            (*key_values, offset, count)
            for (key_values, count), offset in zip(
                partition_counts.items(), offsets, strict=False
            )
        ],
        ", ".join(f"{name} int" for name in (*key, "first_task", "task_count")),
    )
    partition_id = col("first_task") + pmod(spread, "task_count").cast("int")
    return (
        rows.join(partition_plan, list(key))
        .repartitionById(sum(partition_counts.values()), partition_id)
        .select(*rows.columns)
    )


class BalancedPartitioner:
    """Assign rows to `count` partitions of up to roughly `TASK_ROWS` rows, by a low-cardinality integer key.

    Rows are counted per group. Large groups are split across as many partitions as needed; small groups
    stay intact and are packed together as long as that leaves no core idle.
    """

    def __init__(self, rows: DataFrame, group_key: Column) -> None:
        group_sizes = dict(
            rows.groupBy(coalesce(group_key, lit(_NULL_GROUP))).count().collect()
        ) or {_NULL_GROUP: 1}
        capacity = min(
            TASK_ROWS,
            sum(group_sizes.values())
            / rows.sparkSession.sparkContext.defaultParallelism,
        )
        self.count = 0
        current_size = math.inf
        map_entries = []
        for group_id, size in sorted(group_sizes.items()):
            partition_count = math.ceil(size / TASK_ROWS)
            if current_size + size > capacity:
                self.count = self.count + partition_count
                current_size = 0
            current_size += size
            map_entries.append(
                f"{group_id:d}, array({self.count - partition_count}, {partition_count})"
            )
        self._spans = expr(f"map({', '.join(map_entries)})")

    def number(self, group_key: Column, spread: Column) -> Column:
        """Return a 0-based partition ID from the hash `spread`, within the group's range (all partitions if unseen)."""
        partition_range = coalesce(
            try_element_at(self._spans, coalesce(group_key, lit(_NULL_GROUP))),
            lit([0, self.count]),
        )
        return partition_range[0] + pmod(spread, partition_range[1]).cast("int")


def plan_silver_partitions(silver: DataFrame) -> tuple[int, Column]:
    """Return the shuffle partition count and partition ID expression for silver rows, balanced by month."""
    month = col("partition_year").cast("long") * 12 + col("partition_month")
    partitioner = BalancedPartitioner(silver, month)
    return partitioner.count, partitioner.number(month, hash_file_and_day())
