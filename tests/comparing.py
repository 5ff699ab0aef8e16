"""Test helpers for order-insensitive result comparison and for inspecting query plans and data files."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tempolake.schema import TABLES


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_rows(frame: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in frame.toArrow().columns), strict=True)
    )


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(frame: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a 1e-9 tolerance for doubles and exact equality otherwise."""
    actual = sorted(collect_rows(frame), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    frame: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    result = connection.execute(sql)
    assert frame.columns == [column[0] for column in result.description]
    assert_same_rows(frame, result.fetchall())


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run `job` and return Spark's metrics for the stages it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total number of shuffle records written by its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, job)
    )


def measure_peak_execution_memory(
    spark: SparkSession, job: Callable[[], object]
) -> int:
    """Run `job` and return the highest per-stage peak execution memory (sorts, joins and aggregations) in bytes."""
    return max(
        stage.peakExecutionMemory() for stage in _collect_stage_metrics(spark, job)
    )


def list_data_files(layer_dir) -> set[str]:
    """List a layer's Parquet files. Spark uses unique file names per write, so equal sets mean no files changed."""
    paths = (path.relative_to(layer_dir) for path in Path(layer_dir).rglob("*.parquet"))
    return {str(path) for path in paths if not path.parts[0].startswith(("_", "."))}


def count_rows_per_file(layer_dir) -> list[int]:
    return [
        pq.read_metadata(Path(layer_dir, file)).num_rows
        for file in list_data_files(layer_dir)
    ]


def get_compression_codecs(layer_dir) -> set[str]:
    return {
        pq.read_metadata(Path(layer_dir, file)).row_group(0).column(0).compression
        for file in list_data_files(layer_dir)
    }


def corrupt_data_files(layer_dir, pattern: str) -> None:
    """Corrupt the Parquet files whose path contains `pattern` so that any attempt to read them fails."""
    files = [
        path for path in Path(layer_dir).rglob("*.parquet") if pattern in str(path)
    ]
    assert files
    for path in files:
        path.write_text("spoilt by the test")
