"""Working folders in the shared storage that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tempolake.operators.tally import ObservedMetrics
from tempolake.sources.files import NO_CHECKSUM_OPTIONS, Location, ManagedDirectory

_application_folders: dict[tuple[str, str], ManagedDirectory] = {}


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """Create a scratch directory that survives executor loss and is removed on application exit at the latest."""
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _application_folders:
        _application_folders[key] = ManagedDirectory.inside(
            Location(spark, scratch_root), "tempolake"
        )
        _application_folders[key].remove_at_exit()
    return ManagedDirectory.inside(_application_folders[key], purpose)


def get_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return the path of a new scratch directory that is kept until the application exits."""
    return create_scratch_folder(spark, purpose).path


def save(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to a directory that must not exist yet, and read them back."""
    rows.write.options(**NO_CHECKSUM_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute rows once and truncate their lineage, so downstream joins are planned using their actual size."""
    return save(rows, get_scratch_path(rows.sparkSession, purpose))


def _save_and_count(
    rows: DataFrame, folder: str, count_expr: Column | None
) -> tuple[DataFrame, int]:
    observation = ObservedMetrics(
        rows=count("*") if count_expr is None else F.sum(count_expr.cast("long"))
    )
    return save(observation.on(rows), folder), observation.get("rows", 0) or 0


def materialize_and_count(
    rows: DataFrame, purpose: str, count_expr: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize rows and, in the same pass, count them or sum `count_expr`, a boolean or integer column."""
    return _save_and_count(
        rows, get_scratch_path(rows.sparkSession, purpose), count_expr
    )


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize rows for the duration of a `with` block, so long-running streams don't accumulate directories."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield save(rows, folder.path)
    finally:
        folder.remove()


class IntermediateTables:
    """A job's intermediate tables, removed when the `with` block exits, or otherwise on application exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = create_scratch_folder(spark, purpose)

    def __enter__(self) -> IntermediateTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        return save(rows, ManagedDirectory.inside(self._folder, "table").path)

    def store_and_count(
        self, rows: DataFrame, count_expr: Column | None = None
    ) -> tuple[DataFrame, int]:
        return _save_and_count(
            rows, ManagedDirectory.inside(self._folder, "table").path, count_expr
        )


class IterationCheckpoint:
    """Checkpoint for a DataFrame updated in a loop. Saving an iteration deletes the previous one."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._folder: ManagedDirectory | None = None

    def advance(
        self, rows: DataFrame, count_expr: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Checkpoint the next iteration and return its rows and count, as in `materialize_and_count`."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, self._purpose
        )
        result = _save_and_count(rows, self._folder.path, count_expr)
        if previous_folder:
            previous_folder.remove()
        return result
