"""Shared micro-batch utilities for the streaming jobs.

Spark replays the last batch after a restart. Every write here is idempotent: it either overwrites that batch's
own partitions or is a merge that has no effect when repeated, so rows are neither lost nor duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tempolake.functions.clock import Month
from tempolake.operators.joins import with_join_hint
from tempolake.operators.tally import ObservedMetrics
from tempolake.sources.layers import Layer
from tempolake.sources.scratch import IntermediateTables

MONTH_COLUMNS = ("ano", "mes")


def for_each_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Build a `foreachBatch` writer without starting it, so the caller can still set a trigger."""
    return (
        rows.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )


def run_available_now(writers: Iterable[DataStreamWriter]) -> None:
    """Run streaming queries concurrently until each has processed all currently available input."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def with_month_columns(rows: DataFrame, time_column: str) -> DataFrame:
    """Add `MONTH_COLUMNS`, derived from a timestamp or date column."""
    return rows.selectExpr(
        "*", f"year({time_column}) AS ano", f"month({time_column}) AS mes"
    )


def get_distinct_months(days: Iterable[date]) -> set[Month]:
    return {(day.year, day.month) for day in days}


class DayObservation(ObservedMetrics):
    """Observation that collects the distinct dates in a timestamp or date column."""

    def __init__(self, time_column: str) -> None:
        super().__init__(days=collect_set(col(time_column).cast("date").cast("string")))

    def days(self) -> list[date]:
        return sorted(map(date.fromisoformat, self.get("days", [])))


def materialize_with_days(
    rows: DataFrame, time_column: str, scratch: IntermediateTables
) -> tuple[DataFrame, list[date]]:
    """Materialize rows and return them with a size-based join hint, plus the distinct dates in `time_column`."""
    observation = DayObservation(time_column)
    return (
        with_join_hint(*scratch.store_and_count(observation.on(rows))),
        observation.days(),
    )


@dataclass(frozen=True)
class HistoryStore:
    """Store for rows that later batches may need, partitioned by the month of the `time` column and by batch ID.

    Rows can arrive arbitrarily late, so there is no watermark a state store could use for eviction. Keeping history
    in storage uses no executor memory. A batch lists only the month partitions covering the days it needs, and
    skips the other days using file statistics.
    """

    spark: SparkSession
    path: str
    time: str

    @property
    def _layer(self) -> Layer:
        return Layer(
            self.spark,
            self.path,
            (*MONTH_COLUMNS, "batch_id"),
            sort_by=("history_day",),
        )

    def remember(self, rows: DataFrame, batch_id: int) -> list[date]:
        """Write a batch's rows, overwriting any previous attempt, and return their distinct dates."""
        observation = DayObservation(self.time)
        metadata_columns = {
            "batch_id": lit(batch_id).cast("long"),
            "history_day": col(self.time).cast("date"),
        }
        self._layer.replace(
            observation.on(
                with_month_columns(rows, self.time).withColumns(metadata_columns)
            )
        )
        return observation.days()

    def recall(
        self, schema: StructType, days: Collection[date], batch_id: int | None = None
    ) -> DataFrame:
        """Read the rows for the given days, optionally restricted to a single batch."""
        partitions = [
            month if batch_id is None else (*month, batch_id)
            for month in get_distinct_months(days)
        ]
        df = self._layer.read_as(
            StructType([*schema]).add("history_day", "date"), partitions
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in days) or "NULL"
        return df.filter(f"history_day IN ({date_literals})").drop("history_day")
