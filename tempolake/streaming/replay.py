"""Replay stored tables through a streaming job in several deliveries, simulating a backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit
from pyspark.sql.streaming import DataStreamWriter

from tempolake.functions.clock import to_micros
from tempolake.sources.files import NO_CHECKSUM_OPTIONS, session_settings
from tempolake.sources.scratch import create_scratch_folder
from tempolake.streaming.batches import run_available_now

NUM_DELIVERIES = 3

# Keep one writer open per delivery to avoid sorting by partition. A task falls back to sorting at this limit.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": NUM_DELIVERIES + 1}


class ReplayFeed:
    """A file source that stages deliveries and moves them one at a time into a watched input directory."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = create_scratch_folder(spark, "feed")
        self._waiting, self._inbox = self._folder / "waiting", self._folder / "inbox"
        self._inbox.make_folder()
        self._tables = 0

    def add(self, rows: DataFrame, delivery_index: Column) -> DataFrame:
        """Stage a table's rows and return a streaming DataFrame that reads them as they are delivered."""
        self._tables += 1
        tagged_rows = rows.withColumns(
            {"delivery": delivery_index, "table": lit(self._tables)}
        )
        with session_settings(rows.sparkSession, _UNSORTED_WRITE_CONF):
            tagged_rows.write.options(**NO_CHECKSUM_OPTIONS).parquet(
                self._waiting.path, "append", ["delivery", "table"]
            )
        return rows.sparkSession.readStream.schema(rows.schema).parquet(
            f"{self._inbox.path}/*/table={self._tables}"
        )

    def add_in_order(self, rows: DataFrame, time_col: str) -> DataFrame:
        """Stage rows with `add`, oldest first. Each delivery covers an equal-width range of `time_col`."""
        min_micros, max_micros = (
            rows.agg(F.min(to_micros(time_col)), F.max(to_micros(time_col)))
            .fillna(0)
            .first()
        )
        return self.add(
            rows,
            floor(
                (to_micros(time_col) - min_micros)
                / ((max_micros - min_micros) // NUM_DELIVERIES + 1)
            ),
        )

    def deliver(self) -> bool:
        """Publish the next delivery for all tables at once. Return False if none remain."""
        pending_partitions = self._waiting.names()
        if pending_partitions:
            next_partition = min(
                pending_partitions, key=lambda name: int(name.removeprefix("delivery="))
            )
            (self._waiting / next_partition).move_to(self._inbox / next_partition)
        return bool(pending_partitions)

    def run(self, writer: DataStreamWriter) -> None:
        """Run the query from its checkpoint after each remaining delivery, then delete the replay files.

        The query is restarted each time because a running query could report itself idle from a stale file listing.
        """
        try:
            while self.deliver():
                run_available_now([writer])
        finally:
            self._folder.remove()
