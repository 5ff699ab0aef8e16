"""An audit trail that matches each correction to the value it revises, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, get, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tempolake.functions.numbers import metric_index
from tempolake.operators.dedup import keep_first
from tempolake.operators.joins import with_join_hint
from tempolake.schema import METRICS, SILVER_KEY
from tempolake.sources.layers import Layer
from tempolake.sources.scratch import IntermediateTables, get_scratch_path
from tempolake.sources.tables import read_silver, read_table
from tempolake.streaming.batches import (
    HistoryStore,
    for_each_batch,
    materialize_with_days,
)
from tempolake.streaming.replay import ReplayFeed

_CORRECTION_COLUMNS = ("correction_id", *SILVER_KEY, "metric", "new_value", "issued_at")
_TRAIL_SCHEMA = """correction_id long, source_file string, timestamp_local timestamp_ntz, metric string,
    matched boolean, old_value double, new_value double"""


def _trail_layer(spark: SparkSession, job_dir: str) -> Layer:
    """Return the audit trail, partitioned by batch. A correction is logged as unmatched, then again once matched."""
    return Layer(spark, f"{job_dir}/trail", ("batch_id",))


def _match_corrections(corrections: DataFrame, readings: DataFrame) -> DataFrame:
    old_value = get(array(*METRICS), metric_index()).alias("old_value")
    return readings.join(corrections, list(SILVER_KEY)).select(
        *_CORRECTION_COLUMNS, lit(True).alias("matched"), old_value
    )


def correction_trail_stream(
    silver: DataFrame, corrections: DataFrame, job_dir: str, within_days: int = 30
) -> DataStreamWriter:
    """Build a stream writer for the audit trail in `job_dir`. A correction stays unmatched until its reading arrives.

    A stream-stream outer join would require watermarks, which would drop late data. Instead, each batch joins
    its corrections issued within `within_days` to the stored readings, and its readings to the pending
    corrections, looking up only the relevant days. Stored data is never rewritten.
    """
    spark = silver.sparkSession
    readings_store, pending_store = (
        HistoryStore(spark, f"{job_dir}/{name}", "timestamp_local")
        for name in ("readings", "waiting")
    )
    in_window = f"issued_at BETWEEN timestamp_local AND timestamp_local + INTERVAL {within_days:d} DAYS"
    readings = silver.select(*SILVER_KEY, *METRICS)
    set_corrections = corrections.filter(
        (col("change_kind") == "set") & col("metric").isin(*METRICS)
    ).select(*_CORRECTION_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reading_days = readings_store.remember(
            batch_df.filter("correction_id IS NULL").select(*readings.columns), batch_id
        )
        with IntermediateTables(spark, "trail-batch") as scratch:
            new_corrections = scratch.store(
                batch_df.filter("correction_id IS NOT NULL")
                .select(*_CORRECTION_COLUMNS)
                .distinct()
            )
            eligible_df, correction_days = materialize_with_days(
                new_corrections.filter(in_window), "timestamp_local", scratch
            )
            pending_df = with_join_hint(
                *scratch.store_and_count(
                    pending_store.recall(set_corrections.schema, reading_days)
                )
            )
            matched_df, match_count = scratch.store_and_count(
                _match_corrections(
                    eligible_df, readings_store.recall(readings.schema, correction_days)
                ).union(
                    _match_corrections(
                        pending_df,
                        readings_store.recall(readings.schema, reading_days, batch_id),
                    )
                )
            )
            pending_store.remember(
                new_corrections.filter(in_window).join(
                    with_join_hint(matched_df, match_count), "correction_id", "anti"
                ),
                batch_id,
            )
            entries = matched_df.unionByName(
                new_corrections.withColumn("matched", lit(False)),
                allowMissingColumns=True,
            )
            _trail_layer(spark, job_dir).replace(
                entries.withColumn("batch_id", lit(batch_id).cast("long"))
            )

    return for_each_batch(
        readings.unionByName(set_corrections, allowMissingColumns=True),
        process_batch,
        f"{job_dir}/progress",
    )


def read_correction_trail(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return one row per correction processed so far, with the old value if it has been matched to a reading."""
    entries = _trail_layer(spark, job_dir).read_as(StructType.fromDDL(_TRAIL_SCHEMA))
    return keep_first(entries, ["correction_id"], [desc("matched")])


def stream_correction_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `silver_readings` and `reading_corrections` as concurrent streams and return the resulting audit trail."""
    job_dir = get_scratch_path(spark, "correction-trail")
    feed = ReplayFeed(spark)
    silver = feed.add_in_order(
        read_silver(spark, data_dir).select(*SILVER_KEY, *METRICS), "timestamp_local"
    )
    corrections = feed.add_in_order(
        read_table(spark, data_dir, "reading_corrections"), "issued_at"
    )
    feed.run(correction_trail_stream(silver, corrections, job_dir))
    return read_correction_trail(spark, job_dir)
