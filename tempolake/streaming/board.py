"""A live board of each station's most recent temperature, humidity and pressure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, desc, inline_outer, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tempolake.functions.numbers import is_valid_measurement
from tempolake.operators.dedup import keep_first
from tempolake.schema import AIR_TEMP, HUMIDITY, PRESSURE, SILVER_KEY
from tempolake.sources.layers import Layer
from tempolake.sources.scratch import get_scratch_path
from tempolake.sources.tables import read_silver
from tempolake.streaming.batches import for_each_batch
from tempolake.streaming.replay import ReplayFeed

BOARD_METRICS = (AIR_TEMP, HUMIDITY, PRESSURE)

_BOARD_SCHEMA = "station_id long, metric string, latest_time timestamp_ntz, latest_value double, usable_values long"


def _board_layer(spark: SparkSession, job_dir: str) -> Layer:
    return Layer(spark, f"{job_dir}/board", ()).as_dealt()


def latest_conditions(silver: DataFrame) -> DataFrame:
    """Return the latest valid value and valid-value count per station and board metric, from a table or a stream."""

    def aggregate_metric(metric: str) -> Column:
        latest = F.max(
            when(
                is_valid_measurement(metric),
                struct("timestamp_local", "source_file", metric),
            )
        )
        return struct(
            lit(metric).alias("metric"),
            latest["timestamp_local"].alias("latest_time"),
            latest[metric].alias("latest_value"),
            count_if(is_valid_measurement(metric)).alias("usable_values"),
        )

    return (
        silver.groupBy("station_id")
        .agg(array(*map(aggregate_metric, BOARD_METRICS)).alias("entries"))
        .select("station_id", inline_outer("entries"))
        .filter("usable_values > 0")
    )


def board_stream(silver: DataFrame, job_dir: str) -> DataStreamWriter:
    """Build a stream writer that upserts into the board in `job_dir`. The state store holds one row per station."""
    board = _board_layer(silver.sparkSession, job_dir)

    def upsert_entries(updates_df: DataFrame, _: int) -> None:
        board.rewrite(
            None,
            updates_df.schema,
            lambda existing_df: keep_first(
                existing_df.unionByName(updates_df),
                ["station_id", "metric"],
                [desc("usable_values")],
            ),
        )

    return for_each_batch(
        latest_conditions(silver), upsert_entries, f"{job_dir}/progress", "update"
    )


def read_board(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return one row per station and metric with the latest valid value, its timestamp and the valid-value count."""
    return _board_layer(spark, job_dir).read_as(StructType.fromDDL(_BOARD_SCHEMA))


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `silver_readings` as a stream and return the final board of latest conditions."""
    job_dir = get_scratch_path(spark, "latest-conditions")
    feed = ReplayFeed(spark)
    silver = read_silver(spark, data_dir).select(
        "station_id", *SILVER_KEY, *BOARD_METRICS
    )
    feed.run(board_stream(feed.add_in_order(silver, "timestamp_local"), job_dir))
    return read_board(spark, job_dir)
