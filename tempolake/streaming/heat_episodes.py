"""Detect dangerous heat episodes per town: sessions of hot readings less than three hours apart.

Readings are pre-aggregated by station and three-hour slot. A town's readings in one slot always belong
to the same episode, so sessionization handles at most eight slots per town per day, regardless of station count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tempolake.functions.clock import HOUR, from_micros, to_micros, slot
from tempolake.functions.numbers import is_finite
from tempolake.functions.text import normalize_town_name
from tempolake.operators.series import assign_run_numbers
from tempolake.schema import AIR_TEMP
from tempolake.sources.layers import Layer
from tempolake.sources.scratch import IntermediateTables, get_scratch_path
from tempolake.sources.tables import read_silver
from tempolake.streaming.batches import (
    MONTH_COLUMNS,
    HistoryStore,
    for_each_batch,
    materialize_with_days,
    get_distinct_months,
)
from tempolake.streaming.replay import ReplayFeed

SESSION_GAP = 3 * HOUR

_SLOT_KEY = ["municipio", "slot"]
_EPISODES_SCHEMA = """municipio string, start_time timestamp_ntz, end_time timestamp_ntz,
    hot_readings long, stations long, peak double"""


def _episodes_layer(spark: SparkSession, job_dir: str) -> Layer:
    """Return the episodes layer. Episodes are stored in every month they overlap so batches can prune partitions."""
    return Layer(spark, f"{job_dir}/episodes", MONTH_COLUMNS)


def _explode_by_month(episodes: DataFrame) -> DataFrame:
    months = expr(
        "sequence(12 * year(start_time) + month(start_time), 12 * year(end_time) + month(end_time))"
    )
    return (
        episodes.withColumns(
            {
                "slot": slot(to_micros("start_time"), SESSION_GAP),
                "month_no": explode(months),
            }
        )
        .selectExpr(
            "*", "int((month_no - 1) DIV 12) AS ano", "(month_no - 1) % 12 + 1 AS mes"
        )
        .drop("month_no")
    )


def _aggregate_station_slots(hot_readings: DataFrame) -> DataFrame:
    """Aggregate hot readings by town, slot and station."""
    return hot_readings.groupBy(
        "municipio", slot(to_micros(), SESSION_GAP).alias("slot"), "station_id"
    ).agg(
        F.min("timestamp_local").alias("first_time"),
        F.max("timestamp_local").alias("last_time"),
        count("*").alias("readings"),
        F.max(AIR_TEMP).alias("peak"),
    )


def _sessionize_slots(station_slots: DataFrame) -> DataFrame:
    """Merge per-station slot aggregates into one row per episode."""
    town_slots = station_slots.groupBy(*_SLOT_KEY).agg(
        F.min(to_micros("first_time")).alias("first_at"),
        F.max(to_micros("last_time")).alias("last_at"),
    )
    runs = assign_run_numbers(
        town_slots,
        ["municipio"],
        "slot",
        lambda previous: col("first_at") - previous("last_at") < SESSION_GAP,
    )
    return (
        station_slots.join(runs, _SLOT_KEY)
        .groupBy("municipio", "run_no")
        .agg(
            F.min("first_time").alias("start_time"),
            F.max("last_time").alias("end_time"),
            F.sum("readings").alias("hot_readings"),
            count_distinct("station_id").alias("stations"),
            F.max("peak").alias("peak"),
        )
        .drop("run_no")
    )


def _get_slots_to_recompute(batch_keys: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the slots with new readings, plus all slots of any stored episode they may extend or merge."""
    episode_slots = sequence(
        slot(to_micros("start_time"), SESSION_GAP),
        slot(to_micros("end_time"), SESSION_GAP),
        lit(SESSION_GAP),
    )
    candidate_slots = batch_keys.selectExpr(
        "municipio",
        f"explode(array(slot - {SESSION_GAP}, slot, slot + {SESSION_GAP})) AS slot",
    )
    affected_episodes = episodes.withColumn("slot", explode(episode_slots)).join(
        candidate_slots, _SLOT_KEY, "semi"
    )
    affected_episodes = affected_episodes.select(
        "municipio", "start_time", "end_time"
    ).distinct()
    slots = batch_keys.union(
        affected_episodes.select("municipio", explode(episode_slots))
    )
    return slots.withColumn("slot_start", from_micros(col("slot")))


def heat_episode_stream(
    silver: DataFrame, job_dir: str, least_degrees: float = 33.0
) -> DataStreamWriter:
    """Build a stream that upserts episodes in `job_dir`. Each batch recomputes only the episodes it affects."""
    spark = silver.sparkSession
    history = HistoryStore(spark, f"{job_dir}/hot_slots", "first_time")
    episodes = _episodes_layer(spark, job_dir)

    def upsert_episodes(batch: DataFrame, batch_id: int) -> None:
        slots = _aggregate_station_slots(batch)
        if not (days := history.remember(slots, batch_id)):
            return
        batch_keys = (
            history.recall(slots.schema, days, batch_id).select(*_SLOT_KEY).distinct()
        )
        episodes.recover()
        candidate_months = get_distinct_months(
            day + timedelta(offset) for day in days for offset in (-1, 0, 1)
        )
        affected_slots = _get_slots_to_recompute(
            batch_keys,
            episodes.read_as(StructType.fromDDL(_EPISODES_SCHEMA), candidate_months),
        )
        with IntermediateTables(spark, "heat-batch") as intermediates:
            affected_keys, days = materialize_with_days(
                affected_slots, "slot_start", intermediates
            )
            affected_keys = affected_keys.select(*_SLOT_KEY)
            updated_episodes = _sessionize_slots(
                history.recall(slots.schema, days).join(
                    affected_keys, _SLOT_KEY, "semi"
                )
            )
            episodes.upsert(
                _explode_by_month(updated_episodes),
                affected_keys,
                episodes.files_holding(affected_keys, get_distinct_months(days)),
            )

    hot_readings = silver.filter(
        is_finite(AIR_TEMP) & (col(AIR_TEMP) >= least_degrees) & isnotnull("municipio")
    )
    hot_readings = hot_readings.select(
        normalize_town_name().alias("municipio"),
        "station_id",
        "timestamp_local",
        AIR_TEMP,
    )
    return for_each_batch(hot_readings, upsert_episodes, f"{job_dir}/progress")


def read_heat_episodes(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return one row per episode, including episodes that may still be ongoing."""
    episodes_by_month = _episodes_layer(spark, job_dir).read_as(
        StructType.fromDDL(f"{_EPISODES_SCHEMA}, ano int, mes int")
    )
    return episodes_by_month.filter(
        "ano = year(start_time) AND mes = month(start_time)"
    ).drop(*MONTH_COLUMNS)


def stream_heat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `silver_readings` and return each town's heat episodes at or above 33 degrees Celsius."""
    job_dir = get_scratch_path(spark, "heat-episodes")
    feed = ReplayFeed(spark)
    silver = read_silver(spark, data_dir).select(
        "station_id", "municipio", "timestamp_local", AIR_TEMP
    )
    feed.run(heat_episode_stream(feed.add_in_order(silver, "timestamp_local"), job_dir))
    return read_heat_episodes(spark, job_dir)
