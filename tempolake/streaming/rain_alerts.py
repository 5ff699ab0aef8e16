"""Flood alerts: 24-hour windows, sliding every six hours, in which a station's rainfall reaches a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, lit, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tempolake.functions.clock import local_date
from tempolake.functions.exact import exact_sum
from tempolake.functions.numbers import is_finite
from tempolake.schema import RAIN
from tempolake.sources.layers import Layer
from tempolake.sources.scratch import IntermediateTables, get_scratch_path
from tempolake.sources.tables import read_silver
from tempolake.streaming.batches import (
    MONTH_COLUMNS,
    HistoryStore,
    for_each_batch,
    materialize_with_days,
    get_distinct_months,
    with_month_columns,
)
from tempolake.streaming.replay import ReplayFeed

_STATION_DAY_KEY = ["station_id", "day"]
_ALERTS_SCHEMA = """station_id long, window_start timestamp_ntz, window_end timestamp_ntz,
    rain_mm double, peak_mm double, readings long"""


def _alerts_layer(spark: SparkSession, job_dir: str) -> Layer:
    return Layer(spark, f"{job_dir}/alerts", MONTH_COLUMNS)


def find_rain_alert_windows(readings: DataFrame, least_mm: int) -> DataFrame:
    """Return windows whose exact total reaches `least_mm`, using the max value per station and timestamp."""
    return (
        readings.groupBy("station_id", "timestamp_local")
        .agg(F.max(RAIN).alias(RAIN))
        .groupBy("station_id", window("timestamp_local", "24 hours", "6 hours"))
        .agg(
            exact_sum(RAIN).alias("total"),
            F.max(RAIN).alias("peak_mm"),
            count("*").alias("readings"),
        )
        .filter(col("total") >= least_mm)
        .selectExpr(
            "station_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "double(total) AS rain_mm",
            "peak_mm",
            "readings",
        )
    )


def _explode_day_offsets(station_days: DataFrame, *offsets: int) -> DataFrame:
    return station_days.withColumn(
        "day", explode(array(*(col("day") + offset for offset in offsets)))
    )


def _filter_by_station_days(
    rows: DataFrame, time_col: str, station_days: DataFrame
) -> DataFrame:
    return rows.withColumn("day", col(time_col).cast("date")).join(
        station_days, _STATION_DAY_KEY, "semi"
    )


def _get_days_to_recompute(
    readings: DataFrame, batch_id: int, least_mm: int
) -> DataFrame:
    """Return the station and start day of windows that may contain a row from this batch and reach `least_mm`.

    A window falls within its start day and the next, so their sum of positive values is an upper bound on its total.
    """
    daily_bounds = readings.groupBy(*_STATION_DAY_KEY).agg(
        F.sum(greatest(RAIN, lit(0.0))).alias("at_most"),
        F.max("batch_id").alias("batch_id"),
    )
    return (
        _explode_day_offsets(daily_bounds, -1, 0)
        .groupBy(*_STATION_DAY_KEY)
        .agg(F.sum("at_most").alias("at_most"), F.max("batch_id").alias("batch_id"))
        .filter(
            (col("batch_id") == batch_id) & (col("at_most") >= least_mm * (1 - 1e-9))
        )
        .select(*_STATION_DAY_KEY)
    )


def rain_alert_stream(
    silver: DataFrame, job_dir: str, least_mm: int = 30
) -> DataStreamWriter:
    """Build a stream that upserts alerts in `job_dir`. Each batch reads only its own and adjacent station-days."""
    spark = silver.sparkSession
    history = HistoryStore(spark, f"{job_dir}/rain", "timestamp_local")
    alerts = _alerts_layer(spark, job_dir)

    def upsert_alerts(batch: DataFrame, batch_id: int) -> None:
        if not (dates := history.remember(batch, batch_id)):
            return
        batch_keys = (
            history.recall(batch.schema, dates, batch_id)
            .select("station_id", local_date())
            .toDF(*_STATION_DAY_KEY)
        )
        with IntermediateTables(spark, "rain-batch") as intermediates:
            lookup_keys, dates = materialize_with_days(
                _explode_day_offsets(batch_keys, -1, 0, 1).distinct(),
                "day",
                intermediates,
            )
            readings = history.recall(
                StructType([*batch.schema]).add("batch_id", "long"), dates
            )
            candidate_days = _get_days_to_recompute(
                _filter_by_station_days(readings, "timestamp_local", lookup_keys),
                batch_id,
                least_mm,
            )
            affected_keys, dates = materialize_with_days(
                candidate_days, "day", intermediates
            )
            if dates:
                windows = find_rain_alert_windows(
                    _filter_by_station_days(
                        readings,
                        "timestamp_local",
                        _explode_day_offsets(affected_keys, 0, 1),
                    ),
                    least_mm,
                )
                updated_alerts = with_month_columns(
                    _filter_by_station_days(windows, "window_start", affected_keys),
                    "window_start",
                )
                alerts.upsert(
                    updated_alerts,
                    affected_keys,
                    alerts.files_holding(affected_keys, get_distinct_months(dates)),
                )

    rain_readings = silver.filter(is_finite(RAIN)).select(
        "station_id", "timestamp_local", RAIN
    )
    return for_each_batch(rain_readings, upsert_alerts, f"{job_dir}/progress")


def read_rain_alerts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return one row per station and window that has reached the threshold, including open windows."""
    return _alerts_layer(spark, job_dir).read_as(StructType.fromDDL(_ALERTS_SCHEMA))


def stream_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `silver_readings` and return the 24-hour windows in which a station recorded at least 30 mm of rain."""
    job_dir = get_scratch_path(spark, "rain-alerts")
    feed = ReplayFeed(spark)
    silver = read_silver(spark, data_dir).select("station_id", "timestamp_local", RAIN)
    feed.run(rain_alert_stream(feed.add_in_order(silver, "timestamp_local"), job_dir))
    return read_rain_alerts(spark, job_dir)
