"""Rainy season onset and end per station, based on the cumulative rainfall anomaly (Liebmann and Marengo, 2001)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, struct, unix_date, when

from tempolake.operators.series import MIN_READINGS_PER_DAY, compute_daily_rain
from tempolake.sources.tables import read_table

_RAIN_YEAR_KEY = ("station_id", "year_start")
# Products of these two types stay exact within Spark's 38-digit decimal precision.
_RAIN, _DAYS = "decimal(30, 12)", "decimal(6, 0)"


def _assign_rain_years(daily_rain: DataFrame) -> DataFrame:
    """Add `year_start` and the per-station totals `all_rain` and `all_days`.

    A rain year starts on the first day of the station's driest calendar month.
    """
    station_window = Window.partitionBy("station_id")
    month = F.month("data_local")
    month_window = Window.partitionBy("station_id", month)
    driest_month = F.min(struct("month_mean", month.alias("month"))).over(
        station_window
    )["month"]
    return (
        daily_rain.repartition("station_id")
        .withColumn(
            "month_mean",
            F.sum("rain").over(month_window)
            / count("*").over(month_window).cast(_DAYS),
        )
        .withColumn("driest", driest_month)
        .withColumns(
            {
                "all_rain": F.sum("rain").over(station_window),
                "all_days": count("*").over(station_window),
            }
        )
        .withColumn(
            "year_start",
            expr(
                "make_date(year(data_local) - int(month(data_local) < driest), driest, 1)"
            ),
        )
    )


def find_rainy_seasons(silver: DataFrame, min_days: int = 300) -> DataFrame:
    """Find the date range with the largest cumulative rainfall anomaly per station and rain year.

    Anomalies are relative to the station's daily mean. Ties go to the shortest range, then the earliest. The season
    columns are null for a year with fewer than `min_days` complete days or with no day above the mean. The best
    range ending on a given day starts just after the running minimum of the cumulative anomaly.
    """
    running_window = (
        Window.partitionBy(*_RAIN_YEAR_KEY)
        .orderBy("data_local")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_anomaly_sql(rain: str, days: str) -> str:
        """Return SQL for the rainfall anomaly, scaled by the station's day count to avoid rounding from division."""
        return f"({rain})::{_RAIN} * all_days::{_DAYS} - all_rain::{_RAIN} * ({days})::{_DAYS}"

    candidate_start = struct(
        expr(build_anomaly_sql("rain_so_far - rain", "days_so_far - 1")).alias(
            "excess"
        ),
        -unix_date("data_local"),
        col("data_local").alias("day"),
        expr("rain_so_far - rain").alias("rain"),
    )
    candidate_season = struct(
        expr(
            f"start.excess - ({build_anomaly_sql('rain_so_far', 'days_so_far')})"
        ).alias("deficit"),
        datediff("data_local", "start.day"),
        col("start.day").alias("first_day"),
        col("data_local").alias("last_day"),
        expr("double(rain_so_far - start.rain)").alias("season_rain_mm"),
    )
    return (
        _assign_rain_years(
            compute_daily_rain(silver).filter(col("readings") >= MIN_READINGS_PER_DAY)
        )
        .withColumns(
            {
                "rain_so_far": F.sum("rain").over(running_window),
                "days_so_far": count("*").over(running_window),
            }
        )
        .withColumn("start", F.min(candidate_start).over(running_window))
        .groupBy(*_RAIN_YEAR_KEY)
        .agg(
            count("*").cast("int").alias("known_days"),
            F.sum("rain").cast("double").alias("year_rain_mm"),
            F.min(candidate_season).alias("best"),
        )
        .withColumn(
            "best",
            when(
                (col("known_days") >= min_days) & (col("best.deficit") < 0), col("best")
            ),
        )
        .select(
            *_RAIN_YEAR_KEY,
            "known_days",
            "year_rain_mm",
            "best.first_day",
            "best.last_day",
            "best.season_rain_mm",
        )
    )


def rainy_season_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first and last day of each station's rainy season per year, for planting calendars."""
    return find_rainy_seasons(read_table(spark, data_dir, "whole_year_readings"))
