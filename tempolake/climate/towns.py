"""Reports derived from the published metrics of the daily gold mart.

Gold has one row per town and day, so a town's window partition is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    stddev_samp,
    try_divide,
    unix_date,
)

from tempolake.operators.rollup import to_gold
from tempolake.operators.series import earliest_peak
from tempolake.schema import GOLD_KEY
from tempolake.sources.tables import read_silver

HIGH = "temp_maxima_diaria_c"
LOW = "temp_minima_diaria_c"
MEAN = "temp_media_diaria_c"
RAIN_TOTAL = "precipitacao_total_diaria_mm"


def _mean(col_name: str) -> Column:
    """Average a column as a double, since a decimal average would be rounded to six places."""
    return avg(col(col_name).cast("double"))


def summarise_months(gold_df: DataFrame) -> DataFrame:
    """Aggregate to one row per town and month, weighting each day equally."""
    return gold_df.groupBy("municipio", "ano", "mes").agg(
        count("*").alias("days"),
        F.max(HIGH).alias("high"),
        earliest_peak(HIGH, "data_local")["data_local"].alias("hottest_day"),
        F.min(LOW).alias("low"),
        _mean(MEAN).alias("mean_temperature"),
        _mean("amplitude_termica_diaria_c").alias("mean_amplitude"),
        F.sum(RAIN_TOTAL).cast("decimal(14, 1)").alias("rain_mm"),
        count_if(col(RAIN_TOTAL) >= 1).alias("rain_days"),
    )


def compute_rolling_trends(gold_df: DataFrame, base_temperature: int = 10) -> DataFrame:
    """Compute trailing 7- and 30-calendar-day aggregates and year-to-date growing degree days per town and day."""
    town_window = Window.partitionBy("municipio").orderBy("day_no")
    window_7d = town_window.rangeBetween(-6, 0)
    window_30d = town_window.rangeBetween(-29, 0)
    ytd_window = Window.partitionBy("municipio", "ano").orderBy("day_no")
    degree_days = greatest((col(HIGH) + col(LOW)) / 2 - base_temperature, lit(0))
    return gold_df.withColumn("day_no", unix_date("data_local")).select(
        *GOLD_KEY,
        _mean(MEAN).over(window_7d).alias("temperature_7d"),
        _mean(MEAN).over(window_30d).alias("temperature_30d"),
        F.sum(RAIN_TOTAL).over(window_7d).cast("decimal(14, 1)").alias("rain_7d"),
        F.sum(RAIN_TOTAL).over(window_30d).cast("decimal(14, 1)").alias("rain_30d"),
        count("*").over(window_30d).alias("days_30d"),
        F.sum(degree_days)
        .over(ytd_window)
        .cast("decimal(14, 3)")
        .alias("degree_days_to_date"),
    )


def compute_temperature_anomalies(gold_df: DataFrame) -> DataFrame:
    """Compute the anomaly and z-score of each daily mean temperature against its town and calendar month baseline."""
    baseline_window = Window.partitionBy("municipio", "mes")
    anomaly = col(MEAN) - _mean(MEAN).over(baseline_window)
    return gold_df.filter(isnotnull(MEAN)).select(
        *GOLD_KEY,
        MEAN,
        count("*").over(baseline_window).alias("baseline_days"),
        _mean(MEAN).over(baseline_window).alias("normal"),
        anomaly.alias("anomaly"),
        try_divide(anomaly, stddev_samp(MEAN).over(baseline_window)).alias("z_score"),
    )


def find_record_breaking_days(gold_df: DataFrame) -> DataFrame:
    """Find days that break the previous heat, cold or rain record for their town and calendar month."""
    prior_days_window = (
        Window.partitionBy("municipio", "mes", "record_kind")
        .orderBy("data_local")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Negate the daily low so that a higher score is more extreme for all three record kinds.
    unpivot_sql = f"stack(3, 'heat', 1, {HIGH}, 'cold', -1, -{LOW}, 'rain', 1, {RAIN_TOTAL}) AS (record_kind, sign, score)"
    return (
        gold_df.withColumns(
            {name: col(name).cast("decimal(12, 2)") for name in (HIGH, LOW, RAIN_TOTAL)}
        )
        .selectExpr(*GOLD_KEY, "mes", unpivot_sql)
        .withColumn("best", F.max("score").over(prior_days_window))
        .withColumn(
            "old_record_day",
            earliest_peak("score", "data_local").over(prior_days_window)["data_local"],
        )
        .filter("score > best")
        .selectExpr(
            *GOLD_KEY,
            "record_kind",
            "if(sign > 0, score, -score) AS new_record",
            "if(sign > 0, best, -best) AS old_record",
            "old_record_day",
        )
    )


def monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the daily mart by town and month: extremes, means, total rainfall and rainy days."""
    return summarise_months(to_gold(read_silver(spark, data_dir)))


def rolling_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7- and 30-day temperature and rainfall, plus growing degree days, for each gold row."""
    return compute_rolling_trends(to_gold(read_silver(spark, data_dir)))


def daily_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each town's daily mean temperature with its normal for that calendar month."""
    return compute_temperature_anomalies(to_gold(read_silver(spark, data_dir)))


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a town broke its heat, cold or rain record for that calendar month."""
    return find_record_breaking_days(to_gold(read_silver(spark, data_dir)))
