"""Temperature reports: percentiles, diurnal cycle, heat waves, trends and heat stress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    day,
    exp,
    expr,
    hour,
    isnotnull,
    median,
    month,
    row_number,
    stddev_samp,
    when,
)

from tempolake.functions.clock import hour_bit, local_date
from tempolake.functions.numbers import finite, is_finite
from tempolake.functions.text import normalize_town_name
from tempolake.operators.quantiles import exact_percentiles
from tempolake.operators.series import (
    compute_daily_highs,
    earliest_peak,
    assign_day_run_numbers,
)
from tempolake.schema import AIR_TEMP, HUMIDITY, RAIN
from tempolake.sources.tables import read_silver

# Standard humidex thresholds: avoid exertion at 40 and above; risk of heat stroke at 45 and above.
HUMIDEX_LIMITS = {"oppressive_hours": 40, "dangerous_hours": 45}


def compute_town_percentiles(silver_df: DataFrame) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of hourly air temperature per town and calendar month."""
    temperatures_df = silver_df.filter(
        is_finite(AIR_TEMP) & isnotnull("municipio")
    ).select(
        normalize_town_name().alias("municipio"),
        month("timestamp_local").alias("mes"),
        AIR_TEMP,
    )
    return exact_percentiles(
        temperatures_df,
        ["municipio", "mes"],
        AIR_TEMP,
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
    )


def compute_diurnal_cycle(silver_df: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity and the share of rainy hours by station, calendar month and local hour."""
    return silver_df.groupBy(
        "station_id",
        month("timestamp_local").alias("mes"),
        hour("timestamp_local").alias("local_hour"),
    ).agg(
        count("*").alias("readings"),
        avg(finite(AIR_TEMP)).alias("mean_temperature"),
        stddev_samp(finite(AIR_TEMP)).alias("temperature_sd"),
        avg(finite(HUMIDITY)).alias("mean_humidity"),
        avg((finite(RAIN) > 0).cast("int")).alias("rain_share"),
    )


def find_heat_waves(silver_df: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive days with a high at or above the station's 90th percentile of daily highs."""
    station_window = Window.partitionBy("station_id")
    in_top_decile = 10 * row_number().over(station_window.orderBy("high")) >= 9 * count(
        "*"
    ).over(station_window)
    hot_days_df = (
        compute_daily_highs(silver_df)
        .withColumn("top_high", when(in_top_decile, col("high")))
        .withColumn("threshold", F.min("top_high").over(station_window))
        .filter("high >= threshold")
    )
    return (
        assign_day_run_numbers(hot_days_df)
        .groupBy("station_id", "run_no")
        .agg(
            F.min("data_local").alias("first_day"),
            F.max("data_local").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.min("threshold").alias("threshold"),
            F.max("high").alias("peak"),
            earliest_peak("high", "data_local")["data_local"].alias("peak_day"),
        )
        .filter(col("days") >= min_days)
        .drop("run_no")
    )


def compute_seasonal_trend(silver_df: DataFrame) -> DataFrame:
    """Compute the seasonal Sen's slope of each station's daily highs, in degrees per year.

    This is the median of the pairwise slopes between highs on the same calendar day in different years.
    Each calendar day has one high per year, so its pair count depends on the number of years, not readings.
    """
    slopes_sql = """flatten(transform(highs, (later, position) ->
        transform(slice(highs, 1, position), other -> (later.high - other.high) / (later.ano - other.ano))))"""
    return (
        compute_daily_highs(silver_df)
        .repartition("station_id")
        .groupBy("station_id", month("data_local"), day("data_local"))
        .agg(
            expr(
                "sort_array(collect_list(struct(year(data_local) AS ano, high))) AS highs"
            )
        )
        .selectExpr("station_id", f"explode({slopes_sql}) AS slope")
        .groupBy("station_id")
        .agg(
            count("*").alias("pairs"),
            expr("count_if(slope > 0) AS rising"),
            expr("count_if(slope < 0) AS falling"),
            median("slope").alias("slope_per_year"),
        )
    )


def compute_heat_stress(silver_df: DataFrame) -> DataFrame:
    """Compute the peak humidex across stations and the distinct hours at or above each threshold, per town and day.

    The humidex (Masterton and Richardson, 1979) estimates perceived heat from air temperature and vapour pressure.
    """
    air_temp = col(AIR_TEMP)
    vapour_hpa = (
        6.112 * exp(17.62 * air_temp / (243.12 + air_temp)) * col(HUMIDITY) / 100
    )

    def count_hours_at_or_above(threshold: int) -> Column:
        return bit_count(
            bit_or(when(col("humidex") >= threshold, hour_bit()).otherwise(0))
        )

    return (
        silver_df.filter(
            air_temp.between(-100, 100)
            & col(HUMIDITY).between(0, 100)
            & isnotnull("municipio")
        )
        .withColumn("humidex", air_temp + (vapour_hpa - 10) * 5 / 9)
        .groupBy(local_date(), normalize_town_name().alias("municipio"))
        .agg(
            F.max("humidex").alias("peak_humidex"),
            bit_count(bit_or(hour_bit())).alias("known_hours"),
            *(
                count_hours_at_or_above(threshold).alias(name)
                for name, threshold in HUMIDEX_LIMITS.items()
            ),
        )
    )


def daily_heat_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each town's hours of oppressive and dangerous humid heat, which daily means do not capture."""
    return compute_heat_stress(read_silver(spark, data_dir))


def temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of hourly air temperature per town and calendar month."""
    return compute_town_percentiles(read_silver(spark, data_dir))


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average hourly weather profile per station and calendar month."""
    return compute_diurnal_cycle(read_silver(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least two unusually hot days at each station."""
    return find_heat_waves(read_silver(spark, data_dir))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's annual temperature trend using a method robust to seasonality and outliers."""
    return compute_seasonal_trend(read_silver(spark, data_dir))
