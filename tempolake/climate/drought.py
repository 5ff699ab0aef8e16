"""Drought indicators: dry spells, a drought index, evapotranspiration and soil water balance."""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    bool_and,
    col,
    collect_list,
    cos,
    count,
    datediff,
    dayofyear,
    expr,
    greatest,
    lead,
    least,
    lit,
    pandas_udf,
    posexplode,
    radians,
    rank,
    sin,
    struct,
    tan,
    trunc,
    when,
    year,
)

from tempolake.functions.clock import local_date
from tempolake.functions.exact import exact_sum
from tempolake.functions.numbers import finite
from tempolake.operators.series import (
    MIN_READINGS_PER_DAY,
    compute_daily_rain,
    get_finite_series,
    assign_day_run_numbers,
)
from tempolake.schema import AIR_TEMP_MAX, AIR_TEMP_MIN, RAIN
from tempolake.sources.tables import read_silver, read_stations

SOLAR_CONSTANT_MJ_PER_MINUTE = 0.082
MM_EVAPORATED_PER_MJ = 0.408


def find_dry_spells(silver: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of consecutive days with less than 1 mm of rain each. A day with too few readings ends a run."""
    next_day = lead("data_local").over(
        Window.partitionBy("station_id").orderBy("data_local")
    )
    dry_days = (
        compute_daily_rain(silver)
        .where(col("readings") >= MIN_READINGS_PER_DAY)
        .withColumn("next_is_known", datediff(next_day, "data_local").eqNullSafe(1))
        .where("rain < 1")
    )
    return (
        assign_day_run_numbers(dry_days)
        .groupBy("station_id", "run_no")
        .agg(
            F.min("data_local").alias("first_day"),
            F.max("data_local").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.sum("rain").cast("double").alias("rain_mm"),
            when(bool_and("next_is_known"), "rain")
            .otherwise("no_data")
            .alias("ended_by"),
        )
        .where(col("days") >= min_days)
        .drop("run_no")
    )


def compute_monthly_spi(
    silver: DataFrame, min_readings: int = 24, min_years: int = 3
) -> DataFrame:
    """Compute a nonparametric Standardized Precipitation Index (SPI) per station and month.

    Each month is ranked against the same calendar month of other years, and ranks are converted to
    probabilities with the Gringorten plotting position. Spark has no inverse normal CDF, so a pandas
    UDF evaluates it for the few distinct probabilities.
    """

    @pandas_udf("double")
    def normal_quantile(probabilities: pd.Series) -> pd.Series:
        return probabilities.map(
            {value: NormalDist().inv_cdf(value) for value in probabilities.unique()}
        )

    month_window = Window.partitionBy("station_id", "mes")
    rank_window = month_window.orderBy("hourly_rain")
    return (
        get_finite_series(silver, RAIN)
        .groupBy(
            "station_id",
            year("timestamp_local").alias("ano"),
            F.month("timestamp_local").alias("mes"),
        )
        .agg(
            (exact_sum(RAIN) / count("*")).alias("hourly_rain"),
            count("*").alias("readings"),
        )
        .where(col("readings") >= min_readings)
        .select(
            "station_id",
            "ano",
            "mes",
            expr("24 * double(hourly_rain) AS daily_rain_mm"),
            count("*").over(month_window).cast("int").alias("years_used"),
            ((rank().over(rank_window) + count("*").over(rank_window)) / 2).alias(
                "dry_rank"
            ),
        )
        .where(col("years_used") >= min_years)
        .withColumn(
            "drought_score",
            normal_quantile((col("dry_rank") - 0.44) / (col("years_used") + 0.12)),
        )
    )


def _extraterrestrial_radiation(latitude: Column, date_col: str) -> Column:
    """Return extraterrestrial radiation in MJ/m^2/day (FAO Irrigation and Drainage Paper 56, equations 21 to 25)."""
    day_angle = 2 * math.pi * dayofyear(date_col) / 365
    declination = 0.409 * sin(day_angle - 1.39)
    sunset_angle = acos(-tan(latitude) * tan(declination))
    exposure = sunset_angle * sin(latitude) * sin(declination) + cos(latitude) * cos(
        declination
    ) * sin(sunset_angle)
    return (
        1440
        / math.pi
        * SOLAR_CONSTANT_MJ_PER_MINUTE
        * (1 + 0.033 * cos(day_angle))
        * exposure
    )


def estimate_evapotranspiration(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate daily reference evapotranspiration (Hargreaves) for stations between the polar circles."""
    et0 = (
        expr("0.0023 * top_radiation * ((high + low) / 2 + 17.8) * sqrt(high - low)")
        * MM_EVAPORATED_PER_MJ
    )
    return (
        silver.groupBy("station_id", local_date())
        .agg(
            F.max(finite(AIR_TEMP_MAX)).alias("high"),
            F.min(finite(AIR_TEMP_MIN)).alias("low"),
        )
        .where("high >= low")
        .join(
            stations.where("abs(latitude) <= 66").select("station_id", "latitude"),
            "station_id",
        )
        .withColumn(
            "top_radiation",
            _extraterrestrial_radiation(radians("latitude"), "data_local"),
        )
        .withColumn("et0_mm", greatest(et0, lit(0.0)))
        .drop("latitude")
    )


def compute_water_balance(
    silver: DataFrame, start_mm: float, loss_mm: float, capacity_mm: float
) -> DataFrame:
    """Compute each station's daily soil water storage after rain and loss, clamped to [0, `capacity_mm`].

    A month's daily updates compose into a single update: add the month's net rain, then clamp between
    the month-end values reached from empty and from full storage. Folding over prior months therefore
    gives each month's opening storage, and daily values are then computed independently per month.
    """
    if not 0 <= start_mm <= capacity_mm:
        raise ValueError("The store must start between empty and full")

    def clamp(
        value: Column, lower: Column | float = 0.0, upper: Column | float = capacity_mm
    ) -> Column:
        return least(greatest(value, lit(lower)), lit(upper))

    def apply_days(days: Column | str, initial_storage: Column | float) -> Column:
        return aggregate(
            days,
            lit(initial_storage).cast("double"),
            lambda acc, day: clamp(acc + day["net"]),
        )

    def apply_month(storage: Column, month: Column) -> Column:
        return clamp(storage + month["net"], month["from_empty"], month["from_full"])

    monthly_update = struct(
        "net",
        apply_days("days", 0).alias("from_empty"),
        apply_days("days", capacity_mm).alias("from_full"),
    )
    prior_months = (
        Window.partitionBy("station_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    balance = col("balance")
    return (
        compute_daily_rain(silver)
        .withColumn("rain_mm", col("rain").cast("double"))
        .withColumn("net", col("rain_mm") - loss_mm)
        .repartition("station_id")
        .groupBy("station_id", trunc("data_local", "month").alias("month"))
        .agg(
            expr("sort_array(collect_list(struct(data_local, rain_mm, net))) AS days"),
            F.sum("net").alias("net"),
        )
        .withColumn("months_before", collect_list(monthly_update).over(prior_months))
        .withColumn(
            "opening", aggregate("months_before", lit(float(start_mm)), apply_month)
        )
        .select(
            "station_id", "days", "opening", posexplode("days").alias("position", "day")
        )
        .withColumn(
            "balance",
            apply_days(expr("slice(days, 1, position)"), col("opening"))
            + col("day.net"),
        )
        .select(
            "station_id",
            "day.data_local",
            "day.rain_mm",
            clamp(balance).alias("store_mm"),
            greatest(balance - capacity_mm, lit(0.0)).alias("surplus_mm"),
            greatest(0 - balance, lit(0.0)).alias("deficit_mm"),
        )
    )


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive dry days per station. Days without enough data do not count as dry."""
    return find_dry_spells(read_silver(spark, data_dir))


def drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's monthly rainfall against the same month in other years; negative is drier than usual."""
    return compute_monthly_spi(read_silver(spark, data_dir))


def daily_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily evapotranspiration per station from temperature range and latitude."""
    return estimate_evapotranspiration(
        read_silver(spark, data_dir), read_stations(spark, data_dir)
    )


def soil_water_balance(
    spark: SparkSession,
    data_dir: str,
    start_mm: float = 50.0,
    loss_mm: float = 4.0,
    capacity_mm: float = 100.0,
) -> DataFrame:
    """Compute the daily soil water balance per station as an indicator of agricultural drought."""
    return compute_water_balance(
        read_silver(spark, data_dir), start_mm, loss_mm, capacity_mm
    )
