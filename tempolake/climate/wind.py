"""Wind reports built from silver, since gold only retains the mean and maximum speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    count_if,
    degrees,
    floor,
    hypot,
    lit,
    pmod,
    radians,
    sin,
    stddev_pop,
    try_divide,
    when,
)

from tempolake.functions.clock import local_date
from tempolake.functions.numbers import is_finite
from tempolake.functions.text import normalize_town_name
from tempolake.operators.series import earliest_peak
from tempolake.schema import (
    AIR_TEMP,
    GOLD_KEY,
    WIND_GUST,
    PRESSURE,
    WIND_DIRECTION,
    WIND_SPEED,
)
from tempolake.sources.tables import read_silver

SECTORS = 16

# Units: J/(kg K) and kg/m^3, respectively.
GAS_CONSTANT_OF_AIR = 287.05
STANDARD_AIR_DENSITY = 1.225
# An hourly mean above this is a sensor fault and, once cubed, would outweigh years of valid readings.
MAX_WIND_SPEED_MS = 60


def _filter_valid_wind_readings(silver_df: DataFrame) -> DataFrame:
    return silver_df.filter(
        col(WIND_DIRECTION).between(0, 360)
        & is_finite(WIND_SPEED)
        & (col(WIND_SPEED) >= 0)
    )


def find_peak_gusts(silver_df: DataFrame) -> DataFrame:
    """Find the peak gust, its time and station, and the maximum wind speed per town and day."""
    gust, speed = (
        when(is_finite(name) & (col(name) >= 0), col(name))
        for name in (WIND_GUST, WIND_SPEED)
    )
    peak = earliest_peak("gust", "timestamp_local", "station_id")
    return (
        silver_df.filter("municipio IS NOT NULL")
        .withColumns(
            {
                "data_local": local_date(),
                "municipio": normalize_town_name(),
                "gust": gust,
                "speed": speed,
            }
        )
        .groupBy(*GOLD_KEY)
        .agg(
            F.max("gust").alias("peak_gust"),
            peak["timestamp_local"].alias("peak_time"),
            peak["station_id"].alias("peak_station_id"),
            F.max("speed").alias("peak_speed"),
        )
        .filter("peak_gust IS NOT NULL")
        .withColumn("gust_factor", try_divide("peak_gust", "peak_speed"))
    )


def compute_wind_rose(silver_df: DataFrame) -> DataFrame:
    """Compute each station's share of readings by compass sector and speed class. Calm readings use sector -1."""
    speed = col(WIND_SPEED)
    speed_class = (
        when(speed < 0.5, "calm")
        .when(speed < 3, "light")
        .when(speed < 6, "moderate")
        .otherwise("strong")
    )
    width = 360 / SECTORS
    sector = when(speed < 0.5, -1).otherwise(
        floor((col(WIND_DIRECTION) + width / 2) / width) % SECTORS
    )
    return (
        _filter_valid_wind_readings(silver_df)
        .groupBy(
            "station_id",
            sector.cast("int").alias("sector"),
            speed_class.alias("speed_class"),
        )
        .agg(count("*").alias("readings"), avg(speed).alias("mean_speed"))
        .withColumn(
            "share",
            col("readings") / F.sum("readings").over(Window.partitionBy("station_id")),
        )
    )


def compute_resultant_winds(silver_df: DataFrame) -> DataFrame:
    """Compute the mean wind vector, the direction it blows from and its steadiness per station and day."""
    speed = col(WIND_SPEED)
    direction = radians(WIND_DIRECTION)
    bearing = (
        F.round(pmod(degrees(atan2(-col("east"), -col("north"))), lit(360.0)), 2) % 360
    )
    return (
        _filter_valid_wind_readings(silver_df)
        .groupBy("station_id", local_date())
        .agg(
            count("*").alias("readings"),
            avg(-speed * sin(direction)).alias("east"),
            avg(-speed * cos(direction)).alias("north"),
            avg(speed).alias("mean_speed"),
        )
        .withColumn("resultant_speed", hypot("east", "north"))
        .withColumn(
            "from_degrees", when(col("resultant_speed") >= 1e-6, F.abs(bearing))
        )
        .withColumn("steadiness", try_divide("resultant_speed", "mean_speed"))
        .drop("mean_speed")
    )


def estimate_wind_resource(
    silver_df: DataFrame, strongest_ms: float = MAX_WIND_SPEED_MS
) -> DataFrame:
    """Estimate the mean wind speed, Weibull distribution parameters and mean power density (W/m^2) per station.

    The fit uses the method of moments (Justus, 1978; Lysen, 1983). Power scales with speed cubed, so it is
    computed per reading before averaging, using that hour's air density with standard density as a fallback.
    Speeds above `strongest_ms` are treated as sensor faults: counted in `too_strong` and otherwise excluded.
    """
    speed = when(col(WIND_SPEED) <= strongest_ms, col(WIND_SPEED))
    pressure = col(PRESSURE)
    air_temp = col(AIR_TEMP)
    hourly_density = try_divide(
        100 * pressure, GAS_CONSTANT_OF_AIR * (air_temp + 273.15)
    )
    density = when(hourly_density.between(0.5, 1.6), hourly_density).otherwise(
        STANDARD_AIR_DENSITY
    )
    shape = col("weibull_shape")
    return (
        silver_df.filter(is_finite(WIND_SPEED) & (col(WIND_SPEED) >= 0))
        .groupBy("station_id")
        .agg(
            count(speed).alias("readings"),
            count_if(speed.isNull()).alias("too_strong"),
            avg(speed).alias("mean_speed"),
            avg(density * speed * speed * speed / 2).alias("power_w_m2"),
            F.pow(try_divide(avg(speed), stddev_pop(speed)), 1.086).alias(
                "weibull_shape"
            ),
        )
        .withColumn(
            "weibull_scale",
            col("mean_speed") * F.pow(0.568 + 0.433 / shape, -1 / shape),
        )
    )


def wind_power_potential(
    spark: SparkSession, data_dir: str, strongest_ms: float = MAX_WIND_SPEED_MS
) -> DataFrame:
    """Estimate each station's wind power potential at anemometer height."""
    return estimate_wind_resource(read_silver(spark, data_dir), strongest_ms)


def daily_peak_gust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's measured daily peak gust; the gold peak gust column is derived from wind speed instead."""
    return find_peak_gusts(read_silver(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's wind frequency distribution by direction and speed class."""
    return compute_wind_rose(read_silver(spark, data_dir))


def daily_vector_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily resultant wind, since directions can't be averaged as scalars."""
    return compute_resultant_winds(read_silver(spark, data_dir))
