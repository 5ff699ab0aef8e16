"""Annual indices per station, rollups by area, and daily aggregates in each station's time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when, year

from tempolake.functions.clock import HOUR, utc_to_local, local_date, to_micros
from tempolake.functions.exact import exact_sum
from tempolake.functions.numbers import finite
from tempolake.operators.series import deduplicate_by_latest_file
from tempolake.schema import AIR_TEMP, AIR_TEMP_MAX, AIR_TEMP_MIN, RAIN
from tempolake.settings import DEFAULTS
from tempolake.sources.tables import read_silver, read_stations, create_local_df


def compute_extreme_indices(silver: DataFrame) -> DataFrame:
    """Compute standard climate extreme indices per station and year from daily highs, lows and rainfall."""
    return (
        deduplicate_by_latest_file(silver, AIR_TEMP_MAX, AIR_TEMP_MIN, RAIN)
        .withColumns(
            {metric: finite(metric) for metric in (AIR_TEMP_MAX, AIR_TEMP_MIN, RAIN)}
        )
        .groupBy("station_id", local_date())
        .agg(
            F.max(AIR_TEMP_MAX).alias("high"),
            F.min(AIR_TEMP_MIN).alias("low"),
            exact_sum(RAIN).alias("rain"),
        )
        .groupBy("station_id", year("data_local").alias("ano"))
        .agg(
            expr("max(high) AS highest_high"),
            expr("min(low) AS lowest_low"),
            expr("double(max(rain)) AS wettest_day_mm"),
            expr("count_if(high > 25) AS summer_days"),
            expr("count_if(low > 20) AS tropical_nights"),
            expr("count_if(rain >= 1) AS wet_days"),
            expr("count_if(rain >= 10) AS heavy_days"),
            expr("avg(double(rain)) FILTER (WHERE rain >= 1) AS wet_day_mean"),
            expr("avg(high - low) AS mean_range"),
        )
    )


def rollup_by_area(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up annual coverage and temperature to the state, region and network levels.

    Readings are pre-aggregated to one row per station and year before the join with the station registry.
    """
    air_temp = finite(AIR_TEMP)
    rollup_aggs = [
        *(F.sum(name).alias(name) for name in ("readings", "air_total", "air_values")),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    return (
        silver.groupBy("station_id", local_date())
        .agg(
            count("*").alias("readings"),
            F.sum(air_temp).alias("air_total"),
            count(air_temp).alias("air_values"),
            F.min(air_temp).alias("lowest"),
            F.max(air_temp).alias("highest"),
        )
        .groupBy("station_id", year("data_local").alias("ano"))
        .agg(count("*").alias("station_days"), *rollup_aggs)
        .join(stations.select("station_id", "regiao", "uf"), "station_id", "left")
        .fillna("UNKNOWN", ["regiao", "uf"])
        .groupingSets(
            [["ano", "regiao", "uf"], ["ano", "regiao"], ["ano"]], "ano", "regiao", "uf"
        )
        .agg(
            count("*").alias("stations"),
            F.sum("station_days").alias("station_days"),
            *rollup_aggs,
        )
        .selectExpr(
            "ano",
            "CASE WHEN regiao IS NULL THEN 'network' WHEN uf IS NULL THEN 'region' ELSE 'state' END AS area_level",
            "coalesce(regiao, 'ALL') AS regiao",
            "coalesce(uf, 'ALL') AS uf",
            "readings",
            "stations",
            "station_days",
            "try_divide(air_total, air_values) AS mean_temperature",
            "lowest",
            "highest",
        )
    )


def _get_supported_timezones(spark: SparkSession) -> DataFrame:
    """Return the IANA time zone IDs of the form Area/City that Spark's JVM supports (about 600)."""
    jvm = spark._jvm
    zone_ids = jvm.String.join(" ", jvm.java.time.ZoneId.getAvailableZoneIds()).split()
    rows = [
        (zone_id,)
        for zone_id in zone_ids
        if "/" in zone_id and not zone_id.startswith("SystemV/")
    ]
    return create_local_df(spark, rows, "zone_name string")


def aggregate_daily_in_station_zone(
    silver: DataFrame,
    stations: DataFrame,
    silver_zone: str = DEFAULTS.zone,
    hours_behind_utc: int = 3,
) -> DataFrame:
    """Aggregate daily high, low and rainfall in each station's time zone. Unknown zones fall back to `silver_zone`."""
    station_zones = stations.select("station_id", "zone_name").join(
        _get_supported_timezones(silver.sparkSession), "zone_name", "semi"
    )
    converted_ts = utc_to_local(to_micros() + hours_behind_utc * HOUR, col("zone_used"))
    station_ts = when(
        col("zone_used") == silver_zone, col("timestamp_local")
    ).otherwise(converted_ts)
    return (
        deduplicate_by_latest_file(silver, AIR_TEMP_MAX, AIR_TEMP_MIN, RAIN)
        .join(station_zones, "station_id", "left")
        .withColumn("zone_used", coalesce("zone_name", lit(silver_zone)))
        .withColumn("station_date", station_ts.cast("date"))
        .groupBy("station_id", "station_date", "zone_used")
        .agg(
            count("*").alias("readings"),
            expr("count_if(station_date <> date(timestamp_local)) AS moved_readings"),
            F.max(finite(AIR_TEMP_MAX)).alias("high"),
            F.min(finite(AIR_TEMP_MIN)).alias("low"),
            F.sum(finite(RAIN)).alias("rain_mm"),
        )
    )


def annual_extreme_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard annual indices of temperature and rainfall extremes per station."""
    return compute_extreme_indices(read_silver(spark, data_dir))


def region_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annual coverage and temperature by state, by region and for the whole network."""
    return rollup_by_area(read_silver(spark, data_dir), read_stations(spark, data_dir))


def daily_in_station_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by each station's local date, for a network that spans several time zones."""
    return aggregate_daily_in_station_zone(
        read_silver(spark, data_dir), read_stations(spark, data_dir)
    )
