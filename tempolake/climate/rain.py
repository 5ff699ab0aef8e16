"""Rainfall reports. Readings are deduplicated by station and timestamp so overlapping files aren't double counted."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    stddev_samp,
    try_sum,
    when,
    year,
)

from tempolake.functions.clock import HOUR, from_micros, to_micros, slot
from tempolake.functions.exact import as_decimal
from tempolake.functions.numbers import is_finite
from tempolake.functions.text import normalize_town_name
from tempolake.operators.dedup import keep_first, top_n_per_key
from tempolake.operators.series import (
    bucket_window,
    compute_daily_rain,
    earliest_peak,
    get_finite_series,
    deduplicate_by_latest_file,
    deduplicate_into_buckets,
    assign_run_numbers,
)
from tempolake.schema import RAIN
from tempolake.sources.tables import read_silver, read_stations

EULER_GAMMA = 0.5772156649


def pivot_monthly_rainfall(silver: DataFrame) -> DataFrame:
    """Average monthly rainfall totals across stations, with one row per town and year and one column per month."""
    return (
        deduplicate_by_latest_file(silver, "municipio", RAIN)
        .filter(is_finite(RAIN) & isnotnull("municipio"))
        .groupBy(
            normalize_town_name().alias("municipio"),
            year("timestamp_local").alias("ano"),
            F.month("timestamp_local").alias("mes"),
            "station_id",
        )
        .agg(F.sum(RAIN).alias("total"))
        .groupBy("municipio", "ano")
        .agg(
            count_distinct("station_id").alias("stations"),
            *(
                expr(f"avg(total) FILTER (WHERE mes = {month}) AS rain_{month:02d}")
                for month in range(1, 13)
            ),
        )
    )


def find_storms(silver: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Sessionize each station's wet readings into storms and return their total and peak rainfall.

    A gap longer than `max_gap_hours` starts a new storm. Readings within a time slot of that length
    always belong to the same storm, so they are pre-aggregated by slot before sessionization.
    """
    max_gap = max_gap_hours * HOUR
    slots = (
        get_finite_series(silver, RAIN)
        .filter(col(RAIN) > 0)
        .withColumn("at", to_micros())
        .groupBy("station_id", slot(col("at"), max_gap))
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            count("*").alias("readings"),
            F.sum(RAIN).alias("depth"),
            F.max(RAIN).alias("peak"),
            earliest_peak(RAIN, "timestamp_local")["timestamp_local"].alias(
                "peak_time"
            ),
        )
    )
    storms = assign_run_numbers(
        slots,
        ["station_id"],
        "first_at",
        lambda previous: col("first_at") - previous("last_at") <= max_gap,
    )
    return (
        storms.groupBy("station_id", "run_no")
        .agg(
            from_micros(F.min("first_at")).alias("start_time"),
            from_micros(F.max("last_at")).alias("end_time"),
            F.sum("readings").alias("wet_readings"),
            F.sum("depth").alias("rain_mm"),
            F.max("peak").alias("peak_mm"),
            earliest_peak("peak", "peak_time")["peak_time"].alias("peak_time"),
        )
        .drop("run_no")
    )


def compute_max_rainfall_by_duration(
    silver: DataFrame, durations: Sequence[int] = (1, 3, 6, 24, 72)
) -> DataFrame:
    """Return the maximum rolling rainfall total and its earliest end time per station, year and duration in hours.

    A rolling total is the difference of two exact cumulative sums. It can't increase at a zero reading, so
    those are filtered out unless they start a year or a bucket, or a negative value precedes them in the bucket.
    """
    window = bucket_window()
    period = when(col("own"), col("ano")).otherwise(-1)
    is_candidate = (
        (col(RAIN) != 0)
        | ~period.eqNullSafe(lag(period).over(window))
        | (
            F.min(RAIN).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            < 0
        )
    )

    def cumulative_sum(lag_hours: int) -> Column:
        running_total = try_sum("depth").over(
            window.rangeBetween(Window.unboundedPreceding, -lag_hours * HOUR)
        )
        return as_decimal(coalesce(running_total, lit(0)))

    totals = create_map(
        *(
            part
            for hours in durations
            for part in (lit(hours), cumulative_sum(0) - cumulative_sum(hours))
        )
    )
    candidates = (
        deduplicate_into_buckets(silver, RAIN, look_back=max(durations) * HOUR)
        .filter(is_finite(RAIN))
        .withColumn("ano", year("timestamp_local"))
        .withColumn("matters", is_candidate)
        .filter("matters")
        .withColumn("depth", as_decimal(col(RAIN)))
        .withColumn("totals", totals)
        .filter("own")
        .select(
            "station_id",
            "ano",
            "timestamp_local",
            explode_outer("totals").alias("duration_hours", "total"),
        )
    )
    key_cols = ["station_id", "ano", "duration_hours"]
    return keep_first(
        candidates, key_cols, [desc("total"), "timestamp_local"]
    ).selectExpr(*key_cols, "double(total) AS rain_mm", "timestamp_local AS end_time")


def find_wettest_days(
    silver: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` daily rainfall totals per state and year. Stations with no state are grouped as UNKNOWN."""
    wet_days = (
        compute_daily_rain(silver)
        .filter("rain > 0")
        .join(stations.select("station_id", "uf"), "station_id", "left")
        .withColumns({"uf": coalesce("uf", lit("UNKNOWN")), "ano": year("data_local")})
    )
    return top_n_per_key(
        wet_days, ["uf", "ano"], [desc("rain"), "data_local", "station_id"], top_n
    ).selectExpr(
        "uf", "ano", "place", "station_id", "data_local", "double(rain) AS rain_mm"
    )


def estimate_return_levels(
    silver: DataFrame, periods: Sequence[int] = (2, 10, 50), min_years: int = 3
) -> DataFrame:
    """Estimate daily rainfall for each return period (years) from a method-of-moments Gumbel fit to annual maxima."""
    factors = [
        -math.sqrt(6)
        / math.pi
        * (EULER_GAMMA + math.log(math.log(years / (years - 1))))
        for years in periods
    ]
    period_factors = explode(map_from_arrays(lit(list(periods)), lit(factors))).alias(
        "return_years", "factor"
    )
    return (
        compute_daily_rain(silver)
        .groupBy("station_id", year("data_local"))
        .agg(F.max("rain").cast("double").alias("maximum"))
        .groupBy("station_id")
        .agg(
            count("*").cast("int").alias("years_used"),
            avg("maximum").alias("mean_maximum"),
            stddev_samp("maximum").alias("sd_maximum"),
        )
        .filter(col("years_used") >= min_years)
        .select(
            "station_id", period_factors, "years_used", "mean_maximum", "sd_maximum"
        )
        .withColumn("rain_mm", expr("mean_maximum + sd_maximum * factor"))
        .drop("factor")
    )


def monthly_rain_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly rainfall per town, averaged across stations (the gold layer sums across stations instead)."""
    return pivot_monthly_rainfall(read_silver(spark, data_dir))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each station's rainfall into storms separated by gaps of more than six hours."""
    return find_storms(read_silver(spark, data_dir))


def rain_intensity_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's annual maximum rainfall over durations of 1 to 72 hours, for drainage design."""
    return compute_max_rainfall_by_duration(read_silver(spark, data_dir))


def wettest_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten wettest station days of each state and year."""
    return find_wettest_days(
        read_silver(spark, data_dir), read_stations(spark, data_dir)
    )


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 2-, 10- and 50-year return levels of daily rainfall for each station."""
    return estimate_return_levels(read_silver(spark, data_dir))
