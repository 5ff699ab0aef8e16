"""Daily coverage audit for the gold mart, whose aggregates do not show how sparse the underlying data is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    size,
    when,
)

from tempolake.functions.clock import hour_bit, local_date
from tempolake.functions.numbers import nan_to_null
from tempolake.functions.text import normalize_town_name
from tempolake.operators.series import MIN_READINGS_PER_DAY
from tempolake.schema import (
    GOLD_KEY,
    RADIATION,
    RAIN,
    MISSING_VALUE_SENTINEL,
    WIND_SPEED,
)
from tempolake.sources.tables import read_silver

# Conditions that can make a daily aggregate misleading. Only the first match is reported.
CAVEATS = {
    "sentinel_in_figures": "sentinels > 0",
    "partial_day": f"hours < {MIN_READINGS_PER_DAY}",
    "rain_not_measured": "gauges = 0",
    "rain_of_several_gauges": "gauges > 1",
    "rain_counted_twice": "doubled_rain_values > 0",
    "radiation_not_measured": "radiation_values = 0",
}


def compute_daily_coverage(silver: DataFrame) -> DataFrame:
    """Compute coverage counts per town and day, with the first matching `CAVEATS` entry or null.

    `doubled_rain_values` counts duplicates by station and timestamp, e.g. from overlapping files; gold sums them too.
    """
    distinct_rain_times = size(
        collect_set(when(nan_to_null(RAIN).isNotNull(), col("timestamp_local")))
    )
    sentinel_count = count_if(col(RADIATION) == MISSING_VALUE_SENTINEL) + count_if(
        col(WIND_SPEED) == MISSING_VALUE_SENTINEL
    )
    return (
        silver.filter("municipio IS NOT NULL")
        .groupBy(local_date(), normalize_town_name().alias("municipio"), "station_id")
        .agg(
            count("*").alias("readings"),
            count(nan_to_null(RAIN)).alias("rain_values"),
            distinct_rain_times.alias("rain_times"),
            count(nan_to_null(RADIATION)).alias("radiation_values"),
            bit_or(hour_bit()).alias("hour_bits"),
            sentinel_count.alias("sentinels"),
        )
        .groupBy(*GOLD_KEY)
        .agg(
            count("*").alias("stations"),
            count_if(col("rain_values") > 0).alias("gauges"),
            F.sum("readings").alias("readings"),
            bit_count(bit_or("hour_bits")).alias("hours"),
            F.sum("sentinels").alias("sentinels"),
            expr("sum(rain_values - rain_times) AS doubled_rain_values"),
            F.sum("radiation_values").alias("radiation_values"),
        )
        .withColumn(
            "caveat",
            coalesce(*(when(expr(cond), name) for name, cond in CAVEATS.items())),
        )
    )


def gold_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unreliable daily aggregates in the gold mart, such as a rain total of 0 with no gauge readings."""
    return compute_daily_coverage(read_silver(spark, data_dir))
