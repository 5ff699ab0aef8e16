"""Fast approximate statistics for the silver layer, using mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    month,
    xxhash64,
    year,
)

from tempolake.functions.clock import HOUR, to_micros, slot
from tempolake.functions.numbers import finite
from tempolake.functions.text import normalize_town_name
from tempolake.schema import METRICS
from tempolake.sources.layers import overwrite_table
from tempolake.sources.scratch import get_scratch_path
from tempolake.sources.tables import read_silver

# These sizes give a rank error below 0.0005 and a distinct-count error of about 0.8%.
QUANTILE_SKETCH_SIZE = 8000
DISTINCT_SKETCH_BITS = 14


def _explode_year_and_total(year_col: str) -> Column:
    return explode(array(col(year_col).cast("string"), lit("ALL"))).alias("period")


def estimate_metric_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of each metric's finite values per UTC year and overall.

    A single pass builds a KLL sketch per year and metric; these are merged for the overall estimates.
    """
    sketch_size = lit(QUANTILE_SKETCH_SIZE)
    sketches = array(
        *(kll_sketch_agg_double(finite(metric), sketch_size) for metric in METRICS)
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    return (
        silver.groupBy("partition_year")
        .agg(map_from_arrays(lit(list(METRICS)), sketches).alias("sketches"))
        .select("partition_year", explode("sketches").alias("metric", "sketch"))
        .select("metric", "sketch", _explode_year_and_total("partition_year"))
        .groupBy("metric", "period")
        .agg(kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
        .withColumn("readings", kll_sketch_get_n_double("sketch"))
        .filter("readings > 0")
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), estimates)).alias(
                "pct", "estimate"
            ),
        )
        .select("metric", "period", "pct", "readings", "estimate")
    )


def build_monthly_hour_sketches(silver: DataFrame) -> DataFrame:
    """Count `readings` and build a HyperLogLog `sketch` of station hours, per town label and local month."""
    station_hour_hash = xxhash64("station_id", slot(to_micros(), HOUR))
    return (
        silver.filter("municipio IS NOT NULL")
        .groupBy(
            normalize_town_name().alias("municipio"),
            year("timestamp_local").alias("ano"),
            month("timestamp_local").alias("mes"),
        )
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(station_hour_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_station_hours(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and overall distinct station hours per town by merging the monthly sketches."""
    station_hours = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.select(
            "municipio", "readings", "sketch", _explode_year_and_total("ano")
        )
        .groupBy("municipio", "period")
        .agg(F.sum("readings").alias("readings"), station_hours.alias("station_hours"))
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of every metric per year and overall, to monitor distributions in silver."""
    return estimate_metric_quantiles(read_silver(spark, data_dir))


def approx_station_hours(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches per town, and estimate distinct station hours from the stored sketches."""
    sketches = build_monthly_hour_sketches(read_silver(spark, data_dir))
    return estimate_station_hours(
        overwrite_table(
            sketches, sketch_dir or get_scratch_path(spark, "hour-sketches")
        )
    )
