"""Deduplication, completeness, outage detection and gap filling for station time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lead,
    sort_array,
    struct,
    trunc,
    when,
)

from tempolake.functions.clock import (
    HOUR,
    from_micros,
    hour_bit,
    local_date,
    to_micros,
    slot,
)
from tempolake.functions.numbers import is_finite, nan_to_null
from tempolake.operators.series import bucket_window, deduplicate_into_buckets
from tempolake.schema import AIR_TEMP, METRICS, RAIN
from tempolake.sources.tables import read_silver


def merge_overlapping_files(silver: DataFrame) -> DataFrame:
    """Return one row per station and timestamp, taking each metric from the last file by name that has a value.

    Duplicates are rare, so rows are shuffled before aggregation: partial aggregates would only make them wider.
    """
    key_columns = ["station_id", "timestamp_local"]
    versions = sort_array(
        collect_list(
            struct("source_file", *(nan_to_null(name).alias(name) for name in METRICS))
        )
    )
    has_single_version = "size(versions) = 1"
    non_null_values = {name: f"array_compact(versions.{name})" for name in METRICS}
    conflict_count = " + ".join(
        f"if(array_min(versions.{name}) < array_max(versions.{name}), 1, 0)"
        for name in METRICS
    )
    return (
        silver.repartition(*key_columns)
        .groupBy(*key_columns)
        .agg(versions.alias("versions"))
        .selectExpr(
            *key_columns,
            *(
                f"if({has_single_version}, versions[0].{name}, try_element_at({non_null_values[name]}, -1)) AS {name}"
                for name in METRICS
            ),
            "bigint(size(versions)) AS files",
            f"if({has_single_version}, 0, {conflict_count}) AS conflicts",
        )
    )


def compute_monthly_completeness(silver: DataFrame) -> DataFrame:
    """Count the distinct hours with a row, temperature or rain value for each month in a station's date range."""
    hour_masks = {
        "present_hours": hour_bit(),
        "temperature_hours": when(is_finite(AIR_TEMP), hour_bit()).otherwise(0),
        "rain_hours": when(is_finite(RAIN), hour_bit()).otherwise(0),
    }
    next_month = lead("month").over(Window.partitionBy("station_id").orderBy("month"))
    return (
        silver.groupBy("station_id", local_date())
        .agg(*(bit_or(mask).alias(name) for name, mask in hour_masks.items()))
        .groupBy("station_id", trunc("data_local", "month").alias("month"))
        .agg(*(F.sum(bit_count(name)).alias(name) for name in hour_masks))
        .withColumn("last_empty", coalesce(add_months(next_month, -1), "month"))
        .withColumn(
            "month_start",
            expr("explode(sequence(month, last_empty, INTERVAL 1 MONTH))"),
        )
        .selectExpr(
            "station_id",
            "month_start",
            "24 * day(last_day(month_start)) AS expected_hours",
            *(f"if(month_start = month, {name}, 0) AS {name}" for name in hour_masks),
        )
        .withColumn("completeness", expr("present_hours / expected_hours"))
    )


def find_outages(silver: DataFrame, threshold_hours: int = 3) -> DataFrame:
    """Find gaps longer than `threshold_hours` between a station's consecutive readings.

    Such a gap can't fit in a time bucket of that length, so only each bucket's first and last timestamps are needed.
    """
    threshold_micros = threshold_hours * HOUR
    return (
        silver.select("station_id", to_micros().alias("at"))
        .groupBy("station_id", slot(col("at"), threshold_micros))
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        .withColumn(
            "seen_at",
            lag("last_at").over(Window.partitionBy("station_id").orderBy("first_at")),
        )
        .filter(expr("first_at - seen_at") > threshold_micros)
        .select(
            "station_id",
            from_micros(col("seen_at")).alias("last_seen"),
            from_micros(col("first_at")).alias("next_seen"),
            (expr("first_at - seen_at") / HOUR).alias("gap_hours"),
        )
    )


def fill_temperature_gaps(silver: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return on-the-hour air temperatures, linearly interpolating between observations up to `max_gap_hours` apart."""
    observed_df = deduplicate_into_buckets(
        silver.filter(to_micros() % HOUR == 0), AIR_TEMP, look_back=max_gap_hours * HOUR
    )
    gap_hours = ((col("at") - lag("at").over(bucket_window())) / HOUR).cast("int")
    return (
        observed_df.filter(is_finite(AIR_TEMP))
        .withColumns({"gap": gap_hours, "before": lag(AIR_TEMP).over(bucket_window())})
        .filter("own")
        .withColumn(
            "back",
            expr(f"explode(sequence(0, if(gap <= {max_gap_hours:d}, gap - 1, 0)))"),
        )
        .select(
            "station_id",
            from_micros(col("at") - col("back") * HOUR).alias("timestamp_local"),
            expr(
                f"if(back = 0, {AIR_TEMP}, {AIR_TEMP} + (before - {AIR_TEMP}) * back / gap) AS temperature"
            ),
            expr("back > 0 AS filled"),
        )
    )


def cross_file_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a station's overlapping files into one series, counting the metrics on which they conflict."""
    return merge_overlapping_files(read_silver(spark, data_dir))


def station_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly data completeness per station, including empty months."""
    return compute_monthly_completeness(read_silver(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods of more than three hours in which a station has no readings."""
    return find_outages(read_silver(spark, data_dir))


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce a regular hourly air temperature series, interpolating gaps of up to six hours."""
    return fill_temperature_gaps(read_silver(spark, data_dir))
