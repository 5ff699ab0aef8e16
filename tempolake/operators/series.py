"""Station time series: deduplication, time-bucketed windows, run detection and daily aggregates.

No window here or in the reports spans all readings of a station. Hourly windows are partitioned into
32-day buckets. Station-wide windows only process one row per day or fixed time slot, so their size is
bounded by the date range regardless of how many readings the station has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tempolake.functions.clock import DAY, HOUR, local_date, to_micros, slot
from tempolake.functions.exact import exact_sum
from tempolake.functions.numbers import is_finite
from tempolake.operators.dedup import keep_first
from tempolake.schema import AIR_TEMP, AIR_TEMP_MAX, RAIN

BUCKET_MICROS = 32 * DAY

# Minimum number of readings for a reliable daily mean or total.
MIN_READINGS_PER_DAY = 18


def _keep_latest_file(rows: DataFrame, time_bucket: Column | str) -> DataFrame:
    key = ["station_id", time_bucket, "timestamp_local"]
    return keep_first(rows.repartition(*key[:2]), key, [desc("source_file")]).drop(
        "source_file"
    )


def deduplicate_by_latest_file(silver: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the row whose source file name sorts last.

    The result is partitioned by station and day, so daily aggregation needs no additional shuffle.
    """
    rows = silver.select("station_id", "timestamp_local", "source_file", *columns)
    return _keep_latest_file(rows, col("timestamp_local").cast("date"))


def deduplicate_into_buckets(
    silver: DataFrame, *columns: str, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign time buckets and deduplicate by latest file, partitioning so `bucket_window` needs no extra shuffle."""
    rows = silver.select("station_id", "timestamp_local", "source_file", *columns)
    return _keep_latest_file(assign_time_buckets(rows, look_back, look_ahead), "bucket")


def get_finite_series(silver: DataFrame, metric: str) -> DataFrame:
    """Return the finite values of `metric` after applying `deduplicate_by_latest_file`."""
    return deduplicate_by_latest_file(silver, metric).filter(is_finite(metric))


def build_hourly_arrays(silver: DataFrame, metric: str) -> DataFrame:
    """Pivot `get_finite_series` into a 24-element `profile` per station and day, with its non-null count in `hours`.

    Readings that are not on the hour go into separate rows, keyed by their `offset` within the hour.
    """
    hourly_values_sql = ", ".join(
        f"max(if(hour = {hour}, {metric}, NULL))" for hour in range(24)
    )
    return (
        get_finite_series(silver, metric)
        .withColumn("hour", F.hour("timestamp_local"))
        .groupBy(
            "station_id", local_date(), pmod(to_micros(), lit(HOUR)).alias("offset")
        )
        .agg(expr(f"array({hourly_values_sql}) AS profile"), count("*").alias("hours"))
    )


def assign_time_buckets(
    rows: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add each row's timestamp in microseconds (`at`) and its time `bucket`.

    Rows needed by windows in an adjacent bucket are replicated into that bucket with `own` set to false.
    """
    if look_back + look_ahead > BUCKET_MICROS:
        raise ValueError("A window may span at most one bucket of time")
    time_micros = col("at")
    rows = rows.withColumn("at", to_micros())
    buckets = sequence(
        slot(time_micros - look_ahead, BUCKET_MICROS),
        slot(time_micros + look_back, BUCKET_MICROS),
        lit(BUCKET_MICROS),
    )
    return rows.withColumn("bucket", explode(buckets)).withColumn(
        "own", col("bucket") == slot(time_micros, BUCKET_MICROS)
    )


def bucket_window() -> WindowSpec:
    """Return a window partitioned by station and bucket, ordered by time."""
    return Window.partitionBy("station_id", "bucket").orderBy("at")


def assign_run_numbers(
    rows: DataFrame,
    key: Sequence[str],
    order_by: str,
    continues_run: Callable[[Callable[[str], Column]], Column],
) -> DataFrame:
    """Add `run_no`, incrementing it whenever a row does not continue the previous row's run (gaps and islands).

    `continues_run` receives a lag function that returns a column's value in the previous row.
    """
    window = Window.partitionBy(*key).orderBy(order_by)
    run_start_flag = when(
        continues_run(lambda name: F.lag(name).over(window)), 0
    ).otherwise(1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("run_no", run_start_flag).withColumn(
        "run_no", F.sum("run_no").over(cumulative_window)
    )


def assign_day_run_numbers(days: DataFrame) -> DataFrame:
    """Number each station's runs of consecutive calendar days."""
    return assign_run_numbers(
        days,
        ["station_id"],
        "data_local",
        lambda lag: datediff("data_local", lag("data_local")) == 1,
    )


def earliest_peak(value_column: str, *order_by: str) -> Column:
    """Build an argmax aggregate: a struct of the negated maximum and its `order_by` fields, taking the lowest on ties."""
    return F.min(when(isnotnull(value_column), struct(-col(value_column), *order_by)))


def compute_daily_means(silver: DataFrame) -> DataFrame:
    """Compute mean air temperature (`day_mean`) across all files for each station and day with enough readings."""
    return (
        silver.filter(is_finite(AIR_TEMP))
        .groupBy("station_id", local_date())
        .agg(avg(AIR_TEMP).alias("day_mean"), count("*").alias("readings"))
        .filter(col("readings") >= MIN_READINGS_PER_DAY)
        .drop("readings")
    )


def compute_daily_highs(silver: DataFrame) -> DataFrame:
    """Compute the maximum finite air temperature (`high`) per station and day across all files."""
    return (
        silver.filter(is_finite(AIR_TEMP_MAX))
        .groupBy("station_id", local_date())
        .agg(F.max(AIR_TEMP_MAX).alias("high"))
    )


def compute_daily_rain(silver: DataFrame) -> DataFrame:
    """Compute the exact `rain` total and `readings` count per station and day, after deduplicating timestamps."""
    return (
        get_finite_series(silver, RAIN)
        .groupBy("station_id", local_date())
        .agg(exact_sum(RAIN).alias("rain"), count("*").alias("readings"))
    )
