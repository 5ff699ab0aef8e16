"""Sensor faults that range rules can't catch: stuck values, spikes and faults reported by inspections."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tempolake.functions.clock import HOUR, from_micros, local_date
from tempolake.functions.exact import as_decimal
from tempolake.functions.numbers import is_finite
from tempolake.operators.inspections import inspected_days
from tempolake.operators.series import (
    bucket_window,
    deduplicate_into_buckets,
    assign_run_numbers,
)
from tempolake.schema import AIR_TEMP, HUMIDITY, METRICS, PRESSURE, WIND_SPEED
from tempolake.sources.scratch import materialize
from tempolake.sources.tables import read_silver, read_table

MONITORED_METRICS = (AIR_TEMP, HUMIDITY, PRESSURE, WIND_SPEED)


def _find_runs_within_buckets(rows: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Find constant-value runs per metric and bucket. `opens` and `closes` flag runs at the bucket boundaries.

    A running maximum forward-fills the run start: the latest row that doesn't repeat its predecessor.
    Each run is then represented by its last row. All metrics share a single sort.
    """
    window = bucket_window()
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current_row = struct("at", *metrics)
    window_columns = {
        "row_no": row_number(),
        "before": lag(current_row),
        "after": lead(current_row),
    }

    def is_run_boundary(neighbor: str, metric: str) -> Column:
        return expr(
            f"(abs(at - {neighbor}.at) <= {HOUR} AND {metric} = {neighbor}.{metric}) IS NOT TRUE"
        )

    def build_run_struct(metric: str) -> Column:
        is_run_start = is_run_boundary("before", metric)
        return struct(
            lit(metric).alias("metric"),
            col(metric).alias("stuck_value"),
            F.max(when(is_run_start, col("at"))).over(running_window).alias("first_at"),
            F.max(when(is_run_start, col("row_no")))
            .over(running_window)
            .alias("first_row"),
            is_run_boundary("after", metric).alias("ends_here"),
        )

    return (
        rows.withColumns(
            {name: column.over(window) for name, column in window_columns.items()}
        )
        .withColumn("runs", array(*map(build_run_struct, metrics)))
        .selectExpr(
            "station_id",
            "row_no",
            "at AS last_at",
            "after IS NULL AS closes",
            "inline_outer(runs)",
        )
        .filter(col("ends_here") & is_finite("stuck_value"))
        .withColumns(
            {"readings": expr("row_no - first_row + 1"), "opens": expr("first_row = 1")}
        )
    )


def _continues_across_buckets(previous: Callable[[str], Column]) -> Column:
    is_adjacent = (
        col("opens")
        & previous("closes")
        & (col("first_at") - previous("last_at") <= HOUR)
    )
    return is_adjacent & (col("stuck_value") == previous("stuck_value"))


def find_stuck_runs(
    silver: DataFrame,
    metrics: Sequence[str] = MONITORED_METRICS,
    min_run_length: int = 6,
) -> DataFrame:
    """Find runs in which a sensor repeats the same finite value on consecutive rows at most an hour apart.

    Only runs at a bucket boundary are sorted per station and merged across buckets.
    Interior runs get a unique `inner_at`, which puts each in its own group.
    """
    segments_df = (
        _find_runs_within_buckets(deduplicate_into_buckets(silver, *metrics), metrics)
        .filter(f"opens OR closes OR readings >= {min_run_length:d}")
        .withColumn("inner_at", expr("if(opens OR closes, NULL, first_at)"))
    )
    key_columns = ["station_id", "metric", "inner_at"]
    return (
        assign_run_numbers(
            segments_df, key_columns, "first_at", _continues_across_buckets
        )
        .groupBy(*key_columns, "run_no")
        .agg(
            from_micros(F.min("first_at")).alias("start_time"),
            from_micros(F.max("last_at")).alias("end_time"),
            F.sum("readings").alias("readings"),
            F.min("stuck_value").alias("stuck_value"),
        )
        .filter(col("readings") >= min_run_length)
        .drop("inner_at", "run_no")
    )


def _find_spike_candidates(
    silver: DataFrame, radius_hours: int, threshold_degrees: float
) -> DataFrame:
    """Find readings about `threshold_degrees` or more from the rolling median, with its `lower` and `upper` middle values."""
    radius_micros = radius_hours * HOUR
    series_df = deduplicate_into_buckets(
        silver, AIR_TEMP, look_back=radius_micros, look_ahead=radius_micros
    ).filter(is_finite(AIR_TEMP))
    return (
        series_df.withColumn(
            "nearby",
            sort_array(
                collect_list(AIR_TEMP).over(
                    bucket_window().rangeBetween(-radius_micros, radius_micros)
                )
            ),
        )
        .filter("own")
        .selectExpr(
            "station_id",
            "at",
            f"{AIR_TEMP} AS temperature",
            "get(nearby, shiftright(size(nearby) - 1, 1)) AS lower",
            "get(nearby, shiftright(size(nearby), 1)) AS upper",
            "bigint(size(nearby)) AS nearby_values",
        )
        .filter(
            expr("abs(temperature - (lower + upper) / 2)") > threshold_degrees - 1e-6
        )
    )


def find_spikes(
    silver: DataFrame,
    radius_hours: int = 3,
    threshold_degrees: int = 5,
    min_values: int = 5,
) -> DataFrame:
    """Find air temperatures more than `threshold_degrees` from the rolling median over +/- `radius_hours`.

    Candidates are prefiltered using doubles; the few that remain are checked with exact decimals.
    """
    value, lower, upper = (
        as_decimal(col(name)) for name in ("temperature", "lower", "upper")
    )
    return (
        _find_spike_candidates(silver, radius_hours, threshold_degrees)
        .filter(
            (col("nearby_values") >= min_values)
            & (F.abs(value - (lower + upper) / 2) > threshold_degrees)
        )
        .select(
            "station_id",
            from_micros(col("at")).alias("timestamp_local"),
            "temperature",
            expr("(lower + upper) / 2 AS nearby_median"),
            "nearby_values",
        )
    )


def _merge_faulty_periods_by_day(
    silver: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Merge each metric's overlapping faulty intervals and collect them into `periods` per station and day."""
    key_columns = ["station_id", "data_local", "metric_no"]
    running_max_end = F.max("period_end").over(
        Window.partitionBy(*key_columns).orderBy("period_start")
    )
    intervals_df = (
        inspected_days(inspections.filter("faulty"), silver)
        .withColumn(
            "period_start",
            expr("greatest(period_start, CAST(data_local AS TIMESTAMP_NTZ))"),
        )
        .groupBy(*key_columns, "period_start")
        .agg(F.max("period_end").alias("period_end"))
        .repartition("station_id", "data_local")
        .withColumn("reached", running_max_end)
    )
    return (
        assign_run_numbers(
            intervals_df,
            key_columns,
            "period_start",
            lambda previous: col("period_start") <= previous("reached"),
        )
        .groupBy(*key_columns, "run_no")
        .agg(F.min("period_start").alias("since"), F.max("period_end").alias("until"))
        .groupBy("station_id", "data_local")
        .agg(collect_list(struct("metric_no", "since", "until")).alias("periods"))
    )


def mask_faults(silver: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return all silver rows, with values in faulty periods set to null and counted in `masked_cells`.

    Periods are collected into one array per station and day, so the join never fans out.
    """
    periods_df = materialize(
        _merge_faulty_periods_by_day(silver, inspections), "faulty-periods"
    )
    fault_bitmask = expr(
        """aggregate(periods, 0, (bits, period) -> bits | if(
            timestamp_local >= period.since AND timestamp_local < period.until, shiftleft(1, period.metric_no), 0))"""
    )
    fault_conditions = {
        metric: f"(covered & {1 << index}) <> 0" for index, metric in enumerate(METRICS)
    }
    masked_columns = {
        metric: f"if({condition}, NULL, {metric}) AS {metric}"
        for metric, condition in fault_conditions.items()
    }
    masked_count = " + ".join(
        f"if({condition} AND {metric} IS NOT NULL, 1, 0)"
        for metric, condition in fault_conditions.items()
    )
    return (
        silver.select("*", local_date())
        .join(periods_df, ["station_id", "data_local"], "left")
        .withColumn("covered", fault_bitmask)
        .selectExpr(
            *(masked_columns.get(name, name) for name in silver.columns),
            f"{masked_count} AS masked_cells",
        )
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature, humidity, pressure and wind sensors that report the same value six or more times in a row."""
    return find_stuck_runs(read_silver(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag air temperatures that are within the allowed range but far from the rolling median."""
    return find_spikes(read_silver(spark, data_dir))


def mask_faulty_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set sensor values to null during periods that an inspection marked as faulty."""
    return mask_faults(
        read_silver(spark, data_dir), read_table(spark, data_dir, "sensor_inspections")
    )
