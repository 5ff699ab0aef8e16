"""Detect faulty sensors from their readings, using technicians' inspection results as training labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    hour,
    inline_outer,
    isnotnull,
    lag,
    lit,
    month,
    stddev_pop,
    struct,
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
from tempolake.functions.numbers import finite, is_finite, is_valid_measurement
from tempolake.models.forecasts import CUTOFF
from tempolake.models.linear import clip_feature
from tempolake.operators.inspections import inspected_days
from tempolake.operators.tally import ObservedMetrics
from tempolake.sources.scratch import materialize
from tempolake.sources.tables import read_silver, read_table

_SENSOR_DAY_KEY = ["station_id", "data_local", "metric"]
_PERIOD_COLUMNS = ("period_start", "period_end")

# The first two features detect stuck sensors, the next three jitter and spikes, and the last two bias.
_FEATURE_EXPRESSIONS = {
    "spread": "stddev_pop(value / scale)",
    "repeats": "avg(int(value_step = 0))",
    "roughness": "avg(abs(departure_step))",
    "largest_step": "max(abs(departure_step))",
    "scatter": "stddev_pop(departure)",
    "bias": "avg(departure)",
    "largest_departure": "max(abs(departure))",
}


def _compute_baselines(silver: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the mean (`usual`) and smoothed standard deviation (`scale`) per sensor, calendar month and hour."""
    metric_stats = []
    for metric in metrics:
        value = when(is_valid_measurement(metric), col(metric))
        scale = stddev_pop(value) + 0.1
        metric_stats.append(
            struct(
                lit(metric).alias("metric"),
                avg(value).alias("usual"),
                scale.alias("scale"),
            )
        )
    return (
        silver.groupBy(
            "station_id",
            month("timestamp_local").alias("mes"),
            hour("timestamp_local").alias("hour"),
        )
        .agg(
            array(*metric_stats)
            .cast("array<struct<metric: string, usual: double, scale: double>>")
            .alias("figures")
        )
        .select("station_id", "mes", "hour", inline_outer("figures"))
    )


def _aggregate_inspected_readings(
    silver: DataFrame, inspection_days: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Compute the hourly mean `value` and number of `readings` for each inspected sensor day.

    Hours split by an inspection period boundary keep their original timestamps, so counts stay exact.
    """
    start_bit, end_bit = (
        when(to_micros(boundary) % HOUR != 0, hour_bit(boundary)).otherwise(0)
        for boundary in _PERIOD_COLUMNS
    )
    sensor_days = inspection_days.groupBy(*_SENSOR_DAY_KEY).agg(
        bit_or(start_bit.bitwiseOR(end_bit)).alias("cut_hours")
    )
    is_full_hour = col("cut_hours").bitwiseAND(hour_bit()) == 0
    time_bucket = when(is_full_hour, from_micros(slot(to_micros(), HOUR))).otherwise(
        col("timestamp_local")
    )
    value = coalesce(
        *(when(col("metric") == name, col(name)) for name in metrics),
        lit(None).cast("double"),
    )
    return (
        silver.select("station_id", "timestamp_local", local_date(), *metrics)
        .join(sensor_days, ["station_id", "data_local"])
        .withColumn("value", value)
        .filter(is_finite("value"))
        .groupBy(*_SENSOR_DAY_KEY, time_bucket.alias("timestamp_local"))
        .agg(avg("value").alias("value"), count("*").alias("readings"))
    )


def build_inspection_features(
    silver: DataFrame, inspections: DataFrame, min_readings: int = 6
) -> DataFrame:
    """Build one row of fault detection features per inspection with at least `min_readings` readings."""
    observation = ObservedMetrics(metrics=collect_set("metric"))
    inspection_days = materialize(
        observation.on(inspected_days(inspections, silver)), "inspected-days"
    )
    metrics = sorted(observation.get("metrics", []))
    readings = (
        _aggregate_inspected_readings(silver, inspection_days, metrics)
        .withColumns({"mes": month("timestamp_local"), "hour": hour("timestamp_local")})
        .join(
            _compute_baselines(silver, metrics), ["station_id", "metric", "mes", "hour"]
        )
        .withColumn("departure", expr("(value - usual) / scale"))
    )
    time_window = Window.partitionBy("inspection_id", "data_local").orderBy(
        "timestamp_local"
    )
    return (
        readings.join(inspection_days, _SENSOR_DAY_KEY)
        .filter("timestamp_local >= period_start AND timestamp_local < period_end")
        .withColumns(
            {
                f"{name}_step": col(name) - lag(name).over(time_window)
                for name in ("value", "departure")
            }
        )
        .groupBy(
            "inspection_id",
            "station_id",
            "metric",
            "metric_no",
            "faulty",
            "period_start",
        )
        .agg(
            F.sum("readings").alias("readings"),
            *(expr(sql).alias(name) for name, sql in _FEATURE_EXPRESSIONS.items()),
        )
        .filter(col("readings") >= min_readings)
    )


def score_faults(
    silver: DataFrame, inspections: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a random forest `fault_score` for inspections that are unlabeled or start on or after `cutoff`.

    If the training set doesn't contain both classes, no model is fitted and all scores are equal.
    """
    is_training = isnotnull("faulty") & (col("period_start").cast("date") < cutoff)
    observation = ObservedMetrics(
        verdicts=count_if(is_training), faults=count_if(is_training & col("faulty"))
    )
    examples = materialize(
        observation.on(build_inspection_features(silver, inspections)), "fault-cases"
    )
    features = array(
        col("metric_no").cast("double"),
        *(clip_feature(finite(name), 100.0) for name in _FEATURE_EXPRESSIONS),
    )
    examples = examples.withColumns(
        {"features": array_to_vector(features), "label": col("faulty").cast("double")}
    )

    training_count = observation.get("verdicts", 0)
    fault_count = observation.get("faults", 0)
    if fault_count in (0, training_count):
        scored = examples.withColumn(
            "fault_score", lit((fault_count + 1) / (training_count + 2))
        )
    else:
        # With 0/1 labels, the regressor's prediction estimates the probability of a fault.
        forest = RandomForestRegressor(
            numTrees=40, maxDepth=5, minInstancesPerNode=3, seed=1
        )
        scored = forest.fit(examples.filter(is_training)).transform(examples)
        scored = scored.withColumn("fault_score", clip_feature(col("prediction"), 1.0))
    held_out = scored.filter(~is_training)
    return held_out.select(
        "inspection_id", "station_id", "metric", "readings", "faulty", "fault_score"
    )


def sensor_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled inspections before the cutoff, then score the later and unlabeled inspections."""
    return score_faults(
        read_silver(spark, data_dir), read_table(spark, data_dir, "sensor_inspections")
    )
