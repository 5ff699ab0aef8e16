"""Next-day station forecasts, trained on days before a cutoff and generated from the cutoff onward.

All features are available by the end of the day before the forecast date.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    expr,
    lead,
    log1p,
    stddev_pop,
    unix_date,
    when,
)

from tempolake.functions.clock import local_date
from tempolake.functions.exact import exact_sum
from tempolake.functions.numbers import finite, is_valid_measurement
from tempolake.models.linear import fit_linear, fit_logistic, clip_feature
from tempolake.operators.series import MIN_READINGS_PER_DAY, deduplicate_by_latest_file
from tempolake.schema import AIR_TEMP, AIR_TEMP_MAX, HUMIDITY, PRESSURE, RAIN
from tempolake.sources.scratch import materialize
from tempolake.sources.tables import read_silver

CUTOFF = date(2025, 1, 1)

_CONDITION_METRICS = {"air": AIR_TEMP, "humidity": HUMIDITY, "pressure": PRESSURE}
_IS_EVENING = "hour(timestamp_local) >= 21"


def _aggregate_complete_days(
    silver: DataFrame, target: str, **aggregations: Column
) -> DataFrame:
    """Compute `aggregations` and daily and evening mean conditions for station days with enough `target` values."""
    valid_measurements = {
        name: when(is_valid_measurement(metric), col(metric))
        for name, metric in _CONDITION_METRICS.items()
    }
    return (
        deduplicate_by_latest_file(silver, target, *_CONDITION_METRICS.values())
        .withColumns({target: finite(target), **valid_measurements})
        .groupBy("station_id", local_date())
        .agg(
            count(target).alias("readings"),
            stddev_pop("air").alias("air_swing"),
            *(aggregation.alias(name) for name, aggregation in aggregations.items()),
            *(expr(f"avg({name}) AS {name}") for name in _CONDITION_METRICS),
            *(
                expr(f"avg({name}) FILTER (WHERE {_IS_EVENING}) AS evening_{name}")
                for name in _CONDITION_METRICS
            ),
        )
        .filter(col("readings") >= MIN_READINGS_PER_DAY)
        .withColumn("day_no", unix_date("data_local"))
    )


def _rolling_mean(column: Column | str, days: int) -> Column:
    return avg(column).over(
        Window.partitionBy("station_id").orderBy("day_no").rangeBetween(1 - days, 0)
    )


def _build_deviation_features() -> dict[str, Column]:
    """Build features for the deviation of daily conditions from the station's 14-day rolling mean."""
    names = [
        "air_swing",
        *_CONDITION_METRICS,
        *(f"evening_{name}" for name in _CONDITION_METRICS),
    ]
    return {f"{name}_departure": col(name) - _rolling_mean(name, 14) for name in names}


def _build_examples(
    daily_stats: DataFrame, target: str, features: Mapping[str, Column]
) -> DataFrame:
    """Pair each day's `actual` target with the `previous` day's value and features, where both days are available."""
    station_window = Window.partitionBy("station_id").orderBy("day_no")
    examples = daily_stats.select(
        "station_id",
        date_add("data_local", 1).alias("data_local"),
        col(target).alias("previous"),
        when(
            lead("day_no").over(station_window) == col("day_no") + 1,
            lead(target).over(station_window),
        ).alias("actual"),
        *(
            clip_feature(feature, 30.0).alias(name)
            for name, feature in features.items()
        ),
    )
    return materialize(examples.filter("actual IS NOT NULL"), "forecast-cases")


def forecast_highs(silver: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Forecast daily highs from `cutoff` onward as the previous day's high plus a linear model's predicted change."""
    features = _build_deviation_features() | {
        f"above_{days}d": col("high") - _rolling_mean("high", days)
        for days in (2, 4, 10, 30)
    }
    examples = _build_examples(
        _aggregate_complete_days(silver, AIR_TEMP_MAX, high=F.max(AIR_TEMP_MAX)),
        "high",
        features,
    )
    is_training = col("data_local") < cutoff
    predicted_change = fit_linear(
        examples.filter(is_training),
        list(features),
        clip_feature(expr("actual - previous"), 30.0),
    )
    return examples.filter(~is_training).select(
        "station_id",
        "data_local",
        col("previous").alias("previous_high"),
        col("actual").alias("actual_high"),
        (col("previous") + predicted_change).alias("predicted_high"),
    )


def forecast_rain(silver: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Forecast the daily probability of at least 1 mm of rain from `cutoff` onward, using logistic regression."""
    daily_stats = _aggregate_complete_days(
        silver,
        RAIN,
        rain=exact_sum(RAIN),
        evening_rain=expr(f"sum({RAIN}) FILTER (WHERE {_IS_EVENING})"),
    )
    was_wet = col("wet").cast("int")
    features = _build_deviation_features() | {
        "was_wet": was_wet,
        "depth": log1p("rain"),
        "evening_depth": log1p("evening_rain"),
        "dampness": col("humidity") - 75,
        **{f"wet_share_{days}d": _rolling_mean(was_wet, days) for days in (3, 30)},
    }
    examples = _build_examples(
        daily_stats.withColumn("wet", expr("rain >= 1")), "wet", features
    )
    is_training = col("data_local") < cutoff
    return examples.filter(~is_training).select(
        "station_id",
        "data_local",
        col("previous").alias("previous_wet"),
        col("actual").alias("wet"),
        fit_logistic(examples.filter(is_training), list(features), col("actual")).alias(
            "probability"
        ),
    )


def next_day_max_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-day maximum temperature model and return forecasts for the held-out station days."""
    return forecast_highs(read_silver(spark, data_dir))


def rain_tomorrow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-day rain (at least 1 mm) model and return probabilities for the held-out station days."""
    return forecast_rain(read_silver(spark, data_dir))
