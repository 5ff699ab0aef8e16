"""Impute missing daytime solar radiation from the other sensors, since the gold layer sums gaps as zero."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, sin, when

from tempolake.functions.numbers import finite, is_finite
from tempolake.models.forecasts import CUTOFF
from tempolake.models.linear import fit_linear, clip_feature
from tempolake.schema import (
    AIR_TEMP,
    AIR_TEMP_MAX,
    AIR_TEMP_MIN,
    DEW_POINT,
    HUMIDITY,
    RADIATION,
    RAIN,
    SILVER_KEY,
)
from tempolake.sources.tables import read_silver

DAYTIME_HOURS = range(8, 17)

# Upper bound on hourly solar radiation per square metre; exceeds even the top-of-atmosphere value.
_MAX_RADIATION_KJ = 6000.0


def _build_features() -> dict[str, Column]:
    """Build one-hot hour features and cloud cover proxies weighted by approximate solar elevation."""
    hour = F.hour("timestamp_local")
    solar_weight = sin((hour - 6) * (math.pi / 12))
    cloud_proxies = {
        "dampness": clip_feature(finite(HUMIDITY) - 65, 65.0),
        "warmth": clip_feature(finite(AIR_TEMP) - 27, 15.0),
        "dew_gap": clip_feature(finite(AIR_TEMP) - finite(DEW_POINT) - 7, 15.0),
        "hourly_range": clip_feature(
            finite(AIR_TEMP_MAX) - finite(AIR_TEMP_MIN) - 1, 3.0
        ),
        "raining": clip_feature(finite(RAIN) > 0, 1.0),
    }
    hour_indicators = {
        f"at_{value}": (hour == value).cast("double") for value in DAYTIME_HOURS[1:]
    }
    return hour_indicators | {
        name: solar_weight * proxy for name, proxy in cloud_proxies.items()
    }


def estimate_radiation(silver: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Estimate radiation for daytime rows with no valid reading and, for validation, all from `cutoff` onwards."""
    features = _build_features()
    observed = when(is_finite(RADIATION) & (col(RADIATION) >= 0), col(RADIATION))
    daytime_rows = silver.filter(
        F.hour("timestamp_local").between(DAYTIME_HOURS[0], DAYTIME_HOURS[-1])
    )
    daytime_rows = daytime_rows.withColumns({"observed": observed, **features})
    is_training = (col("timestamp_local").cast("date") < cutoff) & isnotnull("observed")
    prediction = fit_linear(
        daytime_rows.filter(is_training),
        list(features),
        clip_feature(col("observed"), _MAX_RADIATION_KJ),
    )
    return daytime_rows.filter(~is_training).select(
        *SILVER_KEY,
        "station_id",
        "observed",
        greatest(prediction, lit(0.0)).alias("estimated"),
    )


def radiation_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model daytime radiation from the other sensors and return estimates for missing and held-out readings."""
    return estimate_radiation(read_silver(spark, data_dir))
