"""DuckDB SQL fragments for the shared rules.

Each package's `sql` module provides simple reference implementations of its queries, not tuned for scale.
Tests compare the Spark results against them; production jobs never run them.
"""

from __future__ import annotations

from tempolake.schema import AIR_TEMP, AIR_TEMP_MAX, HUMIDITY, METRICS, RAIN

METRIC_COLUMNS = ", ".join(METRICS)
METRIC_NAMES = ", ".join(f"'{metric}'" for metric in METRICS)
TOWN_LABEL = "upper(replace(municipio, ' ', '_'))"
LOCAL_DATE = "CAST(timestamp_local AS DATE)"


def format_per_metric(template: str, separator: str = ", ") -> str:
    """Format `template` with each metric name as `{0}` and join the results with `separator`."""
    return separator.join(template.format(metric) for metric in METRICS)


def finite_or_null(value: str) -> str:
    return f"if(isfinite({value}), {value}, NULL)"


def nan_to_null(value: str) -> str:
    return f"if(isnan({value}), NULL, {value})"


def to_exact_decimal(value: str) -> str:
    """Build SQL that casts a finite double to a decimal via its string representation."""
    return f"CAST(CAST({finite_or_null(value)} AS VARCHAR) AS DECIMAL(28, 10))"


def unpivot_metrics(table: str, metrics: tuple[str, ...] = METRICS) -> str:
    """Build a subquery that unpivots metric columns into `metric` (name) and `cell` (value)."""
    selects = (
        f"SELECT *, '{name}' AS metric, {name} AS cell FROM {table}" for name in metrics
    )
    return f"({' UNION ALL '.join(selects)})"


def parse_number(raw_value: str) -> str:
    pattern = r"(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*"
    normalized = f"replace({raw_value}, ',', '.')"
    return f"if(regexp_full_match({normalized}, '{pattern}'), TRY_CAST({normalized} AS DOUBLE), NULL)"


def null_if_out_of_range(metric: str, value: str) -> str:
    """Build SQL that replaces NaN and out-of-range values with null. `metric` is a SQL expression for the metric name."""
    return f"""CASE WHEN isnan({value}) THEN NULL
        WHEN {metric} = '{HUMIDITY}' AND {value} NOT BETWEEN 0 AND 100 THEN NULL
        WHEN {metric} = '{RAIN}' AND {value} < 0 THEN NULL
        WHEN contains({metric}, 'temperatura') AND {value} NOT BETWEEN -20 AND 50 THEN NULL
        ELSE {value} END"""


def great_circle_m(left: str, right: str) -> str:
    """Build SQL for the haversine distance in metres between two table aliases with `latitude` and `longitude`."""
    return f"""2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2))))"""


LATEST_FILE_ROWS = """(SELECT * FROM silver_readings
    QUALIFY source_file = max(source_file) OVER (PARTITION BY station_id, timestamp_local))"""

DAILY_MEANS = f"""(SELECT station_id, {LOCAL_DATE} AS data_local, avg({AIR_TEMP}) AS day_mean
    FROM silver_readings WHERE isfinite({AIR_TEMP}) GROUP BY ALL HAVING count(*) >= 18)"""

DAILY_HIGHS = f"""(SELECT station_id, {LOCAL_DATE} AS data_local, max({AIR_TEMP_MAX}) AS high
    FROM silver_readings WHERE isfinite({AIR_TEMP_MAX}) GROUP BY ALL)"""

DAILY_RAIN = f"""(SELECT station_id, {LOCAL_DATE} AS data_local, sum({to_exact_decimal(RAIN)}) AS rain, count(*) AS readings
    FROM {LATEST_FILE_ROWS} WHERE isfinite({RAIN}) GROUP BY ALL)"""

GEOLOCATED_STATIONS = """(SELECT * FROM stations
    WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180)"""
