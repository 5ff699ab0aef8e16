"""DuckDB reference queries over the full input tables, used by tests to verify each stream's final output."""

from __future__ import annotations

from tempolake.operators.sql import (
    TOWN_LABEL,
    METRIC_NAMES,
    format_per_metric,
    to_exact_decimal,
    unpivot_metrics,
)
from tempolake.plans.sql import BRONZE_TO_SILVER, SILVER_TO_GOLD, validated_rows_sql
from tempolake.schema import AIR_TEMP, HUMIDITY, PRESSURE, RAIN

STREAM_BRONZE_TO_SILVER = BRONZE_TO_SILVER

STREAM_SILVER_TO_GOLD = SILVER_TO_GOLD

STREAM_LATEST_CONDITIONS = f"""
    SELECT station_id, metric, max(timestamp_local) AS latest_time,
        first(cell ORDER BY timestamp_local DESC, source_file DESC) AS latest_value, count(*) AS usable_values
    FROM {unpivot_metrics("silver_readings", (AIR_TEMP, HUMIDITY, PRESSURE))} WHERE isfinite(cell) AND cell <> -9999
    GROUP BY ALL"""

STREAM_RAIN_ALERTS = f"""
    WITH readings AS (
        SELECT station_id, timestamp_local, max({RAIN}) AS rain FROM silver_readings WHERE isfinite({RAIN})
        GROUP BY ALL),
    windows AS (
        SELECT *, time_bucket(INTERVAL 6 HOUR, timestamp_local) - to_hours(unnest([0, 6, 12, 18])) AS window_start
        FROM readings)
    SELECT station_id, window_start, window_start + INTERVAL 24 HOUR AS window_end,
        sum(rain) AS rain_mm, max(rain) AS peak_mm, count(*) AS readings
    FROM windows GROUP BY ALL HAVING sum({to_exact_decimal("rain")}) >= 30"""

STREAM_HEAT_EPISODES = f"""
    WITH hot AS (
        SELECT {TOWN_LABEL} AS municipio, station_id, timestamp_local, {AIR_TEMP} AS air
        FROM silver_readings WHERE isfinite({AIR_TEMP}) AND {AIR_TEMP} >= 33 AND municipio IS NOT NULL),
    marked AS (
        SELECT *, if(timestamp_local - lag(timestamp_local) OVER (PARTITION BY municipio ORDER BY timestamp_local)
            < INTERVAL 3 HOUR, 0, 1) AS opens
        FROM hot),
    episodes AS (SELECT *, sum(opens) OVER (PARTITION BY municipio ORDER BY timestamp_local) AS episode FROM marked)
    SELECT municipio, min(timestamp_local) AS start_time, max(timestamp_local) AS end_time, count(*) AS hot_readings,
        count(DISTINCT station_id) AS stations, max(air) AS peak
    FROM episodes GROUP BY municipio, episode"""

STREAM_LATE_ROW_MONITOR = f"""
    WITH timed AS (
        SELECT station_id, ingested_at, utc, max(utc) OVER (
            PARTITION BY station_id ORDER BY epoch_us(ingested_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
        FROM ({validated_rows_sql("bronze_readings")}))
    SELECT station_id, ingested_at, newest_before, count(*) - count(utc) AS bad_time,
        count(*) FILTER (utc < newest_before - INTERVAL 24 HOUR) AS late_rows, count(utc) - late_rows AS on_time_rows
    FROM timed GROUP BY 1, 2, 3"""

STREAM_CORRECTION_MATCHES = f"""
    SELECT DISTINCT correction_id, fix.source_file, fix.timestamp_local, metric,
        reading.station_id IS NOT NULL AS "matched",
        CASE metric {format_per_metric("WHEN '{0}' THEN {0}", " ")} END AS old_value, new_value
    FROM reading_corrections fix LEFT JOIN silver_readings reading
        ON reading.source_file = fix.source_file AND reading.timestamp_local = fix.timestamp_local
        AND issued_at BETWEEN reading.timestamp_local AND reading.timestamp_local + INTERVAL 30 DAY
    WHERE change_kind = 'set' AND metric IN ({METRIC_NAMES})"""
