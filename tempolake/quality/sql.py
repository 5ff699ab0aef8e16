"""DuckDB reference queries that the tests use to verify the data quality checks and repairs."""

from __future__ import annotations

from tempolake import schema
from tempolake.operators.sql import (
    LATEST_FILE_ROWS,
    format_per_metric,
    to_exact_decimal,
    unpivot_metrics,
    nan_to_null,
)
from tempolake.schema import AIR_TEMP, HUMIDITY, PRESSURE, RAIN, WIND_SPEED

CROSS_FILE_DEDUP = f"""
    SELECT station_id, timestamp_local, {format_per_metric("arg_max({0}, source_file) FILTER (NOT isnan({0})) AS {0}")},
        count(*) AS files, {format_per_metric("if(count(DISTINCT {0}) FILTER (NOT isnan({0})) > 1, 1, 0)", " + ")}
            AS conflicts
    FROM silver_readings GROUP BY station_id, timestamp_local"""

STATION_MONTH_COMPLETENESS = f"""
    WITH clock AS (
        SELECT *, date_trunc('hour', timestamp_local) AS clock_hour,
            CAST(date_trunc('month', timestamp_local) AS DATE) AS month_start
        FROM silver_readings),
    calendar AS (
        SELECT station_id,
            CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
        FROM clock GROUP BY station_id)
    SELECT station_id, month_start, CAST(24 * day(last_day(month_start)) AS INTEGER) AS expected_hours,
        count(DISTINCT clock_hour) AS present_hours,
        count(DISTINCT clock_hour) FILTER (isfinite({AIR_TEMP})) AS temperature_hours,
        count(DISTINCT clock_hour) FILTER (isfinite({RAIN})) AS rain_hours,
        present_hours / expected_hours AS completeness
    FROM calendar LEFT JOIN clock USING (station_id, month_start) GROUP BY station_id, month_start"""

STATION_OUTAGES = """
    WITH steps AS (
        SELECT station_id, lag(timestamp_local) OVER (PARTITION BY station_id ORDER BY timestamp_local) AS last_seen,
            timestamp_local AS next_seen
        FROM silver_readings)
    SELECT *, epoch(next_seen - last_seen) / 3600 AS gap_hours FROM steps WHERE gap_hours > 3"""

TEMPERATURE_GAP_FILL = f"""
    WITH observed AS (
        SELECT station_id, timestamp_local, {AIR_TEMP} AS temperature, lead({AIR_TEMP}) OVER series AS next_temperature,
            epoch(lead(timestamp_local) OVER series - timestamp_local) / 3600 AS gap
        FROM {LATEST_FILE_ROWS} WHERE isfinite({AIR_TEMP}) AND timestamp_local = date_trunc('hour', timestamp_local)
        WINDOW series AS (PARTITION BY station_id ORDER BY timestamp_local))
    SELECT station_id, timestamp_local, temperature, false AS filled FROM observed
    UNION ALL
    SELECT station_id, timestamp_local + to_hours(step),
        temperature + (next_temperature - temperature) * step / gap, true
    FROM observed JOIN range(1, 6) steps(step) ON step < gap WHERE gap <= 6"""

STUCK_SENSOR_RUNS = f"""
    WITH kept AS {LATEST_FILE_ROWS},
    marked AS (
        SELECT station_id, metric, timestamp_local, cell, if(
            cell = lag(cell) OVER series AND timestamp_local - lag(timestamp_local) OVER series <= INTERVAL 1 HOUR,
            0, 1) AS opens
        FROM {unpivot_metrics("kept", (AIR_TEMP, HUMIDITY, PRESSURE, WIND_SPEED))}
        WINDOW series AS (PARTITION BY station_id, metric ORDER BY timestamp_local)),
    runs AS (SELECT *, sum(opens) OVER (PARTITION BY station_id, metric ORDER BY timestamp_local) AS run FROM marked)
    SELECT station_id, metric, min(timestamp_local) AS start_time, max(timestamp_local) AS end_time,
        count(*) AS readings, min(cell) AS stuck_value
    FROM runs WHERE isfinite(cell) GROUP BY station_id, metric, run HAVING count(*) >= 6"""

TEMPERATURE_SPIKES = f"""
    WITH around AS (
        SELECT station_id, timestamp_local, {AIR_TEMP} AS temperature, list_sort(list({to_exact_decimal(AIR_TEMP)}) OVER (
            PARTITION BY station_id ORDER BY timestamp_local
            RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 3 HOUR FOLLOWING)) AS nearby
        FROM {LATEST_FILE_ROWS} WHERE isfinite({AIR_TEMP})),
    middles AS (SELECT *, nearby[(len(nearby) + 1) // 2] + nearby[len(nearby) // 2 + 1] AS middle_two FROM around)
    SELECT station_id, timestamp_local, temperature, middle_two / 2 AS nearby_median, len(nearby) AS nearby_values
    FROM middles WHERE len(nearby) >= 5 AND abs(2 * {to_exact_decimal("temperature")} - middle_two) > 10"""

MASK_FAULTY_PERIODS = f"""
    WITH covered AS (
        SELECT source_file, timestamp_local, list(metric) AS masked
        FROM silver_readings JOIN sensor_inspections USING (station_id)
        WHERE faulty AND period_start <= timestamp_local AND timestamp_local < period_end GROUP BY ALL)
    SELECT * EXCLUDE (masked) REPLACE ({format_per_metric("if(list_contains(masked, '{0}'), NULL, {0}) AS {0}")}),
        {format_per_metric("if(list_contains(masked, '{0}') AND reading.{0} IS NOT NULL, 1, 0)", " + ")} AS masked_cells
    FROM silver_readings reading LEFT JOIN covered USING (source_file, timestamp_local)"""

RULE_DRIVEN_RANGE_CHECK = f"""
    SELECT station_id, rule_name, metric, count({nan_to_null("cell")}) AS checked,
        count(*) FILTER ({nan_to_null("cell")} < {nan_to_null("lowest")}) AS too_low,
        count(*) FILTER ({nan_to_null("cell")} > {nan_to_null("highest")}) AS too_high
    FROM {unpivot_metrics("silver_readings")} JOIN range_rules ON contains(metric, name_fragment) GROUP BY ALL"""

INTERNAL_CONSISTENCY_REPORT = f"""
    WITH pairs AS (
        SELECT station_id, timestamp_local,
            unnest(['low_air', 'air_high', 'dew_air', 'humidity', 'pressure', 'wind']) AS check_name,
            unnest([{schema.AIR_TEMP_MIN}, {AIR_TEMP}, {schema.DEW_POINT}, {schema.HUMIDITY_MIN}, {schema.PRESSURE_MIN}, {WIND_SPEED}])
                AS a,
            unnest([{AIR_TEMP}, {schema.AIR_TEMP_MAX}, {AIR_TEMP}, {schema.HUMIDITY_MAX}, {schema.PRESSURE_MAX}, {schema.WIND_GUST}])
                AS b
        FROM silver_readings),
    checked AS (SELECT *, isfinite(a) AND isfinite(b) AND a <> -9999 AND b <> -9999 AS is_tested FROM pairs)
    SELECT station_id, check_name, count(*) FILTER (is_tested) AS tested,
        count(*) FILTER (is_tested AND a > b) AS violations,
        min(timestamp_local) FILTER (is_tested AND a > b) AS first_violation
    FROM checked GROUP BY ALL"""
