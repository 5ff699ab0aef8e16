"""The audits as DuckDB SQL, which the tests compare them with."""

from __future__ import annotations

from tempolake.operators.sql import (
    LOCAL_DATE,
    TOWN_LABEL,
    format_per_metric,
    null_if_out_of_range,
    unpivot_metrics,
    nan_to_null,
    parse_number,
)
from tempolake.plans.sql import BRONZE_TO_SILVER, validated_rows_sql
from tempolake.schema import RADIATION, RAIN, WIND_SPEED

_VALIDATED_ROWS = f"""(
    SELECT *, min(source_line) OVER reading AS first_line, row_number() OVER (reading ORDER BY source_line) AS turn
    FROM ({validated_rows_sql("bronze_readings")}) WINDOW reading AS (PARTITION BY source_file, utc, defect))"""

_CELLS = f"""(
    SELECT partition_year, metric, cell, coalesce(replace(cell, ' ', ''), '') = '' AS is_empty,
        {parse_number("cell")} AS number
    FROM {unpivot_metrics("bronze_readings")})"""

SILVER_DROP_COUNTS = f"""
    SELECT source_file, count(*) AS rows_in, count(*) FILTER (defect = 'bad_time') AS bad_time,
        count(*) FILTER (defect = 'no_measurement') AS no_measurement,
        count(*) FILTER (defect IS NULL AND turn > 1) AS duplicates,
        count(*) FILTER (defect IS NULL AND turn = 1) AS rows_out
    FROM {_VALIDATED_ROWS} GROUP BY ALL"""

REJECTED_ROW_QUARANTINE = f"""
    SELECT source_file, source_line, coalesce(defect, 'duplicate') AS reason, count(*) AS copies,
        if(defect IS NULL, first_line, NULL) AS kept_line, data_utc, hora_utc
    FROM {_VALIDATED_ROWS} WHERE defect IS NOT NULL OR turn > 1 GROUP BY ALL"""

DUPLICATE_CONFLICTS = f"""
    WITH sound AS MATERIALIZED (FROM {_VALIDATED_ROWS} WHERE defect IS NULL), cells AS (FROM {unpivot_metrics("sound")})
    SELECT source_file, timestamp_local, metric, kept.source_line AS kept_line, kept.cell AS kept_value,
        count(DISTINCT later.source_line) AS conflicting_lines,
        arg_max(later.cell, later.source_line) AS discarded_value
    FROM cells kept JOIN cells later USING (source_file, timestamp_local, metric)
    WHERE kept.turn = 1 AND later.source_line > kept.source_line
        AND later.cell IS NOT NULL AND later.cell IS DISTINCT FROM kept.cell
    GROUP BY ALL"""

_UNEQUAL_CELLS = format_per_metric(
    f"if({nan_to_null('fresh.{0}')} IS DISTINCT FROM {nan_to_null('kept.{0}')}, 1, 0)",
    " + ",
)

LAYER_RECONCILIATION = f"""
    WITH pairs AS (
        SELECT source_file, timestamp_local, fresh.station_id IS NULL AS lacks_expected,
            kept.station_id IS NULL AS lacks_stored, if(lacks_expected OR lacks_stored, NULL, {_UNEQUAL_CELLS}) AS cells
        FROM ({BRONZE_TO_SILVER}) fresh FULL JOIN silver_readings kept USING (source_file, timestamp_local))
    SELECT source_file, count(*) FILTER (lacks_stored) AS only_expected,
        count(*) FILTER (lacks_expected) AS only_stored,
        count(*) FILTER (cells = 0) AS equal_rows, count(*) FILTER (cells > 0) AS differing_rows,
        CAST(coalesce(sum(cells), 0) AS BIGINT) AS differing_cells,
        min(timestamp_local) FILTER (cells IS DISTINCT FROM 0) AS first_difference
    FROM pairs GROUP BY ALL"""

METRIC_CELL_PROFILE = f"""
    WITH checked AS (SELECT *, {null_if_out_of_range("metric", "number")} AS valid FROM {_CELLS})
    SELECT partition_year, metric, count(*) FILTER (is_empty) AS empty_cells,
        count(*) FILTER (NOT is_empty AND number IS NULL) AS unparsable, count(number) - count(valid) AS out_of_range,
        count(valid) AS usable, count(*) FILTER (valid = -9999) AS sentinels,
        min(valid) FILTER (isfinite(valid) AND valid <> -9999) AS lowest,
        max(valid) FILTER (isfinite(valid) AND valid <> -9999) AS highest
    FROM checked GROUP BY ALL"""

FREQUENT_BAD_CELLS = f"""
    SELECT cell AS cell_text, count(*) AS estimated_count, CAST(sum(count(*)) OVER () AS BIGINT) AS bad_cells
    FROM {_CELLS} WHERE NOT is_empty AND number IS NULL GROUP BY cell QUALIFY estimated_count >= 0.0075 * bad_cells"""

MUNICIPALITY_LABEL_VARIANTS = f"""
    WITH labels AS (
        SELECT {TOWN_LABEL} AS label, count(DISTINCT municipio) AS spellings, count(*) AS readings,
            count(DISTINCT station_id) AS stations
        FROM silver_readings WHERE municipio IS NOT NULL GROUP BY ALL),
    folding AS (SELECT *, trim(regexp_replace(strip_accents(label), '_+', '_', 'g'), '_') AS folded FROM labels)
    SELECT label, folded,
        first_value(label) OVER (PARTITION BY folded ORDER BY readings DESC, label) AS preferred_label,
        spellings, readings, stations
    FROM folding"""

DELIVERY_LATENCY = f"""
    WITH lags AS (
        SELECT station_id, archive_year, floor((epoch_us(ingested_at) - epoch_us(utc)) / 3.6e9) AS hours_late
        FROM ({validated_rows_sql("(SELECT *, partition_year AS archive_year FROM bronze_readings)")}) WHERE utc IS NOT NULL)
    SELECT station_id, archive_year AS partition_year, count(*) AS readings, median(hours_late) AS median_hours,
        quantile_cont(hours_late, 0.95) AS p95_hours, max(hours_late) AS worst_hours
    FROM lags GROUP BY ALL"""

GOLD_DAY_COVERAGE = f"""
    WITH days AS (
        SELECT {LOCAL_DATE} AS data_local, {TOWN_LABEL} AS municipio, count(DISTINCT station_id) AS stations,
            count(DISTINCT station_id) FILTER (NOT isnan({RAIN})) AS gauges, count(*) AS readings,
            CAST(count(DISTINCT hour(timestamp_local)) AS INTEGER) AS "hours",
            count(*) FILTER ({RADIATION} = -9999) + count(*) FILTER ({WIND_SPEED} = -9999) AS sentinels,
            count(*) FILTER (NOT isnan({RAIN}))
                - count(DISTINCT (station_id, timestamp_local)) FILTER (NOT isnan({RAIN})) AS doubled_rain_values,
            count(*) FILTER (NOT isnan({RADIATION})) AS radiation_values
        FROM silver_readings WHERE municipio IS NOT NULL GROUP BY 1, 2)
    SELECT *, CASE WHEN sentinels > 0 THEN 'sentinel_in_figures' WHEN "hours" < 18 THEN 'partial_day'
        WHEN gauges = 0 THEN 'rain_not_measured' WHEN gauges > 1 THEN 'rain_of_several_gauges'
        WHEN doubled_rain_values > 0 THEN 'rain_counted_twice'
        WHEN radiation_values = 0 THEN 'radiation_not_measured' END AS caveat
    FROM days"""
