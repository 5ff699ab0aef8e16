"""DuckDB reference queries that the tests use to validate the climate reports."""

from __future__ import annotations

from tempolake.operators.sql import (
    LOCAL_DATE,
    DAILY_HIGHS,
    DAILY_RAIN,
    TOWN_LABEL,
    LATEST_FILE_ROWS,
    to_exact_decimal,
    finite_or_null,
)
from tempolake.plans.sql import SILVER_TO_GOLD
from tempolake.schema import (
    AIR_TEMP,
    AIR_TEMP_MAX,
    AIR_TEMP_MIN,
    WIND_GUST,
    HUMIDITY,
    PRESSURE,
    RAIN,
    WIND_DIRECTION,
    WIND_SPEED,
)

_YEAR = "CAST(year(timestamp_local) AS INTEGER)"
_MONTH = "CAST(month(timestamp_local) AS INTEGER)"
_CONSECUTIVE_DAY_GROUP = "data_local - CAST(row_number() OVER (PARTITION BY station_id ORDER BY data_local) AS INTEGER)"
_VALID_WIND_READINGS = f"""(SELECT station_id, timestamp_local, {WIND_DIRECTION} AS direction, {WIND_SPEED} AS speed
    FROM silver_readings
    WHERE direction BETWEEN 0 AND 360 AND isfinite(speed) AND speed >= 0)"""

MONTHLY_CLIMATE_SUMMARY = f"""
    SELECT municipio, ano, mes, count(*) AS "days", max(temp_maxima_diaria_c) AS high,
        first(data_local ORDER BY temp_maxima_diaria_c DESC, data_local)
            FILTER (temp_maxima_diaria_c IS NOT NULL) AS hottest_day,
        min(temp_minima_diaria_c) AS low, avg(temp_media_diaria_c) AS mean_temperature,
        avg(amplitude_termica_diaria_c) AS mean_amplitude,
        CAST(sum(precipitacao_total_diaria_mm) AS DECIMAL(14, 1)) AS rain_mm,
        count(*) FILTER (precipitacao_total_diaria_mm >= 1) AS rain_days
    FROM ({SILVER_TO_GOLD}) GROUP BY ALL"""

ROLLING_DAILY_TRENDS = f"""
    SELECT data_local, municipio, avg(temp_media_diaria_c) OVER short AS temperature_7d,
        avg(temp_media_diaria_c) OVER long AS temperature_30d,
        CAST(sum(precipitacao_total_diaria_mm) OVER short AS DECIMAL(14, 1)) AS rain_7d,
        CAST(sum(precipitacao_total_diaria_mm) OVER long AS DECIMAL(14, 1)) AS rain_30d, count(*) OVER long AS days_30d,
        CAST(sum(greatest((temp_maxima_diaria_c + temp_minima_diaria_c) * 0.5 - 10, 0))
            OVER (PARTITION BY municipio, ano ORDER BY data_local) AS DECIMAL(14, 3)) AS degree_days_to_date
    FROM ({SILVER_TO_GOLD})
    WINDOW short AS (PARTITION BY municipio ORDER BY data_local RANGE INTERVAL 6 DAY PRECEDING),
        long AS (PARTITION BY municipio ORDER BY data_local RANGE INTERVAL 29 DAY PRECEDING)"""

DAILY_TEMPERATURE_ANOMALIES = f"""
    WITH compared AS (
        SELECT data_local, municipio, temp_media_diaria_c, count(*) OVER baseline AS baseline_days,
            avg(temp_media_diaria_c) OVER baseline AS normal, stddev_samp(temp_media_diaria_c) OVER baseline AS spread
        FROM ({SILVER_TO_GOLD}) WHERE temp_media_diaria_c IS NOT NULL WINDOW baseline AS (PARTITION BY municipio, mes))
    SELECT * EXCLUDE (spread), temp_media_diaria_c - normal AS anomaly,
        if(spread > 1e-9, anomaly / spread, NULL) AS z_score
    FROM compared"""

RECORD_BREAKING_DAYS = f"""
    WITH figures AS MATERIALIZED (
        SELECT data_local, municipio, mes, unnest(['heat', 'cold', 'rain']) AS record_kind,
            unnest([1, -1, 1]) AS direction,
            unnest([temp_maxima_diaria_c, temp_minima_diaria_c, precipitacao_total_diaria_mm]) AS figure
        FROM ({SILVER_TO_GOLD}))
    SELECT today.data_local, municipio, record_kind, CAST(today.figure AS DECIMAL(12, 2)) AS new_record,
        CAST(arg_max(past.figure, direction * past.figure) AS DECIMAL(12, 2)) AS old_record,
        first(past.data_local ORDER BY direction * past.figure DESC, past.data_local) AS old_record_day
    FROM figures today JOIN figures past USING (municipio, mes, record_kind, direction)
    WHERE past.data_local < today.data_local AND past.figure IS NOT NULL
    GROUP BY ALL HAVING bool_and(direction * today.figure > direction * past.figure)"""

TEMPERATURE_PERCENTILES = f"""
    SELECT {TOWN_LABEL} AS municipio, {_MONTH} AS mes, count(*) AS readings, quantile_cont({AIR_TEMP}, 0.05) AS p05,
        quantile_cont({AIR_TEMP}, 0.5) AS p50, quantile_cont({AIR_TEMP}, 0.95) AS p95
    FROM silver_readings WHERE isfinite({AIR_TEMP}) AND municipio IS NOT NULL GROUP BY 1, 2"""

DIURNAL_CYCLE = f"""
    SELECT station_id, {_MONTH} AS mes, CAST(hour(timestamp_local) AS INTEGER) AS local_hour, count(*) AS readings,
        avg({finite_or_null(AIR_TEMP)}) AS mean_temperature, stddev_samp({finite_or_null(AIR_TEMP)}) AS temperature_sd,
        avg({finite_or_null(HUMIDITY)}) AS mean_humidity, avg(CAST({finite_or_null(RAIN)} > 0 AS INTEGER)) AS rain_share
    FROM silver_readings GROUP BY ALL"""

HEAT_WAVES = f"""
    WITH thresholds AS (
        SELECT station_id, list_sort(list(high))[(9 * count(*) + 9) // 10] AS threshold FROM {DAILY_HIGHS} GROUP BY ALL),
    hot AS (SELECT *, {_CONSECUTIVE_DAY_GROUP} AS run FROM {DAILY_HIGHS} JOIN thresholds USING (station_id) WHERE high >= threshold)
    SELECT station_id, min(data_local) AS first_day, max(data_local) AS last_day, CAST(count(*) AS INTEGER) AS "days",
        threshold, max(high) AS peak, first(data_local ORDER BY high DESC, data_local) AS peak_day
    FROM hot GROUP BY station_id, threshold, run HAVING count(*) >= 2"""

TEMPERATURE_TREND = f"""
    WITH slopes AS (
        SELECT station_id, (b.high - a.high) / (year(b.data_local) - year(a.data_local)) AS slope
        FROM {DAILY_HIGHS} a JOIN {DAILY_HIGHS} b USING (station_id)
        WHERE strftime(a.data_local, '%m-%d') = strftime(b.data_local, '%m-%d') AND a.data_local < b.data_local)
    SELECT station_id, count(*) AS pairs, count(*) FILTER (slope > 0) AS rising, count(*) FILTER (slope < 0) AS falling,
        median(slope) AS slope_per_year
    FROM slopes GROUP BY ALL"""

DAILY_PEAK_GUST = f"""
    WITH winds AS (
        SELECT {LOCAL_DATE} AS data_local, {TOWN_LABEL} AS municipio, timestamp_local, station_id,
            if({WIND_GUST} >= 0, {finite_or_null(WIND_GUST)}, NULL) AS gust, if({WIND_SPEED} >= 0, {finite_or_null(WIND_SPEED)}, NULL) AS speed
        FROM silver_readings WHERE municipio IS NOT NULL),
    peaks AS (
        SELECT data_local, municipio, gust AS peak_gust, timestamp_local AS peak_time, station_id AS peak_station_id,
            max(speed) OVER town_day AS peak_speed
        FROM winds WINDOW town_day AS (PARTITION BY data_local, municipio)
        QUALIFY row_number() OVER (town_day ORDER BY gust DESC NULLS LAST, timestamp_local, station_id) = 1)
    SELECT *, peak_gust / nullif(peak_speed, 0) AS gust_factor FROM peaks WHERE peak_gust IS NOT NULL"""

WIND_ROSE = f"""
    SELECT station_id, if(speed < 0.5, -1, CAST(floor((direction + 11.25) / 22.5) AS INTEGER) % 16) AS sector,
        CASE WHEN speed < 0.5 THEN 'calm' WHEN speed < 3 THEN 'light' WHEN speed < 6 THEN 'moderate' ELSE 'strong' END
            AS speed_class,
        count(*) AS readings, avg(speed) AS mean_speed,
        count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS "share"
    FROM {_VALID_WIND_READINGS} GROUP BY 1, 2, 3"""

DAILY_VECTOR_WIND = f"""
    WITH means AS (
        SELECT station_id, {LOCAL_DATE} AS data_local, count(*) AS readings, avg(-speed * sin(radians(direction))) AS east,
            avg(-speed * cos(radians(direction))) AS north, avg(speed) AS mean_speed
        FROM {_VALID_WIND_READINGS} GROUP BY ALL)
    SELECT * EXCLUDE (mean_speed), sqrt(east * east + north * north) AS resultant_speed,
        if(resultant_speed >= 1e-6, round(180 + degrees(atan2(east, north)), 2) % 360, NULL) AS from_degrees,
        resultant_speed / nullif(mean_speed, 0) AS steadiness
    FROM means"""

_MONTHLY_MEANS = ", ".join(
    f"avg(total) FILTER (mes = {month}) AS rain_{month:02d}" for month in range(1, 13)
)

MONTHLY_RAIN_MATRIX = f"""
    WITH gauges AS (
        SELECT {TOWN_LABEL} AS municipio, {_YEAR} AS ano, {_MONTH} AS mes, station_id, sum({RAIN}) AS total
        FROM {LATEST_FILE_ROWS} WHERE isfinite({RAIN}) AND municipio IS NOT NULL GROUP BY 1, 2, 3, 4)
    SELECT municipio, ano, count(DISTINCT station_id) AS stations, {_MONTHLY_MEANS} FROM gauges GROUP BY ALL"""

RAIN_EVENTS = f"""
    WITH wet AS (
        SELECT station_id, timestamp_local, {RAIN} AS rain, if(
            timestamp_local - lag(timestamp_local) OVER (PARTITION BY station_id ORDER BY timestamp_local)
                <= INTERVAL 6 HOUR, 0, 1) AS opens
        FROM {LATEST_FILE_ROWS} WHERE isfinite({RAIN}) AND {RAIN} > 0),
    storms AS (SELECT *, sum(opens) OVER (PARTITION BY station_id ORDER BY timestamp_local) AS storm FROM wet)
    SELECT station_id, min(timestamp_local) AS start_time, max(timestamp_local) AS end_time, count(*) AS wet_readings,
        sum(rain) AS rain_mm, max(rain) AS peak_mm,
        first(timestamp_local ORDER BY rain DESC, timestamp_local) AS peak_time
    FROM storms GROUP BY station_id, storm"""

_TRAILING_TOTALS = " UNION ALL ".join(
    f"""SELECT station_id, timestamp_local, {hours} AS duration_hours, sum(rain) OVER (
        PARTITION BY station_id ORDER BY epoch_us(timestamp_local) RANGE {hours * 3_600_000_000 - 1} PRECEDING) AS total
    FROM readings""" for hours in (1, 3, 6, 24, 72)
)

RAIN_INTENSITY_MAXIMA = f"""
    WITH readings AS (SELECT station_id, timestamp_local, {to_exact_decimal(RAIN)} AS rain FROM {LATEST_FILE_ROWS}
        WHERE isfinite({RAIN}))
    SELECT station_id, {_YEAR} AS ano, duration_hours, CAST(max(total) AS DOUBLE) AS rain_mm,
        first(timestamp_local ORDER BY total DESC, timestamp_local) AS end_time
    FROM ({_TRAILING_TOTALS}) GROUP BY ALL"""

WETTEST_DAYS_BY_STATE = f"""
    WITH totals AS (
        SELECT coalesce(uf, 'UNKNOWN') AS uf, CAST(year(data_local) AS INTEGER) AS ano, station_id, data_local, rain
        FROM {DAILY_RAIN} LEFT JOIN stations USING (station_id) WHERE rain > 0)
    SELECT uf, ano,
        CAST(row_number() OVER (PARTITION BY uf, ano ORDER BY rain DESC, data_local, station_id) AS INTEGER) AS place,
        station_id, data_local, CAST(rain AS DOUBLE) AS rain_mm
    FROM totals QUALIFY place <= 10"""

RAIN_RETURN_LEVELS = f"""
    WITH maxima AS (SELECT station_id, year(data_local), CAST(max(rain) AS DOUBLE) AS maximum FROM {DAILY_RAIN}
        GROUP BY ALL),
    moments AS (
        SELECT station_id, unnest([2, 10, 50]) AS return_years, CAST(count(*) AS INTEGER) AS years_used,
            avg(maximum) AS mean_maximum, stddev_samp(maximum) AS sd_maximum
        FROM maxima GROUP BY station_id HAVING count(*) >= 3)
    SELECT *, mean_maximum - sd_maximum * sqrt(6) / pi() * (0.5772156649 + ln(ln(return_years / (return_years - 1))))
        AS rain_mm
    FROM moments"""

DRY_SPELLS = f"""
    WITH known AS (FROM {DAILY_RAIN} WHERE readings >= 18),
    spells AS (
        SELECT station_id, min(data_local) AS first_day, max(data_local) AS last_day,
            CAST(count(*) AS INTEGER) AS "days",
            CAST(sum(rain) AS DOUBLE) AS rain_mm
        FROM (SELECT *, {_CONSECUTIVE_DAY_GROUP} AS run FROM known WHERE rain < 1) GROUP BY station_id, run HAVING count(*) >= 5)
    SELECT spells.*, if(known.rain IS NULL, 'no_data', 'rain') AS ended_by
    FROM spells LEFT JOIN known ON known.station_id = spells.station_id AND known.data_local = spells.last_day + 1"""

DAILY_EVAPOTRANSPIRATION = f"""
    WITH ranges AS (
        SELECT station_id, {LOCAL_DATE} AS data_local, max({finite_or_null(AIR_TEMP_MAX)}) AS high, min({finite_or_null(AIR_TEMP_MIN)}) AS low
        FROM silver_readings GROUP BY ALL HAVING high >= low),
    angles AS (
        SELECT ranges.*, radians(latitude) AS l, 2 * pi() * dayofyear(data_local) / 365 AS j,
            0.409 * sin(j - 1.39) AS d, acos(-tan(l) * tan(d)) AS w
        FROM ranges JOIN stations USING (station_id) WHERE latitude BETWEEN -66 AND 66)
    SELECT station_id, data_local, high, low,
        1440 / pi() * 0.082 * (1 + 0.033 * cos(j)) * (w * sin(l) * sin(d) + cos(l) * cos(d) * sin(w)) AS top_radiation,
        greatest(0.0023 * 0.408 * top_radiation * ((high + low) / 2 + 17.8) * sqrt(high - low), 0) AS et0_mm
    FROM angles"""

SOIL_WATER_BALANCE = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, CAST(rain AS DOUBLE) AS rain_mm,
            row_number() OVER (PARTITION BY station_id ORDER BY data_local) AS turn
        FROM {DAILY_RAIN}),
    balances AS (
        SELECT station_id, turn, 50 + rain_mm - 4 AS balance FROM numbered WHERE turn = 1
        UNION ALL
        SELECT today.station_id, today.turn, least(greatest(balance, 0), 100) + rain_mm - 4
        FROM balances JOIN numbered today ON today.station_id = balances.station_id AND today.turn = balances.turn + 1)
    SELECT station_id, data_local, rain_mm, least(greatest(balance, 0), 100) AS store_mm,
        greatest(balance - 100, 0) AS surplus_mm, greatest(-balance, 0) AS deficit_mm
    FROM numbered JOIN balances USING (station_id, turn)"""

ANNUAL_EXTREME_INDICES = f"""
    WITH daily AS (
        SELECT station_id, {_YEAR} AS ano, {LOCAL_DATE}, max({finite_or_null(AIR_TEMP_MAX)}) AS high, min({finite_or_null(AIR_TEMP_MIN)}) AS low,
            sum({to_exact_decimal(RAIN)}) AS rain
        FROM {LATEST_FILE_ROWS} GROUP BY ALL)
    SELECT station_id, ano, max(high) AS highest_high, min(low) AS lowest_low,
        CAST(max(rain) AS DOUBLE) AS wettest_day_mm,
        count(*) FILTER (high > 25) AS summer_days, count(*) FILTER (low > 20) AS tropical_nights,
        count(*) FILTER (rain >= 1) AS wet_days, count(*) FILTER (rain >= 10) AS heavy_days,
        avg(rain) FILTER (rain >= 1) AS wet_day_mean, avg(high - low) AS mean_range
    FROM daily GROUP BY ALL"""

REGION_STATE_ROLLUP = f"""
    WITH levels AS (
        SELECT {_YEAR} AS ano, unnest(['state', 'region', 'network']) AS area_level,
            unnest([coalesce(regiao, 'UNKNOWN'), coalesce(regiao, 'UNKNOWN'), 'ALL']) AS regiao,
            unnest([coalesce(uf, 'UNKNOWN'), 'ALL', 'ALL']) AS uf, station_id, {LOCAL_DATE} AS data_local, {finite_or_null(AIR_TEMP)} AS air
        FROM silver_readings LEFT JOIN stations USING (station_id))
    SELECT ano, area_level, regiao, uf, count(*) AS readings, count(DISTINCT station_id) AS stations,
        count(DISTINCT (station_id, data_local)) AS station_days,
        avg(air) AS mean_temperature, min(air) AS lowest, max(air) AS highest
    FROM levels GROUP BY ALL"""

DAILY_IN_STATION_ZONE = f"""
    WITH zoned AS (
        SELECT *, if(contains(zone_name, '/') AND zone_name IN (SELECT name FROM pg_timezone_names()),
            zone_name, 'America/Fortaleza') AS zone_used
        FROM {LATEST_FILE_ROWS} LEFT JOIN stations USING (station_id)),
    dated AS (
        SELECT *, CAST(timezone(zone_used, timezone('UTC', timestamp_local + INTERVAL 3 HOUR)) AS DATE) AS station_date
        FROM zoned)
    SELECT station_id, station_date, zone_used, count(*) AS readings,
        count(*) FILTER (station_date <> {LOCAL_DATE}) AS moved_readings,
        max({finite_or_null(AIR_TEMP_MAX)}) AS high, min({finite_or_null(AIR_TEMP_MIN)}) AS low, sum({finite_or_null(RAIN)}) AS rain_mm
    FROM dated GROUP BY ALL"""

DAILY_HEAT_STRESS = f"""
    WITH felt AS (
        SELECT {LOCAL_DATE} AS data_local, {TOWN_LABEL} AS municipio, hour(timestamp_local) AS clock_hour, {AIR_TEMP} AS air,
            air + 5 / 9 * (0.06112 * {HUMIDITY} * exp(17.62 * air / (243.12 + air)) - 10) AS humidex
        FROM silver_readings
        WHERE {AIR_TEMP} BETWEEN -100 AND 100 AND {HUMIDITY} BETWEEN 0 AND 100 AND isfinite({AIR_TEMP} + {HUMIDITY}))
    SELECT data_local, municipio, max(humidex) AS peak_humidex,
        CAST(count(DISTINCT clock_hour) AS INTEGER) AS known_hours,
        CAST(count(DISTINCT clock_hour) FILTER (humidex >= 40) AS INTEGER) AS oppressive_hours,
        CAST(count(DISTINCT clock_hour) FILTER (humidex >= 45) AS INTEGER) AS dangerous_hours
    FROM felt WHERE municipio IS NOT NULL GROUP BY ALL"""

WIND_POWER_POTENTIAL = f"""
    WITH winds AS (
        SELECT station_id, if({WIND_SPEED} <= 60, {WIND_SPEED}, NULL) AS speed,
            100 * {PRESSURE} / 287.05 / ({AIR_TEMP} + 273.15) AS density
        FROM silver_readings WHERE isfinite({WIND_SPEED}) AND {WIND_SPEED} >= 0)
    SELECT station_id, count(speed) AS readings, count(*) - count(speed) AS too_strong, avg(speed) AS mean_speed,
        avg(if(density BETWEEN 0.5 AND 1.6, density, 1.225) * pow(speed, 3) / 2) AS power_w_m2,
        if(min(speed) < max(speed), pow(stddev_pop(speed) / mean_speed, -1.086), NULL) AS weibull_shape,
        mean_speed / pow(0.568 + 0.433 / weibull_shape, 1 / weibull_shape) AS weibull_scale
    FROM winds GROUP BY station_id"""

RAINY_SEASON_ONSET = f"""
    WITH days AS (FROM {DAILY_RAIN.replace("silver_readings", "whole_year_readings")} WHERE readings >= 18),
    driest AS (
        SELECT station_id, month(data_local) AS first_month FROM days GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY sum(rain) / count(*), first_month) = 1),
    placed AS (
        SELECT *, make_date(year(data_local) - (month(data_local) < first_month)::INT, first_month, 1) AS year_start,
            rain * count(*) OVER station - sum(rain) OVER station AS excess
        FROM days JOIN driest USING (station_id) WINDOW station AS (PARTITION BY station_id)),
    runs AS (
        SELECT station_id, year_start, opening.data_local AS first_day, later.data_local AS last_day,
            sum(later.excess) OVER run AS gain, sum(later.rain) OVER run AS season_rain
        FROM placed opening JOIN placed later USING (station_id, year_start)
        WHERE later.data_local >= opening.data_local
        WINDOW run AS (PARTITION BY station_id, opening.data_local ORDER BY later.data_local)),
    seasons AS (
        FROM runs WHERE gain > 0 QUALIFY row_number() OVER (
            PARTITION BY station_id, year_start ORDER BY gain DESC, last_day - first_day, first_day) = 1),
    years AS (SELECT station_id, year_start, count(*)::INT AS known_days, sum(rain) AS rain FROM placed GROUP BY ALL)
    SELECT years.station_id, years.year_start, known_days, rain::DOUBLE AS year_rain_mm, first_day, last_day,
        season_rain::DOUBLE AS season_rain_mm
    FROM years LEFT JOIN seasons
        ON years.station_id = seasons.station_id AND years.year_start = seasons.year_start AND known_days >= 300"""
