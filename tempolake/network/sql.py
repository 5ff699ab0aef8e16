"""DuckDB SQL reference implementations of the network queries, used by the tests to verify results."""

from __future__ import annotations

from tempolake.operators.sql import (
    LOCAL_DATE,
    DAILY_MEANS,
    LATEST_FILE_ROWS,
    GEOLOCATED_STATIONS,
    great_circle_m,
)
from tempolake.schema import AIR_TEMP, RAIN


def _five_nearest_sql(source_table: str) -> str:
    return f"""(
        WITH placed AS MATERIALIZED (FROM {GEOLOCATED_STATIONS} WHERE station_id IN (SELECT station_id FROM {source_table})),
        distances AS (
            SELECT a.station_id, b.station_id AS neighbour_id,
                CAST(round({great_circle_m("a", "b")}) AS BIGINT) AS distance_m
            FROM placed a JOIN placed b ON a.station_id <> b.station_id)
        SELECT station_id,
            CAST(row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id) AS INTEGER) AS place,
            neighbour_id, distance_m
        FROM distances QUALIFY place <= 5)"""


NEAREST_STATIONS = f"SELECT * FROM {_five_nearest_sql('stations')}"

NEIGHBOUR_TEMPERATURE_CHECK = f"""
    WITH departures AS MATERIALIZED (
        SELECT *, day_mean - avg(day_mean) OVER (PARTITION BY station_id, last_day(data_local)) AS departure
        FROM {DAILY_MEANS})
    SELECT own.station_id, own.data_local, own.departure, CAST(count(*) AS INTEGER) AS neighbours,
        median(other.departure) AS neighbour_departure, abs(own.departure - neighbour_departure) > 2 AS suspect
    FROM departures own JOIN {_five_nearest_sql("departures")} USING (station_id)
    JOIN departures other ON other.station_id = neighbour_id AND other.data_local = own.data_local
    GROUP BY 1, 2, 3 HAVING count(*) >= 3"""

NEIGHBOUR_CORRELATION = f"""
    WITH series AS MATERIALIZED (SELECT station_id, timestamp_local, {AIR_TEMP} AS air FROM {LATEST_FILE_ROWS}
        WHERE isfinite({AIR_TEMP})),
    pairs AS MATERIALIZED {_five_nearest_sql("series")},
    shared AS (
        SELECT own.station_id, neighbour_id, own.air AS x, other.air AS y FROM series own JOIN pairs USING (station_id)
        JOIN series other ON other.station_id = neighbour_id AND other.timestamp_local = own.timestamp_local)
    SELECT station_id, neighbour_id, count(x) AS shared_times, avg(x - y) AS mean_difference,
        if(count(x) >= 24 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM pairs LEFT JOIN shared USING (station_id, neighbour_id) GROUP BY ALL"""

NEIGHBOUR_GAP_FILL = f"""
    WITH days AS MATERIALIZED {DAILY_MEANS},
    donors AS (
        SELECT own.station_id, neighbour_id, avg(own.day_mean - other.day_mean) AS shift,
            1 / (var_pop(own.day_mean - other.day_mean) + 0.01) AS weight
        FROM days own JOIN {_five_nearest_sql("days")} USING (station_id)
        JOIN days other ON other.station_id = neighbour_id AND other.data_local = own.data_local
        GROUP BY ALL HAVING count(*) >= 10),
    gaps AS (
        SELECT station_id, data_local AS last_known,
            lead(data_local) OVER (PARTITION BY station_id ORDER BY data_local) AS next_known
        FROM days QUALIFY next_known > last_known + 1)
    SELECT gaps.station_id, data_local, count(*) AS donors,
        sum(weight * (day_mean + shift)) / sum(weight) AS estimated_mean
    FROM gaps JOIN donors USING (station_id)
    JOIN days ON days.station_id = neighbour_id AND data_local > last_known AND data_local < next_known
    GROUP BY ALL"""

GRIDDED_DAILY_TEMPERATURE = f"""
    WITH used AS MATERIALIZED (FROM stations WHERE latitude BETWEEN -80 AND 80 AND longitude BETWEEN -170 AND 170),
    grid AS (
        SELECT CAST(y AS INTEGER) AS grid_y, CAST(x AS INTEGER) AS grid_x, y / 2 AS latitude, x / 2 AS longitude
        FROM (SELECT y, unnest(range(-360, 361)) AS x FROM range(-180, 181) ys(y))),
    reach AS (
        SELECT station_id, grid_y, grid_x, {great_circle_m("used", "grid")} / 1000 AS km
        FROM used JOIN grid ON grid.latitude BETWEEN used.latitude - 1 AND used.latitude + 1)
    SELECT data_local, grid_y, grid_x, count(*) AS stations,
        sum(day_mean / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS temperature
    FROM {DAILY_MEANS} JOIN reach USING (station_id) WHERE km <= 100 GROUP BY ALL"""

STATION_SUCCESSION = """
    WITH RECURSIVE families AS (
        SELECT station_id, station_id AS origin_id, 0 AS generations
        FROM stations ANTI JOIN (SELECT station_id AS replaces_station_id FROM stations) USING (replaces_station_id)
        UNION ALL
        SELECT stations.station_id, origin_id, generations + 1
        FROM families JOIN stations ON stations.replaces_station_id = families.station_id)
    SELECT station_id, origin_id, generations, nullif(count(origin_id) OVER (PARTITION BY origin_id), 0) AS family_size,
        origin_id IS NULL AS in_loop
    FROM stations LEFT JOIN families USING (station_id)"""

COLOCATED_STATION_GROUPS = f"""
    WITH RECURSIVE placed AS MATERIALIZED {GEOLOCATED_STATIONS},
    links AS MATERIALIZED (
        SELECT a.station_id AS member, b.station_id AS other FROM placed a
        JOIN placed b ON {great_circle_m("a", "b")} <= 1000),
    reached AS (
        SELECT station_id, station_id AS member FROM stations
        UNION
        SELECT station_id, other FROM reached JOIN links USING (member))
    SELECT station_id, min(member) AS site_id, count(*) AS site_size FROM reached GROUP BY ALL"""

RAIN_SYSTEMS = f"""
    WITH RECURSIVE marks AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY data_local, y, x) AS cell FROM (
            SELECT station_id, {RAIN} AS rain, {LOCAL_DATE} AS data_local,
                CAST(floor(2 * latitude) AS INTEGER) AS y, CAST(floor(2 * longitude) AS INTEGER) AS x
            FROM silver_readings JOIN {GEOLOCATED_STATIONS} USING (station_id) WHERE isfinite({RAIN}) AND {RAIN} >= 5)),
    cells AS MATERIALIZED (SELECT DISTINCT cell, data_local, y, x FROM marks),
    touches AS MATERIALIZED (
        SELECT a.cell AS member, b.cell AS other FROM cells a JOIN cells b
        ON b.data_local BETWEEN a.data_local - 1 AND a.data_local + 1 AND abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1),
    reached AS (SELECT cell, cell AS member FROM cells UNION SELECT cell, other FROM reached
        JOIN touches USING (member))
    SELECT min(data_local) AS first_day, arg_min(y, cell) AS first_y, arg_min(x, cell) AS first_x,
        max(data_local) AS last_day, count(DISTINCT cell) AS cell_days, count(DISTINCT station_id) AS stations,
        max(rain) AS peak_mm
    FROM marks JOIN (SELECT cell, min(member) AS origin FROM reached GROUP BY ALL) USING (cell) GROUP BY origin"""
