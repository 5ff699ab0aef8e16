"""Generate small versions of all input tables with nulls, NaNs, ties, duplicates, overlaps and other edge cases.

All stations, towns, readings and corrupt archives are synthetic test data.
"""

from __future__ import annotations

import itertools
import math
import random
import zipfile
from datetime import date, datetime, timedelta

from tempolake import schema
from tempolake.schema import AIR_TEMP, HUMIDITY, METRICS, RAIN, TABLES
from tests.made_up import (
    HEADER_BY_COLUMN,
    SHORT_HEADER,
    make_correction,
    download,
    make_new_year_lines,
    raw_line,
    make_reading,
    station,
    make_station_file,
    make_year_archive,
    make_zip,
)

_EDGE_CASE_NUMBERS = (
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    -9999.0,
    0.0,
    -0.5,
    0.125,
    2.675,
    1.0000005,
    123456.789,
)
_EDGE_CASE_CELLS = (
    *(
        "---",
        "",
        " ",
        "\t",
        "NaN",
        "nan",
        "inf",
        "-Infinity",
        "+INF",
        "infinit",
        "2,7f",
        "3d",
        "0x1p3",
        "1.013,4",
    ),
    *(
        "2e1",
        "1E-2",
        "e5",
        ",8",
        "5,",
        " 1,5 ",
        "+3,0",
        "-0",
        "-",
        ".",
        "1 2",
        "4\x85",
        "٣",
    ),
    *("-9999", "-20", "50", "50,1", "101"),
)
_INVALID_DATE_FORMATS = ("%Y-%m-%d", "%y/%m/%d", "2023/02/30", " %Y/%m/%d")
_EDGE_CASE_HOURS = (
    "2400 UTC",
    "12:00",
    "04000",
    "0060",
    "0100 utc",
    " UTC",
    "-100",
    None,
)
_TIME_ZONES = (
    "America/Manaus",
    None,
    "Hora/Local",
    "Asia/Kolkata",
    "America/New_York",
    "UTC",
    "america/manaus",
    "+03:00",
)
_TOWNS = (
    "Porto Velumbra",
    "PORTO_VELUMBRA",
    "",
    None,
    "São  João",
    "SAO JOAO",
    " d'Oeste (km 4/5) ",
    "007",
    "a=b%20c",
)
_TIME_RANGES = (
    *((datetime(year, 12, 28, 5), 7 * 24) for year in (2021, 2022, 2023, 2024)),
    (datetime(2024, 3, 9), 60),
    (datetime(2024, 1, 19), 72),
)


def _generate_metrics(rng: random.Random, timestamp: datetime, station_id: int) -> dict:
    air_temp = (
        25
        + station_id % 5
        + 6 * math.sin((timestamp.hour - 9) / 24 * 2 * math.pi)
        + rng.gauss(0, 1)
    )
    values = {
        metric: (
            air_temp + rng.gauss(0, 1)
            if "temperatura" in metric
            else rng.uniform(0, 12)
        )
        for metric in METRICS
    }
    values[AIR_TEMP] += 9 * (rng.random() < 0.02)
    values[RAIN] = rng.expovariate(1 / 7) * (rng.random() < 0.15) * (station_id % 4 > 0)
    values[HUMIDITY] = 60.0 + (timestamp.toordinal() * 24 + timestamp.hour + 4) // 9 % 7
    values[schema.PRESSURE] = rng.gauss(1000, 2)
    values[schema.WIND_DIRECTION] = rng.randrange(0, 34) * 11.25
    return {
        metric: (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.03
            else round(value, 2 if station_id % 3 == 0 else 1)
        )
        for metric, value in values.items()
    }


def _generate_silver_rows(rng: random.Random) -> list[dict]:
    rows = []
    for station_id, town in enumerate(_TOWNS, start=1):
        for start, hours in _TIME_RANGES[station_id % 2 :]:
            gap_start = rng.randrange(hours)
            for hour_offset in sorted(
                {*range(hours)} - {*range(gap_start, gap_start + station_id)}
            ):
                hour_start = start + timedelta(hours=hour_offset)
                timestamps = (
                    [hour_start, hour_start + timedelta(minutes=30)]
                    if rng.random() < 0.02
                    else [hour_start]
                )
                file_prefixes = ["year", "Part", "ápendice"][
                    : 1 + (rng.random() < 0.1) + (rng.random() < 0.05)
                ]
                for timestamp, prefix in itertools.product(timestamps, file_prefixes):
                    source_file = f"{prefix}{station_id}_{timestamp.year}.csv"
                    rows.append(
                        make_reading(
                            timestamp,
                            station_id,
                            source_file,
                            municipio=town,
                            **_generate_metrics(rng, timestamp, station_id),
                        )
                    )
    return [
        *rows,
        make_reading("2022-06-30 23:00", 77),
        make_reading("2024-03-10 02:30", 77, **{AIR_TEMP: 40.0, RAIN: 30.0}),
    ]


def _generate_bronze_rows(rng: random.Random, silver: list[dict]) -> list[dict]:
    rows = []
    for row in (
        silver[:900] + rng.choices(silver[:900], k=200) + rng.choices(silver, k=200)
    ):
        utc = row["timestamp_local"] + timedelta(hours=3, days=rng.random() < 0.1)
        raw_values = {
            metric: None if row[metric] is None else str(row[metric]).replace(".", ",")
            for metric in METRICS
        }
        if rng.random() < 0.05:
            raw_values = {rng.choice([RAIN, HUMIDITY, AIR_TEMP]): "-30"}
        elif rng.random() < 0.5:
            raw_values[rng.choice(METRICS)] = rng.choice(_EDGE_CASE_CELLS)
        date_variants = [
            f"{utc.year}/{utc.month}/{utc.day}",
            *map(utc.strftime, _INVALID_DATE_FORMATS),
            None,
        ]
        hour_variants = [
            f"{utc.hour * 100 + utc.minute} UTC",
            f"{utc:%H%M}",
            *_EDGE_CASE_HOURS,
        ]
        bronze_row = raw_line(
            len(rows) * 7919 % 100_003,
            rng.choice(date_variants) if rng.random() < 0.1 else f"{utc:%Y/%m/%d}",
            rng.choice(hour_variants) if rng.random() < 0.1 else f"{utc:%H%M} UTC",
            **raw_values,
            **{name: row[name] for name in ("source_file", "station_id", "municipio")},
            partition_year=row["timestamp_local"].year,
            ingested_at=datetime(utc.year, utc.month, utc.day)
            + timedelta(days=rng.choice([1, 1, 1, 1.01, 3, 400])),
        )
        rows += [bronze_row] * rng.choice([1] * 12 + [2, 3])
    return rows


def _generate_stations(rng: random.Random) -> list[dict]:
    reporting_stations = [
        station(
            station_id,
            rng.uniform(-8, -7),
            rng.uniform(-36, -35),
            uf=rng.choice(["PB", "PE", None]),
            regiao=rng.choice(["NE", "NE", None]),
            altitude=12.5,
            founded_on=date(2009, 2, 3),
            zone_name=time_zone,
        )
        for station_id, time_zone in enumerate(_TIME_ZONES, start=1)
    ]
    reporting_stations[0] |= {"uf": "PB", "latitude": -7.25, "longitude": -35.5}
    chained_stations = [
        station(100 + i, 10 + i * 0.008, 20.0, replaces_station_id=101 + i)
        for i in range(40)
    ]
    colocated_stations = [
        station(200 + i, 48.0, 11.0, replaces_station_id=200 + (i + 1) % 3)
        for i in range(9)
    ]
    edge_case_coords = [
        (90.0, 0.0),
        (90.0, 77.0),
        (-90.0, 5.0),
        (0.0, 180.0),
        (0.0, -179.999),
    ]
    edge_case_coords += [(math.nan, 3.0), (-7e6, 3.0), (None, None)]
    edge_case_stations = [
        station(300 + i, *coords, replaces_station_id=300)
        for i, coords in enumerate(edge_case_coords)
    ]
    return [
        *reporting_stations,
        station(9, 79.9, 169.9),
        *chained_stations,
        *colocated_stations,
        *edge_case_stations,
    ]


def _generate_corrections(rng: random.Random, silver: list[dict]) -> list[dict]:
    targets = [
        *rng.choices(silver, k=80),
        *silver[-2:],
        make_reading("2021-05-05 05:00"),
    ]
    rows = []
    for correction_id in range(400):
        row = rng.choice(targets)
        change_kind = rng.choice(["set"] * 12 + ["withdraw", "SET", "note"])
        metric = rng.choice(
            [
                AIR_TEMP,
                AIR_TEMP,
                RAIN,
                HUMIDITY,
                schema.AIR_TEMP_MAX,
                schema.WIND_SPEED,
                "soil",
                None,
            ]
        )
        issued_at = row["timestamp_local"] + timedelta(
            days=rng.choice([-1, 0, 2, 2, 30, 30.001, 500])
        )
        value = rng.choice([*_EDGE_CASE_NUMBERS, 21.5, 35.0, 50.0, 77.7])
        rows += [
            make_correction(
                correction_id, row, change_kind, metric, value, issued_at=issued_at
            )
        ] * rng.choice([1, 1, 1, 2])
    return [*rows, make_correction(400, silver[-2], "withdraw")]


def _generate_inspections(rng: random.Random, silver: list[dict]) -> list[dict]:
    rows = []
    for inspection_id, row in enumerate(rng.choices(silver, k=250)):
        start_time = row["timestamp_local"]
        end_times = [
            start_time + timedelta(hours=hours)
            for hours in (-5, 0, 0.5, 8, 8, 20, 29, 60)
        ]
        metric = rng.choice([AIR_TEMP, AIR_TEMP, HUMIDITY, RAIN, "soil", None])
        result = {"metric": metric, "faulty": rng.choice([True, False, None])}
        period = {
            "period_start": start_time,
            "period_end": rng.choice([*end_times, None]),
        }
        rows.append(
            {"inspection_id": inspection_id, "station_id": row["station_id"]}
            | result
            | period
        )
    return [
        *rows,
        rows[0]
        | {
            "inspection_id": -1,
            "metric": schema.WIND_GUST,
            "faulty": True,
            "period_end": datetime.max,
        },
    ]


def _generate_archives() -> list[dict]:
    def make_preamble(*lines: str) -> list[str]:
        return [*lines, *["x"] * (8 - len(lines))]

    malformed_lines = [
        "",
        " \t",
        ";;;;",
        "2024/01/02;0100",
        "2024/01/02;0200;1;2;;",
        SHORT_HEADER,
    ]
    malformed_lines += [
        '2024/01/02;0300;"1;5";"a ""b""";',
        "2024/01/02;0400;sem\x85dado; 7 ;",
        "",
    ]
    valid_lines = make_new_year_lines(2024)
    reordered_header = f'{HEADER_BY_COLUMN[AIR_TEMP]};NOTA;Hora UTC;"Data";{HEADER_BY_COLUMN[AIR_TEMP]};DATA;NOTA;{HEADER_BY_COLUMN[HUMIDITY].lower()}'
    preambles = [
        make_preamble(
            "MUNICIPIO:; ;",
            "Estação: São José ;",
            "CODIGO:;K1",
            "LATITUDE:;-7.3",
            "LONGITUDE:;-35,5",
        ),
        make_preamble(
            "ESTACAO;Alto Verde; ;;",
            " código (wmo) : K2 ;",
            "UF:;",
            "uf2:;PE",
            "ALTITUDE:;F",
            "ALTITUDE:;3",
        ),
        make_preamble(
            "estacao Sem Sinal",
            "CODIGO:;NEW",
            "DATA DE FUNDAÇÃO (YYYY-MM-DD):;2001-02-03",
            "LATITUDE:;1e1",
        ),
        make_preamble(
            "ESTACAO:;", "DATA DE FUNDACAO:;31/02/09", "REGIÃO:;;CO;;", "UF;PB"
        ),
        make_preamble("LOCAL:;Nenhum"),
    ]
    mixed_archive = make_zip(
        ("2024/", b""),
        (
            "2024/R_NE_PB_A.csv",
            make_station_file(*valid_lines, *malformed_lines, end="\r\n"),
        ),
        (
            "revisão/R_NE_PB_B.CSV",
            make_station_file(
                "21;a;0500;2024/01/01;22;x;b;50", header=reordered_header, end="\r"
            ),
        ),
        ("r_ne_pb_lower.csv", make_station_file(*valid_lines)),
        ("R_NE_PB_C.csv.bak", make_station_file(*valid_lines)),
        ("R_NE_PB_HEADER.csv", make_station_file()),
        ("R_NE_PB_JUNK.csv", b"two;junk\nlines"),
        ("R_NE_PB_NOTHING.csv", b""),
        *(
            (f"R_NE_PB_T{i}.csv", make_station_file(*valid_lines, preamble=lines))
            for i, lines in enumerate(preambles)
        ),
    )
    uncompressed_archive = make_zip(
        ("R_NE_PB_D.csv", make_station_file(*make_new_year_lines(2022, "BREAK;1"))),
        ("R_NE_PB_E.csv", make_station_file(*make_new_year_lines(2022))),
        compression=zipfile.ZIP_STORED,
    )
    corrupt_archive = uncompressed_archive.replace(b"BREAK", b"BROKE", 1)
    revised_file = make_station_file(
        valid_lines[0], *make_new_year_lines(2024, "9;30"), "2024/01/03;0;1;2;"
    )
    later_download_time = datetime(2025, 8, 1)
    return [
        *(download(year, year, make_year_archive(year)) for year in (2019, 2020, 2021)),
        download(1, 2024, mixed_archive),
        download(
            2, 2024, make_zip(("2024/R_NE_PB_A.csv", revised_file)), later_download_time
        ),
        download(3, 2022, corrupt_archive),
        download(4, 2022, None, later_download_time),
        download(5, 2022, b"not an archive", later_download_time),
        download(6, 2021, mixed_archive[:-30], later_download_time),
        download(7, 2021, make_zip(), later_download_time),
        download(8, 2021, b""),
        download(-9, 2025, make_year_archive(2025), later_download_time),
    ]


def _generate_rules(table: str, rules: list[tuple]) -> list[dict]:
    return [
        dict(zip(TABLES[table].names, (f"it's `{i}`", *rule), strict=True))
        for i, rule in enumerate(rules)
    ]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    silver = _generate_silver_rows(rng)
    rollup_rules = [
        (AIR_TEMP, "mean", 0),
        (RAIN, "sum", 4),
        (RAIN, "max", 2),
        (AIR_TEMP, "min", 1),
    ]
    rollup_rules += [(AIR_TEMP, "MAX", 1), (AIR_TEMP, "max", 5), (None, None, None)]
    range_rules = [
        ("temperatura", 22.0, 30.0),
        ("_ms", None, 6.0),
        ("precip", 0.0, None),
    ]
    range_rules += [("", math.nan, math.inf), ("%", 0.0, 1.0)]
    return {
        "silver_readings": silver,
        "bronze_readings": _generate_bronze_rows(rng, silver),
        "stations": _generate_stations(rng),
        "reading_corrections": _generate_corrections(rng, silver),
        "sensor_inspections": _generate_inspections(rng, silver),
        "year_archives": _generate_archives(),
        "rollup_rules": _generate_rules("rollup_rules", rollup_rules),
        "range_rules": _generate_rules("range_rules", range_rules),
    }
