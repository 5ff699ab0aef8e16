"""End-to-end pipeline tests using the Python API and the CLI."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tempolake.catalog import QUERIES
from tempolake.cli import main
from tempolake.network.station_days import read_station_links, report_station_days
from tempolake.plans.chain import (
    BRONZE_STAGE,
    GOLD_STAGE,
    SILVER_STAGE,
    StageFailed,
    run_pipeline,
)
from tempolake.schema import AIR_TEMP, RAIN
from tempolake.settings import DEFAULTS
from tempolake.sources.layers import gold_layer, silver_layer
from tests import made_up
from tests.comparing import assert_same_rows, list_data_files
from tests.made_up import write_landing_file, make_year_archive


def fail(*_):
    raise OSError("a fault made up for the test")


STAGES_WITH_FAILING_SILVER = (BRONZE_STAGE, replace(SILVER_STAGE, run=fail), GOLD_STAGE)


def outcomes(results):
    return [(result.outcome, result.rows) for result in results]


def read_daily_rain(spark, lake):
    return (
        gold_layer(spark, lake.gold)
        .read()
        .select("data_local", "precipitacao_total_diaria_mm")
    )


def test_stage_failure_stops_pipeline_and_resume_reuses_bronze(spark, lake):
    write_landing_file(lake, "2024.zip", make_year_archive(2024, "1;20"))
    with pytest.raises(StageFailed, match="silver") as exc_info:
        run_pipeline(spark, lake, stages=STAGES_WITH_FAILING_SILVER)
    assert outcomes(exc_info.value.results) == [
        ("done", 6),
        ("failed", 0),
        ("not_started", 0),
    ]
    assert isinstance(exc_info.value.__cause__, OSError)
    assert not Path(lake.gold).exists()

    bronze_files = list_data_files(lake.bronze)
    write_landing_file(lake, "2024.zip", make_year_archive(2024, "2;20"))
    assert outcomes(run_pipeline(spark, lake, resume=True)) == [
        ("reused", 6),
        ("done", 6),
        ("done", 2),
    ]
    assert list_data_files(lake.bronze) == bronze_files
    assert_same_rows(
        read_daily_rain(spark, lake), [(date(2023, 12, 31), 3), (date(2024, 1, 1), 3)]
    )

    assert outcomes(run_pipeline(spark, lake, resume=True)) == [
        ("done", 6),
        ("done", 6),
        ("done", 2),
    ]
    assert_same_rows(
        read_daily_rain(spark, lake), [(date(2023, 12, 31), 6), (date(2024, 1, 1), 6)]
    )


def test_resume_reruns_stages_when_settings_change(spark, lake):
    write_landing_file(lake, "2024.zip", make_year_archive(2024, "1;20"))
    with pytest.raises(StageFailed):
        run_pipeline(spark, lake, stages=STAGES_WITH_FAILING_SILVER)
    results = run_pipeline(
        spark, lake, replace(DEFAULTS, name_filter=""), [BRONZE_STAGE], resume=True
    )
    assert outcomes(results) == [("done", 6)]


@pytest.mark.parametrize(
    ("archive", "expected"),
    [
        (made_up.make_zip(), [("done", 0), ("not_started", 0), ("not_started", 0)]),
        (
            make_year_archive(2024, "---;---"),
            [("done", 6), ("done", 0), ("not_started", 0)],
        ),
    ],
    ids=["bronze", "silver"],
)
def test_empty_layer_skips_downstream_stages_without_error(
    spark, lake, archive, expected
):
    write_landing_file(lake, "2024.zip", archive)
    assert outcomes(run_pipeline(spark, lake)) == expected
    assert not Path(lake.gold).exists()


def test_cli_builds_and_maintains_lake(spark, lake, tmp_path, capsys):
    (tmp_path / "2024.bin").write_bytes(make_year_archive(2024, "1;20"))
    root = str(tmp_path)
    url = tmp_path.as_uri() + "/{year}.bin"
    assert main(["run", root, "--url", url, "--last-year", "2024", "--years", "2"]) == 0
    assert [line.split()[:3] for line in capsys.readouterr().out.splitlines()] == [
        ["bronze", "done", "6"],
        ["silver", "done", "6"],
        ["gold", "done", "2"],
    ]

    bronze_row = made_up.raw_line(1, "2024/01/01", "1200", **{RAIN: "5"})
    correction = made_up.make_correction(
        1, made_up.make_reading("2024-01-01 09:00"), "set", RAIN, 0.5
    )
    tables_dir = made_up.write_tables(
        tmp_path, bronze_readings=[bronze_row], reading_corrections=[correction]
    )
    assert main(["reprocess", root, "2024"]) == 0
    assert main(["merge", root, f"{tables_dir}/bronze_readings.parquet"]) == 0
    assert main(["compact", root]) == 0
    assert len(list_data_files(lake.silver)) == 1
    assert main(["correct", root, f"{tables_dir}/reading_corrections.parquet"]) == 0
    assert main(["refresh", root, "2024-01"]) == 0
    assert_same_rows(
        read_daily_rain(spark, lake),
        [(date(2023, 12, 31), 3), (date(2024, 1, 1), Decimal("3.5"))],
    )


def test_streaming_ingests_only_new_archives_and_blocks_batch_runs(
    spark, lake, tmp_path
):
    stream_args = ["stream", str(tmp_path), "--last-year", "2024"]
    write_landing_file(lake, "2024_2.zip", make_year_archive(2024, "2;20"))
    assert main(stream_args) == 0
    write_landing_file(lake, "2024_1.zip", make_year_archive(2024, "1;20"))
    write_landing_file(lake, "2023_3.zip", make_year_archive(2023, "3;20"))
    assert main(stream_args) == 0
    silver_df = silver_layer(spark, lake.silver).read()
    assert_same_rows(
        silver_df.groupBy("partition_year", RAIN).count(),
        [(2023, 3.0, 6), (2024, 1.0, 6)],
    )

    bronze_files = list_data_files(lake.bronze)
    assert main(["run", *stream_args[1:]]) == 1
    assert list_data_files(lake.bronze) == bronze_files


@pytest.mark.parametrize("command", ["stream", "run"])
def test_redownload_loads_new_and_revised_rows(spark, lake, tmp_path, command):
    options = ["--last-year", "2024", "--years", "1"]
    initial_lines = made_up.make_new_year_lines(2024, "1;20")
    updated_lines = [
        line.replace("/01;", f"/{day};").replace(";1;", ";2;")
        for day in ("01", "02")
        for line in initial_lines
    ]
    for lines in (initial_lines, updated_lines):
        (tmp_path / "2024.bin").write_bytes(
            made_up.make_zip(("R_NE_PB_.csv", made_up.make_station_file(*lines)))
        )
        assert (
            main(
                ["download", str(tmp_path), tmp_path.as_uri() + "/{year}.bin", *options]
            )
            == 0
        )
        assert main([command, str(tmp_path), *options]) == 0
    assert_same_rows(
        silver_layer(spark, lake.silver).read().groupBy(RAIN).count(), [(2.0, 12)]
    )


def test_retraction_persists_across_runs_until_file_is_reinstated(
    spark, lake, tmp_path
):
    write_landing_file(lake, "2024_1.zip", make_year_archive(2024, "1;20"))
    run_args = ["run", str(tmp_path), "--last-year", "2024"]
    assert main(run_args) == 0
    source_file = silver_layer(spark, lake.silver).read().first().source_file
    assert main(["retract", str(tmp_path), source_file]) == main(run_args) == 0
    assert not list_data_files(lake.silver) and not list_data_files(lake.gold)
    assert main(["reinstate", str(tmp_path), source_file]) == main(run_args) == 0
    assert_same_rows(
        read_daily_rain(spark, lake), [(date(2023, 12, 31), 3), (date(2024, 1, 1), 3)]
    )


def test_streaming_excludes_retracted_file_after_redownload(spark, lake, tmp_path):
    write_landing_file(lake, "2024_1.zip", make_year_archive(2024, "1;20"))
    stream_args = ["stream", str(tmp_path), "--last-year", "2024"]
    assert main(stream_args) == 0
    assert (
        main(
            [
                "retract",
                str(tmp_path),
                silver_layer(spark, lake.silver).read().first().source_file,
            ]
        )
        == 0
    )
    write_landing_file(lake, "2024_2.zip", make_year_archive(2024, "2;20"))
    assert main(stream_args) == 0
    assert not list_data_files(lake.silver)


def test_report_station_days_links_silver_and_aggregates_by_station(spark, lake):
    no_code_preamble = [line.replace("K1", "") for line in made_up.PREAMBLE]
    files = [
        (
            "R_NE_PB_X9_a.csv",
            made_up.make_station_file("2024/01/01;1200;1;20;", "2024/01/01;1300;2;30;"),
        ),
        (
            "R_NE_PB_k1_b.csv",
            made_up.make_station_file(
                "2024/01/01;1300;4;22;", preamble=no_code_preamble
            ),
        ),
        (
            "d_d/R_NE_PB_Z7_c.csv",
            made_up.make_station_file(
                "2024/01/01;0100;inf;5;", preamble=no_code_preamble
            ),
        ),
        (
            "R_NE_PB__d.csv",
            made_up.make_station_file(
                "2024/01/01;0100;1;5;", preamble=no_code_preamble
            ),
        ),
    ]
    for name in ("2024_1.zip", "2024_2.zip"):
        write_landing_file(lake, name, made_up.make_zip(*files))
    registry = [
        made_up.station(1, uf="PB"),
        made_up.station(2, uf="RN", station_code="K1"),
    ]
    assert_same_rows(
        report_station_days(
            spark, lake, made_up.make_df(spark, "stations", registry), DEFAULTS
        ),
        [
            ("K1", date(2024, 1, 1), 1, "PB", 2, None, None, 21.0, 5.0),
            ("Z7", date(2023, 12, 31), None, None, 1, None, None, 5.0, None),
        ],
    )
    assert_same_rows(
        silver_layer(spark, lake.silver).read().groupBy("station_id").count(),
        [(1, 3), (None, 2)],
    )
    unmatched_df = (
        read_station_links(spark, lake).select("source_file", "problem").dropna()
    )
    assert_same_rows(
        unmatched_df, [(files[2][0], "unlisted_code"), (files[3][0], "no_code")]
    )


def test_streaming_rejects_bronze_written_by_batch_run(spark, lake, tmp_path):
    write_landing_file(lake, "2024.zip", make_year_archive(2024))
    run_pipeline(spark, lake, stages=[BRONZE_STAGE])
    with pytest.raises(ValueError, match="would add their archives again"):
        main(["stream", str(tmp_path)])


def test_repeated_load_finds_no_new_data(spark, tmp_path, capsys):
    tables_dir = made_up.write_tables(
        tmp_path,
        bronze_readings=[made_up.raw_line(1, "2024/01/01", "0", **{AIR_TEMP: "1"})],
    )
    for _ in range(2):
        assert (
            main(["load", str(tmp_path), f"{tables_dir}/bronze_readings.parquet"]) == 0
        )
    assert capsys.readouterr().out.splitlines() == ["Finished load 1", "Nothing new"]


def test_cli_runs_single_stage_and_exits_nonzero_on_failure(spark, lake, tmp_path):
    assert main(["run", str(tmp_path), "--stages", "gold"]) == 1
    silver_layer(spark, lake.silver).replace(
        made_up.make_silver_df(
            spark, [made_up.make_reading("2024-01-01", **{AIR_TEMP: 1.0})]
        )
    )
    assert main(["run", str(tmp_path), "--stages", "gold"]) == 0
    assert len(list_data_files(lake.gold)) == 1


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        "utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in documentation] == []


def test_queries_are_listed_and_run_by_name(spark, made_up_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        main(["query", "wind_rose", made_up_dir, "--out", str(tmp_path / "rose")]) == 0
    )
    assert pq.read_table(tmp_path / "rose").num_rows > 0
