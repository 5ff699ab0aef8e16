"""Tests for silver layer maintenance: merges, incremental loads, corrections, retractions and compaction."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit

from tempolake.operators import joins
from tempolake.plans import compaction
from tempolake.plans.compaction import CompactionMismatchError, compact_silver
from tempolake.plans.corrections import correct_silver
from tempolake.plans.gold import build_gold
from tempolake.plans.merges import load_new_rows, upsert_delivery
from tempolake.plans.retraction import reinstate_files, retract_files
from tempolake.plans.silver import SilverReport, build_silver, reprocess_year
from tempolake.schema import AIR_TEMP, HUMIDITY, METRICS, RADIATION, RAIN, SILVER
from tempolake.settings import DEFAULTS
from tempolake.sources.files import Journal
from tempolake.sources.layers import Layer, bronze_layer, gold_layer, silver_layer
from tempolake.streaming.layers import silver_stream
from tempolake.streaming.replay import ReplayFeed
from tests.comparing import (
    assert_same_rows,
    list_data_files,
    collect_rows,
    count_shuffled_rows,
)
from tests.made_up import (
    make_bronze_df,
    make_correction,
    make_df,
    raw_line,
    make_reading,
    make_silver_df,
)

STORED_READINGS = [
    make_reading(f"2024-0{month}-10 09:00", **{AIR_TEMP: 20.0}) for month in (1, 2, 3)
]


@pytest.fixture
def layer(spark, lake):
    layer = silver_layer(spark, lake.silver)
    layer.replace(make_silver_df(spark, STORED_READINGS))
    return layer


def get_partition_months(files):
    return {
        int(Path(file).parent.name.removeprefix("partition_month=")) for file in files
    }


def line(source_line, day, air_temp, ingested_at=datetime(2024, 6, 1)):
    return raw_line(
        source_line, day, "1200", ingested_at=ingested_at, **{AIR_TEMP: air_temp}
    )


@pytest.mark.parametrize("broadcast_keys", [0, joins.BROADCAST_ROWS])
def test_merge_rewrites_only_updated_partitions_and_is_idempotent(
    spark, lake, layer, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_keys)
    lines = [
        line(1, "2024/01/10", "20"),
        line(2, "2024/02/10", "21"),
        line(3, "2024/03/11", "22"),
    ]
    files_before = list_data_files(lake.silver)
    report_df = upsert_delivery(make_bronze_df(spark, lines), lake.silver, lake.reports)
    assert_same_rows(
        report_df.select("partition_month", "merge_result"),
        [(1, "same"), (2, "updated"), (3, "inserted")],
    )
    assert_same_rows(
        layer.read().select("partition_month", AIR_TEMP),
        [(1, 20.0), (2, 21.0), (3, 20.0), (3, 22.0)],
    )
    files_after = list_data_files(lake.silver)
    assert get_partition_months(files_before - files_after) == {2}
    upsert_delivery(make_bronze_df(spark, lines), lake.silver, lake.reports)
    assert list_data_files(lake.silver) == files_after


def test_merge_above_broadcast_threshold_does_not_shuffle_unrelated_rows(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    timestamps = [
        datetime(2024, 1, day, hour) for day in range(1, 32) for hour in (9, 10)
    ]
    layer = silver_layer(spark, lake.silver)
    layer.replace(
        make_silver_df(
            spark,
            [
                make_reading(time, station_id, **{AIR_TEMP: 20.0})
                for station_id in range(20)
                for time in timestamps
            ],
        )
    )
    bronze = make_bronze_df(
        spark, [line(day, f"2024/01/{day}", "21") for day in (1, 15, 31)]
    )
    assert count_shuffled_rows(
        spark, lambda: upsert_delivery(bronze, lake.silver, lake.reports)
    ) < len(timestamps)
    assert_same_rows(
        layer.read().groupBy(AIR_TEMP).count(),
        [(20.0, 20 * len(timestamps) - 3), (21.0, 3)],
    )


def correct(spark, lake, *corrections):
    return correct_silver(
        make_df(spark, "reading_corrections", corrections), lake.silver, lake.reports
    )


def test_single_row_update_does_not_rewrite_other_files_in_partition(
    spark, lake, layer
):
    initial_files = list_data_files(lake.silver)
    layer.append(
        make_silver_df(spark, [make_reading("2024-02-10 09:00", 2, **{AIR_TEMP: 5.0})])
    )
    other_station_files = list_data_files(lake.silver) - initial_files
    upsert_delivery(
        make_bronze_df(spark, [line(1, "2024/02/10", "21")]), lake.silver, lake.reports
    )
    correct(spark, lake, make_correction(1, STORED_READINGS[1], "set", RAIN, 1.0))
    assert other_station_files < list_data_files(lake.silver)
    assert_same_rows(
        layer.read([(2024, 2)]).select("station_id", AIR_TEMP, RAIN),
        [(1, 21.0, 1.0), (2, 5.0, None)],
    )


def test_batch_merge_load_and_stream_agree_on_ambiguous_dst_hour(spark, lake, tmp_path):
    lisbon_settings = replace(DEFAULTS, zone="Europe/Lisbon")
    ambiguous_time = datetime(2024, 10, 27, 1, 30)
    lines = [
        raw_line(
            hour,
            "2024/10/27",
            f"0{hour}30",
            ingested_at=datetime(2024, 11, 1 + hour),
            **{AIR_TEMP: f"1{hour}"},
        )
        for hour in (0, 1)
    ]
    bronze = make_bronze_df(spark, lines)
    load_path = str(tmp_path / "loaded")
    stream_path = str(tmp_path / "streamed")
    bronze_layer(spark, lake.bronze).replace(bronze)
    build_silver(spark, lake.bronze, lake.silver, lisbon_settings)
    assert_same_rows(
        upsert_delivery(bronze, lake.silver, lake.reports, lisbon_settings).select(
            "merge_result"
        ),
        [("same",)] * 2,
    )
    for cutoff in (datetime(2024, 11, 2), None):
        load_new_rows(bronze, load_path, cutoff, lisbon_settings)
    feed = ReplayFeed(spark)
    feed.run(
        silver_stream(
            feed.add(bronze, 1 - col("source_line")),
            stream_path,
            str(tmp_path / "progress"),
            lisbon_settings,
        )
    )
    for path in (lake.silver, load_path, stream_path):
        silver_df = silver_layer(spark, path).read()
        assert_same_rows(
            silver_df.select("timestamp_local", AIR_TEMP),
            [(ambiguous_time, 10.0), (ambiguous_time, 11.0)],
        )

    upsert_delivery(
        make_bronze_df(spark, [lines[1] | {AIR_TEMP: "12"}]),
        lake.silver,
        lake.reports,
        lisbon_settings,
    )
    assert_same_rows(
        silver_layer(spark, lake.silver).read().select(AIR_TEMP), [(10.0,), (12.0,)]
    )


def test_incremental_load_resumes_from_saved_progress(spark, lake):
    early_lines = [
        line(5, "2024/01/10", "1", datetime(2024, 2, 1)),
        line(6, "2024/01/11", "2", datetime(2024, 2, 1)),
    ]
    late_lines = [
        line(4, "2024/01/10", "3"),
        line(7, "2024/01/11", "4"),
        line(8, "2024/05/01", "5"),
    ]
    assert load_new_rows(make_bronze_df(spark, early_lines), lake.silver) == 1
    assert load_new_rows(make_bronze_df(spark, early_lines), lake.silver) is None
    assert (
        load_new_rows(make_bronze_df(spark, early_lines + late_lines), lake.silver) == 2
    )
    assert_same_rows(
        silver_layer(spark, lake.silver).read().select(AIR_TEMP, "load_no"),
        [(3.0, 2), (2.0, 1), (5.0, 2)],
    )


def test_load_interrupted_before_saving_progress_reruns_without_duplicates(
    spark, lake, layer, monkeypatch
):
    original_append = Journal.append

    def fail_on_progress_write(journal, document):
        if "load_no" in document:
            raise KeyboardInterrupt
        original_append(journal, document)

    bronze = make_bronze_df(
        spark, [line(1, "2024/01/10", "1"), line(2, "2024/01/11", "2")]
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, "append", fail_on_progress_write)
        load_new_rows(bronze, lake.silver)
    assert load_new_rows(bronze, lake.silver) == 1
    assert_same_rows(
        layer.read([(2024, 1)]).select(AIR_TEMP, "load_no"), [(20.0, None), (2.0, 1)]
    )


def test_corrections_rewrite_only_affected_partitions_and_report_rejects(
    spark, lake, layer
):
    corrections = [
        make_correction(1, STORED_READINGS[0], "set", RAIN, 4.0),
        make_correction(2, STORED_READINGS[0], "set", AIR_TEMP, 99.0),
        make_correction(3, STORED_READINGS[1], "withdraw"),
        make_correction(4, STORED_READINGS[2], "note"),
        make_correction(5, STORED_READINGS[2], "set", "soil", 1.0),
        make_correction(6, make_reading("2024-03-20"), "set", AIR_TEMP, 1.0),
    ]
    files_before = list_data_files(lake.silver)
    report = correct_silver(
        make_df(spark, "reading_corrections", corrections), lake.silver, lake.reports
    )
    expected_reasons = [(4, "unknown_kind"), (5, "unknown_metric"), (6, "unmatched")]
    assert_same_rows(
        report.set_aside.select("correction_id", "reason"), expected_reasons
    )
    assert get_partition_months(files_before & list_data_files(lake.silver)) == {3}
    correct_silver(
        make_df(spark, "reading_corrections", corrections), lake.silver, lake.reports
    )
    assert_same_rows(
        layer.read().select("partition_month", AIR_TEMP, RAIN),
        [(1, None, 4.0), (3, 20.0, None)],
    )


@pytest.mark.parametrize(
    "calls",
    [[[0, 1]], [[0], [1]], [[1], [0]]],
    ids=["together", "in order", "reversed"],
)
def test_correction_batches_are_order_independent(spark, lake, layer, calls):
    february = {"issued_at": datetime(2025, 2, 1)}
    june = {"issued_at": datetime(2025, 6, 1)}
    batches = [
        [
            make_correction(1, STORED_READINGS[0], "set", AIR_TEMP, 5.0, **february),
            make_correction(2, STORED_READINGS[1], "set", AIR_TEMP, None, **february),
            make_correction(3, STORED_READINGS[2], "withdraw", **february),
        ],
        [
            make_correction(4 + i, row, "set", AIR_TEMP, 9.0, **june)
            for i, row in enumerate(STORED_READINGS)
        ],
    ]
    for batch_indices in calls:
        correct(
            spark,
            lake,
            *(correction for index in batch_indices for correction in batches[index]),
        )
    assert_same_rows(
        layer.read_as(SILVER),
        collect_rows(
            make_silver_df(
                spark, [row | {AIR_TEMP: 9.0} for row in STORED_READINGS[:2]]
            )
        ),
    )


def test_corrections_persist_across_rebuilds_and_merges_and_leave_unmeasured_sums_null(
    spark, lake
):
    lines = [line(month, f"2024/0{month}/10", "20") for month in (1, 2)]
    bronze = make_bronze_df(spark, lines).drop(*set(METRICS) - {AIR_TEMP})
    bronze_layer(spark, lake.bronze).replace(bronze)
    build_silver(spark, lake.bronze, lake.silver)
    changes = [
        (STORED_READINGS[0], "set", HUMIDITY, 50.0),
        (STORED_READINGS[0], "set", RADIATION, None),
        (STORED_READINGS[1], "withdraw"),
    ]
    correct(
        spark,
        lake,
        *(
            make_correction(correction_id, *change)
            for correction_id, change in enumerate(changes)
        ),
    )
    assert build_silver(spark, lake.bronze, lake.silver).rows == 1
    assert_same_rows(
        upsert_delivery(bronze, lake.silver, lake.reports).select("merge_result"),
        [("same",)],
    )
    build_gold(spark, lake.silver, lake.gold)
    columns = (
        "mes",
        "umidade_media_diaria_percentual",
        "radiacao_total_diaria_kj_m2",
        "precipitacao_total_diaria_mm",
    )
    assert_same_rows(
        gold_layer(spark, lake.gold).read().select(*columns), [(1, 50, None, None)]
    )


def test_retraction_interrupted_between_layers_completes_on_rerun(
    spark, lake, layer, monkeypatch
):
    retracted_rows = [
        make_reading(time, 1, "bad.csv", **{AIR_TEMP: 40.0})
        for time in ("2024-01-31 10:00", "2024-05-01 10:00")
    ]
    layer.append(
        make_silver_df(
            spark,
            [*retracted_rows, make_reading("2024-01-31 23:00", **{AIR_TEMP: 10.0})],
        )
    )
    build_gold(spark, lake.silver, lake.gold)
    march_files = {
        file
        for path in (lake.silver, lake.gold)
        for file in list_data_files(path)
        if "=3/" in file
    }
    is_retracted = col("source_file") == "bad.csv"
    original_swap_files = Layer.swap_files

    def fail_on_silver_swap(target, *args):
        if target.path == lake.silver:
            raise KeyboardInterrupt
        original_swap_files(target, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Layer, "swap_files", fail_on_silver_swap)
        retract_files(spark, lake, is_retracted)
    expected_report = [
        (date(2024, 1, 31), "VILA_NOVA", 1),
        (date(2024, 5, 1), "VILA_NOVA", 1),
    ]
    assert_same_rows(retract_files(spark, lake, is_retracted), expected_report)
    daily_df = (
        gold_layer(spark, lake.gold)
        .read()
        .selectExpr("mes", "day(data_local)", "temp_media_diaria_c")
    )
    assert_same_rows(daily_df, [(1, 10, 20), (1, 31, 10), (2, 10, 20), (3, 10, 20)])
    assert layer.read().count() == 4

    files_after = list_data_files(lake.silver) | list_data_files(lake.gold)
    assert len(march_files) == 2 and march_files < files_after
    assert retract_files(spark, lake, is_retracted).isEmpty()
    assert list_data_files(lake.silver) | list_data_files(lake.gold) == files_after


def test_correction_does_not_restore_retracted_row(spark, lake, layer):
    correct(spark, lake, make_correction(1, STORED_READINGS[0], "set", RAIN, 1.0))
    retract_files(spark, lake, col("source_file") == "station1.csv")
    assert correct(
        spark, lake, make_correction(2, STORED_READINGS[0], "set", RAIN, 2.0)
    ).applied.isEmpty()
    assert layer.read().isEmpty()


@pytest.mark.parametrize("broadcast_keys", [0, joins.BROADCAST_ROWS])
def test_rebuild_counts_withdrawn_rows_separately_from_duplicates(
    spark, lake, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_keys)
    lines = [
        line(1, "2024/01/10", "20"),
        line(2, "2024/02/10", "21"),
        line(3, "2024/02/10", "22"),
    ]
    bronze_layer(spark, lake.bronze).replace(make_bronze_df(spark, lines))
    build_silver(spark, lake.bronze, lake.silver)
    correct(spark, lake, make_correction(1, STORED_READINGS[0], "withdraw"))
    assert build_silver(spark, lake.bronze, lake.silver) == SilverReport(
        rows=1, duplicates=1, withdrawn=1
    )


def rebuild(spark, lake, bronze):
    return build_silver(spark, lake.bronze, lake.silver)


def reprocess(spark, lake, bronze):
    reprocess_year(bronze, lake.silver, 2024)


def merge(spark, lake, bronze):
    upsert_delivery(bronze, lake.silver, lake.reports)


def load(spark, lake, bronze):
    load_new_rows(bronze, lake.silver)


@pytest.fixture
def two_files(spark, lake):
    lines_df = make_bronze_df(
        spark, [line(1, "2024/01/10", "20"), line(2, "2024/02/10", "21")]
    )
    bronze = lines_df.withColumn("source_file", explode(lit(["good.csv", "bad.csv"])))
    bronze_layer(spark, lake.bronze).replace(bronze)
    build_silver(spark, lake.bronze, lake.silver)
    return bronze


@pytest.mark.parametrize("job", [rebuild, reprocess, merge, load])
def test_jobs_do_not_restore_retracted_file(spark, lake, two_files, job):
    retract_files(spark, lake, col("source_file") == "bad.csv")
    job(spark, lake, two_files)
    assert_same_rows(
        silver_layer(spark, lake.silver).read().groupBy("source_file").count(),
        [("good.csv", 2)],
    )


def test_rebuild_after_full_retraction_restores_only_reinstated_files(
    spark, lake, two_files
):
    retract_files(spark, lake, lit(True))
    load(spark, lake, two_files)
    assert silver_layer(spark, lake.silver).read_as(SILVER).isEmpty()
    reinstate_files(spark, lake, col("source_file") == "good.csv")
    assert rebuild(spark, lake, two_files) == SilverReport(rows=2)
    assert_same_rows(
        silver_layer(spark, lake.silver).read().groupBy("source_file").count(),
        [("good.csv", 2)],
    )


@pytest.fixture
def fragmented(spark, layer):
    for station_id in (2, 3, 4):
        rows = [
            make_reading(f"2024-01-{day}", station_id, **{AIR_TEMP: 1.0})
            for day in range(10, 20)
        ]
        layer.append(make_silver_df(spark, rows))
    return layer


def test_compaction_merges_only_fragmented_partitions(spark, lake, fragmented):
    expected_rows = collect_rows(fragmented.read_as(SILVER))
    files_before = list_data_files(lake.silver)
    report_df = compact_silver(spark, lake.silver).select(
        "partition_month", "row_count", "files_before", "files_after"
    )
    assert_same_rows(report_df, [(1, 31, 4, 1), (2, 1, 1, 1), (3, 1, 1, 1)])
    assert get_partition_months(files_before & list_data_files(lake.silver)) == {2, 3}
    assert_same_rows(fragmented.read_as(SILVER), expected_rows)


def test_compaction_writes_multiple_files_for_partition_above_target_size(
    spark, lake, fragmented
):
    january_dir = Path(lake.silver, "partition_year=2024/partition_month=1")
    partition_bytes = sum(file.stat().st_size for file in january_dir.glob("*.parquet"))
    expected_rows = collect_rows(fragmented.read_as(SILVER))
    compact_silver(spark, lake.silver, target_bytes=partition_bytes - 1)
    assert len(list(january_dir.glob("*.parquet"))) == 2
    assert_same_rows(fragmented.read_as(SILVER), expected_rows)


def test_compaction_mismatch_aborts_without_replacing_files(
    spark, lake, fragmented, monkeypatch
):
    monkeypatch.setattr(
        compaction,
        "deal_to_tasks",
        lambda df, *_: df.withColumn(AIR_TEMP, col(AIR_TEMP) + 1),
    )
    files_before = list_data_files(lake.silver)
    with pytest.raises(CompactionMismatchError, match=r"\(2024, 1\)"):
        compact_silver(spark, lake.silver)
    assert list_data_files(lake.silver) == files_before
