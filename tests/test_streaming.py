"""Check that streams produce the same tables regardless of arrival order or micro-batch replay after a restart."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tempolake.schema import AIR_TEMP, BRONZE, GOLD, METRICS, RAIN, SILVER
from tempolake.sources.layers import bronze_layer, gold_layer, silver_layer
from tempolake.sources.tables import read_bronze, read_silver, read_table
from tempolake.streaming import sql
from tempolake.streaming.batches import run_available_now
from tempolake.streaming.board import board_stream, read_board
from tempolake.streaming.correction_trail import (
    correction_trail_stream,
    read_correction_trail,
)
from tempolake.streaming.heat_episodes import heat_episode_stream, read_heat_episodes
from tempolake.streaming.late_rows import (
    late_row_stream,
    late_rows_layer,
    read_load_counts,
)
from tempolake.streaming.layers import bronze_stream, gold_stream, silver_stream
from tempolake.streaming.rain_alerts import rain_alert_stream, read_rain_alerts
from tempolake.streaming.replay import ReplayFeed
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    measure_peak_execution_memory,
    corrupt_data_files,
)
from tests.made_up import (
    make_correction,
    make_df,
    write_landing_file,
    make_reading,
    make_silver_df,
    make_station_file,
    make_year_archive,
    make_zip,
)


@pytest.fixture(scope="module")
def expected(made_up_dir):
    return connect_duckdb(made_up_dir)


@pytest.fixture
def feed(spark):
    return ReplayFeed(spark)


@pytest.fixture
def job_dir(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def silver(spark, made_up_dir, feed):
    return feed.add(
        read_silver(spark, made_up_dir), hash_bucket("source_file", "timestamp_local")
    )


def hash_bucket(*columns):
    return pmod(xxhash64(*columns), lit(3))


def delete_last_commit(checkpoint_dir):
    """Simulate a crash after a batch writes its output but before Spark commits it to the checkpoint."""
    last_batch_id = max(Path(checkpoint_dir, "commits").glob("[0-9]")).name
    for file in Path(checkpoint_dir, "commits").glob(f"*{last_batch_id}*"):
        file.unlink()


def run_with_replayed_batch(feed, job, job_dir):
    for _ in range(2):
        assert feed.deliver()
        run_available_now([job])
    delete_last_commit(f"{job_dir}/progress")
    feed.run(job)


def test_bronze_stream_ingests_each_archive_exactly_once(spark, lake, job_dir):
    write_landing_file(lake, "2024_1.zip", make_year_archive(2024))
    write_landing_file(lake, "2024_2.zip", b"no archive, made up for the test")
    run_available_now([bronze_stream(spark, lake, job_dir)])
    delete_last_commit(job_dir)
    write_landing_file(
        lake, "2024_4.zip", make_zip(("R_NE_PB_.csv", make_station_file()))
    )
    write_landing_file(lake, "2024_3.zip", make_year_archive(2024))
    run_available_now([bronze_stream(spark, lake, job_dir)])
    assert_same_rows(
        bronze_layer(spark, lake.bronze).read_as(BRONZE).groupBy("archive_id").count(),
        [(1, 6), (3, 6)],
    )
    failures_df = (
        spark.read.parquet(f"{lake.reports}/ingest")
        .filter("outcome <> 'ok'")
        .select("archive_id", "outcome")
    )
    assert_same_rows(failures_df.distinct(), [(2, "corrupt"), (4, "empty")])
    assert set(bronze_layer(spark, lake.bronze).read().columns) & set(METRICS) == {
        RAIN,
        AIR_TEMP,
    }


def test_bronze_stream_ingests_archive_larger_than_2gb(spark, lake, job_dir):
    write_landing_file(lake, "2024.zip", b"")
    with Path(lake.landing, "2024.zip").open("r+b") as sparse_file:
        sparse_file.seek(1 << 31)
        sparse_file.write(make_year_archive(2024))
    run_available_now([bronze_stream(spark, lake, job_dir)])
    assert bronze_layer(spark, lake.bronze).read().count() == 6


def test_replay_feed_queues_rows_without_buffering_in_memory(spark, made_up_dir, feed):
    df = read_silver(spark, made_up_dir)
    assert (
        measure_peak_execution_memory(
            spark, lambda: feed.add(df, hash_bucket("timestamp_local"))
        )
        == 0
    )


def test_silver_stream(spark, made_up_dir, expected, feed, lake, job_dir):
    bronze = feed.add(
        read_bronze(spark, made_up_dir), monotonically_increasing_id() % 3
    )
    run_with_replayed_batch(
        feed, silver_stream(bronze, lake.silver, f"{job_dir}/progress"), job_dir
    )
    assert_matches_sql(
        silver_layer(spark, lake.silver).read_as(SILVER),
        expected,
        sql.STREAM_BRONZE_TO_SILVER,
    )


def test_gold_stream(spark, silver, expected, feed, lake, job_dir):
    run_with_replayed_batch(
        feed, gold_stream(silver, lake.gold, f"{job_dir}/progress"), job_dir
    )
    assert_matches_sql(
        gold_layer(spark, lake.gold).read_as(GOLD), expected, sql.STREAM_SILVER_TO_GOLD
    )


@pytest.mark.parametrize(
    ("stream", "read", "statement"),
    [
        pytest.param(
            board_stream, read_board, sql.STREAM_LATEST_CONDITIONS, id="board"
        ),
        pytest.param(
            rain_alert_stream, read_rain_alerts, sql.STREAM_RAIN_ALERTS, id="rain"
        ),
        pytest.param(
            heat_episode_stream, read_heat_episodes, sql.STREAM_HEAT_EPISODES, id="heat"
        ),
    ],
)
def test_silver_monitoring_streams(
    spark, silver, expected, feed, job_dir, stream, read, statement
):
    run_with_replayed_batch(feed, stream(silver, job_dir), job_dir)
    assert_matches_sql(read(spark, job_dir), expected, statement)


def test_correction_trail(spark, made_up_dir, silver, expected, feed, job_dir):
    corrections_df = feed.add(
        read_table(spark, made_up_dir, "reading_corrections"),
        monotonically_increasing_id() % 3,
    )
    run_with_replayed_batch(
        feed, correction_trail_stream(silver, corrections_df, job_dir), job_dir
    )
    assert_matches_sql(
        read_correction_trail(spark, job_dir), expected, sql.STREAM_CORRECTION_MATCHES
    )


def test_late_rows_are_quarantined_when_load_spans_batches(
    spark, made_up_dir, expected, feed, job_dir
):
    arrival_expr = "ingested_at + make_dt_interval(0, 0, 0, source_line % 2)"
    cutoff_exprs = (
        f"int({arrival_expr} > TIMESTAMP_NTZ '{day}')"
        for day in ("2022-12-31", "2024-01-01")
    )
    bronze = feed.add(read_bronze(spark, made_up_dir), expr(" + ".join(cutoff_exprs)))
    run_with_replayed_batch(feed, late_row_stream(bronze, job_dir), job_dir)
    counts_df = read_load_counts(spark, job_dir)
    assert_matches_sql(counts_df, expected, sql.STREAM_LATE_ROW_MONITOR)
    assert (
        late_rows_layer(spark, job_dir).read().count()
        == counts_df.agg(F.sum("late_rows")).first()[0]
        > 0
    )


def test_late_reading_merges_heat_episodes_across_months(spark, feed, job_dir):
    station_by_time = {
        "2024-01-31 19:00": 1,
        "2024-01-31 21:00": 1,
        "2024-02-01 02:00": 1,
        "2024-01-31 23:30": 2,
    }
    rows = [
        make_reading(time, station_id, **{AIR_TEMP: 33.0 + station_id})
        for time, station_id in station_by_time.items()
    ]
    feed.run(
        heat_episode_stream(
            feed.add(make_silver_df(spark, rows), col("station_id")), job_dir
        )
    )
    episode = (
        "VILA_NOVA",
        datetime(2024, 1, 31, 19),
        datetime(2024, 2, 1, 2),
        4,
        2,
        35.0,
    )
    assert_same_rows(read_heat_episodes(spark, job_dir), [episode])


def test_late_negative_value_retracts_rain_alert(spark, feed, job_dir):
    rows = [
        make_reading("2024-03-01 01:00", **{RAIN: 30.0}),
        make_reading("2024-02-29 19:00", **{RAIN: -0.1}),
    ]
    feed.run(
        rain_alert_stream(
            feed.add(make_silver_df(spark, rows), (col(RAIN) < 0).cast("int")), job_dir
        )
    )
    start = datetime(2024, 3, 1)
    assert_same_rows(
        read_rain_alerts(spark, job_dir),
        [(1, start, start + timedelta(days=1), 30.0, 30.0, 1)],
    )


def deliver_hot_and_wet_readings(spark, feed):
    """Queue a January reading followed by a June reading, and return the rows and their stream."""
    rows = [
        make_reading(f"2024-0{month}-15 12:00", **{AIR_TEMP: 35.0, RAIN: 40.0})
        for month in (1, 6)
    ]
    return rows, feed.add(make_silver_df(spark, rows), F.month("timestamp_local"))


@pytest.mark.parametrize(
    ("stream", "table", "rows"),
    [
        pytest.param(rain_alert_stream, "alerts", 4, id="rain"),
        pytest.param(heat_episode_stream, "episodes", 1, id="heat"),
        pytest.param(
            lambda silver, job_dir: gold_stream(
                silver, f"{job_dir}/gold", f"{job_dir}/progress"
            ),
            "gold",
            1,
            id="gold",
        ),
    ],
)
def test_batch_prunes_unaffected_partitions_and_uses_no_state_store(
    spark, feed, job_dir, stream, table, rows
):
    job = stream(deliver_hot_and_wet_readings(spark, feed)[1], job_dir)
    feed.deliver()
    run_available_now([job])
    corrupt_data_files(job_dir, "/mes=1/")
    feed.run(job)
    assert spark.read.parquet(f"{job_dir}/{table}/ano=2024/mes=6").count() == rows
    assert not Path(job_dir, "progress/state").exists()


def test_correction_beyond_allowed_lateness_does_not_scan_old_partitions(
    spark, feed, job_dir
):
    (january, june), silver = deliver_hot_and_wet_readings(spark, feed)
    correction_rows = [
        make_correction(1, january, "set", AIR_TEMP),
        make_correction(3, june, "set", AIR_TEMP),
    ]
    correction_rows.append(
        make_correction(2, january, "set", AIR_TEMP, issued_at=june["timestamp_local"])
    )
    corrections_df = feed.add(
        make_df(spark, "reading_corrections", correction_rows), F.month("issued_at")
    )
    job = correction_trail_stream(silver, corrections_df, job_dir)
    feed.deliver()
    run_available_now([job])
    corrupt_data_files(job_dir, "/mes=1/")
    feed.run(job)
    audit_trail_df = read_correction_trail(spark, job_dir).select(
        "correction_id", "matched", "old_value"
    )
    assert_same_rows(
        audit_trail_df, [(1, True, 35.0), (2, False, None), (3, True, 35.0)]
    )
