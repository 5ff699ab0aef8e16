"""Tests for storage layers and scratch directories, including recovery from simulated mid-commit crashes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tempolake.sources.files import Location
from tempolake.sources.layers import Layer, overwrite_table
from tempolake.sources.scratch import (
    IterationCheckpoint,
    materialized,
    get_scratch_path,
)
from tempolake.sources.tables import create_local_df
from tests.comparing import assert_same_rows, list_data_files

ROWS = [("a", 1, 1), ("b", 2, 1), ("c", 3, 2)]


def make_df(spark, rows):
    return create_local_df(spark, rows, "name string, value int, part int")


@pytest.fixture
def layer(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "layer"), ("part",))
    layer.replace(make_df(spark, ROWS))
    return layer


def get_partition_names(files):
    return {Path(file).parent.name for file in files}


def test_replace_overwrites_only_partitions_with_new_rows(spark, layer):
    files_before = list_data_files(layer.path)
    assert layer.replace(make_df(spark, [])) == 0
    assert list_data_files(layer.path) == files_before
    assert layer.replace(make_df(spark, [("z", 9, 1)])) == 1
    assert get_partition_names(files_before & list_data_files(layer.path)) == {"part=2"}
    assert_same_rows(layer.read(), [("z", 9, 1), ROWS[2]])


def test_missing_partitions_read_as_empty(layer):
    assert_same_rows(layer.read([(2,), (7,)]), [ROWS[2]])
    assert_same_rows(layer.read([(7,)]), [])


def test_schema_evolution_preserves_existing_columns(spark, tmp_path):
    layer = Layer(spark, str(tmp_path), ("part",))
    make_df(spark, ROWS[:1]).write.parquet(layer.path, "append", "part")
    layer.append(make_df(spark, ROWS[2:]).withColumnRenamed("value", "other"))
    assert_same_rows(
        layer.read().select("name", "value", "other"), [("a", 1, None), ("c", None, 3)]
    )


def test_unpartitioned_table_is_read_only(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "flat"), ("part",))
    make_df(spark, ROWS).write.parquet(layer.path)
    with pytest.raises(ValueError, match="outside partition folders"):
        layer.rewrite([(2,)], layer.read().schema, lambda rows: rows)
    assert_same_rows(layer.read([(1,)]), ROWS[:2])


def test_upsert_rewrites_only_files_with_matching_keys(spark, layer):
    initial_files = list_data_files(layer.path)
    layer.append(make_df(spark, [("e", 5, 1)]))
    files_before = list_data_files(layer.path)
    updates_df = make_df(spark, [("a", 7, 1), ("d", 8, 2)])
    layer.upsert(
        updates_df,
        updates_df.select("name"),
        layer.files_holding(updates_df.select("name"), [(1,), (2,)]),
    )
    assert files_before - list_data_files(layer.path) == {
        file for file in initial_files if "part=1" in file
    }
    assert_same_rows(layer.read(), [("a", 7, 1), *ROWS[1:], ("d", 8, 2), ("e", 5, 1)])


def test_rewrite_publishes_the_validated_files(layer):
    validated_files = set()
    layer.rewrite(
        None,
        layer.read().schema,
        lambda rows: rows,
        lambda staged_df: validated_files.update(staged_df.inputFiles()),
    )
    assert {
        "/".join(file.split("/")[-2:]) for file in validated_files
    } == list_data_files(layer.path)


def test_upsert_handles_special_characters_in_partition_paths(spark, tmp_path):
    names = ["a b", "100%", "São/João", "x[1]*{y}", "q+r=s", ""]
    layer = Layer(spark, str(tmp_path / "my layer"), ("name",))
    layer.replace(make_df(spark, [(name, 1, 1) for name in names]))
    updates_df = make_df(spark, [(name, 2, 1) for name in names])
    layer.upsert(
        updates_df,
        updates_df.select("name"),
        layer.files_holding(updates_df.select("name"), [(name,) for name in names]),
    )
    assert_same_rows(layer.read(), [(name, 2, 1) for name in names])


def test_overwrite_table_replaces_own_output_but_not_unrelated_files(spark, tmp_path):
    for rows in (ROWS, [], ROWS[:1]):
        assert_same_rows(
            overwrite_table(make_df(spark, rows), str(tmp_path / "table")), rows
        )
    with pytest.raises(FileExistsError):
        overwrite_table(make_df(spark, ROWS), str(tmp_path))


def test_rewrite_can_empty_a_partition(layer):
    layer.rewrite(
        [(1,), (2,)], layer.read().schema, lambda rows: rows.filter("name = 'a'")
    )
    assert_same_rows(layer.read(), ROWS[:1])
    assert not list(Path(layer.path, "_staged").iterdir())


def test_rewrite_leaves_files_unchanged_when_validation_fails(layer):
    def fail_validation(_):
        raise ValueError("refused")

    files_before = list_data_files(layer.path)
    with pytest.raises(ValueError, match="refused"):
        layer.rewrite(
            [(1,)], layer.read().schema, lambda rows: rows.limit(1), fail_validation
        )
    layer.recover()
    assert list_data_files(layer.path) == files_before


@pytest.mark.parametrize("renames", [1, 2, 3])
def test_recovers_from_crash_between_renames_without_data_loss_or_duplicates(
    layer, monkeypatch, renames
):
    original_move_to = Location.move_to
    completed_renames = []

    def failing_move_to(source, target):
        if len(completed_renames) == renames:
            raise KeyboardInterrupt
        completed_renames.append(original_move_to(source, target))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", failing_move_to)
        layer.rewrite(
            [(1,)],
            layer.read().schema,
            lambda rows: rows.withColumn("value", col("value") * 10),
        )
    for _ in range(2):
        layer.recover()
        assert_same_rows(layer.read(), [("a", 10, 1), ("b", 20, 1), ROWS[2]])


def test_new_partition_directory_is_published_with_a_single_rename(
    spark, tmp_path, monkeypatch
):
    layer = Layer(
        spark, str(tmp_path), ("part", "name"), fixed_schema=make_df(spark, []).schema
    )
    layer.replace(make_df(spark, ROWS))
    rows = [("a", 4, 1), ("d", 5, 1), *((f"town{i}", i, 3) for i in range(20))]
    original_move_to = Location.move_to
    target_paths = []
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda source, target: target_paths.append(target.path)
        or original_move_to(source, target),
    )
    layer.swap_files([], make_df(spark, rows))
    assert [path for path in target_paths if "part=3" in path] == [
        f"{layer.path}/part=3"
    ]
    assert_same_rows(layer.read(), ROWS + rows)


@pytest.mark.parametrize("stop_at", ["part=1/name=d", "part=3", "change.json"])
def test_recovers_from_crash_between_directory_renames_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, stop_at
):
    layer = Layer(
        spark, str(tmp_path), ("part", "name"), fixed_schema=make_df(spark, []).schema
    )
    layer.replace(make_df(spark, ROWS))
    original_move_to = Location.move_to
    rows = [("a", 4, 1), ("d", 5, 1), ("e", 6, 3)]

    def failing_move_to(source, target):
        if target.path.endswith(stop_at):
            raise KeyboardInterrupt
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", failing_move_to)
        layer.swap_files([], make_df(spark, rows))
    layer.recover()
    assert_same_rows(layer.read(), ROWS + rows)


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert get_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_materialized_data_is_deleted_on_context_exit(spark):
    with materialized(make_df(spark, ROWS), "test") as materialized_df:
        assert_same_rows(materialized_df, ROWS)
        scratch_dir = Path(
            materialized_df.inputFiles()[0].removeprefix("file://")
        ).parent
        assert scratch_dir.exists()
    assert not scratch_dir.exists()


def test_iteration_checkpoint_retains_only_latest_iteration(spark):
    checkpoint = IterationCheckpoint("test")
    first_df, _ = checkpoint.advance(make_df(spark, ROWS))
    second_df, count = checkpoint.advance(first_df.filter("part = 1"))
    assert (
        count == 2
        and not Path(first_df.inputFiles()[0].removeprefix("file://")).exists()
    )
    assert_same_rows(second_df, ROWS[:2])
