"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tempolake import quality
from tempolake.operators.cleaning import clean, clean_for_merge, with_fold
from tempolake.operators.rollup import to_gold
from tempolake.operators.series import compute_daily_rain, build_hourly_arrays
from tempolake.plans import merges
from tempolake.plans.silver import build_silver
from tempolake.schema import AIR_TEMP, INSTANT_KEY, METRICS
from tempolake.settings import GOLD_RULES
from tempolake.sources.layers import Layer, silver_layer
from tempolake.sources.tables import read_bronze, read_silver, table_path
from tests.comparing import plan_of

# Methods with more bytes of bytecode than this are interpreted by the JVM instead of JIT-compiled.
JIT_LIMIT = 8000


def get_max_method_size(rows):
    rows.collect()
    stages = rows._jdf.queryExecution().debug().codegenToSeq()
    return max(
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    )


@pytest.fixture
def bronze(spark, made_up_dir):
    return read_bronze(spark, made_up_dir)


@pytest.fixture
def silver(spark, made_up_dir):
    return read_silver(spark, made_up_dir)


def test_cleaning_partially_deduplicates_before_single_shuffle(bronze):
    for plan in map(plan_of, (clean(bronze), clean_for_merge(bronze))):
        assert plan.count("Exchange") == 1
        assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
        assert "Python" not in plan


def test_build_silver_uses_one_scan_and_one_shuffle(
    spark, made_up_dir, lake, monkeypatch
):
    original_save, plans = Layer._save, []

    def capture_plan(layer, rows, *args):
        plans.append(plan_of(rows))
        original_save(layer, rows, *args)

    monkeypatch.setattr(Layer, "_save", capture_plan)
    build_silver(spark, table_path(made_up_dir, "bronze_readings"), lake.silver)
    assert [(plan.count("Exchange"), plan.count("FileScan")) for plan in plans] == [
        (1, 1)
    ]


def test_station_series_use_one_scan_one_shuffle_and_no_python_udfs(
    spark, made_up_dir, silver
):
    reports = (
        quality.temperature_spikes,
        quality.temperature_gap_fill,
        quality.cross_file_dedup,
    )
    for df in (
        compute_daily_rain(silver),
        build_hourly_arrays(silver, AIR_TEMP),
        *(report(spark, made_up_dir) for report in reports),
    ):
        assert re.findall("Exchange|FileScan|Python|InArrow|InPandas", plan_of(df)) == [
            "Exchange",
            "FileScan",
        ]


def test_joining_cleaned_rows_to_silver_shuffles_each_side_once(bronze, silver):
    joined_df = clean_for_merge(bronze).join(
        with_fold(silver), list(INSTANT_KEY), "full"
    )
    assert plan_of(joined_df).count("Exchange") == 2


def test_upsert_shuffles_each_side_once(spark, bronze, silver, lake, monkeypatch):
    original_save, plans = merges.save, []
    monkeypatch.setattr(
        merges,
        "save",
        lambda rows, folder: plans.append(plan_of(rows)) or original_save(rows, folder),
    )
    silver_layer(spark, lake.silver).replace(silver)
    merges.upsert_delivery(bronze, lake.silver, lake.reports)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2]


def test_gold_partially_aggregates_before_single_shuffle_and_prunes_columns(silver):
    gold = to_gold(silver)
    assert plan_of(gold).count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*- HashAggregate.*partial_", plan_of(gold))
    scanned_columns = (
        gold._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .requiredSchema()
        .fieldNames()
    )
    assert set(scanned_columns) & set(METRICS) == {rule.metric for rule in GOLD_RULES}


def test_codegen_methods_stay_under_jit_limit(bronze, silver):
    assert get_max_method_size(clean(bronze)) < JIT_LIMIT
    assert get_max_method_size(to_gold(silver)) < JIT_LIMIT
