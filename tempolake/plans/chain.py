"""Run the bronze, silver and gold stages as a pipeline that stops on failure and can be resumed."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tempolake.plans.bronze import build_bronze, create_lake_with_archives
from tempolake.plans.gold import build_gold
from tempolake.plans.lake import Lake
from tempolake.plans.silver import build_silver
from tempolake.schema import GOLD, SILVER
from tempolake.settings import DEFAULTS, Settings
from tempolake.sources.files import Journal, Location
from tempolake.sources.layers import Layer, bronze_layer, gold_layer, silver_layer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that reads stored data, writes `layer` and returns the number of rows written."""

    name: str
    run: Callable[[SparkSession, Lake, Settings], int]
    layer: Callable[[SparkSession, Lake], Layer]


BRONZE_STAGE = Stage(
    "bronze",
    lambda spark, lake, settings: build_bronze(
        spark, lake.landing, lake.bronze, lake.reports, settings
    ).rows,
    lambda spark, lake: bronze_layer(spark, lake.bronze),
)
SILVER_STAGE = Stage(
    "silver",
    lambda spark, lake, settings: build_silver(
        spark, lake.bronze, lake.silver, settings
    ).rows,
    lambda spark, lake: silver_layer(spark, lake.silver),
)
GOLD_STAGE = Stage(
    "gold",
    lambda spark, lake, settings: build_gold(
        spark, lake.silver, lake.gold, settings
    ).rows,
    lambda spark, lake: gold_layer(spark, lake.gold),
)
STAGES = (BRONZE_STAGE, SILVER_STAGE, GOLD_STAGE)


@dataclass(frozen=True)
class StageResult:
    """The outcome of a stage in one run: `done`, `reused`, `failed` or `not_started`."""

    stage: str
    outcome: str = "not_started"
    rows: int = 0
    seconds: float = 0.0


class StageFailed(RuntimeError):
    """Raised when a stage fails. `results` holds each stage's outcome; the original exception is chained."""

    def __init__(self, stage: str, results: list[StageResult]) -> None:
        super().__init__(f"The {stage} stage failed")
        self.stage = stage
        self.results = results


def run_pipeline(
    spark: SparkSession,
    lake: Lake,
    settings: Settings = DEFAULTS,
    stages: Sequence[Stage] = STAGES,
    resume: bool = False,
) -> list[StageResult]:
    """Run the stages in order. A failure raises `StageFailed`; an empty layer ends the run without error.

    With `resume`, skip the stages that the previous run completed, provided that it is unfinished
    and used the same paths and settings.
    """
    journal = Journal(Location(spark, lake.reports) / "_runs")
    job_key = repr((lake, settings))
    last_run = journal.latest() if resume else None
    completed = (
        last_run["completed"]
        if last_run and last_run["job"] == job_key and not last_run["finished"]
        else {}
    )
    results = [StageResult(stage.name) for stage in stages]

    for index, stage in enumerate(stages):
        if stage.name in completed:
            results[index] = StageResult(stage.name, "reused", completed[stage.name])
            continue
        journal.append({"job": job_key, "completed": completed, "finished": False})
        start_time = time.monotonic()
        try:
            completed[stage.name] = stage.run(spark, lake, settings)
        except Exception as error:
            results[index] = StageResult(
                stage.name, "failed", 0, time.monotonic() - start_time
            )
            raise StageFailed(stage.name, results) from error
        results[index] = StageResult(
            stage.name, "done", completed[stage.name], time.monotonic() - start_time
        )
        log.info(
            "Stage %s wrote %d rows in %.1f s",
            stage.name,
            results[index].rows,
            results[index].seconds,
        )
        if stage.layer(spark, lake).is_empty():
            break

    journal.append({"job": job_key, "completed": completed, "finished": True})
    return results


def archives_to_gold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline on the downloaded archives and return the gold layer."""
    lake = create_lake_with_archives(spark, data_dir, settings)
    run_pipeline(spark, lake, settings)
    return gold_layer(spark, lake.gold).read_as(GOLD)


def full_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze and silver for all years and states, and return the silver layer."""
    backfill_settings = replace(DEFAULTS, years=None, name_filter="")
    lake = create_lake_with_archives(spark, data_dir, backfill_settings)
    run_pipeline(spark, lake, backfill_settings, (BRONZE_STAGE, SILVER_STAGE))
    return silver_layer(spark, lake.silver).read_as(SILVER).drop("station_id")
