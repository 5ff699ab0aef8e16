"""Directory layout of a data lake."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tempolake.sources.scratch import get_scratch_path


@dataclass(frozen=True)
class Lake:
    """Paths to the landing directory, the bronze, silver and gold layers, and the run reports."""

    landing: str
    bronze: str
    silver: str
    gold: str
    reports: str

    @classmethod
    def under(cls, root: str) -> Lake:
        """Return the default layout, with each path a subdirectory of `root`."""
        root = root.rstrip("/")
        return cls(
            f"{root}/landing",
            f"{root}/bronze",
            f"{root}/silver",
            f"{root}/gold",
            f"{root}/reports",
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Return an empty lake scoped to the lifetime of the Spark application."""
        return cls.under(get_scratch_path(spark, "lake"))


def new_report_dir(reports_dir: str, report_type: str) -> str:
    """Return a unique directory path for a run's report, so earlier reports are never overwritten."""
    return f"{reports_dir}/{report_type}/run={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
