"""Registry of all queries by name, used by the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tempolake import audits, climate, models, network, plans, quality, streaming

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (plans, audits, quality, climate, network, models, streaming)
QUERIES: dict[str, Query] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
