"""Metrics collected with Spark's Observation API during a write, without an extra pass over the data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation


class ObservedMetrics:
    """Named aggregates over a DataFrame, available once an action on it has completed."""

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()

    def on(self, rows: DataFrame) -> DataFrame:
        """Attach the observation to `rows`. Each instance supports only one DataFrame and one action."""
        return rows.observe(self._observation, *self._aggregates)

    def get(self, name: str, default: Any) -> Any:
        """Return the named metric, or `default` if Spark pruned the observed plan because it produced no rows."""
        is_pruned = self._observation._jo.getRow().length() == 0
        return default if is_pruned else self._observation.get[name]
