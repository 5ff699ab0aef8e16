"""Deployment settings: the ingestion window, time zone, range rules and daily aggregates."""

from __future__ import annotations

from dataclasses import dataclass

from tempolake.schema import (
    AIR_TEMP,
    AIR_TEMP_MAX,
    AIR_TEMP_MIN,
    HUMIDITY,
    RADIATION,
    RAIN,
    WIND_SPEED,
)


@dataclass(frozen=True)
class RangeRule:
    """Inclusive bounds for every metric whose name contains `fragment`; None means unbounded."""

    name: str
    fragment: str
    lowest: float | None = None
    highest: float | None = None

    def applies_to(self, metric: str) -> bool:
        return self.fragment in metric


@dataclass(frozen=True)
class RollupRule:
    """A daily aggregate: the max, min, sum or mean of a metric, rounded to `digits` decimal places."""

    output: str
    metric: str
    kind: str
    digits: int


@dataclass(frozen=True)
class DifferenceRule:
    """The difference between two daily rollup outputs, computed before they are rounded."""

    output: str
    minuend: str
    subtrahend: str
    digits: int


# Physical limits enforced during cleaning.
RANGE_RULES = (
    RangeRule("humidity", HUMIDITY, 0.0, 100.0),
    RangeRule("rain", RAIN, 0.0),
    RangeRule("temperature", "temperatura", -20.0, 50.0),
)

# Aggregates for the daily mart. Its published "gust" column is the maximum hourly wind speed.
GOLD_RULES = (
    RollupRule("temp_maxima_diaria_c", AIR_TEMP_MAX, "max", 2),
    RollupRule("temp_minima_diaria_c", AIR_TEMP_MIN, "min", 2),
    RollupRule("precipitacao_total_diaria_mm", RAIN, "sum", 1),
    RollupRule("temp_media_diaria_c", AIR_TEMP, "mean", 2),
    RollupRule("umidade_media_diaria_percentual", HUMIDITY, "mean", 2),
    RollupRule("radiacao_total_diaria_kj_m2", RADIATION, "sum", 2),
    RollupRule("vento_velocidade_media_diaria_ms", WIND_SPEED, "mean", 2),
    RollupRule("vento_rajada_maxima_diaria_ms", WIND_SPEED, "max", 2),
)
GOLD_DIFFERENCES = (
    DifferenceRule(
        "amplitude_termica_diaria_c", "temp_maxima_diaria_c", "temp_minima_diaria_c", 2
    ),
)

WINDOW_YEARS = 5


def year_window(last_year: int, length: int = WINDOW_YEARS) -> range:
    """Return the rolling window of archive years up to and including `last_year`."""
    return range(last_year - length + 1, last_year + 1)


@dataclass(frozen=True)
class Settings:
    """Configuration for the bronze, silver and gold stages.

    `years=None` selects all archives, and an empty `name_filter` selects files from all states.
    """

    years: range | None = year_window(2025)
    name_filter: str = "_NE_PB_"
    zone: str = "America/Fortaleza"
    range_rules: tuple[RangeRule, ...] = RANGE_RULES
    gold_rules: tuple[RollupRule, ...] = GOLD_RULES


DEFAULTS = Settings()
