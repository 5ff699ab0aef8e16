"""Numeric parsing and validation helpers.

These are called once per metric, so each uses a single SQL expression rather than chained Column
calls to keep planning time low for 17-metric queries.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, shiftright

from tempolake.schema import METRICS, MISSING_VALUE_SENTINEL
from tempolake.settings import RangeRule

DECIMAL_PATTERN = r"(?:\d+[.,]?\d*|[.,]\d+)"
_SCIENTIFIC_OR_INF_PATTERN = (
    rf"(?i)^\s*[+-]?(?:{DECIMAL_PATTERN}e[+-]?\d+|inf|infinity)\s*\z"
)


def _parse_number_sql(raw_sql: str, min_value: float, max_value: float) -> str:
    """Build the SQL expression that parses a string as a double and checks its range.

    Spark's cast also accepts `NaN`, `3d` and hexadecimal, so strings with letters must match a regex first.
    Comparing upper and lower case skips the regex for nearly all values. Even infinite bounds are
    checked, because Spark's codegen extracts a repeated subexpression into its own method: inlining
    17 parsers would make a single method too large for the JVM to compile.
    """
    can_cast = f"lower({raw_sql}) = upper({raw_sql}) OR {raw_sql} RLIKE r'{_SCIENTIFIC_OR_INF_PATTERN}'"
    parsed = f"try_cast(replace(if({can_cast}, {raw_sql}, NULL), ',', '.') AS DOUBLE)"
    return f"if({parsed} >= double('{min_value}') AND {parsed} <= double('{max_value}'), {parsed}, NULL)"


def parse_number(
    name: str, min_value: float = -math.inf, max_value: float = math.inf
) -> Column:
    """Parse a string column as a double, allowing decimal commas. Invalid or out-of-range values become null."""
    return expr(_parse_number_sql(f"`{name}`", min_value, max_value))


def has_any_valid_metric(metrics: Sequence[str], rules: Sequence[RangeRule]) -> Column:
    """Check whether any raw column in `metrics` parses to an in-range number, short-circuiting on the first match."""
    predicates = (
        f"exists(array({', '.join(group)}), cell -> {_parse_number_sql('cell', *limits)} IS NOT NULL)"
        for limits, group in itertools.groupby(
            metrics, lambda metric: get_metric_limits(metric, rules)
        )
    )
    return expr(" OR ".join(predicates) or "false")


def finite(name: str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return expr(f"if(abs(`{name}`) < double('inf'), `{name}`, NULL)")


def is_finite(name: str) -> Column:
    """Return a filter for finite values that supports Parquet predicate pushdown."""
    return expr(f"`{name}` > double('-inf') AND `{name}` < double('inf')")


def is_valid_measurement(name: str) -> Column:
    """Check that a value is finite and is not the data loggers' missing-value sentinel."""
    return expr(
        f"abs(`{name}`) < double('inf') AND `{name}` <> {MISSING_VALUE_SENTINEL}D"
    )


def nan_to_null(name: str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return expr(f"if(isnan(`{name}`), NULL, `{name}`)")


def get_metric_limits(metric: str, rules: Sequence[RangeRule]) -> tuple[float, float]:
    """Return the tightest lower and upper bounds that `rules` set for a metric. Unset bounds are infinite."""
    metric_rules = [rule for rule in rules if rule.applies_to(metric)]
    return (
        max(
            (rule.lowest for rule in metric_rules if rule.lowest is not None),
            default=-math.inf,
        ),
        min(
            (rule.highest for rule in metric_rules if rule.highest is not None),
            default=math.inf,
        ),
    )


def metric_index() -> Column:
    """Return the zero-based index in `METRICS` of the `metric` column's value, or -1 if it is unknown."""
    return expr(f"int(array_position(array{METRICS!r}, metric)) - 1")


def is_within_limits(
    value_sql: str, index_sql: str, rules: Sequence[RangeRule]
) -> Column:
    """Build the range check for long-format rows, given a value and its metric's index in `METRICS`."""
    limits = [get_metric_limits(metric, rules) for metric in METRICS]
    min_values, max_values = (
        ", ".join(f"double('{limit}')" for limit in bounds)
        for bounds in zip(*limits, strict=True)
    )
    return expr(
        f"{value_sql} >= array({min_values})[{index_sql}] AND {value_sql} <= array({max_values})[{index_sql}]"
    )


def sorted_array_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle elements if its size is even."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def value_bucket(name: str, resolution: int) -> Column:
    """Map a value to an order-preserving, log-scale bucket index. Relative bucket width is about 1/`resolution`."""
    return expr(f"floor(signum(`{name}`) * log1p(abs(`{name}`)) * {resolution:d})")
