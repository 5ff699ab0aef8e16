"""Exact arithmetic on doubles, using their decimal string representations.

Floating-point sums depend on summation order, which is nondeterministic in Spark. A total at a
rounding tie or threshold could therefore give different results between runs; exact sums avoid this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, format_string, raise_error, when

EXACT_DECIMAL_TYPE = "DECIMAL(36, 18)"


def _raise_on_overflow(abs_value: Column, label: str) -> Column:
    """Fail the job if `abs_value` is finite, so that an overflow doesn't silently become null."""
    return when(
        abs_value < float("inf"),
        raise_error(format_string(f"{label} is too large to be exact: %s", abs_value)),
    )


def as_decimal(value: Column) -> Column:
    """Cast a double to decimal, returning null for NaN and infinity. A finite magnitude >= 1e18 fails the job."""
    return coalesce(
        value.try_cast(EXACT_DECIMAL_TYPE), _raise_on_overflow(F.abs(value), "A value")
    )


def magnitude(col_name: str) -> Column:
    """Sum a column's absolute values. Return null if there are no values, or infinity if any value is infinite."""
    return expr(f"sum(abs(`{col_name}`))")


def exact_sum_or_null(col_name: str) -> Column:
    """Compute the exact decimal sum of a double column, which must not contain NaN.

    Return null if there are no values, any value is infinite, or the absolute values sum to 1e18 or more.
    Casting a double to decimal goes through a string and is slow, so values with up to four decimal
    places (the most that instruments report) are scaled by 1e4 and summed as integers instead.
    """
    value = f"`{col_name}`"
    scaled = f"rint({value} * 1e4)"
    is_fast_path = f"(abs({value}) < 1e5 AND {scaled} / 1e4 = {value})"
    fast_sum = f"coalesce(sum(CAST(if({is_fast_path}, {scaled}, NULL) AS BIGINT)), 0) * 0.0001BD"
    fallback_sum = f"coalesce(try_sum(try_cast(if({is_fast_path}, NULL, {value}) AS {EXACT_DECIMAL_TYPE})), 0)"
    return expr(
        f"if(sum(abs({value})) < 1e18, {fast_sum} + try_cast({fallback_sum} AS {EXACT_DECIMAL_TYPE}), NULL)"
    )


def exact_sum(col_name: str) -> Column:
    """Compute the same sum as `exact_sum_or_null`, but fail the job if finite values overflow."""
    return coalesce(
        exact_sum_or_null(col_name),
        _raise_on_overflow(magnitude(col_name), f"A total of {col_name}"),
    )
