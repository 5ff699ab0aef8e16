"""Rule-driven daily aggregates per town, computed with exact arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, get, lit

from tempolake.functions.clock import local_date
from tempolake.functions.exact import EXACT_DECIMAL_TYPE, exact_sum_or_null, magnitude
from tempolake.functions.numbers import nan_to_null
from tempolake.functions.text import normalize_town_name
from tempolake.operators.columns import conform_to_schema, require_columns
from tempolake.schema import GOLD, GOLD_KEY
from tempolake.settings import GOLD_DIFFERENCES, GOLD_RULES, RollupRule

AGGREGATION_KINDS = ("max", "min", "sum", "mean")


def _build_partial_aggregates(rule: RollupRule) -> dict[str, Column]:
    """Build the partial aggregates a rule needs. Rules on the same metric share them."""
    metric = rule.metric
    if rule.kind in ("max", "min"):
        return {f"{rule.kind}_{metric}": expr(f"{rule.kind}(`{metric}`)")}
    aggregates = {
        f"total_{metric}": exact_sum_or_null(metric),
        f"magnitude_{metric}": magnitude(metric),
    }
    return aggregates | (
        {f"count_{metric}": count(metric)} if rule.kind == "mean" else {}
    )


def _unrounded_result_sql(rule: RollupRule) -> str:
    """Build SQL for a rule's exact result, yielding null if it is undefined, infinite or overflows the decimal type."""
    metric = rule.metric
    if rule.kind == "sum":
        return f"if(`magnitude_{metric}` IS NULL, 0, `total_{metric}`)"
    if rule.kind == "mean":
        return f"try_divide(`total_{metric}`, `count_{metric}`)"
    return f"try_cast(`{rule.kind}_{metric}` AS {EXACT_DECIMAL_TYPE})"


def _is_finite_sql(rule: RollupRule) -> str:
    prefix = rule.kind if rule.kind in ("max", "min") else "magnitude"
    return f"abs(`{prefix}_{rule.metric}`) < double('inf')"


def _aggregate_days(silver: DataFrame, rules: Sequence[RollupRule]) -> DataFrame:
    """Aggregate by local date and normalized town name. Map-side aggregation avoids skew from large towns."""
    unknown_kinds = {rule.kind for rule in rules} - set(AGGREGATION_KINDS)
    if unknown_kinds:
        raise ValueError(f"Unknown kinds of aggregate: {sorted(unknown_kinds)}")
    metrics = dict.fromkeys(rule.metric for rule in rules)
    aggregates = {
        name: aggregate
        for rule in rules
        for name, aggregate in _build_partial_aggregates(rule).items()
    }
    return (
        silver.filter("municipio IS NOT NULL AND timestamp_local IS NOT NULL")
        .select(
            local_date(),
            normalize_town_name().alias("municipio"),
            *(nan_to_null(name).alias(name) for name in metrics),
        )
        .groupBy(*GOLD_KEY)
        .agg(
            count("*").alias("readings"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )


def _round_or_fail_sql(
    output_column: str, value_sql: str, is_finite_sql: str, digits: int
) -> str:
    """Build SQL that rounds half to even and fails the job if a finite value overflows, rather than writing null."""
    dtype = GOLD[output_column].dataType.simpleString()
    message_sql = f"concat('{output_column} does not fit {dtype} for ', municipio)"
    fallback_sql = f"if({is_finite_sql}, raise_error({message_sql}), NULL)"
    return f"coalesce(try_cast(bround({value_sql}, {digits}) AS {dtype}), {fallback_sql}) AS {output_column}"


def get_applicable_rules(
    rules: Sequence[RollupRule], silver: DataFrame
) -> list[RollupRule]:
    """Return the rules whose metric column exists in `silver`."""
    columns = set(silver.columns)
    return [rule for rule in rules if rule.metric in columns]


def day_totals(
    silver: DataFrame, rules: Sequence[RollupRule] = GOLD_RULES
) -> DataFrame:
    """Compute exact, unrounded daily aggregates per town for the rules that apply to `silver`."""
    require_columns(silver, ("timestamp_local", "municipio"))
    if (dtype := dict(silver.dtypes)["timestamp_local"]) != "timestamp_ntz":
        raise TypeError(f"timestamp_local must be a wall-clock time, not {dtype}")
    applicable_rules = get_applicable_rules(rules, silver)
    return _aggregate_days(
        silver if applicable_rules else silver.filter("false"), applicable_rules
    )


def merge_partial_totals(totals: DataFrame) -> DataFrame:
    """Merge partial `day_totals` results into one row per local date and town."""

    def merge_aggregate(name: str, dtype: str) -> Column:
        prefix, _, metric = name.partition("_")
        if prefix == "total":
            return expr(
                f"if(sum(`magnitude_{metric}`) < 1e18, try_cast(try_sum(`{name}`) AS {dtype}), NULL)"
            )
        return expr(f"{prefix if prefix in ('max', 'min') else 'sum'}(`{name}`)")

    aggregates = (
        merge_aggregate(name, dtype).alias(name)
        for name, dtype in totals.dtypes
        if name not in GOLD_KEY
    )
    return totals.groupBy(*GOLD_KEY).agg(*aggregates)


def totals_to_gold(
    totals: DataFrame, rules: Sequence[RollupRule] = GOLD_RULES
) -> DataFrame:
    """Compute rounded results from `day_totals` output and conform them to the gold schema."""
    rules_by_output = {
        rule.output: rule
        for rule in rules
        if _build_partial_aggregates(rule).keys() <= set(totals.columns)
    }
    output_exprs = [
        _round_or_fail_sql(
            rule.output, _unrounded_result_sql(rule), _is_finite_sql(rule), rule.digits
        )
        for rule in rules_by_output.values()
    ]
    for difference in GOLD_DIFFERENCES:
        if (
            difference.minuend in rules_by_output
            and difference.subtrahend in rules_by_output
        ):
            operands = (
                rules_by_output[difference.minuend],
                rules_by_output[difference.subtrahend],
            )
            value_sql = " - ".join(map(_unrounded_result_sql, operands))
            is_finite_sql = " AND ".join(map(_is_finite_sql, operands))
            output_exprs.append(
                _round_or_fail_sql(
                    difference.output, value_sql, is_finite_sql, difference.digits
                )
            )
    return conform_to_schema(
        totals.selectExpr(
            *GOLD_KEY,
            *output_exprs,
            "year(data_local) AS ano",
            "month(data_local) AS mes",
        ),
        GOLD,
    )


def to_gold(silver: DataFrame, rules: Sequence[RollupRule] = GOLD_RULES) -> DataFrame:
    """Aggregate silver readings into the daily mart, using the fixed gold schema.

    Outputs whose metric column is missing from `silver` are null, including sums. If all are missing, the result is empty.
    """
    return totals_to_gold(day_totals(silver, rules), rules)


def compute_daily_results(silver: DataFrame, rules: Sequence[RollupRule]) -> DataFrame:
    """Return one row per local date, town and rule. Infinite, undefined and overflowing results are null."""
    dtype = "DECIMAL(20, 4)"
    results_sql = ", ".join(
        f"try_cast(bround({_unrounded_result_sql(rule)}, {rule.digits:d}) AS {dtype})"
        for rule in rules
    )
    output_names = lit([rule.output for rule in rules]).cast("array<string>")
    return (
        _aggregate_days(silver, rules)
        .selectExpr(
            *GOLD_KEY,
            f"posexplode(CAST(array({results_sql}) AS ARRAY<{dtype}>)) AS (rule_no, result)",
        )
        .select(*GOLD_KEY, get(output_names, "rule_no").alias("output_name"), "result")
    )
