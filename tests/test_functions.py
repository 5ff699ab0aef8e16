"""Tests for column expressions, focusing on edge cases that the plain Spark built-ins mishandle."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tempolake.functions.clock import (
    from_micros,
    utc_to_local,
    to_micros,
    month_range,
    parse_utc,
    with_adjacent_months,
)
from tempolake.functions.exact import as_decimal, exact_sum, exact_sum_or_null
from tempolake.functions.numbers import get_metric_limits, parse_number, value_bucket
from tempolake.functions.text import count_fields, split_fields, normalize_town_name
from tempolake.schema import AIR_TEMP, PRESSURE
from tempolake.settings import RANGE_RULES, RangeRule
from tempolake.sources.tables import create_local_df
from tests.comparing import collect_rows
from tests.plain_ingest import parse_fields


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in collect_rows(
            create_local_df(spark, rows, schema).select(expression)
        )
    ]


def test_parse_number_accepts_decimal_comma_sign_and_exponent(spark):
    cases = {
        " 1,5 ": 1.5,
        ",8": 0.8,
        "5,": 5.0,
        "25.3": 25.3,
        "+3": 3.0,
        "2e1": 20.0,
        "-Infinity": -math.inf,
    }
    assert evaluate(spark, parse_number("cell"), "cell string", zip(cases)) == list(
        cases.values()
    )


def test_parse_number_returns_null_for_invalid_text_even_if_spark_can_cast_it(spark):
    inputs = [
        None,
        "",
        "---",
        "NaN",
        "1,0f",
        "1d",
        "0x1p3",
        "1.234,5",
        "1 2",
        "e5",
        "infinit",
    ]
    assert set(evaluate(spark, parse_number("cell"), "cell string", zip(inputs))) == {
        None
    }


def test_parse_number_limits_are_inclusive(spark):
    inputs = ["-20,1", "-20", "50", "50,1", "inf"]
    values = evaluate(
        spark,
        parse_number("cell", *get_metric_limits(AIR_TEMP, RANGE_RULES)),
        "cell string",
        zip(inputs),
    )
    assert values == [None, -20.0, 50.0, None, None]


def test_overlapping_rules_give_the_tightest_limits():
    rules = [*RANGE_RULES, RangeRule("tropics", "bulbo_seco", lowest=5.0)]
    assert get_metric_limits(AIR_TEMP, rules) == (5.0, 50.0)
    assert get_metric_limits(PRESSURE, rules) == (-math.inf, math.inf)


def test_timestamps_are_parsed_strictly(spark):
    cases = {
        ("2023/01/02", "0 UTC"): datetime(2023, 1, 2),
        ("2023/1/2", "100 UTC"): datetime(2023, 1, 2, 1),
        ("2024/02/29", "2359"): datetime(2024, 2, 29, 23, 59),
        ("2024/03/10", "0230 UTC"): datetime(2024, 3, 10, 2, 30),
        **{
            ("2023/01/02", hour): None
            for hour in ("2400 UTC", "12:00", "00000", "0060", "0100 utc", "-100", None)
        },
        **{
            (day, "0000"): None
            for day in (
                "2023-01-02",
                "23/01/02",
                "2023/02/30",
                "02/01/2023",
                "2023/01/02\n",
                None,
            )
        },
    }
    assert evaluate(
        spark, from_micros(parse_utc()), "data_utc string, hora_utc string", cases
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("zone", "utc", "local"),
    [
        ("America/Fortaleza", datetime(2023, 1, 1), datetime(2022, 12, 31, 21)),
        (
            "America/Fortaleza",
            datetime(2024, 3, 10, 5, 30),
            datetime(2024, 3, 10, 2, 30),
        ),
        ("Europe/Lisbon", datetime(2024, 7, 1, 23, 30), datetime(2024, 7, 2, 0, 30)),
        ("Asia/Kolkata", datetime(1969, 12, 31, 12), datetime(1969, 12, 31, 17, 30)),
    ],
)
def test_utc_to_local_ignores_session_time_zone(spark, zone, utc, local):
    assert evaluate(
        spark, utc_to_local(to_micros("utc"), zone), "utc timestamp_ntz", [(utc,)]
    ) == [local]


def test_month_helpers_cross_year_boundary():
    assert with_adjacent_months([(2025, 1)]) == [(2024, 12), (2025, 1), (2025, 2)]
    assert month_range(date(2024, 11, 30), date(2025, 1, 1)) == [
        (2024, 11),
        (2024, 12),
        (2025, 1),
    ]
    assert month_range(date(2025, 2, 1), date(2025, 1, 1)) == []


def test_normalize_town_name_preserves_accents_and_does_not_trim(spark):
    towns = [(" São  João",), ("",), (None,)]
    assert evaluate(spark, normalize_town_name(), "municipio string", towns) == [
        "_SÃO__JOÃO",
        "",
        None,
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text('a;;"" \x85', max_size=10), min_size=100, max_size=100))
def test_field_splitting_matches_csv_module(spark, lines):
    line = col("line")
    actual = collect_rows(
        create_local_df(spark, zip(lines), "line string").select(
            split_fields(line), count_fields(line)
        )
    )
    assert actual == [(parse_fields(text), len(parse_fields(text))) for text in lines]


def test_exact_sum_matches_sum_of_decimal_representations(spark):
    rng = random.Random(1)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(8), rng.randrange(8))
        for _ in range(2000)
    ]
    df = create_local_df(spark, zip([*values, None]), "value double").repartition(5)
    assert df.agg(exact_sum("value")).first()[0] == sum(
        Decimal(repr(value)) for value in values
    )


@pytest.mark.parametrize("values", [[None], [1.0, math.inf], [math.inf, -math.inf]])
def test_exact_sum_is_null_without_a_finite_total(spark, values):
    assert evaluate(spark, exact_sum("value"), "value double", zip(values)) == [None]


def test_decimal_overflow_raises_except_in_exact_sum_or_null(spark):
    assert evaluate(spark, exact_sum_or_null("value"), "value double", [(1e300,)]) == [
        None
    ]
    for expression in (exact_sum("value"), as_decimal(col("value"))):
        with pytest.raises(PySparkException, match="too large"):
            evaluate(spark, expression, "value double", [(1e18,)])


def test_value_bucket_is_monotonic(spark):
    values = [-1e300, -9999.0, -1.0, -1e-9, 0.0, 1e-9, 0.5, 25.0, 1e300]
    buckets = evaluate(spark, value_bucket("value", 16), "value double", zip(values))
    assert buckets == sorted(buckets)
