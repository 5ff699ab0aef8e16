"""Check that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import importlib
import importlib.util
import re

import pytest

from tempolake.catalog import PACKAGES, QUERIES
from tests.comparing import assert_matches_sql, plan_of

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for package in PACKAGES
    if importlib.util.find_spec(f"{package.__name__}.sql")
    for module in [importlib.import_module(f"{package.__name__}.sql")]
    for name in package.__all__
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, duck, name):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, duck, SQL_BY_QUERY[name])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(result)
    )
