"""Compare each query with its SQL equivalent, if any, on combined sample and edge-case data."""

import importlib

import pytest

from barloom.plans.catalogue import QUERIES
from tests.comparing import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_equivalent(spark, odd_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], odd_dir)
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, odd_dir), expected)
