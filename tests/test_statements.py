"""Every named query against its DuckDB statement over the same tables."""

import os

import pytest

import compare
from topline import queries, sql

NAMES = sql.available()


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, sf001, duck_sf001, name):
    got = compare.rows_of_spark(getattr(queries, name)(spark, sf001))
    want = compare.rows_of_duck(duck_sf001, sql.statement(name))
    assert got == want, compare.diff(got, want)
