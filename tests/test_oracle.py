"""Each query against its independent DuckDB statement, on the small and the odd table sets."""

import os

import pytest

from parcelstar.plans import jobs, sqltext, warehouse

from .conftest import duck_views, norm_rows

NAMES = [n for n in sqltext.available() if hasattr(jobs, n)]
SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def cons(data_root):
    return {s: duck_views(os.path.join(data_root, s)) for s in SETS}


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, data_root, cons, table_set, name):
    folder = os.path.join(data_root, table_set)
    df = getattr(jobs, name)(spark, folder)
    got = norm_rows(df.collect())
    rel = cons[table_set].sql(sqltext.statement(name))
    assert df.columns == rel.columns
    assert got == norm_rows(rel.fetchall())


@pytest.mark.parametrize("name", ["dim_date", "dim_time"])
def test_generated_dimension_matches_statement(spark, cons, name):
    rel = cons["sf0.001"].sql(sqltext.statement(name))
    assert norm_rows(getattr(warehouse, name)(spark).collect()) == norm_rows(rel.fetchall())
