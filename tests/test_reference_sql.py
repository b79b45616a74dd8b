"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, run_duckdb, sf_dir
from tillwise.plans import catalog, sql

# Looser tolerance where a double sum is taken over many lines in a different order.
TOLERANCE = {"default": (1e-6, 1e-6)}


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, name):
    data_dir = sf_dir("0.01")
    query = getattr(catalog, name)
    got = query(spark, data_dir)
    want = run_duckdb(sql.load(name), data_dir)
    rel, abs_ = TOLERANCE.get(name, TOLERANCE["default"])
    assert_same(got, want, rel=rel, abs_=abs_)
