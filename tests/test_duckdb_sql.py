"""Every batch query against its brute-force DuckDB statement."""

from __future__ import annotations

import pytest

from logscreen.plans import queries as Q
from logscreen.plans.duckdb_sql import BY_QUERY
from tests.compare import assert_same
from tests.conftest import tables_dir

BATCH = sorted(name for name in BY_QUERY if hasattr(Q, name))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_query_matches_sql(spark, name, table_set):
    d = tables_dir(table_set)
    assert_same(getattr(Q, name)(spark, d), d, BY_QUERY[name])
