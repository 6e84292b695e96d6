"""Each query with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from leadlens.plans import reports, scoring, streams
from leadlens.sql import reference_sql
from tests.helpers import assert_same_rows, duckdb_rows

SQL = reference_sql()
JOBS = {name: next(getattr(m, name) for m in (reports, scoring, streams) if hasattr(m, name)) for name in SQL}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, mid_dir, name):
    df = JOBS[name](spark, mid_dir)
    cols, expected = duckdb_rows(SQL[name], mid_dir)
    assert [c.lower() for c in cols] == df.columns
    assert_same_rows(df.collect(), expected, name)
