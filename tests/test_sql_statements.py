"""Each query that has a SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tabldot import jobs
from tabldot.sql_statements import STATEMENTS
from tests.sql_compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    assert_same_rows(getattr(jobs, name)(spark, root), root, STATEMENTS[name])
