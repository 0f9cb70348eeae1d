"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

from importlib import resources

import pytest

from tests.oracle import assert_same_rows
from workforce import catalog

SQL_NAMES = sorted(f.name[:-4] for f in resources.files("workforce.plans").joinpath("sql").iterdir()
                   if f.name.endswith(".sql"))


@pytest.mark.parametrize("name", SQL_NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    sql = resources.files("workforce.plans").joinpath("sql", f"{name}.sql").read_text()
    assert_same_rows(getattr(catalog, name)(spark, odd), odd, sql)
