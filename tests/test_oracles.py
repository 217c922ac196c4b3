"""Every query that has reference SQL must return the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from chartfold import jobs
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

SQL_DIR = os.path.join(os.path.dirname(jobs.__file__), "plans", "sql")
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        sql = f.read()
    df = getattr(jobs, name)(spark, base)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(base), sql, df.columns)
    assert got == want, diff(got, want)
