"""Each report with an SQL statement agrees with it, on the scale-0.01
tables and on the small table set with NULLs, repeats and repeated keys."""

import os

import pytest

from classlens import jobs
from classlens.plans import sql
from tests.helpers import assert_same_rows, duckdb_rows


REPORTS = [n for n in sql.available() if hasattr(jobs, n)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, base)
    expected = duckdb_rows(base, sql.load(name))
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, f"{name} at {scale}")
