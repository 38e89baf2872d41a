"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "tickets",
    "student_sessions",
    "profiles",
    "enrolments",
    "batches",
    "batch_sessions",
    "attendance",
    "scores",
    "trainer_leaves",
    "lms_catalog",
    "assessments",
    "assessment_attempts",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    """Run SQL with DuckDB over the tables of ``base`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, label: str = "") -> None:
    """Multiset equality after light normalisation, with a readable diff."""
    a, e = normalise(actual), normalise(expected)
    if a != e:
        extra = list((a - e).elements())[:5]
        missing = list((e - a).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
