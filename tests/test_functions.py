"""Column helpers and approximate reports."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from classlens import jobs
from classlens.functions import (
    call_duration_text,
    concat_skip_nulls,
    duration_seconds,
    local_text_to_local_time,
    percent_round,
    to_local_time,
)
from tests.helpers import duckdb_rows


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 8, 10, 6, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(to_local_time(F.col("ts"))).collect()[0][0] == dt.datetime(2025, 8, 10, 12, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_leave_text_parsing(spark):
    rows = [
        ("2025-08-07 00:00:00", dt.datetime(2025, 8, 7, 5, 30)),
        ("2025-08-07T00:00:00.000Z", dt.datetime(2025, 8, 7, 5, 30)),
        ("2025-08-07T05:30:00+05:30", dt.datetime(2025, 8, 7, 5, 30)),
        ("07/08/2025", None),
        ("", None),
        (None, None),
        ("2025-08-07", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(local_text_to_local_time(F.col("s"))).collect()]
    assert got == [r[1] for r in rows]


def test_duration_parsing(spark):
    # Descriptions made up for the test, in the shapes the tickets use.
    texts = ["Call duration: 95 seconds", "Call duration:95seconds", "Call duration: 3 minutes",
             "..", "no colon", None, "Call duration: 120 seconds: parent asked: more"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    rows = df.select(call_duration_text(F.col("d")).alias("t")).select(
        "t", duration_seconds(F.col("t")).alias("n")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("95", 95), ("95", 95), ("3 minutes", None), ("", None), ("", None), (None, None), ("120", 120)
    ]


def test_percent_round_is_exact(spark):
    pairs = [(29, 200), (1, 3), (2, 3), (5, 0), (None, 10), (10, None)]
    df = spark.createDataFrame(
        [tuple(None if v is None else Decimal(v) for v in p) for p in pairs], "s decimal(10,2), t decimal(10,2)"
    )
    got = [r[0] for r in df.select(percent_round(F.col("s"), F.col("t"))).collect()]
    assert got == [15, 33, 67, None, None, None]
    whole = [r[0] for r in df.select(percent_round(F.col("s"), F.col("t"), integer_division=True)).collect()]
    assert whole == [0, 0, 0, None, None, None]


def test_concat_reads_null_as_empty(spark):
    df = spark.createDataFrame([("visible", "PRE"), (None, "PRE"), (None, None)], "a string, b string")
    got = [r[0] for r in df.select(concat_skip_nulls(F.col("a"), F.lit("-"), F.col("b"))).collect()]
    assert got == ["visible-PRE", "-PRE", "-"]


def _close(approx, exact, rel, floor):
    return abs(approx - exact) <= (1 if exact < floor else rel * exact)


def test_approximate_counts_within_tolerance(spark, sf001):
    exact_sql = """
        SELECT CAST(start_time_ist AS DATE) AS day, count(DISTINCT lead_id)
        FROM student_sessions
        WHERE session_type = 'Batch Session' AND session_status = 'completed' AND is_present = 1
        GROUP BY 1"""
    exact = dict(duckdb_rows(sf001, exact_sql))
    approx = {r[0]: r[1] for r in jobs.approx_daily_present_students(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(_close(approx[d], exact[d], 0.02, 50) for d in exact)

    exact_bands = {r[0]: r[1] for r in jobs.paid_unregistered_bands(spark, sf001).collect()}
    approx_bands = {r[0]: r[1] for r in jobs.approx_unregistered_by_band(spark, sf001).collect()}
    assert set(approx_bands) == set(exact_bands)
    assert all(_close(approx_bands[b], exact_bands[b], 0.05, 20) for b in exact_bands)

    calls = jobs.absence_calls(spark, sf001)
    exact_grades = {r[0]: r[1] for r in calls.groupBy("student_grade").agg(F.countDistinct("student_id")).collect()}
    approx_grades = {r[0]: r[1] for r in jobs.approx_called_students_by_grade(spark, sf001).collect()}
    assert set(approx_grades) == set(exact_grades)
    assert all(_close(approx_grades[g], exact_grades[g], 0.05, 20) for g in exact_grades)


def test_score_quantiles_are_values_near_the_rank(spark, sf001):
    scores = jobs.worksheet_scores(spark, sf001).where("topic_id IS NOT NULL AND worksheet_score IS NOT NULL")
    lists = {r[0]: sorted(r[1]) for r in scores.groupBy("topic_id").agg(F.collect_list("worksheet_score")).collect()}
    for r in jobs.approx_score_quantiles_by_topic(spark, sf001).collect():
        values = lists[r.topic_id]
        assert r.scores == len(values) and r.p50 <= r.p90
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = max(1, -(-int(q * 1000) * len(values) // 1000))
            slack = max(1, int(0.01 * len(values)))
            window = values[max(0, target - 1 - slack): target + slack]
            assert got in window


def test_only_arrays_of_strings_or_nulls_are_read(spark):
    from classlens.functions import parse_ids, parse_pairs

    pairs = {
        '[["a","done"]]': [["a", "done"]],
        ' [ ["a", null] , [] ] ': [["a", None], []],
        r'[["a \"b\", c","]"]]': [['a "b", c', "]"]],
        "[]": [],
        '[["a",5]]': None,
        '[["a",{"k":1}]]': None,
        '[["a","done"]] junk': None,
        '[["a","done"]': None,
    }
    ids = {'["a", "b"]': ["a", "b"], '["a"] junk': None, "[1,2]": None, "[null]": [None]}
    for parse, cases in ((parse_pairs, pairs), (parse_ids, ids)):
        rows = spark.createDataFrame([(text,) for text in cases], "t string")
        assert {r[0]: r[1] for r in rows.select("t", parse(F.col("t"))).collect()} == cases


def test_times_without_seconds_and_trailing_newlines(spark):
    import datetime as dt

    from classlens.functions import duration_seconds, local_text_to_local_time

    cases = {
        "2025-08-07 00:00": dt.datetime(2025, 8, 7, 5, 30),
        "2025-08-07T00:00Z": dt.datetime(2025, 8, 7, 5, 30),
        "2025-08-07T00:00+05:30": dt.datetime(2025, 8, 7, 0, 0),
        "2025-08-07 00:00:00\n": None,
    }
    rows = spark.createDataFrame([(text,) for text in cases], "t string")
    assert {r[0]: r[1] for r in rows.select("t", local_text_to_local_time(F.col("t"))).collect()} == cases
    rows = spark.createDataFrame([("95",), ("95\n",)], "t string")
    assert [r[0] for r in rows.select(duration_seconds(F.col("t"))).collect()] == [95, None]
