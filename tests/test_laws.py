"""Relations the reports must satisfy on the scale-0.01 and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from classlens import jobs
from classlens.plans import centre, outreach
from classlens.sources import Tables

SCALES = ["sf0.01", "odd"]


def _base(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_held_plus_orphans_are_all_held_statuses(spark, scale):
    t = Tables(spark, _base(scale))
    held = jobs.held_sessions(spark, _base(scale)).select("session_id")
    orphans = jobs.orphan_sessions(spark, _base(scale)).select("session_id")
    all_rows = t.batch_sessions.where(F.col("session_status").isin("completed", "cancelled")).select("session_id")
    assert held.count() + orphans.count() == all_rows.count()
    assert held.unionByName(orphans).exceptAll(all_rows).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_batch_counts_add_up(spark, scale):
    rows = jobs.batch_actual_starts(spark, _base(scale)).collect()
    assert all(r.completed_sessions + r.cancelled_sessions == r.held_sessions for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_recent_cancellations_never_exceed_total(spark, scale):
    rows = jobs.trainer_cancellations(spark, _base(scale)).collect()
    assert all(r.trainer_last2weeks_cancellations <= r.trainer_total_cancellations for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_strict_funnel_is_monotone(spark, scale):
    r = jobs.call_impact_funnel_strict(spark, _base(scale)).collect()[0]
    assert r.streak_absent_streak_retained_students <= r.streak_absent_streak_activated_students
    assert r.streak_absent_streak_activated_students <= r.streak_absent_called_students
    assert r.other_absent_other_retained_students <= r.other_absent_other_activated_students
    assert r.other_absent_other_activated_students <= r.other_absent_called_students
    assert r.streak_absent_called_students <= r.total_called_students


@pytest.mark.parametrize("scale", SCALES)
def test_grade_funnel_covers_the_total(spark, scale):
    total = jobs.call_impact_funnel(spark, _base(scale)).collect()[0].total_called_students
    by_grade = jobs.call_impact_by_grade(spark, _base(scale)).agg(F.sum("total_called_students")).collect()[0][0]
    assert (by_grade or 0) >= total


@pytest.mark.parametrize("scale", SCALES)
def test_absence_runs_do_not_overlap(spark, scale):
    runs = sorted((r.student_id, r.run_start, r.run_end) for r in jobs.absence_streak_runs(spark, _base(scale)).collect())
    for a, b in zip(runs, runs[1:]):
        if a[0] == b[0]:
            # Distinct rows may share a start time, so runs can touch at one
            # instant without sharing a row.
            assert a[2] <= b[1]


@pytest.mark.parametrize("scale", SCALES)
def test_trainer_attendance_ignores_case(spark, scale):
    t = Tables(spark, _base(scale))
    held = centre.held_sessions(t.batch_sessions, t.batches)
    upper = held.withColumn("comments_category", F.upper("comments_category"))
    a = centre.trainer_attendance(held).select("session_id", "teacher_attendance").collect()
    b = centre.trainer_attendance(upper).select("session_id", "teacher_attendance").collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("scale", SCALES)
def test_lesson_numbers_follow_start_order(spark, scale):
    rows = jobs.lesson_timeline(spark, _base(scale)).collect()
    per_batch = {}
    for r in rows:
        per_batch.setdefault(r.batch_id, []).append(r)
    for batch_rows in per_batch.values():
        numbers = sorted(r.lesson_number for r in batch_rows)
        assert numbers == list(range(1, len(batch_rows) + 1))
        ordered = sorted(batch_rows, key=lambda r: r.lesson_number)
        starts = [r.session_start_time for r in ordered]
        known = [s for s in starts if s is not None]
        assert known == sorted(known) and starts[: len(known)] == known


@pytest.mark.parametrize("scale", SCALES)
def test_results_do_not_depend_on_partitioning(spark, scale):
    t = Tables(spark, _base(scale))
    calls = outreach.funnel_calls(t.tickets)
    sessions = outreach.funnel_sessions(t.student_sessions)
    a = outreach.attendance_flags(calls, sessions).collect()
    b = outreach.attendance_flags(calls.repartition(7), sessions.repartition(13, "batch_id")).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
