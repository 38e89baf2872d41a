"""Centre and registration reports for a few rows, worked out by hand.

All names, ids and times below are made up for the tests.
"""

import datetime as dt

import pytest

from classlens.plans import centre, registration
from classlens.sources.schemas import SCHEMAS
from tests.helpers import assert_same_rows


def utc(month, day, hour):
    return dt.datetime(2025, month, day, hour, tzinfo=dt.timezone.utc)


def session(i, batch, teacher, status, start, topics=None, module=None, category=None, used=None, minutes=None):
    end = start and start + dt.timedelta(hours=1)
    return (i, batch, teacher, "Class", status, start, end, minutes, topics, module, None, category, None, used, None)


def batch(i, name):
    return (i, name, None, None, "active", "City", None, None, 20, 2, 4, "5-A", 1)


TABLES = {
    "batches": [batch(1, "LC-City-ST-C001-B0001"), batch(2, centre.TEST_BATCH_NAME), batch(3, None)],
    "batch_sessions": [
        session(10, 1, 7, "completed", utc(10, 6, 10), '[["TP-1", "done"], ["TP-1", "done"], ["TP-9", "done"]]', "MD-1",
                used=0.8, minutes=50),
        session(11, 1, 7, "cancelled", utc(10, 1, 10), category="Trainer unwell"),
        session(12, 1, 8, "completed", utc(9, 29, 20), '[["TP-2", "partial"]]', "MD-1", "Substitute TRAINER", 0.6, 40),
        session(13, 2, 7, "completed", utc(10, 6, 10)),
        session(14, 1, 7, "scheduled", utc(10, 8, 10)),
        session(15, 1, 7, "completed", None),
        session(16, 3, 7, "completed", utc(10, 6, 10)),
        session(17, 4, 7, "completed", utc(10, 6, 10)),
    ],
    "lms_catalog": [
        ("TP-1", "topic", "MD-1", "Addition", "5", None, "active", None, utc(1, 1, 0)),
        ("TP-1", "topic", "MD-1", "Adding", "5", None, "inactive", None, utc(2, 1, 0)),
        ("TP-2", "topic", "MD-1", "Fractions", "5", None, "active", None, utc(1, 1, 0)),
        ("MD-1", "module", None, "Numbers", "5", None, "active", '["TP-2", "TP-1", "TP-2"]', utc(1, 1, 0)),
    ],
    "attendance": [
        (10, 21, 1, True, utc(10, 6, 11)),
        (10, 21, 1, True, utc(10, 6, 11)),
        (10, 21, 1, False, utc(10, 6, 12)),
        (10, 22, 1, None, utc(10, 6, 11)),
        (12, 21, 1, False, utc(9, 30, 1)),
    ],
    "trainer_leaves": [
        (7, "approved", "2025-10-06 00:00:00", "2025-10-07 00:00:00"),
        (7, "pending", "2025-10-06T10:00:00Z", "2025-10-06T15:30:00+05:30"),
        (8, "approved", "2025-10-30 00:00:00", "2025-09-01 00:00:00"),
        (7, "approved", "06/10/2025", "07/10/2025"),
    ],
    "profiles": [
        (21, 21, "STUDENT", "Asha", None, None, None, True, "IND", "5", "Grade 5", 1),
        (31, 31, "STUDENT", "Ben", None, None, None, None, "IND", "5", "Grade 5", 1),
        (31, 31, "STUDENT", "Ben", None, None, None, None, "IND", "6", "Grade 6", 2),
        (32, 32, "STUDENT", "Cai", None, None, None, None, "IND", "5", "Grade 5", 1),
        (33, 32, "PARENT", "Dee", None, None, "seen", None, "IND", None, None, 1),
    ],
    "enrolments": [
        ("V1", 31, "P1", 5, "active"),
        ("V1", 31, "P1", 5, "active"),
        ("V2", 32, "P1", 5, "active"),  # the parent has logged in
        ("V3", None, "P1", 5, "active"),
        ("V4", 31, "P1", None, "active"),
        ("V5", 31, "P1", 5, "paused"),
    ],
    "student_sessions": [
        (31, 9, 1, 70, "Demo", "cancelled", dt.datetime(2025, 7, 22, 0, 0), None),
        (31, 9, 2, 70, "Batch Session", "completed", dt.datetime(2025, 8, 2, 16, 0), 1),
        (31, 9, 3, 71, "Batch Session", "completed", dt.datetime(2025, 7, 21, 10, 0), 0),
    ],
    "assessments": [
        ("A-1", "MD-1", "Unit", "U1", "Numbers", "open", "true", "true", "WORKSHEET"),
        ("A-2", None, "Unit", "U2", "Numbers", "open", "true", "true", "WORKSHEET"),
        ("A-3", "MD-1", "Unit", "U3", "Numbers", "open", "true", "false", "WORKSHEET"),
    ],
    "assessment_attempts": [
        (21, "5", "IN-CLASS", "A-1", "A-9", "MD-1", "TP-1", utc(10, 8, 20)),
        (21, "5", None, "room", "A-1", "MD-1", None, utc(10, 9, 0)),
        (22, "5", "HOMEWORK", "A-1", "A-2", "MD-1", None, utc(10, 9, 0)),
    ],
}
LOCAL = {10: dt.datetime(2025, 10, 6, 15, 30), 11: dt.datetime(2025, 10, 1, 15, 30), 12: dt.datetime(2025, 9, 30, 1, 30), 15: None}


@pytest.fixture(scope="module")
def t(spark):
    tables = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in TABLES.items()}
    return tables | {"held": centre.held_sessions(tables["batch_sessions"], tables["batches"])}


def test_held_sessions(t):
    found = t["held"].select("session_id", "session_start_time", "batch_name", "batch_capacity")
    assert_same_rows(found.collect(), [(i, start, "LC-City-ST-C001-B0001", 4) for i, start in LOCAL.items()])


def test_lessons(t):
    topics = [(10, "MD-1", "TP-1", "done", "Addition", "5"), (10, "MD-1", "TP-9", "done", None, None),
              (12, "MD-1", "TP-2", "partial", "Fractions", "5")]
    assert_same_rows(centre.session_topics(t["held"], t["lms_catalog"]).collect(), topics)
    timeline = centre.lesson_timeline(t["held"], t["lms_catalog"])
    found = timeline.select("lesson_number", "session_id", "topic_id", "batch_actual_start_date")
    expected = [(1, 12, "TP-2"), (2, 11, None), (3, 10, "TP-1"), (4, 10, "TP-9"), (5, 15, None)]
    assert_same_rows(found.collect(), [(*r, LOCAL[12]) for r in expected])
    coverage = centre.module_topic_coverage(t["held"], centre.session_topics(t["held"], t["lms_catalog"]), t["lms_catalog"])
    assert_same_rows(coverage.collect(), [(1, "MD-1", 2, 1, 1, 0.5), (1, None, 0, 0, 0, None)])


def test_batches(t):
    assert_same_rows(centre.batch_actual_starts(t["held"]).collect(), [(1, LOCAL[12], 4, 3, 1)])
    fill = centre.session_fill(t["held"], t["attendance"]).drop("batch_id", "session_status", "session_start_time")
    expected = [(10, 2, 1, 2, 4, 0.5, 0.5), (11, 0, 0, 2, 4, 0, 0), (12, 1, 0, 2, 4, 0, 0.25), (15, 0, 0, 2, 4, 0, 0)]
    assert_same_rows(fill.collect(), expected)


def test_trainers(t):
    presence = centre.trainer_attendance(t["held"]).select("session_id", "teacher_attendance")
    assert_same_rows(presence.collect(), [(10, "Present"), (11, "Absent"), (12, "Absent"), (15, "Present")])
    september, october = dt.date(2025, 9, 1), dt.date(2025, 10, 1)
    trend = centre.trainer_cancellation_trend(t["held"])
    assert_same_rows(trend.collect(), [(7, october, 2, 1), (7, None, 1, 0), (8, september, 1, 1)])
    assert_same_rows(centre.trainer_utilization_summary(t["held"]).collect(), [(7, 3, 0.8, 50.0), (8, 1, 0.6, 40.0)])
    first, second = dt.date(2025, 9, 29), dt.date(2025, 10, 6)
    load = [(7, first, 1, 0, 1, 0.0), (7, second, 1, 1, 0, 1.0), (7, None, 1, 1, 0, 0.0), (8, first, 1, 1, 1, 1.0)]
    assert_same_rows(centre.trainer_weekly_load(t["held"]).collect(), load)


@pytest.mark.parametrize(("as_of", "recent"), [(dt.date(2025, 10, 2), 1), ("2025-10-16", 1), ("2025-10-17", 0), ("2025-10-01", 0)])
def test_trainer_cancellations_count_back_from_their_date(t, as_of, recent):
    found = centre.trainer_cancellations(t["held"], as_of).where("teacher_id = 7")
    assert_same_rows(found.collect(), [(7, 1, 1, recent)])


def test_leaves(t):
    on_leave = centre.sessions_on_leave(t["held"], t["trainer_leaves"])
    found = on_leave.select("session_id", "leave_status", "leave_start_date")
    assert_same_rows(found.collect(), [(10, "approved", dt.datetime(2025, 10, 6, 5, 30)), (10, "pending", LOCAL[10])])
    assert_same_rows(centre.leave_overlap_sessions(on_leave).collect(), [(10, 7, LOCAL[10], 2, 1)])


def test_student_attendance_labels(t):
    found = centre.student_attendance_labels(t["attendance"], t["profiles"]).drop("batch_id", "attendance_given_on")
    asha = ("Asha", "yes")
    assert_same_rows(found.collect(), [(21, 10, "Yes", *asha), (21, 10, "No", *asha), (22, 10, "No", None, "no"), (21, 12, "No", *asha)])


def test_assessments(t):
    completed = centre.completed_assessments(t["assessment_attempts"])
    found = completed.select("assessment_completed_user_id", "assessment_id", "assessment_completed_timestamp_ist")
    morning = dt.datetime(2025, 10, 9, 5, 30)
    assert_same_rows(found.collect(), [(21, "A-1", dt.datetime(2025, 10, 9, 1, 30)), (21, "A-1", morning), (22, "A-2", morning)])
    available = centre.available_assessments(t["assessments"], t["lms_catalog"])
    by_module = centre.assessment_completion_by_module(available, completed, t["attendance"], t["held"])
    assert_same_rows(by_module.collect(), [("A-1", "MD-1", 1, 1), ("A-2", None, 1, 0)])


def test_unregistered_students(t):
    people = t["profiles"], t["enrolments"]
    grades = [("IND", "5", "Grade 5"), ("IND", "6", "Grade 6")]
    expected = [("V1", 31, "P1", 5, "active", *g) for g in grades] + [("V3", None, "P1", 5, "active", None, None, None)]
    assert_same_rows(registration.unregistered_enrolments(*people).collect(), expected)
    counts = registration.unregistered_by_country_grade(*people)
    assert_same_rows(counts.collect(), [("IND", "Grade 5", 1), ("IND", "Grade 6", 1)])

    firsts = [(31, 5, 70, dt.datetime(2025, 7, 22), "a.last 3 months"), (31, 5, 71, dt.datetime(2025, 7, 21, 10), "e.others")]
    expected = [(*r[:3], c, name, number, *r[3:]) for r in firsts for c, number, name in grades]
    expected += [(None, 5, None, None, None, None, None, "e.others")]
    found = registration.unregistered_first_sessions(*people, t["student_sessions"])
    assert_same_rows(found.collect(), [r[:-1] for r in expected])
    bands = registration.unregistered_student_bands(*people, t["student_sessions"], as_of=dt.date(2025, 10, 20))
    assert_same_rows(bands.collect(), expected)
