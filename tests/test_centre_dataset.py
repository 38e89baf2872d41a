"""The wide centre dataset for one batch small enough to work out by hand.

All names, ids and times below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from classlens.plans import centre
from classlens.sources import schemas

UTC = dt.timezone.utc
REFRESHED = dt.datetime(2025, 10, 20, 6, 0)


def _tables(spark):
    """A class cancelled on 1 October and one held on 6 October with two topics and two students."""
    at = lambda day, hour: dt.datetime(2025, 10, day, hour, tzinfo=UTC)
    person = lambda i, kind, name, gender=None, joined=None, registered=None: (
        i, i, kind, name, gender, joined, None, registered, "IND", "5", "Grade 5", 1)
    rows = {
        "batches": [
            (1, "LC-City-ST-C001-B0001", dt.date(2025, 9, 1), dt.date(2025, 12, 31), "active", "City", "15:30", "Mon",
             20, 10, 12, "5-A", 1),
        ],
        "batch_sessions": [
            (10, 1, 7, "Class", "completed", at(6, 10), at(6, 11), 55, '[["TP-1", "done"], ["TP-2", "partial"]]', "MD-1",
             "open", "Trainer on leave", "stand-in came late", 0.9, None),
            (11, 1, 7, "Class", "cancelled", at(1, 10), at(1, 11), None, None, None, None, "Centre closed", None, None,
             at(1, 8)),
        ],
        "lms_catalog": [
            ("TP-1", "topic", "MD-1", "Addition", "5", None, "active", None, at(1, 0)),
            ("TP-2", "topic", "MD-1", "Fractions", "5", None, "active", None, at(1, 0)),
            ("MD-1", "module", None, "Numbers", "5", None, "active", '["TP-2", "TP-1"]', at(1, 0)),
            ("C5", "course", None, "Maths", "5-A", "Regular", "active", '["MD-1"]', None),
        ],
        "profiles": [
            person(7, "TRAINER", "Tara", "F", dt.date(2024, 1, 1)),
            person(21, "STUDENT", "Asha", registered=True),
            person(22, "STUDENT", "Ben"),
        ],
        "scores": [(1, at(7, 0), "0", "TP-1", 21, Decimal(8), Decimal(10), "W-1")],
        "attendance": [(10, 21, 1, True, at(6, 11)), (10, 22, 1, False, at(6, 11))],
        "trainer_leaves": [
            (7, "approved", "2025-10-06 00:00:00", "2025-10-07 00:00:00"),
            (7, "pending", "2025-10-05 00:00:00", "2025-10-08 00:00:00"),
        ],
        "assessments": [("A-1", "MD-1", "Unit", "U1", "Numbers test", "open", "true", "true", "WORKSHEET")],
        "assessment_attempts": [(21, "5", "IN-CLASS", "A-1", "other", "MD-1", "TP-1", at(8, 0))],
    }
    return [spark.createDataFrame(r, schemas.SCHEMAS[name]) for name, r in rows.items()]


def test_centre_dataset(spark):
    batches, sessions, catalog, profiles, scores, attendance, leaves, assessments, attempts = _tables(spark)
    result = centre.centre_dataset(
        batches, sessions, catalog, profiles, scores, attendance, leaves, assessments, attempts,
        as_of=dt.date(2025, 10, 20), refreshed_at=REFRESHED,
    ).cache()

    columns = [
        "Session Id", "Lesson Name", "Lesson Actual Seq", "Lesson Scheduled Seq", "Teacher Leave Status", "Student Name",
        "Student Attendance Status", "Is Student Registered^", "Worksheet Evaluated", "Worksheet Score",
        "Completed Assessment Id",
    ]
    # The held class gives a row for each topic, leave that covers it and student.
    expected = [(11, None, 1, None, None, None, None, None, "no", None, None)]
    for leave in ("approved", "pending"):
        expected += [
            (10, "Addition", 2, 2, leave, "Asha", "Yes", "yes", "yes", 80, "A-1"),
            (10, "Addition", 2, 2, leave, "Ben", "No", "no", "no", None, None),
            (10, "Fractions", 3, 1, leave, "Asha", "Yes", "yes", "no", None, "A-1"),
            (10, "Fractions", 3, 1, leave, "Ben", "No", "no", "no", None, None),
        ]
    assert sorted(map(tuple, result.select(columns).collect()), key=repr) == sorted(expected, key=repr)

    same_for_session = [
        "Session Id", "Lesson Start Date", "Batch Start Date", "Batch Grade", "Module Name", "Module Scheduled Seq",
        "Trainer Name", "Teacher Attendance Status", "Trainer Total Cancellations", "Trainer Last2weeks Cancellations",
        "Available Assessment Type", "last_refreshed_at_ist",
    ]
    first, held = dt.datetime(2025, 10, 1, 15, 30), dt.datetime(2025, 10, 6, 15, 30)
    assert sorted(map(tuple, result.select(same_for_session).distinct().collect())) == [
        (10, held, first, "5", "Numbers", 1, "Tara", "Absent", 1, 1, "open-Unit", REFRESHED),
        (11, first, first, "5", None, None, "Tara", "Present", 1, 1, None, REFRESHED),
    ]


def test_rows_of_assessments_are_not_shuffled(spark, capsys):
    """Attempts and worksheets meet lessons without sending a row for each assessment through a shuffle."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        centre.centre_dataset(*_tables(spark)).explain()
    finally:
        spark.conf.set(setting, before)
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert shuffles and not [line for line in shuffles if "aa_assessment_id" in line or "topic_id" in line and "student_id" in line]
