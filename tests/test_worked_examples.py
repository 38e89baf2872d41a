"""Small hand-built inputs whose answers were worked out by hand.

All names, ids and times below are made up for the tests.
"""

import datetime as dt

import pytest

from classlens.plans import centre, outreach, registration
from classlens.sources.schemas import ATTENDANCE, ENROLMENTS, PROFILES, STUDENT_SESSIONS, TICKETS, TRAINER_LEAVES

UTC = dt.timezone.utc
AS_OF = dt.date(2025, 9, 15)


def _call(i, student, grade, local):
    closed = (local - dt.timedelta(hours=5, minutes=30)).replace(tzinfo=UTC)
    return (f"T{i}", student, "absenteeism_call", "closed", "medium", closed,
            "Call duration: 60 seconds", grade, "IND", 0)


@pytest.fixture(scope="module")
def outreach_inputs(spark):
    call_time = dt.datetime(2025, 8, 10, 12, 0)
    tickets = [_call(i, s, "G1", call_time) for i, s in enumerate([1, 2, 3, 4, 5, 6], start=1)]
    tickets.append(_call(7, 7, "G2", dt.datetime(2025, 8, 31, 12, 0)))
    days = [1, 5, 12, 15, 20, 25]
    marks = {
        1: [0, 0, 1, 1, 1, 1],
        2: [0, 0, 1, 1, 1, 0],
        3: [0, 1, 0, 0, 0, 0],
        4: [1, 0, 1, 1, None, None],
        6: [0, 0, 1, 1, 1, 1],
    }
    sessions = []
    for student, flags in marks.items():
        for day, flag in zip(days, flags):
            if flag is None:
                continue
            batch = 2 if (student == 6 and day >= 12) else 1
            sessions.append((student, batch, batch * 100 + day, 9, "Batch Session", "completed",
                             dt.datetime(2025, 8, day, 16, 0), flag))
    sessions.append((7, 1, 131, 9, "Batch Session", "completed", dt.datetime(2025, 8, 31, 16, 0), 1))
    return (spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(sessions, STUDENT_SESSIONS))


def test_attendance_after_calls(outreach_inputs):
    tickets, sessions = outreach_inputs
    rows = [tuple(r) for r in outreach.attendance_after_calls(tickets, sessions).collect()]
    assert rows == [("G1", 6, 4, 2, 8, 8, 4), ("G2", 1, 0, 0, 0, 0, 0)]


def test_attendance_after_calls_single_conversion(outreach_inputs):
    tickets, sessions = outreach_inputs
    rows = outreach.attendance_after_calls(tickets, sessions, single_conversion=True).collect()
    assert tuple(rows[1]) == ("G2", 1, 1, 0, 1, 1, 0)


def test_call_impact_funnel(outreach_inputs):
    tickets, sessions = outreach_inputs
    row = outreach.call_impact_funnel(tickets, sessions, as_of=AS_OF).collect()
    assert [tuple(r) for r in row] == [(6, 3, 2, 1, 2, 2, 2)]


def test_call_impact_funnel_strict(outreach_inputs):
    tickets, sessions = outreach_inputs
    row = outreach.call_impact_funnel(tickets, sessions, as_of=AS_OF, strict=True).collect()
    assert [tuple(r) for r in row] == [(6, 3, 2, 1, 2, 1, 1)]


def test_funnel_is_one_row_on_empty_input(spark, outreach_inputs):
    tickets, sessions = outreach_inputs
    row = outreach.call_impact_funnel(tickets.limit(0), sessions, as_of=AS_OF).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, 0, 0, 0, 0)]


def test_duplicate_call_rows_copy_the_first_flag(spark, outreach_inputs):
    tickets, sessions = outreach_inputs
    # The same call of student 3 logged again with another duration.
    extra = spark.createDataFrame(
        [("T99", 3, "absenteeism_call", "closed", "medium",
          dt.datetime(2025, 8, 10, 6, 30, tzinfo=UTC), "Call duration: 61 seconds", "G1", "IND", 0)],
        TICKETS,
    )
    flags = outreach.attendance_flags(
        outreach.funnel_calls(tickets.unionByName(extra)), outreach.funnel_sessions(sessions, as_of=AS_OF)
    )
    row = flags.where("student_id = 3").collect()[0]
    assert (row.pre_is_present_1, row.pre_is_present_2) == (1, 1)
    assert (row.post_is_present_1, row.post_is_present_2) == (0, 0)


@pytest.mark.parametrize(
    "whole_days, expected",
    [(False, [1, 1, 1, 1, 2]), (True, [1, 2, 1, 1, 1])],
)
def test_paid_unregistered_bands(spark, whole_days, expected):
    profiles = [
        # profile_id, base_lead_id, type, name, gender, joined, login, registered, country, abs grade, grade, version
        (1, 10, "STUDENT", "a", None, None, "x", None, "IN", "5", "Grade 5", 1),
        (2, 20, "STUDENT", "b", None, None, None, None, "IN", "5", "Grade 5", 1),
        (21, 20, "PARENT", "b2", None, None, "y", None, "IN", None, None, 1),
        (3, 30, "STUDENT", "c", None, None, None, None, "IN", "5", "Grade 5", 1),
        (4, 40, "STUDENT", "d", None, None, None, None, "IN", "5", "Grade 5", 1),
        (5, 50, "STUDENT", "e", None, None, None, None, "IN", "5", "Grade 5", 1),
        (6, 60, "STUDENT", "f", None, None, None, None, "IN", "5", "Grade 5", 1),
        (8, 80, "STUDENT", "h", None, None, None, None, "IN", "5", "Grade 5", 1),
    ]
    enrol = [(f"v{p}", p, "prod", 900 + p, "active") for p in [1, 2, 3, 4, 5, 6, 7]]
    enrol += [("v3b", 3, "prod2", 903, "active"), ("v8", 8, "prod", None, "active")]

    def s(student, teacher, day):
        return (student, 1, 1000 + student, teacher, "Batch Session", "completed", day, 1)

    sessions = [
        s(3, 1, dt.datetime(2025, 8, 1, 16)),
        s(4, 1, dt.datetime(2025, 5, 1, 16)),
        s(5, 1, dt.datetime(2025, 1, 10, 16)),
        s(5, 2, dt.datetime(2024, 1, 10, 16)),
        s(6, 1, dt.datetime(2025, 6, 16, 16)),
    ]
    out = registration.paid_unregistered_bands(
        spark.createDataFrame(profiles, PROFILES),
        spark.createDataFrame(enrol, ENROLMENTS),
        spark.createDataFrame(sessions, STUDENT_SESSIONS),
        as_of=AS_OF,
        whole_days=whole_days,
    ).collect()
    labels = ["a.last 3 months", "b.last 6 months", "c.last 1 year", "d.past 1 year", "e.others"]
    assert [tuple(r) for r in out] == list(zip(labels, expected))


def _session(student, sid, start, present):
    return (student, 1, sid, 9, "Batch Session", "completed", start, present)


def test_attendance_drop_students(spark):
    # Windows for 2025-09-15: earlier [08-04, 09-01), recent [09-01, 09-15).
    d = dt.datetime
    rows = [
        _session(1, 1, d(2025, 8, 4), 1), _session(1, 2, d(2025, 8, 10, 16), 1), _session(1, 3, d(2025, 8, 20, 16), 1),
        _session(1, 4, d(2025, 9, 1), 0), _session(1, 5, d(2025, 9, 5, 16), 0), _session(1, 5, d(2025, 9, 5, 16), 0),
        _session(1, 6, d(2025, 9, 15), 1),
        _session(2, 7, d(2025, 8, 3, 23, 59), 0), _session(2, 8, d(2025, 8, 10, 16), 1), _session(2, 9, d(2025, 8, 11, 16), 1),
        _session(2, 10, d(2025, 9, 2, 16), 1), _session(2, 11, d(2025, 9, 3, 16), 0),
        _session(3, 12, d(2025, 8, 10, 16), 1), _session(3, 13, d(2025, 8, 11, 16), 0), _session(3, 14, d(2025, 9, 2, 16), None),
        *[_session(4, 20 + i, d(2025, 8, 5 + i, 16), 1) for i in range(4)],
        *[_session(4, 30 + i, d(2025, 9, 5 + i, 16), 1 if i < 3 else 0) for i in range(4)],
    ]
    tickets = [_call(1, 1, "G1", d(2025, 9, 3, 12)), _call(2, 2, "G1", d(2025, 8, 31, 12))]
    out = outreach.attendance_drop_students(
        spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(rows, STUDENT_SESSIONS), as_of=AS_OF
    )
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, 3, 3, 2, 0, 1.0, 0.0, True),
        (2, 2, 2, 2, 1, 1.0, 0.5, False),
        (4, 4, 4, 4, 3, 1.0, 0.75, False),
    ]


def test_student_online_streaks(spark):
    marks = [1, 1, 0, 1, 1, 1, None, 1, 1, 1]
    rows = [_session(5, 100 + day, dt.datetime(2025, 8, day, 16), m) for day, m in enumerate(marks, start=1)]
    rows.append(rows[4])
    rows += [_session(6, 200 + day, dt.datetime(2025, 8, day, 16), 0) for day in (1, 2)]
    out = outreach.student_online_streaks(spark.createDataFrame(rows, STUDENT_SESSIONS))
    assert sorted(tuple(r) for r in out.collect()) == [
        (5, 10, 8, 3, dt.datetime(2025, 8, 4, 16), dt.datetime(2025, 8, 6, 16)),
        (6, 2, 0, 0, None, None),
    ]


def test_trainer_overlapping_sessions(spark):
    d = dt.datetime
    held = spark.createDataFrame(
        [
            # Trainer 1: sessions 1 and 2 overlap by 30 minutes; 3 touches 2's end only.
            (1, 1, 10, "completed", d(2025, 5, 1, 9), d(2025, 5, 1, 10)),
            (1, 2, 11, "completed", d(2025, 5, 1, 9, 30), d(2025, 5, 1, 11)),
            (1, 2, 11, "completed", d(2025, 5, 1, 9, 30), d(2025, 5, 1, 11)),
            (1, 3, 10, "completed", d(2025, 5, 1, 11), d(2025, 5, 1, 12)),
            # A cancelled session and a zero-length one overlap nothing.
            (1, 4, 12, "cancelled", d(2025, 5, 1, 11, 30), d(2025, 5, 1, 12, 30)),
            (1, 5, 12, "completed", d(2025, 5, 1, 11, 30), d(2025, 5, 1, 11, 30)),
            # Trainer 2: an evening session running past midnight overlaps the next morning's.
            (2, 6, 20, "completed", d(2025, 5, 1, 22), d(2025, 5, 2, 8)),
            (2, 7, 21, "completed", d(2025, 5, 2, 7), d(2025, 5, 2, 9)),
            (None, 8, 22, "completed", d(2025, 5, 1, 9), d(2025, 5, 1, 10)),
        ],
        "teacher_id bigint, session_id bigint, batch_id bigint, session_status string, "
        "session_start_time timestamp_ntz, session_end_time timestamp_ntz",
    )
    rows = sorted(tuple(r)[:2] + (r.conflict_session_id,) for r in centre.trainer_overlapping_sessions(held).collect())
    assert rows == [(1, 1, 2), (1, 2, 1), (2, 6, 7), (2, 7, 6)]


def test_batch_weekly_attendance(spark):
    d = dt.datetime
    held = spark.createDataFrame(
        [
            # Week of 2025-05-05: two completed sessions (one repeated) and a cancelled one.
            (1, 7, "completed", d(2025, 5, 5, 16), 4, 5),
            (1, 7, "completed", d(2025, 5, 5, 16), 4, 5),
            (2, 7, "completed", d(2025, 5, 11, 16), 4, 5),
            (3, 7, "cancelled", d(2025, 5, 8, 16), 4, 5),
            # Next week: one completed session nobody was marked for.
            (4, 7, "completed", d(2025, 5, 12, 16), 4, 5),
        ],
        "session_id bigint, batch_id bigint, session_status string, session_start_time timestamp_ntz, "
        "batch_strength int, batch_capacity int",
    )
    at = d(2025, 5, 5, 18, tzinfo=UTC)
    attendance = spark.createDataFrame(
        [(1, 100, 7, True, at), (1, 101, 7, False, at), (1, 101, 7, False, at), (2, 100, 7, True, at),
         (2, 101, 7, True, at), (2, 102, 7, None, at), (3, 100, 7, True, at)],
        ATTENDANCE,
    )
    rows = sorted(tuple(r) for r in centre.batch_weekly_attendance(held, attendance).collect())
    assert rows == [(7, dt.date(2025, 5, 5), 2, 5, 3, 0.6), (7, dt.date(2025, 5, 12), 1, 0, 0, None)]


def test_trainer_leave_coverage(spark):
    d = dt.datetime
    held = spark.createDataFrame(
        [
            # Trainer 1 taught batch 10 before the leave, so its sessions during the leave count.
            (1, 10, 1, "completed", d(2025, 4, 20, 16)),
            (2, 10, 2, "completed", d(2025, 5, 1, 16)),
            (3, 10, 1, "cancelled", d(2025, 5, 2, 16)),
            (4, 10, 1, "completed", d(2025, 5, 2, 18)),
            (5, 10, 2, "completed", d(2025, 5, 3, 16)),
            # Batch 11 never had trainer 1.
            (6, 11, 2, "completed", d(2025, 5, 2, 16)),
        ],
        "session_id bigint, batch_id bigint, teacher_id bigint, session_status string, "
        "session_start_time timestamp_ntz",
    )
    # Bounds without an offset are UTC, so the leave covers 05-01 05:30 to 05-03 05:30 local.
    leaves = spark.createDataFrame(
        [
            (1, "approved", "2025-05-01 00:00:00", "2025-05-03 00:00:00"),
            (1, "approved", "2025-05-01 00:00:00", "2025-05-03 00:00:00"),
            (1, "pending", "2025-04-19 00:00:00", "2025-04-21 00:00:00"),
            (1, "approved", "2025-06-03 00:00:00", "2025-06-01 00:00:00"),
            (3, "approved", "2025-05-01 00:00:00", "2025-05-01 23:59:59"),
        ],
        TRAINER_LEAVES,
    )
    rows = sorted(tuple(r) for r in centre.trainer_leave_coverage(held, leaves).collect())
    assert rows == [
        (1, d(2025, 5, 1, 5, 30), d(2025, 5, 3, 5, 30), 3, 1, 1, 1),
        (3, d(2025, 5, 1, 5, 30), d(2025, 5, 2, 5, 29, 59), 0, 0, 0, 0),
    ]


def test_centre_attendance_drop_students(spark):
    # Windows for 2025-09-15: earlier [08-04, 09-01), recent [09-01, 09-15).
    d = dt.datetime
    held = spark.createDataFrame(
        [
            (1, "completed", d(2025, 8, 4)), (2, "completed", d(2025, 8, 20, 16)),
            (3, "completed", d(2025, 9, 1)), (4, "completed", d(2025, 9, 5, 16)),
            (5, "completed", d(2025, 9, 15)), (6, "cancelled", d(2025, 9, 6, 16)),
            (7, "completed", d(2025, 8, 3, 23, 59)),
        ],
        "session_id bigint, session_status string, session_start_time timestamp_ntz",
    )
    at = d(2025, 9, 1, tzinfo=UTC)
    marks = [
        # Student 100: present twice before, absent twice after (one mark repeated).
        (1, 100, 7, True, at), (2, 100, 7, True, at), (3, 100, 7, False, at), (4, 100, 7, False, at),
        (4, 100, 7, False, at), (5, 100, 7, True, at), (6, 100, 7, True, at), (7, 100, 7, False, at),
        # Student 200: a present and an absent mark on one session count as attended.
        (1, 200, 7, True, at), (2, 200, 7, True, at), (3, 200, 7, True, at), (3, 200, 7, False, at),
        (4, 200, 7, None, at),
        # Student 300: one recent session only.
        (1, 300, 7, True, at), (2, 300, 7, True, at), (3, 300, 7, False, at),
    ]
    out = centre.centre_attendance_drop_students(held, spark.createDataFrame(marks, ATTENDANCE), as_of=AS_OF)
    assert sorted(tuple(r) for r in out.collect()) == [
        (100, 2, 2, 2, 0, 1.0, 0.0),
        (200, 2, 2, 2, 1, 1.0, 0.5),
    ]


def test_a_substitute_has_no_leave_coverage(spark):
    d = dt.datetime
    held = spark.createDataFrame(
        [
            (1, 10, 1, "completed", d(2025, 4, 10, 16)),
            (2, 10, 1, "completed", d(2025, 4, 15, 16)),
            # Trainer 2 stood in once.
            (3, 10, 2, "completed", d(2025, 4, 20, 16)),
            (4, 10, 1, "completed", d(2025, 5, 2, 16)),
        ],
        "session_id bigint, batch_id bigint, teacher_id bigint, session_status string, session_start_time timestamp_ntz",
    )
    leaves = spark.createDataFrame([(2, "approved", "2025-05-01 00:00:00", "9999-12-01 00:00:00")], TRAINER_LEAVES)
    rows = centre.trainer_leave_coverage(held, leaves).collect()
    assert [tuple(r)[3:] for r in rows] == [(0, 0, 0, 0)]


def test_a_fall_of_exactly_a_quarter_is_listed(spark):
    from classlens.functions import attendance_fell_by

    rows = spark.createDataFrame(
        [(3, 2, 12, 5), (3, 2, 12, 6)],
        "earlier_sessions bigint, earlier_attended bigint, recent_sessions bigint, recent_attended bigint",
    )
    assert [r[0] for r in rows.select(attendance_fell_by(0.25)).collect()] == [True, False]


def test_call_return_by_batch(spark):
    d = dt.datetime
    tickets = spark.createDataFrame([_call(i, s, "G1", d(2025, 8, 10, 12)) for i, s in enumerate([1, 2, 3, 4], start=1)], TICKETS)

    def session(student, batch, day, present):
        return (student, batch, batch * 100 + day, 9, "Batch Session", "completed", d(2025, 8, day, 16), present)

    sessions = [
        session(1, 1, 5, 0), session(1, 1, 12, 1),
        # The next session of student 2 is in another batch first; batch 1's own next one was missed.
        session(2, 1, 5, 0), session(2, 2, 11, 1), session(2, 1, 12, 0),
        # Student 3 has no later session, student 4 no earlier one.
        session(3, 1, 5, 0), session(4, 1, 12, 1),
    ]
    rows = outreach.call_return_by_batch(tickets, spark.createDataFrame(sessions, STUDENT_SESSIONS)).collect()
    assert [tuple(r) for r in rows] == [(1, 3, 2, 1)]


def test_jobs_take_their_report_date(spark):
    import os

    from classlens import jobs

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert tuple(jobs.attendance_after_calls(spark, base, start="2020-01-01", end="2020-02-01").collect()) == ()
    early = jobs.call_impact_funnel(spark, base, as_of="2025-07-02").collect()[0]
    usual = jobs.call_impact_funnel(spark, base).collect()[0]
    assert early[0] == usual[0] and early[1] == 0 < usual[1]
