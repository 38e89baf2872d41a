"""Reports about retention, staffing and progress, against plain searches.

The searches start from simpler reports that have tests of their own, over
the given tables and over those with NULLs, repeats and repeated keys.
"""

import datetime as dt
from collections import defaultdict

import pytest

from classlens import jobs
from classlens.plans import retention
from classlens.sources import Tables
from tests.helpers import assert_same_rows, data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def rows_of(frame):
    return [r.asDict() for r in frame.collect()]


@pytest.fixture(scope="module")
def students(spark, base):
    """Each student's completed batch sessions in order: start, mark."""
    rows = Tables(spark, base).student_sessions.where("session_type = 'Batch Session' and session_status = 'completed'")
    found = defaultdict(list)
    for r in rows.distinct().collect():
        if r["lead_id"] is not None:
            mark = r["is_present"]
            found[r["lead_id"]].append((r["start_time_ist"], r["session_id"], -1 if mark is None else mark))
    return {s: [(t, m) for t, _, m in sorted(own)] for s, own in found.items()}


def test_monthly_cohort_retention(spark, base, students):
    months = {s: {t.year * 12 + t.month - 1 for t, m in own if m == 1} for s, own in students.items()}
    cohorts = defaultdict(lambda: defaultdict(int))
    for own in filter(None, months.values()):
        for month in own:
            cohorts[min(own)][month - min(own)] += 1
    expected = [
        (dt.date(first // 12, first % 12 + 1, 1), since, counts[0], n, n / counts[0])
        for first, counts in cohorts.items()
        for since, n in counts.items()
    ]
    found = jobs.monthly_cohort_retention(spark, base).collect()
    assert_same_rows(found, expected)
    firsts = [r for r in found if r["months_since"] == 0]
    assert {r["retention"] for r in firsts} == {1.0}
    assert sum(r["cohort_students"] for r in firsts) == sum(bool(own) for own in months.values())


@pytest.fixture(scope="module")
def attended_days(students):
    return {s: {t.date() for t, m in own if m == 1} for s, own in students.items()}


def test_daily_active_students(spark, base, attended_days):
    active = defaultdict(set)
    for student, days in attended_days.items():
        for day in days:
            for n in range(1, 16):
                active[day + dt.timedelta(n)].add(student)
    expected = []
    for day in {d + dt.timedelta(n) for d in active for n in (0, 1)}:
        now, before = active.get(day, set()), active.get(day - dt.timedelta(1), set())
        expected.append((day, len(now), len(now - before), len(before - now)))
    assert_same_rows(jobs.daily_active_students(spark, base).collect(), expected)


def test_lost_students_are_estimated_within_three_percent(spark, base, attended_days):
    months = defaultdict(set)
    for student, days in attended_days.items():
        for day in days:
            months[day.replace(day=1)].add(student)
    found = {r["month"]: r for r in jobs.approx_monthly_lost_students(spark, base).collect()}
    assert found.keys() == months.keys()
    for month, now in months.items():
        before = months.get((month - dt.timedelta(1)).replace(day=1), set())
        assert found[month]["active_students"] == pytest.approx(len(now), rel=0.03, abs=1)
        assert found[month]["lost_students"] == pytest.approx(len(before - now), abs=max(1, 0.03 * len(before | now)))

    summaries = retention.daily_summaries(Tables(spark, base).student_sessions)
    early, late = (dt.date(2025, 7, 10), dt.date(2025, 7, 20)), (dt.date(2025, 8, 1), dt.date(2025, 8, 3))
    one, two = ({s for s, days in attended_days.items() if any(a <= d <= b for d in days)} for a, b in (early, late))
    row = retention.lost_between(summaries, early, late).first()
    assert tuple(row) == pytest.approx((len(one), len(two), len(one - two)), abs=max(1, 0.03 * len(one | two)))
    nobody = dt.date(1999, 1, 1), dt.date(1999, 1, 2)
    assert tuple(retention.lost_between(summaries, early, nobody).first())[1:] == (0, row["earlier_students"])


def test_streak_return_by_call(spark, base, students):
    calls = defaultdict(set)
    for r in rows_of(jobs.absence_calls(spark, base)):
        calls[r["student_id"]].add(r["call_closed_date"])
    groups = defaultdict(lambda: defaultdict(list))
    for student, own in students.items():
        length = 0
        for i, (start, mark) in enumerate(own):
            length = length + 1 if mark == 0 else 0
            if length == 2 and i + 1 < len(own):
                after, outcome = own[i + 1]
                called = any(t is not None and start < t < after for t in calls[student])
                groups[start.date().replace(day=1), called][student].append(outcome == 1)
    expected = [
        (*key, len(own), sum(map(len, own.values())), sum(sum(x) / len(x) for x in own.values()) / len(own))
        for key, own in groups.items()
    ]
    assert {called for _, called in groups} == {True, False}
    assert_same_rows(jobs.streak_return_by_call(spark, base).collect(), expected)


def test_substitute_trainers(spark, base):
    sessions = rows_of(Tables(spark, base).batch_sessions)
    local = lambda t: t and t + dt.timedelta(hours=5, minutes=30)
    for s in sessions:
        s["from"], s["to"] = local(s["start_time"]), local(s["end_time"])
    live = [s for s in sessions if s["session_status"] != "cancelled" and s["from"] and s["to"] and s["from"] < s["to"]]
    leaves, busy, taught = defaultdict(list), defaultdict(list), defaultdict(lambda: defaultdict(int))
    for r in rows_of(jobs.leave_local_bounds(spark, base)):
        if r["usable"] and r["status"] == "approved":
            leaves[r["teacher_id"]].append((r["leave_start_date"], r["leave_end_date"]))
    for s in live:
        busy[s["teacher_id"]].append((s["from"], s["to"]))
    for s in sessions:
        if s["session_status"] == "completed" and s["module_id"] and s["teacher_id"] is not None:
            taught[s["module_id"]][s["teacher_id"]] += 1
    expected = []
    for s in live:
        if any(a <= s["from"] <= b for a, b in leaves[s["teacher_id"]]):
            for other, n in taught[s["module_id"]].items():
                works = any(a < s["to"] and b > s["from"] for a, b in busy[other])
                away = any(a <= s["to"] and b >= s["from"] for a, b in leaves[other])
                if other != s["teacher_id"] and not works and not away:
                    expected.append((s["session_id"], s["teacher_id"], other, n))
    assert expected
    assert_same_rows(jobs.substitute_trainers(spark, base).collect(), expected)


def plans_of(spark, base):
    plans = defaultdict(list)
    newest = {(r["module_id"], r["modified_at"]) for r in rows_of(jobs.latest_module_versions(spark, base))}
    for r in sorted(rows_of(jobs.module_topic_positions(spark, base)), key=lambda r: r["position"]):
        if (r["module_id"], r["modified_at"]) in newest and r["topic_id"] is not None:
            plans[r["module_id"]].append((r["topic_id"], r["position"]))
    return {m: {t: p for t, p in reversed(own)} for m, own in plans.items()}


def test_topics_taught_early(spark, base):
    held = {r["session_id"]: r for r in rows_of(jobs.held_sessions(spark, base))}
    plans, first = plans_of(spark, base), defaultdict(dict)
    for r in rows_of(jobs.session_topics(spark, base)):
        session = held[r["session_id"]]
        start, topic = session["session_start_time"], r["topic_id"]
        if r["topic_status"] == "done" and start and topic in plans.get(r["module_id"], ()):
            own = first[session["batch_id"], r["module_id"]]
            own[topic] = min(own.get(topic, start), start)
    expected = []
    for (batch, module), own in first.items():
        for topic, start in own.items():
            place = plans[module][topic]
            still_open = sum(p < place and not (t in own and own[t] <= start) for t, p in plans[module].items())
            if still_open:
                expected.append((batch, module, topic, place, start, still_open))
    assert expected
    assert_same_rows(jobs.topics_taught_early(spark, base).collect(), expected)


@pytest.fixture(scope="module")
def lessons(spark, base):
    """Completed sessions: module and topics done; marks and scores by student."""
    held = [r for r in rows_of(jobs.held_sessions(spark, base)) if r["session_status"] == "completed"]
    done = {r["session_id"]: (r["module_id"], set()) for r in held}
    for r in rows_of(jobs.session_topics(spark, base)):
        if r["session_id"] in done and r["topic_status"] == "done" and r["topic_id"] is not None:
            done[r["session_id"]][1].add(r["topic_id"])
    marks, scores = defaultdict(dict), defaultdict(list)
    for r in rows_of(Tables(spark, base).attendance):
        if r["session_id"] in done:
            own = marks[r["student_id"]]
            own[r["session_id"]] = own.get(r["session_id"], False) or r["is_present"] is True
    for r in rows_of(jobs.worksheet_scores(spark, base)):
        if r["topic_id"] is not None and r["worksheet_score"] is not None:
            scores[r["student_id"], r["topic_id"]].append(r["worksheet_score"])
    return done, marks, scores


def mean(values):
    return sum(values) / len(values) if values else None


def test_student_module_report(spark, base, lessons):
    done, marks, scores = lessons
    offered, taken = defaultdict(set), defaultdict(set)
    for r in rows_of(jobs.available_assessments(spark, base)):
        offered[r["module_id"]].add(r["assessment_id"])
    for r in rows_of(jobs.completed_assessments(spark, base)):
        taken[r["assessment_completed_user_id"]].add(r["assessment_id"])
    expected = []
    for student, own in marks.items():
        for module in {done[s][0] for s in own} - {None}:
            sessions = {s: there for s, there in own.items() if done[s][0] == module}
            taught = set().union(*(done[s][1] for s in sessions))
            present = set().union(*(done[s][1] for s, there in sessions.items() if there))
            own_scores = [x for t in taught for x in scores.get((student, t), [])]
            scored = sum((student, t) in scores for t in taught)
            counts = len(taught), len(taught - present), scored, mean(own_scores)
            tests = len(offered[module]), len(offered[module] & taken[student])
            expected.append((student, module, len(sessions), sum(sessions.values()), *counts, *tests))
    assert any(r[-1] for r in expected)
    assert_same_rows(jobs.student_module_report(spark, base).collect(), expected)


def test_score_by_lesson_attendance(spark, base, lessons):
    done, marks, scores = lessons
    topics = defaultdict(lambda: ([], []))
    for student, own in marks.items():
        there = defaultdict(bool)
        for session, present in own.items():
            for topic in done[session][1]:
                there[topic] |= present
        for topic, present in there.items():
            if (student, topic) in scores:
                topics[topic][not present].append(mean(scores[student, topic]))
    expected = [(t, len(a), len(b), mean(a), mean(b)) for t, (a, b) in topics.items()]
    assert_same_rows(jobs.score_by_lesson_attendance(spark, base).collect(), expected)
