"""Work that has to stay spread out and narrow as tables grow.

All names, ids and times below are made up for the tests.
"""

import datetime as dt

import pytest

from classlens.operators import runs
from classlens.plans import outreach, staffing
from classlens.sources.schemas import BATCH_SESSIONS, STUDENT_SESSIONS, TRAINER_LEAVES


def plan_of(rows, capsys):
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("report", [outreach.absence_streak_runs, outreach.student_online_streaks])
def test_streaks_are_split_by_the_number_of_rows(spark, monkeypatch, capsys, report):
    start = dt.datetime(2025, 8, 1, 16)
    rows = [
        (student, 1, 100 * student + day, 9, "Batch Session", "completed", start + dt.timedelta(day), day % 5 // 3)
        for student in range(4) for day in range(10)
    ]
    sessions = spark.createDataFrame(rows, STUDENT_SESSIONS)
    expected = sorted(map(tuple, report(sessions).collect()))
    monkeypatch.setattr(runs, "ROWS_PER_TASK", 3)
    split = report(sessions)
    assert plan_of(split, capsys).count(", 14), REPARTITION_BY_NUM") >= 2
    assert expected and sorted(map(tuple, split.collect())) == expected


def test_sessions_and_their_substitutes_are_not_shuffled_as_pairs(spark, capsys):
    def session(i, teacher, day, hour, module="MD-1"):
        starts = dt.datetime(2025, 5, day, hour, tzinfo=dt.timezone.utc)
        return (i, 1, teacher, "Class", "completed", starts, starts + dt.timedelta(hours=1), 60, None, module, *[None] * 5)

    sessions = [
        session(1, 1, 6, 8), session(2, 1, 6, 10),
        # Trainer 2 works during the first of them, trainer 3 is away, trainer 4 knows another module only.
        session(3, 2, 6, 8), session(4, 3, 20, 8), session(5, 4, 20, 8, "MD-2"), session(6, 5, 20, 8), session(7, 5, 21, 8),
    ]
    leaves = [(t, "approved", "2025-05-06 00:00:00", "2025-05-07 00:00:00") for t in (1, 3)]
    free = staffing.substitute_trainers(
        spark.createDataFrame(sessions, BATCH_SESSIONS), spark.createDataFrame(leaves, TRAINER_LEAVES)
    )
    assert sorted(map(tuple, free.collect())) == [(1, 1, 5, 2), (2, 1, 2, 1), (2, 1, 5, 2)]
    pairs = [line for line in plan_of(free, capsys).splitlines() if "Exchange hashpartitioning(session_id" in line]
    assert not [line for line in pairs if "candidate_id" in line]
