"""Adjacent rows and the risk of absence."""

import random

import pytest
from pyspark.sql import functions as F

from classlens.operators.adjacent import with_adjacent
from classlens.plans import retention
from classlens.sources import Tables
from tests.helpers import data_dir


@pytest.mark.parametrize(("before", "after"), [(1, 1), (3, 2)])
def test_adjacent_rows_cross_days(spark, before, after):
    pick = random.Random(4)
    rows = sorted({(pick.choice([1, 1, 1, 2, 3]), pick.randrange(300)) for _ in range(200)}) + [(4, 7)]
    frame = spark.createDataFrame(rows, "k int, t int").withColumn("day", F.floor(F.col("t") / 10)).repartition(3)
    found = {(r["k"], r["t"]): r for r in with_adjacent(frame, "k", ["t"], ["t"], "day", before, after).collect()}
    assert sorted(found) == rows
    for k, t in rows:
        own = [x for key, x in rows if key == k]
        i = own.index(t)
        assert [x["t"] for x in found[k, t]["before"]] == own[max(i - before, 0) : i][::-1]
        assert [x["t"] for x in found[k, t]["after"]] == own[i + 1 : i + 1 + after]


def risks(frame):
    return {(r["student_id"], r["session_id"]): r["absence_risk"] for r in frame.collect()}


def test_later_marks_do_not_change_the_risk(spark):
    sessions = Tables(spark, data_dir("sf0.01")).student_sessions
    late = F.col("start_time_ist") >= F.lit(str(retention.RISK_AS_OF)).cast("timestamp_ntz")
    flipped = sessions.withColumn("is_present", F.when(late, 1 - F.col("is_present")).otherwise(F.col("is_present")))
    one, two = risks(retention.absence_risk(sessions)), risks(retention.absence_risk(flipped))
    assert one
    assert two == pytest.approx(one, abs=1e-6)


def test_risk_ranks_at_least_as_well_as_past_absence(spark):
    sessions = Tables(spark, data_dir("sf0.01")).student_sessions.where("session_type = 'Batch Session'").cache()
    day = str(retention.RISK_AS_OF)
    done = sessions.where("session_status = 'completed' and is_present is not null")
    past = done.where(F.col("start_time_ist") < day).groupBy("lead_id").agg(F.avg(1 - F.col("is_present"))).collect()
    overall = done.where(F.col("start_time_ist") < day).agg(F.avg(1 - F.col("is_present"))).first()[0]
    past = dict(map(tuple, past))
    marks = {}
    for r in done.where(F.col("start_time_ist") >= day).collect():
        marks.setdefault((r["lead_id"], r["session_id"]), set()).add(r["is_present"])
    found = {key: risk for key, risk in risks(retention.absence_risk(sessions)).items() if len(marks.get(key, ())) == 1}

    def ranking(score):
        missed = [score(key) for key in found if marks[key] == {0}]
        attended = [score(key) for key in found if marks[key] == {1}]
        return sum((m > a) + (m == a) / 2 for m in missed for a in attended) / len(missed) / len(attended)

    assert ranking(found.get) >= ranking(lambda key: past.get(key[0], overall))


def test_risk_without_history(spark):
    """A single coming session, and no marks to learn from."""
    sessions = Tables(spark, data_dir("sf0.01")).student_sessions.where("session_type = 'Batch Session'")
    coming = sessions.where(F.col("start_time_ist").between("2025-10-07", "2025-10-08")).limit(1)
    assert list(risks(retention.absence_risk(coming)).values()) == [pytest.approx(0.5)]
    assert retention.absence_risk(sessions.limit(0)).count() == 0
