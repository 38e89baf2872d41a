"""Whether online students keep attending: by cohort, after absence streaks,
and how likely each coming session is to be missed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classlens.functions.time import local_midnight
from classlens.operators.adjacent import with_adjacent
from classlens.operators.nearest import neighbours
from classlens.operators.runs import partitions_for
from classlens.plans.outreach import BATCH_SESSION, _distinct_student_days, absence_calls, completed_batch_sessions

ACTIVE_DAYS = 15
SKETCH_BITS = 15  # a standard error of about 0.55%
RISK_AS_OF = dt.date(2025, 10, 6)
RISK_DAYS = 14
LEARN_DAYS = 56
RECENT_DAYS = 28
PRIOR_MARKS = 10  # marks that the average student's share counts for
RISK_FEATURES = ["past_share", "recent_share", "batch_share"]


def monthly_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Of the students who first attended in a month, the share attending in each later month.

    One pass over the sessions leaves a row per student and month attended;
    everything else works on those. Since all students of a cohort attend in
    its first month, that month's count is the size of the cohort.
    """
    attended = _attended_days(sessions).select("lead_id", F.trunc("day", "month").alias("month")).distinct()
    cohorts = attended.withColumn("cohort_month", F.min("month").over(Window.partitionBy("lead_id")))
    number = lambda day: F.year(day) * 12 + F.month(day)
    counts = cohorts.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since"))
    counts = counts.agg(F.count("*").alias("active_students"))
    first = F.first("active_students").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.select(
        "cohort_month",
        "months_since",
        first.alias("cohort_students"),
        "active_students",
        (F.col("active_students") / first).alias("retention"),
    )


def _attended_days(sessions: DataFrame) -> DataFrame:
    """Distinct students and the dates on which they attended."""
    attended = completed_batch_sessions(sessions).where((F.col("is_present") == 1) & F.col("lead_id").isNotNull())
    return attended.select("lead_id", F.to_date("start_time_ist").alias("day"))


def daily_active_students(sessions: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """For every day, students who attended in the ``days`` before it, and how many became active or lapsed.

    A student's days of attendance merge into spans of activity. Only where
    spans begin and end is counted; adding that up day by day gives the
    students active on each, without a row per student and day.
    """
    own = Window.partitionBy("lead_id").orderBy("day")
    attended = _attended_days(sessions).distinct().select(
        "day",
        F.coalesce(F.datediff("day", F.lag("day").over(own)) > days, F.lit(True)).alias("starts"),
        F.coalesce(F.datediff(F.lead("day").over(own), "day") > days, F.lit(True)).alias("ends"),
    )
    edge = lambda after, starts, ends: F.struct(
        F.date_add("day", after).alias("day"), F.lit(starts).alias("became"), F.lit(ends).alias("lapsed")
    )
    edges = F.array(F.when(F.col("starts"), edge(1, 1, 0)), F.when(F.col("ends"), edge(days + 1, 0, 1)))
    changes = attended.select(F.inline(F.array_compact(edges))).groupBy("day").agg(
        F.sum("became").alias("became"), F.sum("lapsed").alias("lapsed")
    )
    calendar = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    known = lambda column: F.coalesce(column, F.lit(0))
    # A row per calendar day, however many students there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(changes, "day", "left")
        .select(
            "day",
            F.sum(known("became") - known("lapsed")).over(so_far).alias("active_students"),
            known("became").alias("became_active"),
            known("lapsed").alias("lapsed"),
        )
        .where("active_students > 0 or lapsed > 0")
    )


def daily_summaries(sessions: DataFrame) -> DataFrame:
    """One sketch of the students who attended on each date, to be stored."""
    return _attended_days(sessions).groupBy("day").agg(F.theta_sketch_agg("lead_id", SKETCH_BITS).alias("students"))


def _students_between(first: Column, last: Column) -> Column:
    """Aggregate: a sketch of the students active on any date from ``first`` to ``last``, NULL if none."""
    return F.theta_union_agg(F.when(F.col("day").between(first, last), F.col("students")), SKETCH_BITS)


def lost_between(summaries: DataFrame, earlier: tuple[dt.date, dt.date], later: tuple[dt.date, dt.date]) -> DataFrame:
    """One row: students active in each of two date ranges, and those of the earlier range lost in the later.

    Answered from the stored ``summaries`` alone. Ends of ranges are included.
    """
    sketches = summaries.agg(*(_students_between(*map(F.lit, r)).alias(n) for r, n in ((earlier, "a"), (later, "b"))))
    size = lambda name: F.coalesce(F.theta_sketch_estimate(name), F.lit(0))
    return sketches.select(
        size("a").alias("earlier_students"), size("b").alias("later_students"), _lost("a", "b").alias("lost_students")
    )


def _lost(earlier: str, later: str) -> Column:
    left = F.when(F.col(later).isNull(), F.col(earlier)).otherwise(F.theta_difference(earlier, later))
    return F.coalesce(F.theta_sketch_estimate(left), F.lit(0))


def approx_monthly_lost_students(summaries: DataFrame) -> DataFrame:
    """Estimated students active in each month, and those of the month before who are gone.

    Months without active students are absent; nobody is lost after one.
    """
    months = summaries.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.theta_union_agg("students", SKETCH_BITS).alias("students")
    )
    before = months.select(F.add_months("month", 1).alias("month"), F.col("students").alias("earlier"))
    return months.join(before, "month", "left").select(
        "month", F.theta_sketch_estimate("students").alias("active_students"), _lost("earlier", "students").alias("lost_students")
    )


def absence_streaks(sessions: DataFrame) -> DataFrame:
    """For each run of two or more missed sessions: its second miss and the session right after that.

    Returns ``student_id``, ``missed_at`` (start of the second miss),
    ``next_at`` and ``returned``. Runs whose second miss is the student's last
    session are left out. Sessions and their order are those of
    ``absence_streak_runs``.
    """
    rows = with_adjacent(
        _distinct_student_days(sessions, partitions_for(sessions)),
        key="student_id",
        order=["start_time_ist", "session_id", "is_present"],
        payload=["start_time_ist", "is_present"],
        bucket="_day",
        before=2,
    )
    missed = lambda i: F.coalesce(F.get("before", F.lit(i))["is_present"] == 0, F.lit(False))
    following = F.get("after", F.lit(0))
    second = (F.col("is_present") == 0) & missed(0) & ~missed(1) & (F.size("after") > 0)
    return rows.where(second).select(
        "student_id",
        F.col("start_time_ist").alias("missed_at"),
        following["start_time_ist"].alias("next_at"),
        F.coalesce(following["is_present"] == 1, F.lit(False)).alias("returned"),
    )


def streak_return_by_call(tickets: DataFrame, sessions: DataFrame) -> DataFrame:
    """How often students return after two missed sessions, by month and by whether they were called in between.

    Each student weighs the same within a month and group. A student's
    streaks never overlap, so a call can only belong to the latest second miss
    before it; it is looked up there instead of being paired with all streaks.
    """
    streaks = absence_streaks(sessions)
    key = ["student_id", "missed_at", "next_at"]
    calls = absence_calls(tickets).select(F.col("student_id").alias("k"), F.col("call_closed_date").alias("t")).distinct()
    misses = streaks.select(F.col("student_id").alias("k"), F.col("missed_at").alias("t"), "next_at")
    last = F.get("before", F.lit(0))
    called = (
        neighbours(calls, misses, "k", "t", ["next_at"], k=1)
        .where(last["next_at"] > F.col("t"))
        .select(F.col("k").alias("student_id"), last["t"].alias("missed_at"), last["next_at"].alias("next_at"))
        .distinct()
        .withColumn("called", F.lit(True))
    )
    streaks = streaks.join(called, key, "left").withColumn("called", F.coalesce("called", F.lit(False)))
    per_student = streaks.groupBy(F.trunc(F.to_date("missed_at"), "month").alias("month"), "called", "student_id").agg(
        F.count("*").alias("n"), F.avg(F.col("returned").cast("int")).alias("share")
    )
    return per_student.groupBy("month", "called").agg(
        F.count("*").alias("students"), F.sum("n").alias("streaks"), F.avg("share").alias("return_rate")
    )


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _with_history(pairs: DataFrame, marks: DataFrame, day: dt.date) -> DataFrame:
    """``pairs`` with shares of missed sessions before ``day``: the student's, lately and ever, and the batch's.

    Each share is drawn towards that of all students, the more the fewer marks
    it rests on, so that it is never 0, 1 or unknown.
    """
    marks = marks.where(F.col("start_time_ist") < local_midnight(day))
    missed = F.sum(F.lit(1) - F.col("is_present"))
    recent = F.col("start_time_ist") >= local_midnight(day - dt.timedelta(days=RECENT_DAYS))
    overall = marks.agg(((missed + 1) / (F.count("*") + 2)).alias("overall"))
    overall = overall.select(F.coalesce("overall", F.lit(0.5)).alias("overall"))  # a single row
    students = marks.groupBy("lead_id").agg(
        missed.alias("missed"),
        F.count("*").alias("marked"),
        F.sum(F.when(recent, 1 - F.col("is_present"))).alias("recent_missed"),
        F.count_if(recent).alias("recent_marked"),
    )
    batches = marks.groupBy("batch_id").agg(missed.alias("batch_missed"), F.count("*").alias("batch_marked"))

    def share(name: str) -> Column:
        known = lambda column: F.coalesce(column, F.lit(0))
        drawn = known(f"{name}missed") + PRIOR_MARKS * F.col("overall")
        return _logit(drawn / (known(f"{name}marked") + PRIOR_MARKS))

    return (
        pairs.join(students, "lead_id", "left")
        .join(batches, "batch_id", "left")
        .join(F.broadcast(overall))
        .withColumns({"past_share": share(""), "recent_share": share("recent_"), "batch_share": share("batch_")})
    )


def absence_risk(sessions: DataFrame, as_of: dt.date | str = RISK_AS_OF) -> DataFrame:
    """How likely each student is to miss each session of the two weeks from ``as_of`` on.

    A logistic regression weighs how often the student missed sessions so far
    and lately, and how often the batch's students do. It learns from the eight
    weeks before ``as_of``, described by what was known before them, and is
    then applied to what is known at ``as_of``: later marks have no influence.
    Without marks of both kinds in those weeks, the student's own share of
    missed sessions is the risk.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    start, end = local_midnight(as_of), local_midnight(as_of + dt.timedelta(days=RISK_DAYS))
    coming = sessions.where(
        (F.col("session_type") == BATCH_SESSION)
        & F.col("session_status").isin("completed", "active")
        & (F.col("start_time_ist") >= start)
        & (F.col("start_time_ist") < end)
    )
    pairs = coming.groupBy("lead_id", "session_id").agg(
        F.min("start_time_ist").alias("session_start"), F.min("batch_id").alias("batch_id")
    )
    marks = completed_batch_sessions(sessions).where(F.col("is_present").isNotNull() & (F.col("start_time_ist") < start))
    learnt_from = as_of - dt.timedelta(days=LEARN_DAYS)
    known = marks.where(F.col("start_time_ist") >= local_midnight(learnt_from))
    known = known.select("lead_id", "batch_id", (F.lit(1) - F.col("is_present")).cast("double").alias("missed_it"))

    described = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    scored = _with_history(pairs, marks, as_of)
    if len(known.groupBy("missed_it").count().take(2)) == 2:
        learner = LogisticRegression(labelCol="missed_it", regParam=0.01, standardization=False)
        model = learner.fit(described.transform(_with_history(known, marks, learnt_from)))
        scored = model.transform(described.transform(scored))
        risk = vector_to_array("probability")[1]
    else:
        risk = 1 / (1 + F.exp(-F.col("past_share")))
    return scored.select(F.col("lead_id").alias("student_id"), "session_id", "session_start", risk.alias("absence_risk"))
