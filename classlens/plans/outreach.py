"""Absence follow-up calls and how students attended around them.

Calls come from the CRM ``tickets`` table; attendance from the online
``student_sessions`` table. The reports answer whether students who were
called about absences came back to class, and list students who need a call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classlens.functions import (
    attendance_fell_by,
    seconds_between,
    LOCAL_ZONE,
    call_duration_text,
    duration_seconds,
    instant_prefilter,
    local_bound,
    local_midnight,
    ntz_literal,
    to_local_time,
)
from classlens.operators.aggregates import count_entities, truth
from classlens.operators.nearest import latest_events, neighbours

# Ticket attributes of a qualifying absence follow-up call (exact, case-sensitive).
CALL_TYPE = "absenteeism_call"
CALL_PRIORITY = "medium"
CALL_STATUS = "closed"
CALL_GEOGRAPHY = "IND"
# A description of two dots is a placeholder, not a logged call.
PLACEHOLDER_DESCRIPTION = ".."

BATCH_SESSION = "Batch Session"
COMPLETED = "completed"

# Default report parameters.
R1_START = "2025-08-01 00:00:00"
R1_END = "2025-09-01 00:00:00"
FUNNEL_CALLS_FROM = "2025-08-01 00:00:00"
FUNNEL_CALLS_TO = "2025-08-31 00:00:00"
FUNNEL_SESSIONS_SINCE = "2025-07-01 00:00:00"
AS_OF = dt.date(2025, 10, 20)

def qualifying_call_filter(tickets: DataFrame) -> Column:
    """Ticket rows that are closed, medium-priority Indian absence calls."""
    return (
        (F.col("CLM_Query_Type") == CALL_TYPE)
        & (F.col("Priority") == CALL_PRIORITY)
        & (F.col("Status") == CALL_STATUS)
        & (F.col("GeoGraphy") == CALL_GEOGRAPHY)
        & (F.col("Description") != PLACEHOLDER_DESCRIPTION)
    )


def absence_calls(
    tickets: DataFrame,
    closed_from: str | dt.datetime | None = None,
    closed_to: str | dt.datetime | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Distinct qualifying calls with local close time and duration text.

    Optional ``closed_from``/``closed_to`` keep calls whose local close time
    lies in the closed range between them. Repeated tickets collapse; one call
    logged with two durations or grades gives two rows.
    """
    rows = tickets.where(qualifying_call_filter(tickets))
    if closed_from is not None or closed_to is not None:
        rows = rows.where(instant_prefilter(F.col("ClosedDate"), closed_from, closed_to, zone))
    calls = rows.select(
        F.col("Student_Lead_Id").alias("student_id"),
        to_local_time(F.col("ClosedDate"), zone).alias("call_closed_date"),
        call_duration_text(F.col("Description")).alias("call_duration_seconds"),
        F.col("Lead_Grade").alias("student_grade"),
    )
    if closed_from is not None:
        calls = calls.where(F.col("call_closed_date") >= ntz_literal(closed_from))
    if closed_to is not None:
        calls = calls.where(F.col("call_closed_date") <= ntz_literal(closed_to))
    return calls.distinct()


def call_durations(tickets: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Every ticket once, with local close time and parsed call duration."""
    calls = tickets.select(
        "Id",
        F.col("Student_Lead_Id").alias("student_id"),
        to_local_time(F.col("ClosedDate"), zone).alias("closed_local"),
        call_duration_text(F.col("Description")).alias("duration_text"),
    )
    return calls.dropDuplicates(["Id"]).withColumn("duration_seconds", duration_seconds(F.col("duration_text")))


def completed_batch_sessions(
    sessions: DataFrame, since: str | dt.datetime | None = None, as_of: dt.date | str | None = None
) -> DataFrame:
    """Completed 'Batch Session' rows, optionally starting in [since, as_of 00:00]."""
    rows = sessions.where(
        (F.col("session_type") == BATCH_SESSION) & (F.col("session_status") == COMPLETED)
    )
    if since is not None:
        rows = rows.where(F.col("start_time_ist") >= ntz_literal(since))
    if as_of is not None:
        rows = rows.where(F.col("start_time_ist") <= local_midnight(as_of))
    return rows


def attendance_after_calls(
    tickets: DataFrame,
    sessions: DataFrame,
    start: str | dt.datetime = R1_START,
    end: str | dt.datetime = R1_END,
    single_conversion: bool = False,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Per grade: students called in [start, end) and their later attendance.

    Later sessions are those starting after the call. The source report
    shifted the local close time to local time a second time; that is kept
    unless ``single_conversion`` is set. Counts are distinct students or
    sessions; one student or session can count as both present and absent.

    No call-by-session pairs are formed: a session follows some call of a
    student in a grade exactly when it follows the earliest such call.
    """
    calls = (
        tickets.where(qualifying_call_filter(tickets))
        .where(instant_prefilter(F.col("ClosedDate"), start, end, zone))
        .select(
            F.col("Lead_Grade"),
            F.col("Student_Lead_Id").alias("student_id"),
            to_local_time(F.col("ClosedDate"), zone).alias("closed_local"),
        )
        .where((F.col("closed_local") >= ntz_literal(start)) & (F.col("closed_local") < ntz_literal(end)))
    )
    shift = F.col("closed_local")
    if not single_conversion:
        shift = F.convert_timezone(F.lit("UTC"), F.lit(zone), shift)
    called = calls.groupBy("Lead_Grade").agg(F.countDistinct("student_id").alias("students_called"))
    first_call = (
        calls.where(F.col("student_id").isNotNull())
        .groupBy("Lead_Grade", "student_id")
        .agg(F.min(shift).alias("after"))
    )
    # Every counted session starts after some call, hence after ``start``;
    # the bound reaches the Parquet scan and skips earlier history.
    later = (
        completed_batch_sessions(sessions)
        .where(F.col("start_time_ist") > ntz_literal(start))
        .select("lead_id", "session_id", "start_time_ist", "is_present")
        .join(first_call, F.col("lead_id") == F.col("student_id"))
        .where(F.col("start_time_ist") > F.col("after"))
    )
    students = (
        later.groupBy("Lead_Grade", "lead_id")
        .agg(truth(F.col("is_present") == 1).alias("p"), truth(F.col("is_present") == 0).alias("a"))
        .groupBy("Lead_Grade")
        .agg(F.count_if("p").alias("present_studs"), F.count_if("a").alias("absent_studs"))
    )
    held = (
        later.where(F.col("session_id").isNotNull())
        .groupBy("Lead_Grade", "session_id")
        .agg(truth(F.col("is_present") == 1).alias("p"), truth(F.col("is_present") == 0).alias("a"))
        .groupBy("Lead_Grade")
        .agg(
            F.count("*").alias("completed_sessions"),
            F.count_if("p").alias("completed_attended_sessions"),
            F.count_if("a").alias("completed_skipped_sessions"),
        )
    )
    out = _join_on_grade(_join_on_grade(called, students), held)
    counts = [
        "present_studs",
        "absent_studs",
        "completed_sessions",
        "completed_attended_sessions",
        "completed_skipped_sessions",
    ]
    return out.select(
        "Lead_Grade",
        F.col("students_called").cast("bigint").alias("students_called"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    ).orderBy(F.col("Lead_Grade").asc_nulls_last())


def _join_on_grade(left: DataFrame, right: DataFrame) -> DataFrame:
    r = right.withColumnRenamed("Lead_Grade", "_g")
    return left.join(r, left["Lead_Grade"].eqNullSafe(r["_g"]), "left").drop("_g")


def _anchor_events(calls: DataFrame, sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    anchors = calls.select(F.col("student_id").alias("k"), F.col("call_closed_date").alias("t"))
    events = sessions.select(
        F.col("lead_id").alias("k"), F.col("start_time_ist").alias("t"), "session_id", "batch_id", "is_present"
    )
    return anchors, events


PAYLOAD = ["session_id", "batch_id", "is_present"]


def _session_neighbours(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions before, after and latest around each (student, call time)."""
    anchors, events = _anchor_events(calls, sessions)
    return neighbours(anchors, events, "k", "t", PAYLOAD, k=2)


def _neighbour_report(tickets: DataFrame, sessions: DataFrame, which: str, prefix: str) -> DataFrame:
    calls = absence_calls(tickets)
    anchors = calls.select("student_id", "call_closed_date").distinct()
    near = _session_neighbours(anchors, completed_batch_sessions(sessions)).select("k", "t", F.col(which).alias("nearest"))
    joined = anchors.join(
        near,
        (anchors["student_id"] == near["k"]) & (anchors["call_closed_date"] == near["t"]),
        "left",
    )
    first = F.get(F.col("nearest"), 0)
    second = F.get(F.col("nearest"), 1)
    return joined.select(
        "student_id",
        "call_closed_date",
        first["session_id"].alias(f"{prefix}1_session_id"),
        first["batch_id"].alias(f"{prefix}1_batch_id"),
        first["t"].alias(f"{prefix}1_start_time"),
        first["is_present"].alias(f"{prefix}1_is_present"),
        second["session_id"].alias(f"{prefix}2_session_id"),
        second["t"].alias(f"{prefix}2_start_time"),
        second["is_present"].alias(f"{prefix}2_is_present"),
    )


def previous_two_sessions(tickets: DataFrame, sessions: DataFrame) -> DataFrame:
    """For every absence call, the student's two latest completed batch
    sessions strictly before it."""
    return _neighbour_report(tickets, sessions, "before", "prev")


def next_two_sessions(tickets: DataFrame, sessions: DataFrame) -> DataFrame:
    """For every absence call, the student's first two completed batch
    sessions strictly after it."""
    return _neighbour_report(tickets, sessions, "after", "next")


def latest_two_sessions_after_call(tickets: DataFrame, sessions: DataFrame) -> DataFrame:
    """For every absence call, the two latest completed batch sessions among
    those strictly after it."""
    return _neighbour_report(tickets, sessions, "latest", "last")


def funnel_calls(
    tickets: DataFrame, calls_from: str = FUNNEL_CALLS_FROM, calls_to: str = FUNNEL_CALLS_TO
) -> DataFrame:
    """Distinct absence calls closed locally in [calls_from, calls_to]."""
    return absence_calls(tickets, calls_from, calls_to)


def funnel_sessions(
    sessions: DataFrame, since: str = FUNNEL_SESSIONS_SINCE, as_of: dt.date | str = AS_OF
) -> DataFrame:
    """Completed batch sessions starting in [since, as_of 00:00]; repeats kept."""
    return completed_batch_sessions(sessions, since, as_of)


def attendance_flags(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Six attendance flags per (student_id, call_closed_date).

    ``pre``: the two latest sessions before the call; ``post``: the first two
    after it; ``lat_p``: the two latest after it. Post and latest flags count
    only when their first session is in the batch of the last session before
    the call. Several call rows for one (student, time) repeat every session,
    so then each second flag equals the first.
    """
    anchors = calls.groupBy("student_id", "call_closed_date").agg(F.count("*").alias("_rows"))
    near = _session_neighbours(anchors, sessions).select(
        "k", "t", F.col("before").alias("_pre"), F.col("after").alias("_post"), F.col("latest").alias("_last")
    )
    joined = anchors.join(
        near,
        (anchors["student_id"] == near["k"]) & (anchors["call_closed_date"] == near["t"]),
        "left",
    ).drop("k", "t")

    repeated = F.col("_rows") >= 2

    def pair(arr: str, mask: Column | None) -> tuple[Column, Column]:
        one = F.get(F.col(arr), 0)["is_present"]
        two = F.when(repeated, one).otherwise(F.get(F.col(arr), 1)["is_present"])
        if mask is None:
            return one, two
        return F.when(mask, one), F.when(mask, two)

    pre_batch = F.get(F.col("_pre"), 0)["batch_id"]
    same_post = F.get(F.col("_post"), 0)["batch_id"] == pre_batch
    same_last = F.get(F.col("_last"), 0)["batch_id"] == pre_batch
    p1, p2 = pair("_pre", None)
    n1, n2 = pair("_post", same_post)
    l1, l2 = pair("_last", same_last)
    return joined.select(
        "student_id",
        "call_closed_date",
        p1.alias("pre_is_present_1"),
        p2.alias("pre_is_present_2"),
        n1.alias("post_is_present_1"),
        n2.alias("post_is_present_2"),
        l1.alias("lat_p_is_present_1"),
        l2.alias("lat_p_is_present_2"),
    )


def call_attendance_flags(
    tickets: DataFrame, sessions: DataFrame, as_of: dt.date | str = AS_OF
) -> DataFrame:
    """Attendance flags around every August absence call."""
    return attendance_flags(funnel_calls(tickets), funnel_sessions(sessions, as_of=as_of))


FUNNEL_COLUMNS = [
    "total_called_students",
    "streak_absent_called_students",
    "streak_absent_streak_activated_students",
    "streak_absent_streak_retained_students",
    "other_absent_called_students",
    "other_absent_other_activated_students",
    "other_absent_other_retained_students",
]


def funnel_conditions(strict: bool = False) -> list[Column]:
    """The seven funnel stages as non-NULL booleans over the six flags.

    By default the 'other absent' stages keep the source precedence, where
    AND binds tighter than OR, so attendance at the last session before the
    call qualifies on its own. ``strict`` brackets the OR as intended.
    """
    pre1, pre2 = F.col("pre_is_present_1"), F.col("pre_is_present_2")
    post1, post2 = F.col("post_is_present_1"), F.col("post_is_present_2")
    lat1, lat2 = F.col("lat_p_is_present_1"), F.col("lat_p_is_present_2")
    streak = (pre1 == 0) & (pre2 == 0)
    back = (post1 == 1) & (post2 == 1)
    stayed = (lat1 == 1) & (lat2 == 1)
    other = (pre1 == 1) | (pre2 == 1)
    if strict:
        other_back = other & back
        other_stayed = other & back & stayed
    else:
        other_back = (pre1 == 1) | ((pre2 == 1) & back)
        other_stayed = (pre1 == 1) | ((pre2 == 1) & back & stayed)
    conds = [F.lit(True), streak, streak & back, streak & back & stayed, other, other_back, other_stayed]
    return [F.coalesce(c, F.lit(False)) for c in conds]


def funnel_counts(flags: DataFrame, strict: bool = False, by: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL students per funnel stage, optionally per group."""
    staged = flags.select(
        *(by or []),
        "student_id",
        *[c.alias(name) for c, name in zip(funnel_conditions(strict), FUNNEL_COLUMNS)],
    )
    return count_entities(staged, "student_id", FUNNEL_COLUMNS, by=by)


def call_impact_funnel(
    tickets: DataFrame, sessions: DataFrame, as_of: dt.date | str = AS_OF, strict: bool = False
) -> DataFrame:
    """One-row funnel: called, absence streak, came back, stayed."""
    return funnel_counts(call_attendance_flags(tickets, sessions, as_of), strict)


def call_impact_by_grade(
    tickets: DataFrame, sessions: DataFrame, as_of: dt.date | str = AS_OF, strict: bool = False
) -> DataFrame:
    """The call impact funnel per grade recorded on the call."""
    calls = funnel_calls(tickets)
    flags = attendance_flags(calls, funnel_sessions(sessions, as_of=as_of))
    grades = calls.select("student_id", "call_closed_date", "student_grade").distinct()
    graded = grades.join(
        flags.withColumnRenamed("student_id", "_s").withColumnRenamed("call_closed_date", "_c"),
        F.col("student_id").eqNullSafe(F.col("_s")) & F.col("call_closed_date").eqNullSafe(F.col("_c")),
    ).drop("_s", "_c")
    return funnel_counts(graded, strict, by=["student_grade"])


def call_duplicate_variants(tickets: DataFrame) -> DataFrame:
    """(student, close time) pairs logged as two or more distinct calls."""
    return (
        absence_calls(tickets)
        .groupBy("student_id", "call_closed_date")
        .agg(F.count("*").alias("variants"), F.countDistinct("student_grade").alias("grades"))
        .where(F.col("variants") >= 2)
    )


def late_ticket_arrivals(tickets: DataFrame, lag_days: float = 2) -> DataFrame:
    """Tickets that reached the warehouse more than ``lag_days`` after closing."""
    arrived = F.timestamp_millis(F.col("__hevo__ingested_at"))
    lag_hours = (F.unix_micros(arrived) - F.unix_micros(F.col("ClosedDate"))) / F.lit(3_600_000_000.0)
    return (
        tickets.where(lag_hours > F.lit(lag_days * 24.0))
        .select(
            "Id",
            F.col("Student_Lead_Id").alias("student_id"),
            F.col("ClosedDate").alias("closed_at"),
            arrived.alias("arrived_at"),
            lag_hours.alias("lag_hours"),
        )
        .dropDuplicates(["Id"])
    )


def approx_called_students_by_grade(tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct called students per grade (HyperLogLog++)."""
    return (
        absence_calls(tickets)
        .groupBy("student_grade")
        .agg(F.approx_count_distinct("student_id", rsd).cast("bigint").alias("approx_students"))
    )


def _distinct_student_days(sessions: DataFrame, partitions: int) -> DataFrame:
    """Distinct completed batch session rows of known students, with their
    local day in ``_day``, hash-partitioned by (student, day).

    The deduplication and the run windows that follow group by supersets of
    (student, day), so both run on this one shuffle.
    """
    from classlens.operators.runs import day_bucket

    return (
        completed_batch_sessions(sessions)
        .where(F.col("lead_id").isNotNull())
        .select("lead_id", "start_time_ist", "session_id", "is_present", "batch_id", "teacher_id",
                "session_type", "session_status", day_bucket("start_time_ist").alias("_day"))
        .repartition(partitions, "lead_id", "_day")
        .distinct()
        .select(F.col("lead_id").alias("student_id"), "start_time_ist", "session_id", "is_present", "_day")
    )


def absence_streak_runs(sessions: DataFrame) -> DataFrame:
    """Every run of two or more consecutive missed completed batch sessions.

    Rows are distinct session rows per student, ordered by start time, then
    session id, then attendance with NULL first; a present or NULL mark ends
    a run.
    """
    from classlens.operators.runs import partitions_for, runs_of

    partitions = partitions_for(sessions)
    rows = _distinct_student_days(sessions, partitions)
    runs = runs_of(
        rows,
        key="student_id",
        order=["start_time_ist", "session_id", "is_present"],
        time="start_time_ist",
        member=F.coalesce(F.col("is_present") == 0, F.lit(False)),
        bucket_col="_day",
        partitions=partitions,
    )
    return runs.where(F.col("run_length") >= 2).select(
        "student_id",
        F.col("run_start").alias("run_start"),
        F.col("run_end").alias("run_end"),
        "run_length",
    )


def streak_absent_uncalled_students(
    tickets: DataFrame, sessions: DataFrame, as_of: dt.date | str = AS_OF
) -> DataFrame:
    """Students who missed their last two completed batch sessions and got
    no absence call since the earlier of the two."""
    rows = (
        completed_batch_sessions(sessions)
        .where(F.col("lead_id").isNotNull() & (F.col("start_time_ist") < local_midnight(as_of)))
        .select("lead_id", "start_time_ist", "session_id", "batch_id", "is_present")
    )
    last_two = latest_events(rows, "lead_id", "start_time_ist", ["session_id", "batch_id", "is_present"], k=2)
    latest = F.get(F.col("latest"), 0)
    previous = F.get(F.col("latest"), 1)
    missed = last_two.where(
        (latest["is_present"] == 0) & (previous["is_present"] == 0)
    ).select(
        F.col("lead_id").alias("student_id"),
        latest["t"].alias("last_absent_start"),
        previous["t"].alias("prev_absent_start"),
        latest["batch_id"].alias("last_batch_id"),
    )
    last_call = (
        absence_calls(tickets)
        .where(F.col("student_id").isNotNull())
        .groupBy(F.col("student_id").alias("_s"))
        .agg(F.max("call_closed_date").alias("_last_call"))
    )
    return (
        missed.join(last_call, missed["student_id"] == last_call["_s"], "left")
        .where(F.col("_last_call").isNull() | (F.col("_last_call") < F.col("prev_absent_start")))
        .drop("_s", "_last_call")
    )


__all__ = [
    "absence_calls",
    "absence_streak_runs",
    "approx_called_students_by_grade",
    "attendance_after_calls",
    "attendance_flags",
    "call_attendance_flags",
    "call_duplicate_variants",
    "call_followup_latency",
    "call_durations",
    "call_impact_by_grade",
    "call_impact_funnel",
    "call_return_by_batch",
    "completed_batch_sessions",
    "funnel_counts",
    "late_ticket_arrivals",
    "latest_two_sessions_after_call",
    "next_two_sessions",
    "previous_two_sessions",
    "streak_absent_uncalled_students",
    "attendance_drop_students",
    "student_online_streaks",
]


def call_followup_latency(tickets: DataFrame, sessions: DataFrame) -> DataFrame:
    """For every absence call, the first completed batch session the student
    attended strictly after it, and the hours until it started.

    Calls without such a session keep NULLs. Uses the same bucketed
    nearest-event scan as the other call reports, over attended sessions.
    """
    anchors = absence_calls(tickets).select("student_id", "call_closed_date").distinct()
    attended = completed_batch_sessions(sessions).where(F.col("is_present") == 1)
    near = _session_neighbours(anchors, attended).select("k", "t", F.get(F.col("after"), 0).alias("_n"))
    joined = anchors.join(
        near, (anchors["student_id"] == near["k"]) & (anchors["call_closed_date"] == near["t"]), "left"
    )
    hours = seconds_between(F.col("call_closed_date"), F.col("_n")["t"]) / F.lit(3_600.0)
    return joined.select(
        "student_id",
        "call_closed_date",
        F.col("_n")["session_id"].alias("next_attended_session_id"),
        F.col("_n")["t"].alias("next_attended_start"),
        hours.alias("hours_to_return"),
    )


def call_return_by_batch(tickets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per online batch: students called about absences, those with a later
    completed session of the batch, and those who attended the next one.

    A call belongs to the batch of the student's latest completed session
    before it (to each batch, where several sessions share that start). Its
    next session is the student's earliest one of that batch after the call,
    attended when any of the student's marks there is present.
    """
    calls = absence_calls(tickets).select("student_id", "call_closed_date").distinct()
    calls = calls.where(F.col("student_id").isNotNull() & F.col("call_closed_date").isNotNull())
    starts = (
        completed_batch_sessions(sessions)
        .where(F.col("lead_id").isNotNull() & F.col("start_time_ist").isNotNull() & F.col("batch_id").isNotNull())
        .groupBy("lead_id", "batch_id", F.col("start_time_ist").alias("t"))
        .agg(truth(F.col("is_present") == 1).alias("attended"))
    )
    by_student = starts.select(F.col("lead_id").alias("k"), "t").distinct()
    anchors = calls.select(F.col("student_id").alias("k"), F.col("call_closed_date").alias("t"))
    last = neighbours(anchors, by_student, "k", "t", [], k=1).select(
        "k", F.col("t").alias("call"), F.get("before", 0)["t"].alias("_last")
    )
    own = last.join(starts, (last["k"] == starts["lead_id"]) & (last["_last"] == starts["t"])).select(
        F.struct("lead_id", "batch_id").alias("k"), F.col("call").alias("t")
    )
    by_batch = starts.select(F.struct("lead_id", "batch_id").alias("k"), "t", "attended")
    following = neighbours(own, by_batch, "k", "t", ["attended"], k=1).select("k.*", F.get("after", 0).alias("_next"))
    per_student = following.groupBy("batch_id", "lead_id").agg(
        truth(F.col("_next").isNotNull()).alias("_has"), truth(F.col("_next")["attended"]).alias("_came")
    )
    return per_student.groupBy("batch_id").agg(
        F.count("*").alias("students_called"),
        F.count_if("_has").alias("students_with_next"),
        F.count_if("_came").alias("students_returned"),
    )


def student_online_streaks(sessions: DataFrame) -> DataFrame:
    """Per online student: completed batch sessions, sessions attended, and
    the longest run of consecutive attended sessions with its first and last
    start times (the earliest such run when several tie).

    Rows and their order are those of ``absence_streak_runs``; a missed or
    unmarked session ends a run. Students who attended none have a longest
    run of 0 and NULL run bounds.
    """
    from classlens.operators.runs import partitions_for, runs_of

    partitions = partitions_for(sessions)
    rows = _distinct_student_days(sessions, partitions)
    totals = rows.groupBy("student_id").agg(
        F.count("*").alias("completed_sessions"),
        F.count_if(F.col("is_present") == 1).alias("attended_sessions"),
    )
    runs = runs_of(
        rows,
        key="student_id",
        order=["start_time_ist", "session_id", "is_present"],
        time="start_time_ist",
        member=F.coalesce(F.col("is_present") == 1, F.lit(False)),
        bucket_col="_day",
        partitions=partitions,
    )
    best = runs.groupBy(F.col("student_id").alias("_s")).agg(
        F.min(F.struct((-F.col("run_length")).alias("n"), "run_start", "run_end")).alias("_best")
    )
    out = totals.join(best, totals["student_id"] == best["_s"], "left")
    return out.select(
        "student_id",
        "completed_sessions",
        "attended_sessions",
        F.coalesce(-F.col("_best")["n"], F.lit(0)).cast("bigint").alias("longest_attended_run"),
        F.col("_best")["run_start"].alias("run_start"),
        F.col("_best")["run_end"].alias("run_end"),
    )


def attendance_drop_students(
    tickets: DataFrame,
    sessions: DataFrame,
    as_of: dt.date | str = AS_OF,
    recent_days: int = 14,
    earlier_days: int = 28,
    min_sessions: int = 2,
    min_drop: float = 0.25,
) -> DataFrame:
    """Students whose attendance fell, as candidates for an absence call.

    Compares each student's completed batch sessions in the ``recent_days``
    before local midnight of ``as_of`` with the ``earlier_days`` before that
    (both half-open, repeated session rows counted once). Students with at
    least ``min_sessions`` sessions in both windows whose attendance rate fell
    by ``min_drop`` or more are listed, with whether an absence call was
    closed during the recent window.
    """
    end = local_bound(as_of)
    split = end - dt.timedelta(days=recent_days)
    begin = split - dt.timedelta(days=earlier_days)
    start = F.col("start_time_ist")
    rows = (
        completed_batch_sessions(sessions)
        .where(F.col("lead_id").isNotNull() & (start >= ntz_literal(begin)) & (start < ntz_literal(end)))
        .select("lead_id", "start_time_ist", "session_id", "is_present", "batch_id", "teacher_id",
                "session_type", "session_status")
        .distinct()
    )
    recent = start >= ntz_literal(split)
    present = F.col("is_present") == 1
    per_student = rows.groupBy(F.col("lead_id").alias("student_id")).agg(
        F.count_if(~recent).alias("earlier_sessions"),
        F.count_if(~recent & present).alias("earlier_attended"),
        F.count_if(recent).alias("recent_sessions"),
        F.count_if(recent & present).alias("recent_attended"),
    )
    rated = per_student.where(
        (F.col("earlier_sessions") >= min_sessions) & (F.col("recent_sessions") >= min_sessions)
    ).select(
        "*",
        (F.col("earlier_attended") / F.col("earlier_sessions")).alias("earlier_rate"),
        (F.col("recent_attended") / F.col("recent_sessions")).alias("recent_rate"),
    )
    dropped = rated.where(attendance_fell_by(min_drop))
    called = (
        absence_calls(tickets, closed_from=split, closed_to=end)
        .where(F.col("student_id").isNotNull() & (F.col("call_closed_date") < ntz_literal(end)))
        .select(F.col("student_id").alias("_c"))
        .distinct()
    )
    out = dropped.join(called, dropped["student_id"] == called["_c"], "left")
    return out.select(
        "student_id",
        "earlier_sessions",
        "earlier_attended",
        "recent_sessions",
        "recent_attended",
        "earlier_rate",
        "recent_rate",
        F.col("_c").isNotNull().alias("called_in_recent_window"),
    )
