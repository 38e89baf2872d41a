"""Entry points: one function per report, taking (spark, base_path).

``base_path`` is the folder holding the input tables as
``<name>.parquet``. Each function reads what it needs with declared schemas
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt
import hashlib

from classlens.operators.current_state import KeyedTable, upsert_latest
from classlens.operators.quarantine import write_quarantine
from classlens.plans import centre, online, outreach, progress, registration, retention, staffing
from classlens.plans.outreach import AS_OF
from classlens.session import checkpoint_root
from classlens.sources import Tables, read_stream
from classlens.streaming import jobs as streams


def _work_dir(spark: SparkSession, job: str, base: str) -> str:
    """A folder for one job's state and output under the checkpoint root,
    stable per input location so a rerun resumes instead of starting over."""
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/classlens/{job}/{digest}"


# --- absence calls and online attendance ---------------------------------------

def absence_calls(spark: SparkSession, base: str) -> DataFrame:
    return outreach.absence_calls(Tables(spark, base).tickets)


def call_durations(spark: SparkSession, base: str) -> DataFrame:
    return outreach.call_durations(Tables(spark, base).tickets)


def attendance_after_calls(spark: SparkSession, base: str, **period: str | dt.datetime) -> DataFrame:
    """``start`` and ``end`` set the local period of the calls."""
    t = Tables(spark, base)
    return outreach.attendance_after_calls(t.tickets, t.student_sessions, **period)


def call_attendance_flags(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return outreach.call_attendance_flags(t.tickets, t.student_sessions, as_of=as_of)


def call_impact_funnel(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return outreach.call_impact_funnel(t.tickets, t.student_sessions, as_of=as_of)


def call_impact_funnel_strict(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return outreach.call_impact_funnel(t.tickets, t.student_sessions, strict=True, as_of=as_of)


def call_impact_by_grade(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return outreach.call_impact_by_grade(t.tickets, t.student_sessions, as_of=as_of)


def call_duplicate_variants(spark: SparkSession, base: str) -> DataFrame:
    return outreach.call_duplicate_variants(Tables(spark, base).tickets)


def previous_two_sessions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return outreach.previous_two_sessions(t.tickets, t.student_sessions)


def next_two_sessions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return outreach.next_two_sessions(t.tickets, t.student_sessions)


def latest_two_sessions_after_call(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return outreach.latest_two_sessions_after_call(t.tickets, t.student_sessions)


def absence_streak_runs(spark: SparkSession, base: str) -> DataFrame:
    return outreach.absence_streak_runs(Tables(spark, base).student_sessions)


def streak_absent_uncalled_students(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return outreach.streak_absent_uncalled_students(t.tickets, t.student_sessions, as_of=as_of)


def late_ticket_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return outreach.late_ticket_arrivals(Tables(spark, base).tickets)


def approx_called_students_by_grade(spark: SparkSession, base: str) -> DataFrame:
    return outreach.approx_called_students_by_grade(Tables(spark, base).tickets)


# --- registration ------------------------------------------------------------------

def registered_students(spark: SparkSession, base: str) -> DataFrame:
    return registration.registered_students(Tables(spark, base).profiles)


def student_parent_links(spark: SparkSession, base: str) -> DataFrame:
    return registration.student_parent_links(Tables(spark, base).profiles)


def unregistered_enrolments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registration.unregistered_enrolments(t.profiles, t.enrolments)


def unregistered_first_sessions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registration.unregistered_first_sessions(t.profiles, t.enrolments, t.student_sessions)


def unregistered_student_bands(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return registration.unregistered_student_bands(t.profiles, t.enrolments, t.student_sessions, as_of=as_of)


def paid_unregistered_bands(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return registration.paid_unregistered_bands(t.profiles, t.enrolments, t.student_sessions, as_of=as_of)


def approx_unregistered_by_band(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return registration.approx_unregistered_by_band(t.profiles, t.enrolments, t.student_sessions, as_of=as_of)


def unregistered_by_country_grade(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registration.unregistered_by_country_grade(t.profiles, t.enrolments)


def registration_rate_by_country(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return registration.registration_rate_by_country(t.profiles, t.enrolments)


# --- online sessions ---------------------------------------------------------------

def student_session_span(spark: SparkSession, base: str) -> DataFrame:
    return online.student_session_span(Tables(spark, base).student_sessions)


def online_daily_attendance(spark: SparkSession, base: str) -> DataFrame:
    return online.online_daily_attendance(Tables(spark, base).student_sessions)


def approx_daily_present_students(spark: SparkSession, base: str) -> DataFrame:
    return online.approx_daily_present_students(Tables(spark, base).student_sessions)


# --- learning centres ----------------------------------------------------------------

def _held(t: Tables) -> DataFrame:
    return centre.held_sessions(t.batch_sessions, t.batches)


def latest_batch_versions(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the batch versions into the current-state table and return it."""
    table = upsert_latest(
        spark, _work_dir(spark, "latest_batch_versions", base), Tables(spark, base).batches,
        ["batch_id"], "__hevo__ingested_at",
    )
    return table.select(*Tables(spark, base).batches.columns)


def held_sessions(spark: SparkSession, base: str) -> DataFrame:
    return _held(Tables(spark, base))


def orphan_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The sessions, which are also written to the job's quarantine table."""
    return quarantine_orphan_sessions(spark, base, f"{_work_dir(spark, 'orphan_sessions', base)}/quarantine")


def batch_actual_starts(spark: SparkSession, base: str) -> DataFrame:
    return centre.batch_actual_starts(_held(Tables(spark, base)))


def batch_delivery_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return centre.batch_delivery_summary(t.batches, t.batch_sessions)


def topic_status_pairs(spark: SparkSession, base: str) -> DataFrame:
    return centre.topic_status_pairs(Tables(spark, base).batch_sessions)


def invalid_topic_lists(spark: SparkSession, base: str) -> DataFrame:
    """The lists, which are also written to the job's quarantine table."""
    return quarantine_invalid_topic_lists(spark, base, f"{_work_dir(spark, 'invalid_topic_lists', base)}/quarantine")


def latest_active_topics(spark: SparkSession, base: str) -> DataFrame:
    return centre.latest_active_topics(Tables(spark, base).lms_catalog)


def latest_module_versions(spark: SparkSession, base: str) -> DataFrame:
    return centre.latest_module_versions(Tables(spark, base).lms_catalog)


def session_topics(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return centre.session_topics(_held(t), t.lms_catalog)


def lesson_timeline(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    held = _held(t)
    return centre.lesson_timeline(held, t.lms_catalog)


def module_topic_positions(spark: SparkSession, base: str) -> DataFrame:
    return centre.module_topic_positions(Tables(spark, base).lms_catalog)


def course_module_positions(spark: SparkSession, base: str) -> DataFrame:
    return centre.course_module_positions(Tables(spark, base).lms_catalog)


def curriculum_sequence(spark: SparkSession, base: str) -> DataFrame:
    return centre.curriculum_sequence(Tables(spark, base).lms_catalog)


def module_topic_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    held = _held(t)
    return centre.module_topic_coverage(held, centre.session_topics(held, t.lms_catalog), t.lms_catalog)


def trainer_directory(spark: SparkSession, base: str) -> DataFrame:
    return centre.trainer_directory(Tables(spark, base).profiles)


def trainer_variant_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return centre.trainer_variant_conflicts(Tables(spark, base).profiles)


def trainer_attendance(spark: SparkSession, base: str) -> DataFrame:
    return centre.trainer_attendance(_held(Tables(spark, base)))


def trainer_cancellations(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return centre.trainer_cancellations(_held(Tables(spark, base)), as_of=as_of)


def trainer_cancellation_trend(spark: SparkSession, base: str) -> DataFrame:
    return centre.trainer_cancellation_trend(_held(Tables(spark, base)))


def trainer_utilization_summary(spark: SparkSession, base: str) -> DataFrame:
    return centre.trainer_utilization_summary(_held(Tables(spark, base)))


def leave_local_bounds(spark: SparkSession, base: str) -> DataFrame:
    return centre.leave_local_bounds(Tables(spark, base).trainer_leaves)


def sessions_on_leave(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return centre.sessions_on_leave(_held(t), t.trainer_leaves)


def leave_overlap_sessions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return centre.leave_overlap_sessions(centre.sessions_on_leave(_held(t), t.trainer_leaves))


def student_attendance_labels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return centre.student_attendance_labels(t.attendance, t.profiles)


def session_attendance_summary(spark: SparkSession, base: str) -> DataFrame:
    return centre.session_attendance_summary(Tables(spark, base).attendance)


def student_attendance_rate(spark: SparkSession, base: str) -> DataFrame:
    return centre.student_attendance_rate(Tables(spark, base).attendance)


def unmatched_attendance_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The sessions, whose marks are also written to the job's quarantine table."""
    path = f"{_work_dir(spark, 'unmatched_attendance_sessions', base)}/quarantine"
    return quarantine_unmatched_attendance(spark, base, path)


def worksheet_scores(spark: SparkSession, base: str) -> DataFrame:
    return centre.worksheet_scores(Tables(spark, base).scores)


def repeated_worksheet_scores(spark: SparkSession, base: str) -> DataFrame:
    return centre.repeated_worksheet_scores(Tables(spark, base).scores)


def topic_score_summary(spark: SparkSession, base: str) -> DataFrame:
    return centre.topic_score_summary(Tables(spark, base).scores)


def approx_score_quantiles_by_topic(spark: SparkSession, base: str) -> DataFrame:
    return centre.approx_score_quantiles_by_topic(Tables(spark, base).scores)


def available_assessments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return centre.available_assessments(t.assessments, t.lms_catalog)


def completed_assessments(spark: SparkSession, base: str) -> DataFrame:
    return centre.completed_assessments(Tables(spark, base).assessment_attempts)


def assessment_completion_by_module(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return centre.assessment_completion_by_module(
        centre.available_assessments(t.assessments, t.lms_catalog),
        centre.completed_assessments(t.assessment_attempts),
        t.attendance,
        _held(t),
    )


def centre_dataset(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return centre.centre_dataset(
        t.batches,
        t.batch_sessions,
        t.lms_catalog,
        t.profiles,
        t.scores,
        t.attendance,
        t.trainer_leaves,
        t.assessments,
        t.assessment_attempts,
        as_of=as_of,
    )


def current_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the profile versions into the current-state table and return it."""
    table = upsert_latest(
        spark, _work_dir(spark, "current_profiles", base), Tables(spark, base).profiles,
        ["profile_id"], "__hevo__source_modified_at",
    )
    return table.select(*Tables(spark, base).profiles.columns)


# --- quarantine lists ----------------------------------------------------------------

def quarantine_invalid_topic_lists(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Write unreadable topic lists to the quarantine table at ``path``."""
    rows = centre.invalid_topic_lists(Tables(spark, base).batch_sessions)
    write_quarantine(rows, path, "unreadable topic list")
    return rows


def quarantine_orphan_sessions(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Write sessions dropped from the centre dataset to ``path``."""
    t = Tables(spark, base)
    rows = centre.orphan_sessions(t.batch_sessions, t.batches)
    write_quarantine(rows, path, "session without a usable batch")
    return rows


def quarantine_unmatched_attendance(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Write attendance marks of unknown sessions to ``path``."""
    t = Tables(spark, base)
    marks = t.attendance.join(t.batch_sessions.select("session_id"), "session_id", "left_anti")
    write_quarantine(marks, path, "attendance for an unknown session")
    return centre.unmatched_attendance_sessions(t.attendance, t.batch_sessions)


# --- streaming ------------------------------------------------------------------------
# Each job processes everything that has landed in ``base`` (files named
# <table>*.parquet), then stops; rerunning resumes from its checkpoint.

def stream_absence_calls(spark: SparkSession, base: str) -> DataFrame:
    work = _work_dir(spark, "stream_absence_calls", base)
    query = streams.start_absence_calls(read_stream(spark, base, "tickets"), f"{work}/output", f"{work}/checkpoint")
    query.awaitTermination()
    return KeyedTable(spark, f"{work}/output").read_all()


def stream_current_batches(spark: SparkSession, base: str) -> DataFrame:
    work = _work_dir(spark, "stream_current_batches", base)
    query = streams.start_current_batches(read_stream(spark, base, "batches"), f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return KeyedTable(spark, f"{work}/table", streams.CURRENT_BATCHES).read()


def stream_session_attendance_counts(spark: SparkSession, base: str) -> DataFrame:
    work = _work_dir(spark, "stream_session_attendance_counts", base)
    query = streams.start_session_attendance_counts(
        read_stream(spark, base, "attendance"), f"{work}/table", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return KeyedTable(spark, f"{work}/table", streams.SESSION_COUNTS).read().drop("_version")


def stream_latest_two_sessions(spark: SparkSession, base: str) -> DataFrame:
    work = _work_dir(spark, "stream_latest_two_sessions", base)
    query = streams.start_latest_two_sessions(
        read_stream(spark, base, "student_sessions"), f"{work}/table", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return streams.latest_two_wide(KeyedTable(spark, f"{work}/table", streams.latest_two).read())


def stream_assessment_completions(spark: SparkSession, base: str) -> DataFrame:
    work = _work_dir(spark, "stream_assessment_completions", base)
    query = streams.start_assessment_completions(
        read_stream(spark, base, "assessment_attempts"), f"{work}/table", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return streams.assessment_counts(KeyedTable(spark, f"{work}/table", streams.ATTEMPT_COUNTS).read())


# --- further reports -------------------------------------------------------------------

def call_followup_latency(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return outreach.call_followup_latency(t.tickets, t.student_sessions)


def session_fill(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return centre.session_fill(_held(t), t.attendance)


def trainer_weekly_load(spark: SparkSession, base: str) -> DataFrame:
    return centre.trainer_weekly_load(_held(Tables(spark, base)))


def trainer_overlapping_sessions(spark: SparkSession, base: str) -> DataFrame:
    return centre.trainer_overlapping_sessions(_held(Tables(spark, base)))


def student_online_streaks(spark: SparkSession, base: str) -> DataFrame:
    return outreach.student_online_streaks(Tables(spark, base).student_sessions)


def attendance_drop_students(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return outreach.attendance_drop_students(t.tickets, t.student_sessions, as_of=as_of)


def batch_weekly_attendance(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return centre.batch_weekly_attendance(_held(t), t.attendance)


def centre_attendance_drop_students(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return centre.centre_attendance_drop_students(_held(t), t.attendance, as_of=as_of)


def trainer_leave_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return centre.trainer_leave_coverage(_held(t), t.trainer_leaves)


def call_return_by_batch(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return outreach.call_return_by_batch(t.tickets, t.student_sessions)


def monthly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return retention.monthly_cohort_retention(Tables(spark, base).student_sessions)


def streak_return_by_call(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return retention.streak_return_by_call(t.tickets, t.student_sessions)


def absence_risk(spark: SparkSession, base: str, as_of: dt.date | str = retention.RISK_AS_OF) -> DataFrame:
    return retention.absence_risk(Tables(spark, base).student_sessions, as_of=as_of)


def substitute_trainers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return staffing.substitute_trainers(t.batch_sessions, t.trainer_leaves)


def topics_taught_early(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return progress.topics_taught_early(_held(t), t.lms_catalog)


def student_module_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return progress.student_module_report(
        _held(t),
        t.attendance,
        t.scores,
        centre.available_assessments(t.assessments, t.lms_catalog),
        centre.completed_assessments(t.assessment_attempts),
    )


def score_by_lesson_attendance(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return progress.score_by_lesson_attendance(_held(t), t.attendance, t.scores)


def daily_active_students(spark: SparkSession, base: str) -> DataFrame:
    return retention.daily_active_students(Tables(spark, base).student_sessions)


def approx_monthly_lost_students(spark: SparkSession, base: str) -> DataFrame:
    """The estimates, from daily summaries that are also kept in the job's table."""
    table = KeyedTable(spark, f"{_work_dir(spark, 'approx_monthly_lost_students', base)}/days")
    table.write(retention.daily_summaries(Tables(spark, base).student_sessions), table.next_version())
    return retention.approx_monthly_lost_students(table.read())
