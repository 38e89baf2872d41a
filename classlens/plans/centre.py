"""Offline learning centres: batches, sessions, curriculum, attendance,
trainers, leaves, worksheet scores and assessments.

The building blocks here feed the wide learning-centre dataset
(``centre_dataset``) and a set of operational reports and data-quality
lists around it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classlens.functions import (
    attendance_fell_by,
    seconds_between,
    concat_skip_nulls,
    contains_ci,
    local_text_to_local_time,
    pair_first,
    pair_second,
    parse_ids,
    parse_pairs,
    percent_round,
    safe_ratio,
    split_field,
    to_local_time,
)
from classlens.operators.aggregates import conditional_distinct, truth
from classlens.operators.intervals import point_in_interval
from classlens.operators.versions import latest_per_key

# Session statuses of sessions that took place or were called off.
HELD_STATUSES = ["completed", "cancelled"]
# The centre's test batch, left out of every report.
TEST_BATCH_NAME = "LC-MW-TX-C001-B1111(TEST)"
AS_OF = dt.date(2025, 10, 20)

STUDENT = "STUDENT"
TRAINER = "TRAINER"


# --- batches and sessions -----------------------------------------------------------

def latest_batch_versions(batches: DataFrame) -> DataFrame:
    """The newest version of every batch (NULL version time ranks first)."""
    return latest_per_key(batches, ["batch_id"], "__hevo__ingested_at")


BATCH_COLUMNS = [
    ("name", "batch_name"),
    ("schedule_start_date", "batch_schedule_start_date"),
    ("schedule_end_date", "batch_schedule_end_date"),
    ("batch_status", "batch_status"),
    ("center_name", "batch_center_name"),
    ("schedule_session_times", "schedule_session_times"),
    ("schedule_session_days", "schedule_session_days"),
    ("num_sessions", "num_sessions"),
    ("strength", "batch_strength"),
    ("capacity", "batch_capacity"),
    ("grade", "batch_grade_level"),
]


def _held_rows(batch_sessions: DataFrame) -> DataFrame:
    return batch_sessions.where(F.col("session_status").isin(*HELD_STATUSES))


def held_sessions(batch_sessions: DataFrame, batches: DataFrame) -> DataFrame:
    """Completed and cancelled sessions in local time with their batch's
    latest attributes; sessions of missing, unnamed or test batches are
    dropped."""
    latest = latest_batch_versions(batches).select(
        F.col("batch_id").alias("_bid"), *[F.col(c).alias(a) for c, a in BATCH_COLUMNS]
    )
    kept = latest.where(F.col("batch_name").isNotNull() & (F.col("batch_name") != TEST_BATCH_NAME))
    s = _held_rows(batch_sessions)
    return s.join(kept, s["batch_id"] == kept["_bid"]).select(
        "session_id",
        "batch_id",
        "teacher_id",
        "session_type",
        "session_status",
        to_local_time(F.col("start_time")).alias("session_start_time"),
        to_local_time(F.col("end_time")).alias("session_end_time"),
        "teacher_join_duration",
        "topics",
        "module_id",
        "module_status",
        "comments_category",
        "comments",
        "teacher_utilization",
        "cancelled_at",
        *[a for _, a in BATCH_COLUMNS],
    )


def orphan_sessions(batch_sessions: DataFrame, batches: DataFrame) -> DataFrame:
    """Completed or cancelled sessions that ``held_sessions`` drops, with the
    reason: missing batch, unnamed batch or test batch."""
    latest = latest_batch_versions(batches).select(F.col("batch_id").alias("_bid"), F.col("name").alias("_name"))
    s = _held_rows(batch_sessions)
    reason = (
        F.when(F.col("_bid").isNull(), "missing batch")
        .when(F.col("_name").isNull(), "unnamed batch")
        .when(F.col("_name") == TEST_BATCH_NAME, "test batch")
    )
    return (
        s.join(latest, s["batch_id"] == latest["_bid"], "left")
        .select("session_id", "batch_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def batch_actual_starts(held: DataFrame) -> DataFrame:
    """Per batch: first held session start and held/completed/cancelled counts."""
    return held.groupBy("batch_id").agg(
        F.min("session_start_time").alias("first_session_start"),
        F.count("*").alias("held_sessions"),
        F.count_if(F.col("session_status") == "completed").alias("completed_sessions"),
        F.count_if(F.col("session_status") == "cancelled").alias("cancelled_sessions"),
    )


def batch_delivery_summary(batches: DataFrame, batch_sessions: DataFrame) -> DataFrame:
    """Per batch (test batch included): planned against delivered sessions."""
    latest = latest_batch_versions(batches).select("batch_id", "name", "num_sessions")
    local_start = to_local_time(F.col("start_time"))
    per_batch = batch_sessions.groupBy(F.col("batch_id").alias("_bid")).agg(
        F.count_if(F.col("session_status") == "completed").alias("sessions_completed"),
        F.count_if(F.col("session_status") == "cancelled").alias("sessions_cancelled"),
        F.count_if(F.col("session_status") == "scheduled").alias("sessions_scheduled"),
        F.min(local_start).alias("first_start_local"),
        F.max(local_start).alias("last_start_local"),
    )
    out = latest.join(per_batch, latest["batch_id"] == per_batch["_bid"], "left")
    counts = ["sessions_completed", "sessions_cancelled", "sessions_scheduled"]
    return out.select(
        "batch_id",
        "name",
        "num_sessions",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "first_start_local",
        "last_start_local",
        F.when(F.col("num_sessions") != 0, safe_ratio(F.coalesce(F.col("sessions_completed"), F.lit(0)), F.col("num_sessions"))).alias("delivery_ratio"),
    )


# --- topics and curriculum ----------------------------------------------------------

def topic_status_pairs(batch_sessions: DataFrame) -> DataFrame:
    """Every session's topic list as ordered (topic, status) rows."""
    return batch_sessions.select(
        "session_id", F.posexplode(parse_pairs(F.col("topics"))).alias("_pos", "_pair")
    ).select(
        "session_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        pair_first(F.col("_pair")).alias("topic_id"),
        pair_second(F.col("_pair")).alias("topic_status"),
    )


def invalid_topic_lists(batch_sessions: DataFrame) -> DataFrame:
    """Sessions whose non-NULL topic list is not a JSON array of pairs."""
    return batch_sessions.where(
        F.col("topics").isNotNull() & parse_pairs(F.col("topics")).isNull()
    ).select("session_id", "topics")


def catalog_kind(lms_catalog: DataFrame, kind: str) -> DataFrame:
    return lms_catalog.where(F.col("kind") == kind)


def latest_active_topics(lms_catalog: DataFrame) -> DataFrame:
    """The newest active version of every topic."""
    active = catalog_kind(lms_catalog, "topic").where(F.col("status") == "active")
    return latest_per_key(active, ["id"], "modified_at").select(
        F.col("id").alias("topic_id"),
        "module_id",
        F.col("name").alias("topic_name"),
        F.col("grade").alias("topic_grade"),
        "modified_at",
    )


def latest_module_versions(lms_catalog: DataFrame) -> DataFrame:
    """The newest version of every module, whatever its status."""
    return latest_per_key(catalog_kind(lms_catalog, "module"), ["id"], "modified_at").select(
        F.col("id").alias("module_id"),
        F.col("name").alias("module_name"),
        "grade",
        "status",
        "child_ids",
        "modified_at",
    )


def taught_topics(topics: Column) -> Column:
    """A session's distinct topics with their status, from its topic list."""
    topic = lambda pair: F.struct(pair_first(pair).alias("topic_id"), pair_second(pair).alias("topic_status"))
    return F.array_distinct(F.transform(parse_pairs(topics), topic))


def _named(topics: DataFrame, lms_catalog: DataFrame) -> DataFrame:
    """Add name and grade of the latest active version of each row's topic."""
    names = latest_active_topics(lms_catalog).select(F.col("topic_id").alias("_tid"), "topic_name", "topic_grade")
    return topics.join(names, F.col("topic_id") == F.col("_tid"), "left").drop("_tid")


def session_topics(held: DataFrame, lms_catalog: DataFrame) -> DataFrame:
    """Distinct (session, module, topic, status) of held sessions, named from
    the latest active topic version."""
    topics = held.select("session_id", "module_id", F.inline(taught_topics(F.col("topics"))))
    return _named(topics, lms_catalog)


def lessons(held: DataFrame, lms_catalog: DataFrame) -> DataFrame:
    """Held sessions by topic with the batch's actual start and lesson number.

    A session with k topic rows gives k rows, one without topics gives one.
    ``batch_actual_start_date`` is the earliest held session of the batch,
    cancelled ones included; ``lesson_number`` numbers the rows of each batch
    by start time (NULL last) and counts session-by-topic rows. A batch is one
    class with some dozens of sessions, so its rows are ordered in one task.
    """
    rows = _named(held.select("*", F.inline_outer(taught_topics(F.col("topics")))), lms_catalog)
    in_order = Window.partitionBy("batch_id").orderBy(
        F.col("session_start_time").asc_nulls_last(),
        "session_id",
        F.col("topic_id").asc_nulls_first(),
        F.col("topic_status").asc_nulls_first(),
    )
    return rows.withColumns(
        {
            "batch_actual_start_date": F.first("session_start_time").over(in_order),
            "lesson_number": F.row_number().over(in_order).cast("bigint"),
        }
    )


def lesson_timeline(held: DataFrame, lms_catalog: DataFrame) -> DataFrame:
    """Lesson rows of held sessions (see ``lessons``), key columns only."""
    return lessons(held, lms_catalog).select(
        "session_id",
        "batch_id",
        "teacher_id",
        "module_id",
        "session_start_time",
        "topic_id",
        "topic_status",
        "topic_name",
        "batch_actual_start_date",
        "lesson_number",
    )


def module_topic_positions(lms_catalog: DataFrame) -> DataFrame:
    """Every module version's topics with their 1-based teaching position."""
    return catalog_kind(lms_catalog, "module").select(
        F.col("id").alias("module_id"),
        "status",
        "modified_at",
        F.posexplode(parse_ids(F.col("child_ids"))).alias("_pos", "topic_id"),
    ).select("module_id", "status", "modified_at", (F.col("_pos") + 1).cast("int").alias("position"), "topic_id")


def normalised_course_code(code: Column) -> Column:
    """Course code lower-cased with leading and trailing spaces removed."""
    return F.trim(F.lower(code))


def course_module_positions(lms_catalog: DataFrame) -> DataFrame:
    """Every course row's modules with their position and normalised code."""
    return catalog_kind(lms_catalog, "course").select(
        F.col("id").alias("code"),
        normalised_course_code(F.col("id")).alias("course_code"),
        "grade",
        "batch_type",
        "status",
        F.posexplode(parse_ids(F.col("child_ids"))).alias("_pos", "module_id"),
    ).select(
        "code", "course_code", "grade", "batch_type", "status",
        (F.col("_pos") + 1).cast("int").alias("position"), "module_id",
    )


def curriculum_sequence(lms_catalog: DataFrame) -> DataFrame:
    """Planned position of each topic in its active module, and of that
    module in each active course.

    Every active version of a module contributes its elements; positions
    are renumbered per module id, and per raw (grade, code, batch type) for
    courses.
    """
    modules = catalog_kind(lms_catalog, "module").where(F.col("status") == "active")
    topics = (
        modules.select(
            F.col("id").alias("module_id"),
            "grade",
            F.col("name").alias("module_name"),
            F.col("status").alias("module_status"),
            "modified_at",
            F.posexplode(parse_ids(F.col("child_ids"))).alias("_pos", "topic_id"),
        )
    )
    topic_order = Window.partitionBy("module_id").orderBy(
        "_pos", F.col("modified_at").asc_nulls_first(), F.col("topic_id").asc_nulls_first(),
        F.col("module_name").asc_nulls_first(), F.col("grade").asc_nulls_first(),
    )
    topics = topics.withColumn("topic_seq", F.row_number().over(topic_order).cast("bigint"))
    courses = catalog_kind(lms_catalog, "course").where(F.col("status") == "active").select(
        "grade",
        F.col("id").alias("code"),
        "batch_type",
        F.posexplode(parse_ids(F.col("child_ids"))).alias("_q", "_course_module"),
    )
    module_order = Window.partitionBy("grade", "code", "batch_type").orderBy(
        "_q", F.col("_course_module").asc_nulls_first()
    )
    courses = courses.select(
        "_course_module",
        normalised_course_code(F.col("code")).alias("course_code"),
        F.row_number().over(module_order).cast("bigint").alias("module_seq"),
    )
    return topics.join(courses, topics["module_id"] == courses["_course_module"], "left").select(
        "module_id", "grade", "module_name", "module_status", "topic_id", "topic_seq", "course_code", "module_seq"
    )


def module_topic_coverage(held: DataFrame, topics: DataFrame, lms_catalog: DataFrame) -> DataFrame:
    """Per batch and module: planned topics, topics taught to completion and
    done topics outside the plan."""
    plan = (
        latest_module_versions(lms_catalog)
        .select("module_id", F.explode(parse_ids(F.col("child_ids"))).alias("topic_id"))
        .distinct()
    )
    planned = plan.groupBy(F.col("module_id").alias("_pm")).agg(F.count("*").alias("planned_topics"))
    session_batch = held.select(F.col("session_id").alias("_sid"), "batch_id")
    done = (
        topics.where(F.col("topic_status") == "done")
        .join(session_batch, F.col("session_id") == F.col("_sid"))
        .select("batch_id", "module_id", "topic_id")
        .distinct()
    )
    in_plan = done.join(
        plan.withColumn("_in_plan", F.lit(True)), ["module_id", "topic_id"], "left"
    )
    done_counts = in_plan.groupBy(F.col("batch_id").alias("_b"), F.col("module_id").alias("_m")).agg(
        F.count_if(F.col("_in_plan").isNotNull()).alias("taught_topics"),
        F.count_if(F.col("_in_plan").isNull()).alias("extra_topics"),
    )
    pairs = held.select("batch_id", "module_id").distinct()
    out = pairs.join(
        done_counts, pairs["batch_id"].eqNullSafe(done_counts["_b"]) & pairs["module_id"].eqNullSafe(done_counts["_m"]), "left"
    ).join(planned, pairs["module_id"] == planned["_pm"], "left")
    planned_n = F.coalesce(F.col("planned_topics"), F.lit(0)).cast("bigint")
    taught_n = F.coalesce(F.col("taught_topics"), F.lit(0)).cast("bigint")
    return out.select(
        "batch_id",
        "module_id",
        planned_n.alias("planned_topics"),
        taught_n.alias("taught_topics"),
        F.coalesce(F.col("extra_topics"), F.lit(0)).cast("bigint").alias("extra_topics"),
        F.when(planned_n > 0, safe_ratio(taught_n, planned_n)).alias("coverage"),
    )


# --- trainers -------------------------------------------------------------------------

def trainer_directory(profiles: DataFrame) -> DataFrame:
    """Distinct trainer records (id, name, gender, joining date)."""
    return (
        profiles.where(F.col("profile_type") == TRAINER)
        .select(
            F.col("profile_id").alias("teacher_id"),
            F.col("name").alias("trainer_name"),
            F.col("gender").alias("trainer_gender"),
            F.col("joined_on").alias("trainer_joined_on"),
        )
        .distinct()
    )


def trainer_variant_conflicts(profiles: DataFrame) -> DataFrame:
    """Trainers with more than one distinct directory record."""
    return (
        trainer_directory(profiles)
        .groupBy("teacher_id")
        .agg(F.count("*").alias("variants"))
        .where(F.col("variants") >= 2)
    )


def trainer_absent(comments_category: Column) -> Column:
    """'Absent' when the comment category mentions a trainer, else 'Present'."""
    return F.when(contains_ci(comments_category, "trainer"), "Absent").otherwise("Present")


def trainer_attendance(held: DataFrame) -> DataFrame:
    """Trainer presence at each held session, from its comment category."""
    return held.select(
        "session_id",
        "batch_id",
        "teacher_id",
        "session_start_time",
        trainer_absent(F.col("comments_category")).alias("teacher_attendance"),
        "cancelled_at",
    )


def trainer_cancellations(held: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per trainer and batch: sessions the trainer missed, in total and with a
    local start date in [as_of - 15 days, as_of - 1 day]."""
    day = F.to_date("session_start_time")
    as_of_col = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    absent = F.col("teacher_attendance") == "Absent"
    recent = day.between(F.date_sub(as_of_col, 15), F.date_sub(as_of_col, 1))
    return conditional_distinct(
        trainer_attendance(held),
        ["teacher_id", "batch_id"],
        "session_id",
        {
            "trainer_total_cancellations": absent,
            "trainer_last2weeks_cancellations": absent & recent,
        },
    )


def trainer_cancellation_trend(held: DataFrame) -> DataFrame:
    """Per trainer and local month: sessions held and sessions missed."""
    rows = trainer_attendance(held).withColumn(
        "month", F.trunc(F.to_date("session_start_time"), "month")
    )
    return conditional_distinct(
        rows,
        ["teacher_id", "month"],
        "session_id",
        {"held_sessions": F.lit(True), "absent_sessions": F.col("teacher_attendance") == "Absent"},
    )


def trainer_utilization_summary(held: DataFrame) -> DataFrame:
    """Per trainer: held sessions, mean utilisation and mean join minutes."""
    return held.groupBy("teacher_id").agg(
        F.count("*").alias("sessions"),
        F.avg(F.col("teacher_utilization").cast("double")).alias("mean_utilization"),
        F.avg(F.col("teacher_join_duration").cast("double")).alias("mean_join_minutes"),
    )


def leave_local_bounds(trainer_leaves: DataFrame) -> DataFrame:
    """Leave rows with bounds parsed to local time and a usability flag."""
    start = local_text_to_local_time(F.col("leave_start"))
    end = local_text_to_local_time(F.col("leave_end"))
    return trainer_leaves.select(
        "teacher_id",
        "status",
        "leave_start",
        "leave_end",
        start.alias("leave_start_date"),
        end.alias("leave_end_date"),
    ).withColumn(
        "usable", F.coalesce(F.col("leave_start_date") <= F.col("leave_end_date"), F.lit(False))
    )


def sessions_on_leave(held: DataFrame, trainer_leaves: DataFrame) -> DataFrame:
    """Held sessions starting inside a leave of their trainer, one row per
    covering leave of any status."""
    leaves = leave_local_bounds(trainer_leaves).select(
        "teacher_id", F.col("status").alias("leave_status"), "leave_start_date", "leave_end_date"
    )
    points = held.select("session_id", "teacher_id", "session_start_time")
    return point_in_interval(
        points, leaves, "teacher_id", "session_start_time", "leave_start_date", "leave_end_date"
    ).select("session_id", "teacher_id", "session_start_time", "leave_status", "leave_start_date", "leave_end_date")


def leave_overlap_sessions(on_leave: DataFrame) -> DataFrame:
    """Sessions covered by two or more leaves of their trainer."""
    return (
        on_leave.groupBy("session_id", "teacher_id", "session_start_time")
        .agg(
            F.count("*").alias("leaves"),
            F.count_if(F.col("leave_status") == "approved").alias("approved_leaves"),
        )
        .where(F.col("leaves") >= 2)
    )


# --- students: attendance and scores ----------------------------------------------

def student_attendance_labels(attendance: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct attendance marks labelled Yes/No with the student's name and
    registration label (every student profile version)."""
    s = profiles.where(F.col("profile_type") == STUDENT).select(
        F.col("profile_id").alias("_pid"), "name", "registered"
    )
    return (
        attendance.join(s, attendance["student_id"] == s["_pid"], "left")
        .select(
            "batch_id",
            "student_id",
            "session_id",
            F.when(F.col("is_present") == F.lit(True), "Yes").otherwise("No").alias("student_attendance"),
            "attendance_given_on",
            F.col("name").alias("student_name"),
            F.when(F.col("registered") == F.lit(True), "yes").otherwise("no").alias("is_student_registered"),
        )
        .distinct()
    )


def session_attendance_summary(attendance: DataFrame) -> DataFrame:
    """Per session: students marked, present and absent, and the last mark."""
    per_student = attendance.groupBy("session_id", "student_id").agg(
        truth(F.col("is_present") == F.lit(True)).alias("p"),
        truth(F.col("is_present") == F.lit(False)).alias("a"),
        F.max("attendance_given_on").alias("last"),
    )
    named = F.col("student_id").isNotNull()
    return per_student.groupBy("session_id").agg(
        F.count("student_id").alias("students_marked"),
        F.count_if(F.col("p") & named).alias("students_present"),
        F.count_if(F.col("a") & named).alias("students_absent"),
        F.max("last").alias("last_mark_at"),
    )


def student_attendance_rate(attendance: DataFrame) -> DataFrame:
    """Per student: sessions marked, sessions attended and the rate."""
    per_session = attendance.groupBy("student_id", "session_id").agg(
        truth(F.col("is_present") == F.lit(True)).alias("p")
    )
    named = F.col("session_id").isNotNull()
    return per_session.groupBy("student_id").agg(
        F.count("session_id").alias("sessions_marked"),
        F.count_if(F.col("p") & named).alias("sessions_present"),
    ).withColumn("attendance_rate", safe_ratio(F.col("sessions_present"), F.col("sessions_marked")))


def unmatched_attendance_sessions(attendance: DataFrame, batch_sessions: DataFrame) -> DataFrame:
    """Attendance marks of sessions missing from the session table."""
    known = batch_sessions.select("session_id")
    return (
        attendance.join(known, "session_id", "left_anti")
        .groupBy("session_id")
        .agg(F.count("*").alias("marks"), F.countDistinct("student_id").alias("students"))
    )


def worksheet_scores(scores: DataFrame, integer_division: bool = False) -> DataFrame:
    """Marked worksheets keyed by module (flag '1') or topic (flag '0'), in
    local time, with the whole-number percentage score (see
    ``percent_round`` for ``integer_division``)."""
    flag = F.col("is_module_flag")
    return scores.select(
        F.col("id").alias("score_id"),
        to_local_time(F.col("created_on")).alias("created_time_ist"),
        F.when(flag == "1", F.col("generic_id")).alias("module_id"),
        F.when(flag == "0", F.col("generic_id")).alias("topic_id"),
        F.col("profile_id").alias("student_id"),
        "score",
        "total_marks",
        "worksheet_id",
        percent_round(F.col("score"), F.col("total_marks"), integer_division).alias("worksheet_score"),
    )


def repeated_worksheet_scores(scores: DataFrame) -> DataFrame:
    """(student, flag, target) marked two or more times."""
    return (
        scores.groupBy("profile_id", "is_module_flag", "generic_id")
        .agg(
            F.count("*").alias("marks"),
            F.min("created_on").alias("first_created"),
            F.max("created_on").alias("last_created"),
        )
        .where(F.col("marks") >= 2)
    )


def topic_score_summary(scores: DataFrame) -> DataFrame:
    """Per topic: marked worksheets, students, mean and best score."""
    return (
        worksheet_scores(scores)
        .where(F.col("topic_id").isNotNull())
        .groupBy("topic_id")
        .agg(
            F.count("*").alias("score_rows"),
            F.countDistinct("student_id").alias("students"),
            F.avg(F.col("worksheet_score").cast("double")).alias("mean_score"),
            F.max("worksheet_score").alias("max_score"),
        )
    )


def approx_score_quantiles_by_topic(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: approximate median and 90th percentile of the scores."""
    q = F.percentile_approx(F.col("worksheet_score"), [0.5, 0.9], accuracy)
    return (
        worksheet_scores(scores)
        .where(F.col("topic_id").isNotNull() & F.col("worksheet_score").isNotNull())
        .groupBy("topic_id")
        .agg(F.count("*").alias("scores"), q.alias("_q"))
        .select(
            "topic_id",
            "scores",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
        )
    )


# --- assessments ------------------------------------------------------------------------

def available_assessments(assessments: DataFrame, lms_catalog: DataFrame) -> DataFrame:
    """Published, active worksheet assessments with the latest module name."""
    kept = assessments.where(
        (F.col("assessment_publishstatus") == "true")
        & (F.col("assessment_status") == "true")
        & (F.col("assessment_type") == "WORKSHEET")
    )
    modules = latest_module_versions(lms_catalog).select(
        F.col("module_id").alias("_mid"), "module_name", "grade"
    )
    return kept.join(modules, kept["module_id"] == modules["_mid"], "left").select(
        "assessment_id",
        "module_id",
        F.lit("ASSESSMENT").alias("test_type"),
        "assessment_category_type",
        "assessment_category_id",
        "assessment_topic",
        "assessment_category_view_status",
        "module_name",
        "grade",
        concat_skip_nulls(
            F.col("assessment_category_view_status"), F.lit("-"), F.col("assessment_category_type")
        ).alias("available_assessment_type"),
    )


def attempt_key(test_type: Column, room_id: Column, assessment_id: Column) -> Column:
    """In-class attempts are keyed by room id, all others by assessment id."""
    return F.when(test_type == "IN-CLASS", room_id).otherwise(assessment_id)


def completed_assessments(attempts: DataFrame) -> DataFrame:
    """Attempts keyed by room or assessment, in local time."""
    return attempts.select(
        F.col("user_id").alias("assessment_completed_user_id"),
        F.col("grade").alias("assessment_completed_grade"),
        attempt_key(F.col("test_type"), F.col("pre_defined_room_id"), F.col("assessment_id")).alias("assessment_id"),
        F.col("module_id").alias("assessment_completed_module_id"),
        F.col("topic_id").alias("assessment_completed_topic_id"),
        to_local_time(F.col("timestamp")).alias("assessment_completed_timestamp_ist"),
        F.lit("ASSESSMENT").alias("assessment_completed_test_type"),
    )


def assessment_completion_by_module(
    available: DataFrame, completed: DataFrame, attendance: DataFrame, held: DataFrame
) -> DataFrame:
    """Per available assessment: students who completed it against students
    who attended sessions of its module."""
    done = completed.where(F.col("assessment_completed_user_id").isNotNull()).groupBy(
        F.col("assessment_id").alias("_aid")
    ).agg(F.countDistinct("assessment_completed_user_id").alias("completed_students"))
    module_of = held.select(F.col("session_id").alias("_sid"), F.col("module_id").alias("_mid")).where(
        F.col("_mid").isNotNull()
    )
    attended = (
        attendance.where(F.col("is_present") == F.lit(True))
        .join(module_of, F.col("session_id") == F.col("_sid"))
        .groupBy("_mid")
        .agg(F.countDistinct("student_id").alias("attended_students"))
    )
    a = available.select("assessment_id", "module_id")
    return (
        a.join(done, a["assessment_id"] == done["_aid"], "left")
        .join(attended, a["module_id"] == attended["_mid"], "left")
        .select(
            "assessment_id",
            "module_id",
            F.coalesce("completed_students", F.lit(0)).cast("bigint").alias("completed_students"),
            F.coalesce("attended_students", F.lit(0)).cast("bigint").alias("attended_students"),
        )
    )


# --- the wide learning-centre dataset ---------------------------------------------------

def centre_dataset(
    batches: DataFrame,
    batch_sessions: DataFrame,
    lms_catalog: DataFrame,
    profiles: DataFrame,
    scores: DataFrame,
    attendance: DataFrame,
    trainer_leaves: DataFrame,
    assessments: DataFrame,
    attempts: DataFrame,
    as_of: dt.date | str = AS_OF,
    refreshed_at: dt.datetime | None = None,
) -> DataFrame:
    """Every held session by topic, student, assessment and attempt, with
    batch, trainer, leave, score and curriculum columns under display names.

    Rows multiply by design (topics, students, assessment attempts, courses
    sharing a module, repeated scores, trainer record variants, overlapping
    leaves); nothing is deduplicated at the end. Rows multiply only after the
    last shuffle: before it, a student's worksheets and attempts travel as
    lists, and wide session-level columns, such as comments of several KB, are
    attached by a join on the session id.
    """
    held = held_sessions(batch_sessions, batches)
    bs = lessons(held, lms_catalog)

    # Narrow lesson rows go through the joins that multiply rows; the wide
    # session-level columns (comments, batch attributes and one-to-one
    # lookups) are attached once at the end.
    narrow = bs.select(
        "session_id", "teacher_id", "module_id", "topic_id", "topic_status", "topic_name", "lesson_number",
        "batch_actual_start_date",
    )
    tc = trainer_cancellations(held, as_of).select(
        F.col("teacher_id").alias("_tc_tid"),
        F.col("batch_id").alias("_tc_bid"),
        "trainer_total_cancellations",
        "trainer_last2weeks_cancellations",
    )
    lm = latest_module_versions(lms_catalog).select(F.col("module_id").alias("_lm_mid"), F.col("module_name").alias("_lm_name"))
    sessions = (
        held.drop("topics")
        .join(tc, (F.col("teacher_id") == F.col("_tc_tid")) & (F.col("batch_id") == F.col("_tc_bid")), "left")
        .join(lm, F.col("module_id") == F.col("_lm_mid"), "left")
        .withColumn("teacher_attendance", trainer_absent(F.col("comments_category")))
        .withColumnRenamed("session_id", "_s_sid")
        .drop("teacher_id", "module_id", "_tc_tid", "_tc_bid", "_lm_mid")
    )

    tr = trainer_directory(profiles).withColumnRenamed("teacher_id", "_t_tid")
    leave = sessions_on_leave(held, trainer_leaves).select(F.col("session_id").alias("_l_sid"), "leave_status")
    seq = curriculum_sequence(lms_catalog).select(
        F.col("module_id").alias("_q_mid"), F.col("topic_id").alias("_q_tid"), "topic_seq", "module_seq"
    )
    aamd = available_assessments(assessments, lms_catalog).select(
        F.col("assessment_id").alias("aa_assessment_id"),
        F.col("module_id").alias("aa_module_id"),
        F.col("module_name").alias("aa_module_name"),
        F.col("available_assessment_type").alias("aa_type"),
        F.col("assessment_topic").alias("aa_topic"),
    )
    sa = student_attendance_labels(attendance, profiles).select(
        F.col("session_id").alias("_sa_sid"),
        F.col("student_id").alias("sa_student_id"),
        "student_name",
        "student_attendance",
        "attendance_given_on",
        "is_student_registered",
    )
    cad = completed_assessments(attempts).select(
        F.col("assessment_id").alias("ca_assessment_id"),
        F.col("assessment_completed_user_id").alias("_ca_uid"),
        "assessment_completed_grade",
        "assessment_completed_module_id",
        "assessment_completed_topic_id",
    )
    ws = worksheet_scores(scores).where(F.col("topic_id").isNotNull()).select(
        F.col("student_id").alias("_ws_sid"), F.col("topic_id").alias("_ws_tid"), "worksheet_id", "worksheet_score"
    )

    # What a student did for a module is one row with two lists.
    topics = narrow.select(F.col("module_id").alias("_r_mid"), F.col("topic_id").alias("_ws_tid")).distinct()
    offered = aamd.select(F.col("aa_module_id").alias("_r_mid"), F.col("aa_assessment_id").alias("ca_assessment_id")).distinct()
    worksheet, attempt = F.struct("_ws_tid", "worksheet_id", "worksheet_score"), F.struct(*cad.drop("_ca_uid").columns)
    records = (
        ws.join(F.broadcast(topics), "_ws_tid")
        .select(F.col("_ws_sid").alias("_r_uid"), "_r_mid", worksheet.alias("_worksheet"))
        .unionByName(
            cad.join(F.broadcast(offered), "ca_assessment_id")
            .select(F.col("_ca_uid").alias("_r_uid"), "_r_mid", attempt.alias("_attempt")),
            allowMissingColumns=True,
        )
        .groupBy("_r_uid", "_r_mid")
        .agg(F.collect_list("_worksheet").alias("_worksheets"), F.collect_list("_attempt").alias("_attempts"))
    )
    modules = held.select(F.col("session_id").alias("_m_sid"), F.col("module_id").alias("_m_mid")).distinct()
    marks = (
        sa.join(modules, F.col("_sa_sid") == F.col("_m_sid"))
        .join(records, (F.col("sa_student_id") == F.col("_r_uid")) & F.col("_m_mid").eqNullSafe(F.col("_r_mid")), "left")
        .drop("_m_sid", "_m_mid", "_r_uid", "_r_mid")
    )

    # All large joins here are by session. Curriculum tables are small, so
    # rows multiply by courses and assessments without another shuffle.
    out = (
        narrow.join(tr, F.col("teacher_id") == F.col("_t_tid"), "left")
        .join(leave, F.col("session_id") == F.col("_l_sid"), "left")
        .join(marks, F.col("session_id") == F.col("_sa_sid"), "left")
        .join(sessions, F.col("session_id") == F.col("_s_sid"))
        .join(F.broadcast(seq), (F.col("module_id") == F.col("_q_mid")) & (F.col("topic_id") == F.col("_q_tid")), "left")
        .join(F.broadcast(aamd), F.col("module_id") == F.col("aa_module_id"), "left")
        .withColumn("_attempt", F.explode_outer(F.filter("_attempts", lambda x: x["ca_assessment_id"] == F.col("aa_assessment_id"))))
        .withColumn("_worksheet", F.explode_outer(F.filter("_worksheets", lambda x: x["_ws_tid"] == F.col("topic_id"))))
        .select("*", "_attempt.*", "_worksheet.*")
    )
    refreshed = F.lit(refreshed_at).cast("timestamp_ntz") if refreshed_at else to_local_time(F.current_timestamp())
    c = F.col
    return out.select(
        c("sa_student_id").alias("Student Id"),
        c("student_name").alias("Student Name"),
        c("student_attendance").alias("Student Attendance Status"),
        c("attendance_given_on").alias("Student Attendance Date"),
        c("is_student_registered").alias("Is Student Registered^"),
        c("teacher_id").alias("Teacher Id"),
        c("session_type").alias("Session Type"),
        c("session_status").alias("Session Status"),
        c("session_id").alias("Session Id"),
        c("batch_id").alias("Batch Id"),
        c("session_start_time").alias("Lesson Start Date"),
        c("session_end_time").alias("Session End date"),
        c("teacher_join_duration").alias("Teacher Join Duration"),
        c("topic_id").alias("Lesson Id"),
        c("topic_status").alias("Lesson Status"),
        c("topic_name").alias("Lesson Name"),
        c("lesson_number").alias("Lesson Actual Seq"),
        c("module_id").alias("Module Id"),
        c("module_status").alias("Module Status"),
        c("comments_category").alias("Session Comments Category"),
        c("comments").alias("Session Comments"),
        c("teacher_utilization").alias("Teacher Utilization"),
        c("cancelled_at").alias("Session Cancelled time"),
        c("batch_name").alias("Batch Name"),
        c("batch_schedule_start_date").alias("Batch Scheduled Start Date"),
        c("batch_actual_start_date").alias("Batch Start Date"),
        c("batch_schedule_end_date").alias("Batch End Date"),
        c("batch_status").alias("Batch Status"),
        c("batch_center_name").alias("Batch Center"),
        c("schedule_session_times").alias("Schedule Session Times"),
        c("schedule_session_days").alias("Schedule Session Days"),
        c("num_sessions").alias("Number of Sessions plan"),
        c("batch_strength").alias("Batch Strength"),
        c("batch_capacity").alias("Batch Capacity"),
        split_field(c("batch_grade_level"), "-", 1).alias("Batch Grade"),
        F.when(c("worksheet_id").isNotNull(), "yes").otherwise("no").alias("Worksheet Evaluated"),
        c("worksheet_score").alias("Worksheet Score"),
        c("topic_seq").alias("Lesson Scheduled Seq"),
        c("module_seq").alias("Module Scheduled Seq"),
        c("_lm_name").alias("Module Name"),
        c("trainer_name").alias("Trainer Name"),
        c("trainer_gender").alias("Trainer Gender"),
        c("trainer_joined_on").alias("Trainer Joined Date"),
        c("trainer_total_cancellations").alias("Trainer Total Cancellations"),
        c("trainer_last2weeks_cancellations").alias("Trainer Last2weeks Cancellations"),
        c("teacher_attendance").alias("Teacher Attendance Status"),
        c("cancelled_at").alias("Trainer Cancelled At"),
        c("leave_status").alias("Teacher Leave Status"),
        c("aa_assessment_id").alias("Available Assessment Id"),
        c("aa_module_id").alias("Available Module Id"),
        c("aa_module_name").alias("Available Assessment Module Name"),
        c("aa_type").alias("Available Assessment Type"),
        c("aa_topic").alias("Assessment Lesson Name"),
        c("ca_assessment_id").alias("Completed Assessment Id"),
        c("assessment_completed_grade").alias("Completed Assessment Student Grade"),
        c("assessment_completed_module_id").alias("completed Assessment Module Id"),
        c("assessment_completed_topic_id").alias("completed Assessment Lesson Id"),
        refreshed.alias("last_refreshed_at_ist"),
    )


def session_fill(held: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per held session: students marked and present against the batch's
    strength and capacity."""
    counts = session_attendance_summary(attendance).select(
        F.col("session_id").alias("_sid"), "students_marked", "students_present"
    )
    out = held.join(counts, held["session_id"] == counts["_sid"], "left")
    marked = F.coalesce(F.col("students_marked"), F.lit(0)).cast("bigint")
    present = F.coalesce(F.col("students_present"), F.lit(0)).cast("bigint")
    return out.select(
        "session_id",
        "batch_id",
        "session_status",
        "session_start_time",
        marked.alias("students_marked"),
        present.alias("students_present"),
        "batch_strength",
        "batch_capacity",
        F.when(F.col("batch_strength") > 0, safe_ratio(present, F.col("batch_strength"))).alias("present_share_of_strength"),
        F.when(F.col("batch_capacity") > 0, safe_ratio(marked, F.col("batch_capacity"))).alias("marked_share_of_capacity"),
    )


def trainer_weekly_load(held: DataFrame) -> DataFrame:
    """Per trainer and local week (starting Monday): held, completed and
    missed sessions, and hours taught in completed sessions."""
    week = F.to_date(F.date_trunc("week", F.col("session_start_time")))
    minutes = seconds_between(F.col("session_start_time"), F.col("session_end_time")) / F.lit(60.0)
    completed = F.col("session_status") == "completed"
    rows = held.select(
        "teacher_id",
        week.alias("week"),
        completed.alias("_done"),
        (trainer_absent(F.col("comments_category")) == "Absent").alias("_absent"),
        F.when(completed & (minutes >= 0), minutes).alias("_minutes"),
    )
    return rows.groupBy("teacher_id", "week").agg(
        F.count("*").alias("held_sessions"),
        F.count_if("_done").alias("completed_sessions"),
        F.count_if("_absent").alias("absent_sessions"),
        (F.coalesce(F.sum("_minutes"), F.lit(0.0)) / F.lit(60.0)).alias("teaching_hours"),
    )


def trainer_overlapping_sessions(held: DataFrame, statuses: tuple[str, ...] = ("completed",)) -> DataFrame:
    """Sessions of one trainer whose times overlap another of the trainer's
    sessions, a sign of double booking.

    Looks at held sessions with the given statuses (completed by default)
    and a start before their end; repeated session rows count once. Each
    listed session names one session it collides with: the earlier-starting
    one that ends last, or else the next one to start.
    """
    from classlens.operators.intervals import overlapping_intervals

    rows = (
        held.where(F.col("session_status").isin(*statuses) & F.col("teacher_id").isNotNull())
        .select("teacher_id", "session_id", "batch_id", "session_start_time", "session_end_time")
        .distinct()
    )
    hits = overlapping_intervals(
        rows, "teacher_id", "session_start_time", "session_end_time", ["session_id", "batch_id"]
    )
    c = F.col("conflict")
    return hits.select(
        "teacher_id",
        "session_id",
        "batch_id",
        "session_start_time",
        "session_end_time",
        c["session_id"].alias("conflict_session_id"),
        c["batch_id"].alias("conflict_batch_id"),
        c["session_start_time"].alias("conflict_start_time"),
        c["session_end_time"].alias("conflict_end_time"),
    )


def batch_weekly_attendance(held: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per batch and local week (starting Monday): completed sessions, student
    marks and presences over them, and the share of marks that were present.

    Repeated session rows count once.
    """
    fill = (
        session_fill(held, attendance)
        .where(F.col("session_status") == "completed")
        .select("batch_id", "session_id", "session_start_time", "students_marked", "students_present")
        .distinct()
    )
    week = F.to_date(F.date_trunc("week", F.col("session_start_time")))
    return fill.groupBy("batch_id", week.alias("week")).agg(
        F.count("*").alias("completed_sessions"),
        F.sum("students_marked").alias("student_marks"),
        F.sum("students_present").alias("student_presences"),
    ).withColumn("present_rate", safe_ratio(F.col("student_presences"), F.col("student_marks")))


def centre_attendance_drop_students(
    held: DataFrame,
    attendance: DataFrame,
    as_of: dt.date | str = AS_OF,
    recent_days: int = 14,
    earlier_days: int = 28,
    min_sessions: int = 2,
    min_drop: float = 0.25,
) -> DataFrame:
    """Centre students whose attendance fell, as a follow-up list.

    Compares each student's marked completed sessions starting in the
    ``recent_days`` before local midnight of ``as_of`` with the
    ``earlier_days`` before that (both half-open). A session counts once per
    student and as attended when any of its marks is present. Students with
    at least ``min_sessions`` marked sessions in both windows whose rate fell
    by ``min_drop`` or more are listed.
    """
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    end = dt.datetime(end.year, end.month, end.day)
    split = end - dt.timedelta(days=recent_days)
    begin = split - dt.timedelta(days=earlier_days)
    start = F.col("session_start_time")
    sessions = (
        held.where(
            (F.col("session_status") == "completed")
            & (start >= F.lit(begin).cast("timestamp_ntz"))
            & (start < F.lit(end).cast("timestamp_ntz"))
        )
        .select(F.col("session_id").alias("_sid"), (start >= F.lit(split).cast("timestamp_ntz")).alias("_recent"))
        .distinct()
    )
    marks = attendance.where(F.col("student_id").isNotNull()).select("student_id", "session_id", "is_present")
    per_session = (
        marks.join(sessions, marks["session_id"] == sessions["_sid"])
        .groupBy("student_id", "session_id", "_recent")
        .agg(truth(F.col("is_present") == F.lit(True)).alias("_p"))
    )
    recent = F.col("_recent")
    per_student = per_session.groupBy("student_id").agg(
        F.count_if(~recent).alias("earlier_sessions"),
        F.count_if(~recent & F.col("_p")).alias("earlier_attended"),
        F.count_if(recent).alias("recent_sessions"),
        F.count_if(recent & F.col("_p")).alias("recent_attended"),
    )
    rated = per_student.where(
        (F.col("earlier_sessions") >= min_sessions) & (F.col("recent_sessions") >= min_sessions)
    ).select(
        "*",
        (F.col("earlier_attended") / F.col("earlier_sessions")).alias("earlier_rate"),
        (F.col("recent_attended") / F.col("recent_sessions")).alias("recent_rate"),
    )
    return rated.where(attendance_fell_by(min_drop))


def trainer_leave_coverage(held: DataFrame, trainer_leaves: DataFrame, weeks_before: int = 8) -> DataFrame:
    """Per approved leave of a trainer: sessions of the trainer's batches that
    start inside it, and how many of them another trainer taught, were
    cancelled, or the trainer taught anyway.

    A trainer's batches are those where the trainer taught most of the
    completed sessions in the ``weeks_before`` the leave, so a batch the
    trainer stood in for once does not count.
    Leaves need parseable bounds with the start not after the end;
    repeated leaves count once. Sessions match by start time, both leave
    bounds included. A completed session with no trainer counts in the total
    only. Leaves with no such session get zeros.
    """
    leaves = (
        leave_local_bounds(trainer_leaves)
        .where(F.col("usable") & (F.col("status") == "approved") & F.col("teacher_id").isNotNull())
        .select(F.col("teacher_id").alias("leave_teacher_id"), "leave_start_date", "leave_end_date")
        .distinct()
    )
    own = (
        held.where(F.col("teacher_id").isNotNull() & F.col("batch_id").isNotNull())
        .select(F.col("teacher_id").alias("_own_tid"), "batch_id")
        .distinct()
    )
    leave_batches = leaves.join(own, leaves["leave_teacher_id"] == own["_own_tid"]).drop("_own_tid")
    lead_up = leave_batches.withColumn("_since", F.col("leave_start_date") - F.make_dt_interval(days=F.lit(7 * weeks_before)))
    taught = held.where(F.col("session_status") == "completed").select("batch_id", "teacher_id", "session_start_time")
    before = point_in_interval(taught, lead_up, "batch_id", "session_start_time", "_since", "leave_start_date")
    regular = (
        before.groupBy("batch_id", "leave_teacher_id", "leave_start_date", "leave_end_date")
        .agg(F.count("*").alias("_all"), F.count_if(F.col("teacher_id") == F.col("leave_teacher_id")).alias("_own"))
        .where("2 * _own > _all")
    )
    leave_batches = regular.drop("_all", "_own")
    points = held.select(
        "batch_id", "session_id", F.col("teacher_id").alias("session_teacher_id"), "session_status",
        "session_start_time",
    )
    hits = point_in_interval(
        points, leave_batches, "batch_id", "session_start_time", "leave_start_date", "leave_end_date"
    )
    completed = F.col("session_status") == "completed"
    same = F.col("session_teacher_id") == F.col("leave_teacher_id")
    keys = ["leave_teacher_id", "leave_start_date", "leave_end_date"]
    counts = conditional_distinct(
        hits,
        keys,
        "session_id",
        {
            "batch_sessions": F.lit(True),
            "covered_by_other": completed & ~same,
            "cancelled": F.col("session_status") == "cancelled",
            "taught_on_leave": completed & same,
        },
    )
    names = ["batch_sessions", "covered_by_other", "cancelled", "taught_on_leave"]
    out = leaves.join(counts, keys, "left")
    return out.select(
        F.col("leave_teacher_id").alias("teacher_id"),
        "leave_start_date",
        "leave_end_date",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names],
    )
