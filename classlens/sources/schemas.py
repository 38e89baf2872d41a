"""Declared schemas of the input tables.

Every input is read with one of these schemas instead of relying on schema
inference, so a changed upstream file fails loudly at read time and the
Parquet reader only decodes the declared columns.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(10,2)": T.DecimalType(10, 2),
}


def _schema(ddl: str) -> T.StructType:
    """Build a nullable StructType from "name type, name type" text."""
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.strip().split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TICKETS = _schema(
    "Id string, Student_Lead_Id bigint, CLM_Query_Type string, Status string, "
    "Priority string, ClosedDate timestamp, Description string, Lead_Grade string, "
    "GeoGraphy string, __hevo__ingested_at bigint"
)

STUDENT_SESSIONS = _schema(
    "lead_id bigint, batch_id bigint, session_id bigint, teacher_id bigint, "
    "session_type string, session_status string, start_time_ist timestamp_ntz, "
    "is_present int"
)

PROFILES = _schema(
    "profile_id bigint, base_lead_id bigint, profile_type string, name string, "
    "gender string, joined_on date, login_veil string, registered boolean, "
    "country string, absolute_grade string, grade string, "
    "__hevo__source_modified_at bigint"
)

ENROLMENTS = _schema(
    "variant_id string, profile_id bigint, product_id string, batch_id bigint, status string"
)

BATCHES = _schema(
    "batch_id bigint, name string, schedule_start_date date, schedule_end_date date, "
    "batch_status string, center_name string, schedule_session_times string, "
    "schedule_session_days string, num_sessions int, strength int, capacity int, "
    "grade string, __hevo__ingested_at bigint"
)

BATCH_SESSIONS = _schema(
    "session_id bigint, batch_id bigint, teacher_id bigint, session_type string, "
    "session_status string, start_time timestamp, end_time timestamp, "
    "teacher_join_duration int, topics string, module_id string, module_status string, "
    "comments_category string, comments string, teacher_utilization double, "
    "cancelled_at timestamp"
)

ATTENDANCE = _schema(
    "session_id bigint, student_id bigint, batch_id bigint, is_present boolean, "
    "attendance_given_on timestamp"
)

SCORES = _schema(
    "id bigint, created_on timestamp, is_module_flag string, generic_id string, "
    "profile_id bigint, score decimal(10,2), total_marks decimal(10,2), worksheet_id string"
)

TRAINER_LEAVES = _schema(
    "teacher_id bigint, status string, leave_start string, leave_end string"
)

LMS_CATALOG = _schema(
    "id string, kind string, module_id string, name string, grade string, "
    "batch_type string, status string, child_ids string, modified_at timestamp"
)

ASSESSMENTS = _schema(
    "assessment_id string, module_id string, assessment_category_type string, "
    "assessment_category_id string, assessment_topic string, "
    "assessment_category_view_status string, assessment_publishstatus string, "
    "assessment_status string, assessment_type string"
)

ASSESSMENT_ATTEMPTS = _schema(
    "user_id bigint, grade string, test_type string, pre_defined_room_id string, "
    "assessment_id string, module_id string, topic_id string, timestamp timestamp"
)

SCHEMAS: dict[str, T.StructType] = {
    "tickets": TICKETS,
    "student_sessions": STUDENT_SESSIONS,
    "profiles": PROFILES,
    "enrolments": ENROLMENTS,
    "batches": BATCHES,
    "batch_sessions": BATCH_SESSIONS,
    "attendance": ATTENDANCE,
    "scores": SCORES,
    "trainer_leaves": TRAINER_LEAVES,
    "lms_catalog": LMS_CATALOG,
    "assessments": ASSESSMENTS,
    "assessment_attempts": ASSESSMENT_ATTEMPTS,
}
