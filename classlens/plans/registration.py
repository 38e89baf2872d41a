"""Enrolled students who never registered (logged in).

A student counts as registered when any version of their profile has a
login, or when a logged-in parent shares their family id. Enrolled
("paid") means an active enrolment with a batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classlens.functions import local_midnight, safe_ratio
from classlens.operators.aggregates import count_entities
from classlens.operators.versions import latest_per_key

STUDENT = "STUDENT"
PARENT = "PARENT"
ACTIVE = "active"
AS_OF = dt.date(2025, 10, 20)

# Recency bands of a first session, as (label, days ago from, days ago to),
# both ends included; anything else falls in the catch-all band.
BANDS = [
    ("a.last 3 months", 90, 0),
    ("b.last 6 months", 180, 91),
    ("c.last 1 year", 360, 181),
]
OLDER_BAND = ("d.past 1 year", 360)
OTHER_BAND = "e.others"


def students(profiles: DataFrame) -> DataFrame:
    """Profile rows of type exactly 'STUDENT' (every version)."""
    return profiles.where(F.col("profile_type") == STUDENT)


def logged_in_parents(profiles: DataFrame) -> DataFrame:
    """Profile rows of type exactly 'PARENT' with a login."""
    return profiles.where((F.col("profile_type") == PARENT) & F.col("login_veil").isNotNull())


def registered_students(profiles: DataFrame) -> DataFrame:
    """Distinct ids of students who logged in or whose family has a
    logged-in parent."""
    s = students(profiles)
    families = logged_in_parents(profiles).where(F.col("base_lead_id").isNotNull()).select("base_lead_id")
    via_parent = s.join(families, "base_lead_id", "left_semi")
    own = s.where(F.col("login_veil").isNotNull())
    return own.select("profile_id").unionByName(via_parent.select("profile_id")).distinct()


def student_parent_links(profiles: DataFrame) -> DataFrame:
    """Distinct (student, logged-in parent, family) triples."""
    s = students(profiles).where(F.col("base_lead_id").isNotNull()).select(
        F.col("profile_id").alias("student_id"), "base_lead_id"
    ).distinct()
    p = logged_in_parents(profiles).where(F.col("base_lead_id").isNotNull()).select(
        F.col("profile_id").alias("parent_id"), "base_lead_id"
    ).distinct()
    return s.join(p, "base_lead_id").select("student_id", "parent_id", "base_lead_id")


def active_enrolments(enrolments: DataFrame) -> DataFrame:
    """Enrolments with status exactly 'active' and a batch."""
    return enrolments.where((F.col("status") == ACTIVE) & F.col("batch_id").isNotNull())


def unregistered_enrolments(profiles: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Distinct active enrolments of students who are not registered, with
    country and grades from every student profile version."""
    unreg = active_enrolments(enrolments).join(registered_students(profiles), "profile_id", "left_anti")
    info = students(profiles).select("profile_id", "country", "absolute_grade", "grade")
    return (
        unreg.join(info, "profile_id", "left")
        .select("variant_id", "profile_id", "product_id", "batch_id", "status", "country", "absolute_grade", "grade")
        .distinct()
    )


GROUP = ["student_id", "batch_id", "teacher_id", "country", "grade", "absolute_grade"]


def unregistered_first_sessions(
    profiles: DataFrame, enrolments: DataFrame, sessions: DataFrame
) -> DataFrame:
    """First online session per unregistered student, enrolled batch,
    teacher, country and grades.

    Sessions are reduced to one row per (student, teacher) before the join,
    so no enrolment-by-session rows are formed.
    """
    firsts = (
        sessions.groupBy("lead_id", "teacher_id")
        .agg(F.min("start_time_ist").alias("first_start"))
    )
    unreg = unregistered_enrolments(profiles, enrolments)
    joined = unreg.join(firsts, unreg["profile_id"] == firsts["lead_id"], "left").select(
        F.col("profile_id").alias("student_id"),
        unreg["batch_id"],
        "teacher_id",
        "country",
        "grade",
        "absolute_grade",
        "first_start",
    )
    return joined.groupBy(*GROUP).agg(F.min("first_start").alias("batch_start_date"))


def recency_band(ts: Column, as_of: dt.date | str = AS_OF, whole_days: bool = False) -> Column:
    """Band label of a timestamp by whole days before as_of 00:00.

    Bounds are midnights and compared with the timestamp itself, so a start
    later on a boundary day falls between bands; ``whole_days`` compares the
    date of the timestamp instead.
    """
    day0 = local_midnight(as_of)
    if whole_days:
        ts = F.to_date(ts).cast("timestamp_ntz")

    def days_ago(n: int) -> Column:
        return day0 - F.make_interval(days=F.lit(n))

    expr = None
    for label, older, newer in BANDS:
        cond = (ts >= days_ago(older)) & (ts <= days_ago(newer))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    label, older = OLDER_BAND
    return expr.when(ts < days_ago(older), label).otherwise(OTHER_BAND)


def unregistered_student_bands(
    profiles: DataFrame,
    enrolments: DataFrame,
    sessions: DataFrame,
    as_of: dt.date | str = AS_OF,
    whole_days: bool = False,
) -> DataFrame:
    """First-session groups of unregistered students with their recency band."""
    firsts = unregistered_first_sessions(profiles, enrolments, sessions)
    return firsts.withColumn("batch_timeframe", recency_band(F.col("batch_start_date"), as_of, whole_days))


def paid_unregistered_bands(
    profiles: DataFrame,
    enrolments: DataFrame,
    sessions: DataFrame,
    as_of: dt.date | str = AS_OF,
    whole_days: bool = False,
) -> DataFrame:
    """Distinct unregistered students per recency band, sorted by band."""
    banded = unregistered_student_bands(profiles, enrolments, sessions, as_of, whole_days)
    return (
        banded.groupBy("batch_timeframe")
        .agg(F.countDistinct("student_id").alias("students"))
        .orderBy("batch_timeframe")
    )


def approx_unregistered_by_band(
    profiles: DataFrame,
    enrolments: DataFrame,
    sessions: DataFrame,
    as_of: dt.date | str = AS_OF,
    rsd: float = 0.01,
) -> DataFrame:
    """Approximate distinct unregistered students per band (HyperLogLog++)."""
    banded = unregistered_student_bands(profiles, enrolments, sessions, as_of)
    return banded.groupBy("batch_timeframe").agg(
        F.approx_count_distinct("student_id", rsd).cast("bigint").alias("students")
    )


def unregistered_by_country_grade(profiles: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Distinct unregistered enrolled students per (country, grade)."""
    return (
        unregistered_enrolments(profiles, enrolments)
        .where(F.col("profile_id").isNotNull())
        .groupBy("country", "grade")
        .agg(F.countDistinct("profile_id").alias("students"))
    )


def registration_rate_by_country(profiles: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per country, enrolled students and the share not registered."""
    enrolled = active_enrolments(enrolments).where(F.col("profile_id").isNotNull()).select("profile_id").distinct()
    countries = students(profiles).select("profile_id", "country").distinct()
    registered = registered_students(profiles).withColumn("_registered", F.lit(True))
    rows = (
        enrolled.join(countries, "profile_id", "left")
        .join(registered, "profile_id", "left")
        .select(
            "country",
            "profile_id",
            F.lit(True).alias("enrolled_students"),
            F.col("_registered").isNull().alias("unregistered_students"),
        )
    )
    counts = count_entities(rows, "profile_id", ["enrolled_students", "unregistered_students"], by=["country"])
    return counts.withColumn(
        "unregistered_share", safe_ratio(F.col("unregistered_students"), F.col("enrolled_students"))
    )


def current_profiles(profiles: DataFrame) -> DataFrame:
    """The newest version of every profile (NULL version time ranks first)."""
    return latest_per_key(profiles, ["profile_id"], "__hevo__source_modified_at")
