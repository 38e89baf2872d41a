"""Structured Streaming versions of the tables that must stay current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classlens.operators.current_state import Combiner, KeyedTable, keep_latest
from classlens.operators.versions import top_k_per_key
from classlens.plans.centre import attempt_key
from classlens.plans.outreach import absence_calls, completed_batch_sessions


def _merged(writer, table_root: str, combine: Combiner, numbered: bool = False):
    """Merge each micro-batch into the table at ``table_root``.

    Micro-batch ``b`` is version ``b + 1``, so a replayed one changes nothing.
    ``numbered`` adds that version as ``_version``, for rows that replace all
    earlier ones of their key.
    """

    def merge(rows: DataFrame, batch: int) -> None:
        rows = rows.withColumn("_version", F.lit(batch + 1)) if numbered else rows
        KeyedTable(rows.sparkSession, table_root, combine).merge(rows, batch + 1)

    return writer.foreachBatch(merge)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- absence calls ---------------------------------------------------------------------

CALL = ["student_id", "call_closed_date", "call_duration_seconds", "student_grade"]


def start_absence_calls(
    tickets: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Add each new distinct call once to the table ``output`` (see ``KeyedTable.read_all``).

    A micro-batch adds the calls that no earlier one has added, as a version
    of its own, so calls may arrive however late and a replay changes nothing.
    """

    def add(rows: DataFrame, batch: int) -> None:
        table = KeyedTable(rows.sparkSession, output)
        calls = absence_calls(rows).select(*CALL)
        known = table.read_all(before=batch + 1)
        table.write(calls.distinct() if known is None else calls.distinct().exceptAll(known), batch + 1)

    return _start(tickets.writeStream.foreachBatch(add), checkpoint, available_now)


# --- current batches -------------------------------------------------------------------

CURRENT_BATCHES = keep_latest(["batch_id"], "__hevo__ingested_at")


def start_current_batches(
    batches: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert each micro-batch of batch versions into the current table."""
    return _start(_merged(batches.writeStream, table_root, CURRENT_BATCHES), checkpoint, available_now)


# --- session attendance counts ---------------------------------------------------------

def session_attendance_state(attendance: DataFrame) -> DataFrame:
    """Streaming per-session sets of marked, present and absent students."""
    return attendance.groupBy("session_id").agg(
        F.collect_set("student_id").alias("_marked"),
        F.collect_set(F.when(F.col("is_present") == F.lit(True), F.col("student_id"))).alias("_present"),
        F.collect_set(F.when(F.col("is_present") == F.lit(False), F.col("student_id"))).alias("_absent"),
        F.max("attendance_given_on").alias("last_mark_at"),
    ).select(
        "session_id",
        F.size("_marked").cast("bigint").alias("students_marked"),
        F.size("_present").cast("bigint").alias("students_present"),
        F.size("_absent").cast("bigint").alias("students_absent"),
        "last_mark_at",
    )


SESSION_COUNTS = keep_latest(["session_id"], "_version")


def start_session_attendance_counts(
    attendance: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-session counts; changed sessions replace their old rows."""
    writer = session_attendance_state(attendance).writeStream.outputMode("update")
    return _start(_merged(writer, table_root, SESSION_COUNTS, numbered=True), checkpoint, available_now)


# --- latest two sessions per student -----------------------------------------------------

LATEST_COLUMNS = ["student_id", "start_time_ist", "session_id", "is_present"]


def latest_two(rows: DataFrame) -> DataFrame:
    """The two latest rows of each student."""
    order = [F.col("start_time_ist").desc(), F.col("session_id").desc_nulls_last(), F.col("is_present").desc_nulls_last()]
    return top_k_per_key(rows, ["student_id"], order, 2, "_rank").drop("_rank")


def start_latest_two_sessions(
    sessions: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each student's two latest completed batch session rows."""
    rows = completed_batch_sessions(sessions).where(F.col("lead_id").isNotNull()).select(
        F.col("lead_id").alias("student_id"), "start_time_ist", "session_id", "is_present"
    )
    return _start(_merged(rows.writeStream, table_root, latest_two), checkpoint, available_now)


def latest_two_wide(state: DataFrame) -> DataFrame:
    """One row per student with the latest and second-latest session."""
    ev = F.struct("start_time_ist", "session_id", "is_present")
    top = state.groupBy("student_id").agg(F.sort_array(F.collect_list(ev), asc=False).alias("_t"))
    one, two = F.get(F.col("_t"), 0), F.get(F.col("_t"), 1)
    return top.select(
        "student_id",
        one["start_time_ist"].alias("last1_start"),
        one["session_id"].alias("last1_session_id"),
        one["is_present"].alias("last1_is_present"),
        two["start_time_ist"].alias("last2_start"),
        two["session_id"].alias("last2_session_id"),
        two["is_present"].alias("last2_is_present"),
    )


# --- assessment completions --------------------------------------------------------------

def attempt_pairs_state(attempts: DataFrame) -> DataFrame:
    """Streaming attempt counts per (assessment key, student)."""
    keyed = attempts.select(
        attempt_key(F.col("test_type"), F.col("pre_defined_room_id"), F.col("assessment_id")).alias("assessment_id"),
        "user_id",
    ).where(F.col("assessment_id").isNotNull())
    return keyed.groupBy("assessment_id", "user_id").agg(F.count("*").alias("attempts"))


ATTEMPT_COUNTS = keep_latest(["assessment_id", "user_id"], "_version")


def start_assessment_completions(
    attempts: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep attempt counts per (assessment, student); changed pairs replace
    their old rows. Per-pair state spreads a popular assessment over many
    tasks instead of one."""
    writer = attempt_pairs_state(attempts).writeStream.outputMode("update")
    return _start(_merged(writer, table_root, ATTEMPT_COUNTS, numbered=True), checkpoint, available_now)


def assessment_counts(pairs: DataFrame) -> DataFrame:
    """Per assessment: distinct students and attempts."""
    return pairs.groupBy("assessment_id").agg(
        F.count("user_id").alias("students"),
        F.sum("attempts").cast("bigint").alias("attempts"),
    )
