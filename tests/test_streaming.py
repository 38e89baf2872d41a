"""Streaming jobs: split arrivals and restarts give the batch answer."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from classlens import jobs
from classlens.operators.current_state import KeyedTable
from classlens.plans import centre, outreach
from classlens.sources import read_stream, read_table
from classlens.streaming import jobs as streams
from tests.helpers import assert_same_rows, data_dir


def _land(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in arrival order, one folder each."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/arrival-{i:03d}")


def _stream(spark, folder, name):
    """The landed files as a stream, one file per micro-batch."""
    return read_stream(spark, folder, name, files_per_trigger=1, pattern="part-*.parquet", recursive=True)


def test_absence_calls_stream_with_late_arrivals_and_restart(spark):
    base = data_dir("sf0.01")
    tickets = read_table(spark, base, "tickets")
    work = tempfile.mkdtemp(prefix="stream-calls-")
    landing = f"{work}/landing"
    # Exact repeats land again in a later file, as replication resends them.
    _land(tickets.unionByName(tickets.limit(200)), landing, 4, ["__hevo__ingested_at", "Id"])
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    q = streams.start_absence_calls(_stream(spark, landing, "tickets"), out, ckpt)
    q.awaitTermination()
    q = streams.start_absence_calls(_stream(spark, landing, "tickets"), out, ckpt)
    q.awaitTermination()
    expected = outreach.absence_calls(tickets).collect()
    assert_same_rows(KeyedTable(spark, out).read_all().collect(), expected, "stream calls")


def test_absence_calls_stream_keeps_calls_behind_a_future_dated_one(spark):
    import datetime as dt

    from classlens.sources.schemas import TICKETS

    # Made-up calls: the first delivery holds one that is dated far ahead.
    def call(i, day):
        return (f"T{i}", i, "absenteeism_call", "closed", "medium", dt.datetime(*day, tzinfo=dt.timezone.utc),
                "Call duration: 60 seconds", "G1", "IND", i)

    rows = spark.createDataFrame([call(1, (2026, 12, 1)), call(2, (2025, 8, 1)), call(3, (2025, 5, 1)), call(4, (2025, 8, 2))], TICKETS)
    work = tempfile.mkdtemp(prefix="stream-calls-")
    _land(rows, f"{work}/landing", 4, ["Id"])
    streams.start_absence_calls(_stream(spark, f"{work}/landing", "tickets"), f"{work}/out", f"{work}/c").awaitTermination()
    got = KeyedTable(spark, f"{work}/out").read_all()
    assert_same_rows(got.collect(), outreach.absence_calls(rows).collect(), "future-dated call first")
    assert got.count() == 4


def test_current_batches_stream_keeps_newest_version(spark):
    base = data_dir("sf0.01")
    batches = read_table(spark, base, "batches")
    work = tempfile.mkdtemp(prefix="stream-batches-")
    # Land newest versions first, so older versions arrive later.
    _land(batches, f"{work}/landing", 3, [F.col("__hevo__ingested_at").desc_nulls_first(), "batch_id"])
    q = streams.start_current_batches(_stream(spark, f"{work}/landing", "batches"), f"{work}/t", f"{work}/c")
    q.awaitTermination()
    got = KeyedTable(spark, f"{work}/t", streams.CURRENT_BATCHES).read().select(*batches.columns).collect()
    assert_same_rows(got, centre.latest_batch_versions(batches).collect(), "current batches")


def test_session_counts_stream(spark):
    base = data_dir("sf0.01")
    att = read_table(spark, base, "attendance")
    work = tempfile.mkdtemp(prefix="stream-att-")
    _land(att.unionByName(att.limit(100)), f"{work}/landing", 3, ["attendance_given_on", "session_id", "student_id"])
    q = streams.start_session_attendance_counts(_stream(spark, f"{work}/landing", "attendance"), f"{work}/t", f"{work}/c")
    q.awaitTermination()
    got = KeyedTable(spark, f"{work}/t", streams.SESSION_COUNTS).read().drop("_version").collect()
    assert_same_rows(got, centre.session_attendance_summary(att).collect(), "session counts")


def test_keyed_table_rerun_is_idempotent(spark):
    base = data_dir("sf0.01")
    batches = read_table(spark, base, "batches")
    root = tempfile.mkdtemp(prefix="keyed-")
    from classlens.operators.current_state import upsert_latest

    first = upsert_latest(spark, root, batches, ["batch_id"], "__hevo__ingested_at").collect()
    second = upsert_latest(spark, root, batches, ["batch_id"], "__hevo__ingested_at").collect()
    assert_same_rows(second, first, "rerun")
    # Applying the job to its own output returns it unchanged.
    own = spark.createDataFrame(first, batches.schema)
    third = upsert_latest(spark, tempfile.mkdtemp(prefix="keyed-"), own, ["batch_id"], "__hevo__ingested_at").collect()
    assert_same_rows(third, first, "idempotent")
    assert len(os.listdir(root)) == 2


def _land_more(df, folder, start, parts, order):
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/arrival-{start + i:03d}")


def test_latest_two_sessions_stream_resumes_after_stop(spark):
    base = data_dir("sf0.01")
    sessions = read_table(spark, base, "student_sessions")
    work = tempfile.mkdtemp(prefix="stream-latest-")
    landing = f"{work}/landing"
    early = sessions.where(F.col("session_id") % 2 == 0)
    late = sessions.where(F.col("session_id") % 2 == 1)
    # Arrival order is not time order: the second delivery holds older rows too.
    _land_more(early, landing, 0, 2, ["start_time_ist", "session_id"])
    q = streams.start_latest_two_sessions(_stream(spark, landing, "student_sessions"), f"{work}/t", f"{work}/c")
    q.awaitTermination()
    _land_more(late, landing, 2, 2, [F.col("start_time_ist").desc(), "session_id"])
    q = streams.start_latest_two_sessions(_stream(spark, landing, "student_sessions"), f"{work}/t", f"{work}/c")
    q.awaitTermination()
    got = streams.latest_two_wide(KeyedTable(spark, f"{work}/t", streams.latest_two).read()).collect()
    from tests.helpers import duckdb_rows
    from classlens.plans import sql

    assert_same_rows(got, duckdb_rows(base, sql.load("stream_latest_two_sessions")), "latest two")


def test_assessment_completions_stream_resumes_after_stop(spark):
    base = data_dir("sf0.01")
    attempts = read_table(spark, base, "assessment_attempts")
    work = tempfile.mkdtemp(prefix="stream-assess-")
    landing = f"{work}/landing"
    _land_more(attempts, landing, 0, 2, ["timestamp", "user_id"])
    q = streams.start_assessment_completions(_stream(spark, landing, "assessment_attempts"), f"{work}/t", f"{work}/c")
    q.awaitTermination()
    # Repeated attempts arrive again later; they count as attempts.
    _land_more(attempts.limit(300), landing, 2, 1, ["timestamp", "user_id"])
    q = streams.start_assessment_completions(_stream(spark, landing, "assessment_attempts"), f"{work}/t", f"{work}/c")
    q.awaitTermination()
    got = streams.assessment_counts(KeyedTable(spark, f"{work}/t", streams.ATTEMPT_COUNTS).read()).collect()
    both = attempts.unionByName(attempts.limit(300))
    key = F.when(F.col("test_type") == "IN-CLASS", F.col("pre_defined_room_id")).otherwise(F.col("assessment_id"))
    want = (
        both.withColumn("k", key).where(F.col("k").isNotNull()).groupBy("k")
        .agg(F.countDistinct("user_id"), F.count("*")).collect()
    )
    assert_same_rows(got, want, "assessment completions")


def test_quarantine_tables_hold_each_rejected_row_once(spark):
    from classlens import jobs

    base = data_dir("odd")
    work = tempfile.mkdtemp(prefix="quarantine-")
    rows = jobs.quarantine_invalid_topic_lists(spark, base, f"{work}/topics").count()
    jobs.quarantine_invalid_topic_lists(spark, base, f"{work}/topics")
    stored = spark.read.parquet(f"{work}/topics")
    assert stored.count() == rows
    assert set(stored.columns) >= {"session_id", "topics", "quarantine_reason", "quarantined_at"}
    orphans = jobs.quarantine_orphan_sessions(spark, base, f"{work}/orphans").count()
    assert spark.read.parquet(f"{work}/orphans").count() == orphans
    jobs.quarantine_unmatched_attendance(spark, base, f"{work}/marks")
    expected = jobs.unmatched_attendance_sessions(spark, base).agg(F.sum("marks")).collect()[0][0] or 0
    assert spark.read.parquet(f"{work}/marks").count() == expected


def test_a_small_update_writes_little(spark):
    """Also when the whole state is written now and then, and when a version is run again."""
    from classlens.operators import current_state

    root = tempfile.mkdtemp(prefix="keyed-")
    newest = current_state.keep_latest(["k"], "t")
    table = KeyedTable(spark, root, newest)
    expected = {}
    for version in range(1, current_state.COMPACT_EVERY + 4):
        keys = range(3000) if version == 1 else range(version, version + 5)
        rows = [(k, version if k % 2 else -version, f"{k} at {version}") for k in keys]
        for k, t, text in rows:
            if k not in expected or expected[k][0] < t:
                expected[k] = (t, text)
        updates = spark.createDataFrame(rows, "k int, t int, text string")
        table.merge(updates, version)
        if version % 8 == 0:
            table.merge(updates, version)
        written = spark.read.parquet(table.committed()[version]).count()
        assert written == (3000 if version in (1, current_state.COMPACT_EVERY) else 5)
    assert {r["k"]: (r["t"], r["text"]) for r in table.read().collect()} == expected


def test_stream_jobs_read_tables_of_several_files(spark):
    base = tempfile.mkdtemp(prefix="stream-folders-")
    names = ["tickets", "batches", "attendance", "student_sessions", "assessment_attempts"]
    for name in names:
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    for job in (
        jobs.stream_absence_calls,
        jobs.stream_assessment_completions,
        jobs.stream_current_batches,
        jobs.stream_latest_two_sessions,
        jobs.stream_session_attendance_counts,
    ):
        want = job(spark, data_dir("sf0.001")).collect()
        assert want
        assert_same_rows(job(spark, base).collect(), want, job.__name__)
