"""What centre students were taught, what they missed and how they scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.functions.json import parse_ids
from classlens.operators.aggregates import truth
from classlens.plans.centre import latest_module_versions, taught_topics, worksheet_scores


def _completed_lessons(held: DataFrame) -> DataFrame:
    """Completed sessions with the distinct topics finished in them."""
    done = F.filter(taught_topics(F.col("topics")), lambda t: (t["topic_status"] == "done") & t["topic_id"].isNotNull())
    return held.where(F.col("session_status") == "completed").select(
        "session_id", "module_id", F.transform(done, lambda t: t["topic_id"]).alias("done")
    )


def _marks(attendance: DataFrame) -> DataFrame:
    """One row per student and session: whether any mark says present."""
    return attendance.groupBy("student_id", "session_id").agg(truth(F.col("is_present") == F.lit(True)).alias("attended"))


def _topic_scores(scores: DataFrame) -> DataFrame:
    """Number and sum of the scores of each student in each topic."""
    marked = worksheet_scores(scores).where("topic_id is not null and worksheet_score is not null")
    return marked.groupBy("student_id", "topic_id").agg(
        F.count("*").alias("n_scores"), F.sum(F.col("worksheet_score").cast("double")).alias("score_sum")
    )


def topics_taught_early(held: DataFrame, lms_catalog: DataFrame) -> DataFrame:
    """Topics that a batch finished while topics planned before them in the module were open.

    A topic is finished by the first session that marks it done. What a batch
    finished in a module is gathered in one row, which the module's plan
    bounds, and compared there.
    """
    plan = latest_module_versions(lms_catalog).select(
        "module_id", F.filter(parse_ids(F.col("child_ids")), lambda t: t.isNotNull()).alias("topics"),
        parse_ids(F.col("child_ids")).alias("listed"),
    )
    plan = plan.select("module_id", "listed", F.posexplode(F.array_distinct("topics")).alias("n_before", "topic_id"))
    plan = plan.select(
        "module_id", "topic_id", "n_before", F.array_position("listed", F.col("topic_id")).cast("int").alias("planned_position")
    )
    taught = held.where("session_start_time is not null").select(
        "batch_id", "module_id", "session_start_time", F.inline(taught_topics(F.col("topics")))
    )
    finished = taught.where(F.col("topic_status") == "done").groupBy("batch_id", "module_id", "topic_id")
    finished = finished.agg(F.min("session_start_time").alias("first_done")).join(plan, ["module_id", "topic_id"])

    topic = F.struct("n_before", "planned_position", "topic_id", "first_done")
    modules = finished.groupBy("batch_id", "module_id").agg(F.collect_list(topic).alias("done"))

    def with_open(t):
        closed = F.filter("done", lambda o: (o["n_before"] < t["n_before"]) & (o["first_done"] <= t["first_done"]))
        return t.withField("earlier_topics_open", (t["n_before"] - F.size(closed)).cast("bigint"))

    return (
        modules.select("batch_id", "module_id", F.inline(F.transform("done", with_open)))
        .where("earlier_topics_open > 0")
        .select("batch_id", "module_id", "topic_id", "planned_position", "first_done", "earlier_topics_open")
    )


def student_module_report(
    held: DataFrame, attendance: DataFrame, scores: DataFrame, available: DataFrame, completed: DataFrame
) -> DataFrame:
    """Report card of each student and module that has marks of the student.

    ``available`` and ``completed`` are the assessments on offer and the
    attempts at them. Every source is reduced to one row per student and
    module, or per student and topic, before it is joined, so that retakes,
    repeated marks and topics taught twice never multiply each other.
    """
    key = ["student_id", "module_id"]
    marked = _marks(attendance).join(_completed_lessons(held).where("module_id is not null"), "session_id")
    sessions = marked.groupBy(*key).agg(
        F.count("*").alias("sessions_marked"), F.count_if("attended").alias("sessions_attended")
    )
    topics = marked.select(*key, "attended", F.explode("done").alias("topic_id"))
    topics = topics.groupBy(*key, "topic_id").agg(F.max("attended").alias("attended"))
    topics = topics.join(_topic_scores(scores), ["student_id", "topic_id"], "left").groupBy(*key).agg(
        F.count("*").alias("topics_taught"),
        F.count_if(~F.col("attended")).alias("topics_missed"),
        F.count("n_scores").alias("topics_scored"),
        (F.sum("score_sum") / F.sum("n_scores")).alias("mean_score"),
    )
    offered = available.select("assessment_id", "module_id")
    on_offer = offered.groupBy("module_id").agg(F.count("*").alias("assessments_available"))
    taken = completed.select(F.col("assessment_completed_user_id").alias("student_id"), "assessment_id").distinct()
    taken = taken.join(offered, "assessment_id").groupBy(*key).agg(F.count("*").alias("assessments_completed"))

    counts = ["topics_taught", "topics_missed", "topics_scored"]
    known = lambda column: F.coalesce(column, F.lit(0)).alias(column)
    return (
        sessions.join(topics, key, "left").join(taken, key, "left").join(on_offer, "module_id", "left")
        .select(*key, "sessions_marked", "sessions_attended", *map(known, counts), "mean_score",
                known("assessments_available"), known("assessments_completed"))
    )


def score_by_lesson_attendance(held: DataFrame, attendance: DataFrame, scores: DataFrame) -> DataFrame:
    """Per topic, mean scores of students who attended a lesson on it and of those who missed all.

    Each student weighs the same, by the mean of their scores in the topic;
    students without a score are left out.
    """
    lessons = _completed_lessons(held).select("session_id", F.explode("done").alias("topic_id"))
    students = _marks(attendance).join(lessons, "session_id").groupBy("student_id", "topic_id")
    students = students.agg(F.max("attended").alias("attended")).join(_topic_scores(scores), ["student_id", "topic_id"])
    score = F.col("score_sum") / F.col("n_scores")
    return students.groupBy("topic_id").agg(
        F.count_if("attended").alias("attended_students"),
        F.count_if(~F.col("attended")).alias("missed_students"),
        F.avg(F.when(F.col("attended"), score)).alias("attended_mean_score"),
        F.avg(F.when(~F.col("attended"), score)).alias("missed_mean_score"),
    )
