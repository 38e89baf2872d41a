"""Who can stand in for a trainer on leave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.functions.time import to_local_time
from classlens.operators.intervals import clashing, point_in_interval
from classlens.plans.centre import leave_local_bounds


def substitute_trainers(batch_sessions: DataFrame, trainer_leaves: DataFrame) -> DataFrame:
    """For each session in its trainer's approved leave, the trainers who have taught its module and are free.

    A trainer is free without another session that overlaps this one and
    without approved leave that touches it. Cancelled sessions, and those
    without a start before their end, neither need cover nor take up a trainer.
    ``module_sessions`` counts the sessions of the module the candidate has
    completed. Sessions that nobody can take are absent.
    """
    live = batch_sessions.where(
        F.coalesce(F.col("session_status") != "cancelled", F.lit(True)) & (F.col("start_time") < F.col("end_time"))
    ).select(
        "session_id", "teacher_id", "module_id",
        to_local_time(F.col("start_time")).alias("starts"), to_local_time(F.col("end_time")).alias("ends"),
    )
    leaves = leave_local_bounds(trainer_leaves).where(F.col("usable") & (F.col("status") == "approved"))
    leaves = leaves.select("teacher_id", "leave_start_date", "leave_end_date").distinct()
    uncovered = point_in_interval(
        live.where("module_id is not null"), leaves, "teacher_id", "starts", "leave_start_date", "leave_end_date"
    ).drop("leave_start_date", "leave_end_date").distinct()

    taught = batch_sessions.where((F.col("session_status") == "completed") & F.col("teacher_id").isNotNull())
    knows = taught.groupBy("module_id", F.col("teacher_id").alias("candidate_id")).agg(F.count("*").alias("module_sessions"))

    busy = live.select(F.col("teacher_id").alias("candidate_id"), "starts", "ends", F.lit(False).alias("touching"))
    away = leaves.select(F.col("teacher_id").alias("candidate_id"), F.col("leave_start_date").alias("starts"),
                         F.col("leave_end_date").alias("ends"), F.lit(True).alias("touching"))
    spans = busy.unionByName(away).join(knows.drop("module_sessions"), "candidate_id")
    taken = clashing(uncovered, spans, "module_id", ["candidate_id"]).where("candidate_id <> teacher_id")
    taken = taken.groupBy("session_id").agg(F.collect_set("candidate_id").alias("_taken"))

    # Sessions times candidates can be far more than all else, so these pairs
    # are formed last and are neither shuffled nor sorted. What is sent to
    # every task has one entry for each module and trainer.
    everyone = knows.groupBy("module_id").agg(F.collect_list("candidate_id").alias("_all"))
    free = F.array_except("_all", F.coalesce("_taken", F.array().cast("array<bigint>")))
    return (
        uncovered.join(taken, "session_id", "left")
        .join(F.broadcast(everyone), "module_id")
        .select("session_id", "teacher_id", "module_id", F.explode(free).alias("candidate_id"))
        .where("candidate_id <> teacher_id")
        .join(F.broadcast(knows), ["module_id", "candidate_id"])
        .select("session_id", "teacher_id", "candidate_id", "module_sessions")
    )
