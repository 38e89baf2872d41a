"""Runs of consecutive member rows per key (gaps and islands).

Numbering every row of a key in one window would put a key that holds a
large share of all rows into a single task. Instead:

1. Inside each ``(key, day)`` bucket, the difference of two row numbers
   labels the islands of member and of non-member rows; member islands that
   touch neither edge of their bucket are complete runs.
2. Every bucket has a first and a last island (the same one when the bucket
   holds one island). Lined up per key in bucket order, these edge islands
   chain: a member island at the start of a bucket continues the member
   island that ended the bucket before it. A non-member island at an edge
   breaks the chain, so buckets need no separate numbering. The per-key
   window sees at most two rows per bucket, bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_COLUMNS = ["run_start", "run_end", "run_length"]
ROWS_PER_TASK = 250_000  # that a task sorts at a time, on average


def partitions_for(rows: DataFrame) -> int:
    """So many partitions that each gets about ``ROWS_PER_TASK`` of ``rows``.

    Counts the rows, which for a table in files takes only their footers.
    """
    return -(-rows.count() // ROWS_PER_TASK) or 1


def day_bucket(time: str, bucket: str = "day") -> Column:
    """The bucket ``runs_of`` cuts rows into: ``time`` truncated to ``bucket``."""
    return F.date_trunc(bucket, F.col(time))


def runs_of(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    time: str,
    member: Column,
    bucket: str = "day",
    bucket_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Maximal stretches of consecutive rows per key for which ``member`` holds.

    Rows are ordered by ``order`` (ascending, NULL first), whose first column
    must be ``time``. Returns ``key``, ``run_start`` and ``run_end`` (``time``
    of the run's first and last rows) and ``run_length``.

    ``bucket_col`` names a column of ``rows`` already holding
    ``day_bucket(time, bucket)``. Callers that deduplicate rows first can then
    hash-partition by ``(key, bucket_col)`` once, and the deduplication and
    the windows here share that shuffle. ``partitions`` (see
    ``partitions_for``) is the number of parts in which keys are lined up;
    without it the session's setting holds, however many rows there are.
    """
    ordering = [F.col(c).asc_nulls_first() for c in order]
    marked = rows.withColumn("_member", F.coalesce(member, F.lit(False)))
    marked = (
        marked.withColumnRenamed(bucket_col, "_b")
        if bucket_col is not None
        else marked.withColumn("_b", day_bucket(time, bucket))
    )
    in_bucket = Window.partitionBy(key, "_b").orderBy(*ordering)
    # Numbered by the first window, so ties keep one order in both.
    same_kind = Window.partitionBy(key, "_b", "_member").orderBy("_rn")
    whole_bucket = Window.partitionBy(key, "_b")
    labelled = (
        marked.withColumn("_rn", F.row_number().over(in_bucket))
        .withColumn("_island", F.col("_rn") - F.row_number().over(same_kind))
        .withColumn("_n", F.count("*").over(whole_bucket))
    )
    # ``time`` leads the order and fixes the bucket, so the first and last
    # rows of an island carry its least and greatest time; plain min/max keep
    # the aggregation hash-based. The grouping refines the window's
    # partitioning, so it needs no shuffle of its own.
    islands = labelled.groupBy(key, "_b", "_member", "_island").agg(
        F.min(time).alias("run_start"),
        F.max(time).alias("run_end"),
        F.count("*").alias("run_length"),
        (F.min("_rn") == 1).alias("_left"),
        (F.max("_rn") == F.max("_n")).alias("_right"),
    )
    inner = islands.where(F.col("_member") & ~F.col("_left") & ~F.col("_right")).select(key, *RUN_COLUMNS)

    edges = islands.where(F.col("_left") | F.col("_right")).withColumn(
        "_pos", F.when(F.col("_left"), 0).otherwise(1)
    )
    if partitions:
        edges = edges.repartition(partitions, key)
    chain = Window.partitionBy(key).orderBy(F.col("_b").asc_nulls_first(), "_pos")
    continues = (
        F.col("_member") & F.col("_left")
        & F.coalesce(F.lag("_member").over(chain) & F.lag("_right").over(chain), F.lit(False))
    )
    stitched = (
        edges.withColumn("_new", F.when(continues, 0).otherwise(1))
        .withColumn("_chain", F.sum("_new").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_member"))
        .groupBy(key, "_chain")
        .agg(
            F.min(F.struct("_b", "_pos", "run_start"))["run_start"].alias("run_start"),
            F.max(F.struct("_b", "_pos", "run_end"))["run_end"].alias("run_end"),
            F.sum("run_length").cast("bigint").alias("run_length"),
        )
        .select(key, *RUN_COLUMNS)
    )
    return inner.unionByName(stitched)
