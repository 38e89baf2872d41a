"""Position numbers within a key without sorting the whole key in one task.

``row_number`` over ``partitionBy(key)`` sorts every row of a key in a single
task. Here rows are numbered inside ``(key, time bucket)`` partitions and the
counts of earlier buckets are added as an offset, computed by a window over
one row per bucket. The result equals a ``row_number`` by time (NULL times
last) with the same tie-breakers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_number(
    df: DataFrame,
    key: str,
    time: str,
    tiebreak: Sequence[Column] = (),
    out: str = "seq",
    bucket: str = "day",
) -> DataFrame:
    """Add ``out`` = 1..n within each ``key`` in ascending ``time`` order."""
    rows = df.withColumn("_b", F.date_trunc(bucket, F.col(time)))
    inner = Window.partitionBy(key, "_b").orderBy(F.col(time).asc_nulls_last(), *tiebreak)
    rows = rows.withColumn("_rn", F.row_number().over(inner))
    counts = rows.groupBy(F.col(key).alias("_k"), F.col("_b").alias("_bb")).agg(F.count("*").alias("_n"))
    earlier = (
        Window.partitionBy("_k")
        .orderBy(F.col("_bb").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = rows.join(
        offsets,
        rows[key].eqNullSafe(offsets["_k"]) & rows["_b"].eqNullSafe(offsets["_bb"]),
    )
    return joined.withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint")).drop(
        "_b", "_rn", "_k", "_bb", "_n", "_off"
    )
