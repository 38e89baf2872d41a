"""Interval operators per key: point-in-interval joins and overlaps.

For the point-in-interval join, each interval is exploded into the day
buckets it spans and joined on ``(key, day)``, with the exact containment test
as a residual. A point lies in exactly one day, so each (point, interval) pair
is produced once, and no key is joined all-to-all: work grows with the days
covered, not with the product of points and intervals per key.

Overlaps are found without pairing intervals at all (``overlapping_intervals``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def point_in_interval(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    point: str,
    start: str,
    end: str,
) -> DataFrame:
    """Inner join of points to the intervals of the same key containing them
    (``start <= point <= end``, both ends included).

    Intervals with a NULL bound or with ``start > end`` contain nothing.
    ``points`` and ``intervals`` must not share column names other than
    ``key``.
    """
    step = F.make_interval(days=F.lit(1))
    # An interval is expanded only over the days between its key's first and
    # last point, however far its own bounds reach.
    reach = points.groupBy(key).agg(F.min(point).alias("_first"), F.max(point).alias("_last"))
    spans = (
        intervals.where(
            F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
        )
        .join(reach, key)
        .withColumn("_from", F.date_trunc("day", F.greatest(start, "_first")))
        .withColumn("_to", F.date_trunc("day", F.least(end, "_last")))
        .where("_from <= _to")
        .withColumn("_day", F.explode(F.sequence("_from", "_to", step)))
        .drop("_first", "_last", "_from", "_to")
    )
    pts = points.where(F.col(key).isNotNull() & F.col(point).isNotNull()).withColumn(
        "_day", F.date_trunc("day", F.col(point))
    )
    joined = pts.join(spans, [key, "_day"]).where(
        (F.col(point) >= F.col(start)) & (F.col(point) <= F.col(end))
    )
    return joined.drop("_day")


def overlapping_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    payload: Sequence[str],
    bucket: str = "day",
) -> DataFrame:
    """Intervals that overlap another interval of the same key.

    Two intervals ``[s1, e1)`` and ``[s2, e2)`` overlap when ``s1 < e2`` and
    ``s2 < e1``. Only intervals with non-NULL key and bounds and ``start <
    end`` take part. Each returned row is one of the given rows with a
    ``conflict`` struct ``(start, end, *payload)`` naming one interval it
    overlaps: among the intervals ordered before it (by start, end, then
    payload) the one ending last, if that one reaches past its start;
    otherwise the next interval in that order.

    No pairs are formed. In start order an interval overlaps an earlier one
    exactly when the latest end so far lies past its start, and a later one
    exactly when the next start lies before its end. Both are found by
    windows over ``(key, start bucket)``; the latest end and first interval of
    every bucket are carried across buckets by a window over one row per
    bucket, so a key holding many intervals is not sorted in one task.
    """
    order = [F.col(start), F.col(end), *[F.col(c) for c in payload]]
    rows = intervals.where(
        F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) < F.col(end))
    ).withColumn("_b", F.date_trunc(bucket, F.col(start)))
    by_end = F.struct(F.col(end).alias("e"), F.col(start).alias("s"), *[F.col(c) for c in payload])
    by_start = F.struct(F.col(start).alias("s"), F.col(end).alias("e"), *[F.col(c) for c in payload])
    in_bucket = Window.partitionBy(key, "_b").orderBy(*order)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = (
        rows.withColumn("_prev", F.max(by_end).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_next", F.lead(by_start).over(in_bucket))
        .withColumn("_bmax", F.max(by_end).over(whole_bucket))
        .withColumn("_rn", F.row_number().over(in_bucket))
    )

    # One row per bucket: its first interval in order and its latest end,
    # taken from the same sorted window pass, so the input is read and
    # shuffled once and no aggregation over structs is needed.
    summary = scanned.where(F.col("_rn") == 1).select(
        F.col(key).alias("_k"), F.col("_b").alias("_bb"), "_bmax", by_start.alias("_bmin")
    )
    over_buckets = Window.partitionBy("_k").orderBy("_bb")
    carried = summary.select(
        "_k",
        "_bb",
        F.max("_bmax").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)).alias("_cprev"),
        F.lead("_bmin").over(over_buckets).alias("_cnext"),
    )
    joined = scanned.join(
        carried, (scanned[key] == carried["_k"]) & (scanned["_b"] == carried["_bb"])
    )
    earlier = F.greatest(F.col("_prev"), F.col("_cprev"))
    later = F.coalesce(F.col("_next"), F.col("_cnext"))
    earlier_hit = F.when(earlier["e"] > F.col(start), F.struct(
        earlier["s"].alias(start), earlier["e"].alias(end), *[earlier[c].alias(c) for c in payload]
    ))
    later_hit = F.when(later["s"] < F.col(end), F.struct(
        later["s"].alias(start), later["e"].alias(end), *[later[c].alias(c) for c in payload]
    ))
    out = joined.withColumn("conflict", F.coalesce(earlier_hit, later_hit))
    return out.where(F.col("conflict").isNotNull()).drop(
        "_b", "_prev", "_next", "_bmax", "_rn", "_k", "_bb", "_cprev", "_cnext"
    )


def clashing(rows: DataFrame, spans: DataFrame, key: str, payload: Sequence[str] = ()) -> DataFrame:
    """Rows that overlap a span of their key in time, once for each such span and day.

    Each comes with the span's columns ``payload``.

    Both have ``starts`` and ``ends``. Spans with ``touching`` also clash with
    rows that only share an end point with them. Rows and spans meet by
    ``(key, day)``, so a row is only compared with spans of its own days;
    spans are laid out over the days on which any row falls and no others.
    """
    days = lambda start, end: F.explode(
        F.sequence(F.date_trunc("day", start), F.date_trunc("day", end), F.make_interval(days=F.lit(1)))
    )
    by_day = rows.where("starts <= ends").withColumn("_day", days("starts", "ends"))
    reach = rows.agg(F.min("starts").alias("_first"), F.max("ends").alias("_last"))  # a single row
    laid_out = (
        spans.where(F.col(key).isNotNull() & (F.col("starts") <= F.col("ends")))
        .join(F.broadcast(reach), (F.col("starts") <= F.col("_last")) & (F.col("ends") >= F.col("_first")))
        .select(
            key,
            F.col("starts").alias("_from"),
            F.col("ends").alias("_to"),
            "touching",
            *payload,
            days(F.greatest("starts", "_first"), F.least("ends", "_last")).alias("_day"),
        )
    )
    inside = (F.col("_from") < F.col("ends")) & (F.col("_to") > F.col("starts"))
    touches = F.col("touching") & (F.col("_from") <= F.col("ends")) & (F.col("_to") >= F.col("starts"))
    return by_day.join(laid_out, [key, "_day"]).where(inside | touches).select(*rows.columns, *payload)
