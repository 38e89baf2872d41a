"""Nearest events around anchor times, per key (as-of lookups).

For each anchor ``(key, t)`` these operators find the k events of the same key
nearest before ``t`` (or after it), or the k latest events overall that fall
after ``t``. The obvious plan joins every anchor to the key's whole history and
ranks the pairs; that is quadratic per key. Here no pairs are formed:

1. Events and anchors are cut into time buckets (a day by default).
2. Inside each ``(key, bucket)`` the events carry a packed list of themselves
   and their k-1 predecessors. Anchors are unioned in and pick up the latest
   pack with ``last(..., ignorenulls)`` over a running frame. Anchors sort
   ahead of events at equal times, which makes the bound strict.
3. The last pack of every bucket is carried across buckets by a second, much
   smaller window per key, so events in earlier buckets are found too.

Every window is partitioned by ``(key, bucket)`` or runs over one row per
bucket, so a key holding a large share of all rows is spread over many tasks
instead of landing in one. Both directions and the latest events come out of
one pass (``neighbours``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT = "_ev"
PACK = "_pack"


def _nonnull(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def _event_struct(time: str, payload: Sequence[str]) -> Column:
    return F.struct(F.col(time).alias("t"), *[F.col(c) for c in payload])


def neighbours(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    payload: Sequence[str],
    k: int = 2,
    bucket: str = "day",
) -> DataFrame:
    """Events around each anchor in one pass over the events.

    Returns one row per distinct non-NULL anchor ``(key, time)`` with three
    arrays of structs ``(t, *payload)``:

    * ``before``: the k nearest events strictly before the anchor, nearest
      first;
    * ``after``: the k nearest events strictly after it, nearest first;
    * ``latest``: the key's k latest events, newest first, each kept only if
      strictly after the anchor (NULL otherwise; always length k).

    Events with a NULL key or time never match. Events tied on time are
    ordered by their payload, so repeated event rows each count.

    Both directions share one shuffle of the events by ``(key, bucket)`` and
    one shuffle of the per-bucket summaries by key; each shuffle feeds two
    sorted window passes on the same partitioning.
    """
    ev = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key),
        F.col(time),
        F.date_trunc(bucket, F.col(time)).alias("_bucket"),
        _event_struct(time, payload).alias(EVENT),
    )
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(F.col(time), F.col(EVENT))
    bucket_frame = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    packed = ev.select(
        key,
        time,
        "_bucket",
        F.row_number().over(in_bucket).alias("_seq"),
        _nonnull(F.array(F.col(EVENT), *[F.lag(EVENT, j).over(in_bucket) for j in range(1, k)])).alias("_pb"),
        _nonnull(F.array(F.col(EVENT), *[F.lead(EVENT, j).over(in_bucket) for j in range(1, k)])).alias("_pa"),
        F.lead(F.lit(1)).over(in_bucket).isNull().alias("_last"),
        # The bucket's first k events, for carrying into earlier buckets.
        _nonnull(F.array(*[F.nth_value(EVENT, j).over(bucket_frame) for j in range(1, k + 1)])).alias("_fa"),
    )
    # Anchors are deduplicated on the events' (key, bucket) partitioning, so
    # their union with the packed events below needs no second shuffle.
    anc = (
        anchors.select(key, time)
        .where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .withColumn("_bucket", F.date_trunc(bucket, F.col(time)))
        .repartition(key, "_bucket")
        .distinct()
    )

    # Inside the anchor's bucket. Anchors (kind 0) sort ahead of events at
    # an equal time in both directions, which keeps both bounds strict.
    both = anc.select(
        key, time, "_bucket", F.lit(0).alias("_kind"), F.lit(0).alias("_seq"),
        F.lit(None).alias("_pb"), F.lit(None).alias("_pa"),
    ).unionByName(packed.select(key, time, "_bucket", F.lit(1).alias("_kind"), "_seq", "_pb", "_pa"))
    frame = (Window.unboundedPreceding, Window.currentRow)
    up = Window.partitionBy(key, "_bucket").orderBy(F.col(time), F.col("_kind"), F.col("_seq")).rowsBetween(*frame)
    down = (
        Window.partitionBy(key, "_bucket")
        .orderBy(F.col(time).desc(), F.col("_kind"), F.col("_seq").desc())
        .rowsBetween(*frame)
    )
    local = (
        both.withColumn("_lb", F.last("_pb", ignorenulls=True).over(up))
        .withColumn("_la", F.last("_pa", ignorenulls=True).over(down))
        .where(F.col("_kind") == 0)
        .select(key, time, "_bucket", "_lb", "_la")
    )

    # Across buckets: the last k events of each earlier bucket and the first
    # k events of each later one, carried over one row per bucket.
    # One row per bucket, its last row, taken from the sorted window pass
    # without an aggregation.
    summary = packed.where(F.col("_last")).select(key, "_bucket", "_pb", F.col("_fa").alias("_pa"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    cum = summary.select(
        key,
        "_bucket",
        F.slice(F.flatten(_nonnull(F.array("_pb", *[F.lag("_pb", j).over(by_bucket) for j in range(1, k)]))), 1, k).alias("_cb"),
        F.slice(F.flatten(_nonnull(F.array("_pa", *[F.lead("_pa", j).over(by_bucket) for j in range(1, k)]))), 1, k).alias("_ca"),
    )
    marks = anc.select(key, "_bucket").distinct().repartition(key)
    rows = marks.select(
        key, "_bucket", F.lit(0).alias("_kind"), F.lit(None).alias("_cb"), F.lit(None).alias("_ca")
    ).unionByName(cum.select(key, "_bucket", F.lit(1).alias("_kind"), "_cb", "_ca"))
    earlier = Window.partitionBy(key).orderBy(F.col("_bucket"), F.col("_kind")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy(F.col("_bucket").desc(), F.col("_kind")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key).orderBy(F.col("_bucket"), F.col("_kind")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = (
        rows.withColumn("_xb", F.last("_cb", ignorenulls=True).over(earlier))
        .withColumn("_xa", F.last("_ca", ignorenulls=True).over(later))
        .withColumn("_all", F.last("_cb", ignorenulls=True).over(whole))
        .where(F.col("_kind") == 0)
        .select(key, "_bucket", "_xb", "_xa", "_all")
    )

    joined = local.join(carry, [key, "_bucket"], "left")
    newest = [F.when(F.get(F.col("_all"), i)["t"] > F.col(time), F.get(F.col("_all"), i)) for i in range(k)]
    return joined.select(
        key,
        time,
        F.slice(F.flatten(_nonnull(F.array("_lb", "_xb"))), 1, k).alias("before"),
        F.slice(F.flatten(_nonnull(F.array("_la", "_xa"))), 1, k).alias("after"),
        F.array(*newest).alias("latest"),
    )


def nearest_events(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    payload: Sequence[str],
    k: int = 2,
    direction: str = "before",
    bucket: str = "day",
) -> DataFrame:
    """The k events nearest to each anchor, strictly before or after it, as
    array ``nearest`` (see ``neighbours``)."""
    if direction not in ("before", "after"):
        raise ValueError("direction must be 'before' or 'after'")
    out = neighbours(anchors, events, key, time, payload, k, bucket)
    return out.select(key, time, F.col(direction).alias("nearest"))


def latest_events(events: DataFrame, key: str, time: str, payload: Sequence[str], k: int = 2) -> DataFrame:
    """The k latest events of each key, newest first, as array ``latest``.

    A ``row_number`` filter first (limited on both sides of the shuffle),
    then a bounded collect of at most k rows per key.
    """
    ev = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, _event_struct(time, payload).alias(EVENT)
    )
    w = Window.partitionBy(key).orderBy(F.col(EVENT).desc())
    top = ev.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return top.groupBy(key).agg(F.sort_array(F.collect_list(EVENT), asc=False).alias("latest"))


def latest_after(
    anchors: DataFrame, events: DataFrame, key: str, time: str, payload: Sequence[str], k: int = 2
) -> DataFrame:
    """Among each key's events strictly after the anchor, the k latest, as
    array ``nearest`` of length k with NULL for missing entries."""
    out = neighbours(anchors, events, key, time, payload, k)
    return out.select(key, time, F.col("latest").alias("nearest"))
