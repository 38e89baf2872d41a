"""The rows before and after each row of its key, without one window per key.

``lag`` and ``lead`` over all rows of a key would sort a key that holds a
large share of the table in one task. Here rows are ordered within ``(key,
day)``; each such bucket then hands its first and last few rows to its
neighbours through a window that sees one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _nearest(near: Column, far: Column, n: int) -> Column:
    return F.slice(F.concat(near, F.coalesce(far, F.array())), 1, n)


def with_adjacent(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
    bucket: str,
    before: int = 1,
    after: int = 1,
) -> DataFrame:
    """``rows`` with the arrays ``before`` and ``after``, structs of ``payload``, nearest first.

    Rows of a key are ordered by ``order`` (ascending, NULL first); rows equal
    in it are taken in any order. ``bucket`` names a column that never falls
    in that order, such as the day of the leading time. Arrays are shorter at
    the ends of a key. ``before`` and ``after`` (1 or more) limit them.
    """
    in_bucket = Window.partitionBy(key, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    row = F.struct(*payload)
    listed = lambda first, last: F.collect_list(row).over(in_bucket.rowsBetween(first, last))
    marked = rows.withColumns(
        {
            "_before": F.reverse(listed(-before, -1)),
            "_after": listed(1, after),
            "_head": F.when(F.row_number().over(in_bucket) == 1, listed(0, after - 1)),
            "_tail": F.when(F.lead(F.lit(1)).over(in_bucket).isNull(), F.reverse(listed(1 - before, 0))),
        }
    )
    edges = marked.where("_head is not null or _tail is not null").groupBy(F.col(key).alias("_k"), F.col(bucket).alias("_b"))
    edges = edges.agg(F.first("_head", True).alias("_head"), F.first("_tail", True).alias("_tail"))
    by_bucket = Window.partitionBy("_k").orderBy(F.col("_b").asc_nulls_first())
    # Every bucket has a row, so the nearest ``before`` buckets hold enough of them.
    earlier = F.flatten(F.reverse(F.collect_list("_tail").over(by_bucket.rowsBetween(-before, -1))))
    later = F.flatten(F.collect_list("_head").over(by_bucket.rowsBetween(1, after)))
    carried = edges.select("_k", "_b", earlier.alias("_earlier"), later.alias("_later"))
    same = F.col(key).eqNullSafe(F.col("_k")) & F.col(bucket).eqNullSafe(F.col("_b"))
    return marked.join(carried, same).select(
        *rows.columns,
        _nearest(F.col("_before"), F.col("_earlier"), before).alias("before"),
        _nearest(F.col("_after"), F.col("_later"), after).alias("after"),
    )
