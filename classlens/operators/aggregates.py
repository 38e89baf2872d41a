"""Distinct-count aggregates that avoid one shuffle per distinct measure.

Several ``count(DISTINCT CASE WHEN cond THEN id END)`` measures over one
entity are computed as two ordinary aggregations: first one row per entity
with a boolean per measure (partially aggregated before the shuffle, so a hot
entity is combined map-side), then a ``count_if`` per measure. Catalyst would
otherwise ``Expand`` every input row once per distinct expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def truth(cond: Column) -> Column:
    """Aggregate: does ``cond`` hold for some row? NULL counts as false."""
    return F.max(F.coalesce(cond, F.lit(False)))


def count_entities(
    df: DataFrame, entity: str, flags: Sequence[str], by: Sequence[str] | None = None
) -> DataFrame:
    """Per group, the number of distinct non-NULL entities with each flag set
    on at least one of their rows.

    Without ``by`` the result is exactly one row, also for empty input. With
    ``by`` every group present in ``df`` appears, with zeros where no
    non-NULL entity qualifies.
    """
    keys = list(by or [])
    per_entity = df.groupBy(*keys, entity).agg(*[truth(F.col(f)).alias(f) for f in flags])
    named = F.col(entity).isNotNull()
    return per_entity.groupBy(*keys).agg(
        *[F.count_if(F.col(f) & named).cast("bigint").alias(f) for f in flags]
    )


def conditional_distinct(
    df: DataFrame, keys: Sequence[str], entity: str, measures: dict[str, Column]
) -> DataFrame:
    """``count(DISTINCT entity)`` per group for each named condition.

    Groups with no qualifying non-NULL entity get 0.
    """
    staged = df.select(*keys, entity, *[c.alias(n) for n, c in measures.items()])
    return count_entities(staged, entity, list(measures), by=keys)
