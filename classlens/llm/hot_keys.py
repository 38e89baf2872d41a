"""Joining rows with results of their key, where one key may own many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGE_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row for each ``key``.

    Fewer than ``LARGE_GROUPS`` groups can own more than that share of all
    ``total`` rows. Those are broadcast, so their rows stay where they are;
    the others meet by key in tasks that no single group can fill. Rows whose
    key is null or has no group are left out.
    """
    is_large = F.col(size) * LARGE_GROUPS > total
    large = F.broadcast(groups.where(is_large))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(~is_large), key)
    return rows.join(large, key).unionByName(others)
