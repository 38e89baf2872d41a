"""Latest-version selection and top-k per key.

Replicated tables hold several versions per key. Both operators are a
``row_number`` filter, which Catalyst plans as a ``WindowGroupLimit`` on each
side of the shuffle: every map task keeps only its best k rows per key before
anything is exchanged, so a hot key costs no more network than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNORDERABLE = (T.MapType, T.VariantType) if hasattr(T, "VariantType") else (T.MapType,)


def _tiebreak(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Ascending order on every other orderable column, for a stable pick."""
    return [
        F.col(f.name).asc_nulls_first()
        for f in df.schema.fields
        if f.name not in exclude and not isinstance(f.dataType, _UNORDERABLE)
    ]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    nulls_newest: bool = True,
) -> DataFrame:
    """Keep the newest version of each key, as a whole row.

    ``nulls_newest`` ranks a NULL version time above every other, the order of
    a descending sort in the source system. Versions tied on the time are
    broken by the remaining columns, so the choice is the same on every run
    and on every task retry.
    """
    v = F.col(version)
    order = [v.desc_nulls_first() if nulls_newest else v.desc_nulls_last()]
    order += _tiebreak(df, [*keys, version])
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each key under ``order``, numbered 1..k."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
