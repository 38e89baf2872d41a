"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_round(score: Column, total: Column, integer_division: bool = False) -> Column:
    """score / total x 100 rounded half away from zero to a whole number.

    Computed in decimal arithmetic, so 29 of 200 gives 15 exactly. A NULL
    operand or a zero total gives NULL instead of an error. With
    ``integer_division`` the quotient is first truncated toward zero, as
    when both marks are stored as integers (29 of 200 then gives 0).
    """
    if integer_division:
        whole_score, whole_total = score.cast("bigint"), total.cast("bigint")
        magnitude = F.floor(F.abs(whole_score) / F.abs(whole_total)).cast("bigint")
        sign = F.signum(whole_score * whole_total).cast("bigint")
        return F.when(whole_total != 0, magnitude * sign * F.lit(100))
    ratio = F.try_divide(score.cast("decimal(20,4)"), total.cast("decimal(20,4)"))
    return F.round(ratio * F.lit(100), 0).cast("bigint")


def attendance_fell_by(share: float) -> Column:
    """Whether the attended share fell by ``share`` or more, compared in whole numbers."""
    before, after = F.col("earlier_sessions"), F.col("recent_sessions")
    return F.col("earlier_attended") * after - F.col("recent_attended") * before >= F.lit(share) * before * after


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is NULL or zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))
