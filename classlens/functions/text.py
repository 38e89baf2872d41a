"""Text helpers for free-form ticket and catalogue fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_field(text: Column, sep: str, n: int) -> Column:
    """The nth ``sep``-separated field, 1-based; '' when there is none."""
    return F.split_part(text, F.lit(sep), F.lit(n))


def call_duration_text(description: Column, trim: bool = True) -> Column:
    """Duration part of a call description such as 'Call duration: 95 seconds'.

    Takes the text between the first and second ':', removes every
    'seconds' and, by default, leading and trailing spaces. The value stays
    text ('95', '3 minutes', ''); NULL stays NULL.
    """
    raw = F.replace(split_field(description, ":", 2), F.lit("seconds"), F.lit(""))
    return F.trim(raw) if trim else raw


def duration_seconds(duration_text: Column) -> Column:
    """Whole seconds when the text is one to nine ASCII digits, else NULL."""
    return F.when(duration_text.rlike(r"\A[0-9]{1,9}\z"), duration_text.cast("bigint"))


def concat_skip_nulls(*parts: Column) -> Column:
    """Concatenate, reading NULL parts as empty text."""
    return F.concat(*[F.coalesce(p, F.lit("")) for p in parts])


def contains_ci(text: Column, word: str) -> Column:
    """Case-insensitive substring test; NULL text gives NULL."""
    return F.lower(text).contains(word.lower())
