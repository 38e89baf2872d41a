"""Time-zone and timestamp-text helpers.

The business reads every instant as India local time. Instants are stored as
``TIMESTAMP``; local wall-clock times are ``TIMESTAMP_NTZ``. All helpers here
are built-in column expressions, so they stay inside whole-stage codegen and
give the same answer whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# India Standard Time, UTC+05:30 with no daylight saving.
LOCAL_ZONE = "Asia/Kolkata"

# ISO-8601 date-time text: date, 'T' or space, hh:mm[:ss[.fraction]] and an
# optional 'Z' or numeric offset.
ISO_DATETIME = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
NO_SECONDS = r"\A(.{10}[T ]\d{2}:\d{2})(?=\z|Z|[+-])"
ISO_ZONE_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)\z"


def to_local_time(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Instant (``TIMESTAMP``) as local wall-clock time (``TIMESTAMP_NTZ``).

    The cast to NTZ yields the wall clock of the session zone, which
    ``convert_timezone`` then moves to ``zone``; the result therefore does not
    depend on the session time zone.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(zone), instant.cast("timestamp_ntz"))


def parse_instant_text(text: Column) -> Column:
    """ISO date-time text to an instant; any other text, '' or NULL gives NULL.

    A trailing 'Z' or numeric offset fixes the instant; text without one is
    read as UTC.
    """
    full = F.regexp_replace(text, NO_SECONDS, "$1:00")
    zoned = F.when(full.rlike(ISO_ZONE_SUFFIX), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def local_text_to_local_time(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Timestamp text (see ``parse_instant_text``) as local wall-clock time."""
    return to_local_time(parse_instant_text(text), zone)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one local wall-clock time to another, whatever the session zone."""
    gap = end - start
    part = lambda name: F.extract(F.lit(name), gap).cast("double")
    return part("DAY") * 86_400 + part("HOUR") * 3_600 + part("MINUTE") * 60 + part("SECOND")


def local_bound(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A local wall-clock bound given as text, date or naive datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def local_to_instant(value: str | dt.datetime | dt.date, zone: str = LOCAL_ZONE) -> dt.datetime:
    """The UTC instant of a local wall-clock time, as an aware datetime."""
    local = local_bound(value).replace(tzinfo=ZoneInfo(zone))
    return local.astimezone(dt.timezone.utc)


def instant_prefilter(
    instant: Column,
    lo: str | dt.datetime | dt.date | None,
    hi: str | dt.datetime | dt.date | None,
    zone: str = LOCAL_ZONE,
) -> Column:
    """A raw-instant range a day wider than a local range.

    Catalyst cannot push a predicate on ``to_local_time(ts)`` into the Parquet
    scan. ANDing this widened predicate on the raw column lets row groups be
    skipped, while the exact local predicate still decides each row.
    """
    day = dt.timedelta(days=1)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (instant >= F.lit(local_to_instant(lo, zone) - day))
    if hi is not None:
        cond = cond & (instant <= F.lit(local_to_instant(hi, zone) + day))
    return cond


def local_midnight(day: str | dt.date | dt.datetime) -> Column:
    """Midnight at the start of a local day, as a ``TIMESTAMP_NTZ`` literal."""
    bound = local_bound(day) if not isinstance(day, dt.datetime) else day
    return F.lit(dt.datetime(bound.year, bound.month, bound.day)).cast("timestamp_ntz")


def ntz_literal(value: str | dt.datetime | dt.date) -> Column:
    """A local wall-clock bound as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(local_bound(value)).cast("timestamp_ntz")
