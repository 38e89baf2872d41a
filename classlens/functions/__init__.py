"""Column-level helpers: local time, text fields, JSON arrays and numbers."""

from classlens.functions.json import pair_first, pair_second, parse_ids, parse_pairs
from classlens.functions.numbers import attendance_fell_by, percent_round, safe_ratio
from classlens.functions.text import (
    call_duration_text,
    concat_skip_nulls,
    contains_ci,
    duration_seconds,
    split_field,
)
from classlens.functions.time import (
    LOCAL_ZONE,
    instant_prefilter,
    local_bound,
    local_midnight,
    local_text_to_local_time,
    ntz_literal,
    parse_instant_text,
    seconds_between,
    to_local_time,
)

__all__ = [
    "LOCAL_ZONE",
    "attendance_fell_by",
    "call_duration_text",
    "concat_skip_nulls",
    "contains_ci",
    "duration_seconds",
    "instant_prefilter",
    "local_bound",
    "local_midnight",
    "local_text_to_local_time",
    "ntz_literal",
    "pair_first",
    "pair_second",
    "parse_ids",
    "parse_instant_text",
    "parse_pairs",
    "percent_round",
    "safe_ratio",
    "seconds_between",
    "split_field",
    "to_local_time",
]
