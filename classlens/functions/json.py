"""Reading JSON arrays stored as text.

Topic lists are arrays of ``[topic_id, status]`` pairs and curriculum child
lists are arrays of ids. Text that is not of that shape parses to NULL and so
contributes no element rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_ARRAY = "array<array<string>>"
ID_ARRAY = "array<string>"


def _json_array(item: str) -> str:
    """Pattern of a JSON array of ``item``; possessive, so it never backtracks."""
    return rf"\[\s*+(?:{item}\s*+(?:,\s*+{item}\s*+)*+)?+\]"


# The JSON reader also takes numbers, objects and trailing text for strings.
TEXT_OR_NULL = r'(?:null|"[^"\\]*+(?:\\.[^"\\]*+)*+")'
IDS = rf"\A\s*+{_json_array(TEXT_OR_NULL)}\s*+\z"
PAIRS = rf"\A\s*+{_json_array(_json_array(TEXT_OR_NULL))}\s*+\z"


def parse_pairs(text: Column) -> Column:
    """Parse a JSON array of arrays of strings or nulls; other text gives NULL."""
    return F.when(text.rlike(PAIRS), F.from_json(text, PAIR_ARRAY))


def parse_ids(text: Column) -> Column:
    """Parse a JSON array of strings or nulls; other text gives NULL."""
    return F.when(text.rlike(IDS), F.from_json(text, ID_ARRAY))


def pair_first(pair: Column) -> Column:
    """First item of a pair (the topic id)."""
    return F.get(pair, 0)


def pair_second(pair: Column) -> Column:
    """Second item of a pair (the status); '' when missing or JSON null."""
    return F.coalesce(F.get(pair, 1), F.lit(""))
