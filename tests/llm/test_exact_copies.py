"""Groups of equal texts, against a dictionary of all texts."""

import re
from hashlib import sha256

import pytest

from classlens.llm import exact_copies


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    for plain, members in groups.items():
        members.sort(key=lambda m: m[:3])
        for n, member in enumerate(members):
            yield member[3], members[0][3], len(members), n == 0, sha256(plain.encode()).hexdigest()


@pytest.mark.parametrize("filter_bytes", [exact_copies.FILTER_BYTES, 40])
def test_copies_match_grouping_whole_texts(spark, texts, filter_bytes):
    """Small filters divide the corpus; the result is the same."""
    rows = list(texts.items())
    rows += [(200 + i, "two  words" + " " * (i % 3)) for i in range(90)]  # a group with a third of all rows
    rows += [(200, "two  words"), (None, "twowords"), (None, "x y"), (None, "x  y"), (300, "\x0b\x0c"), (301, "\x1c")]
    docs = spark.createDataFrame([(i, t, "c", 1) for i, t in rows], "doc_id long, text string, digest string, row int")
    found = exact_copies.exact_copies(docs.repartition(5), filter_bytes)
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(found.collect()) == order(expected(rows))


def test_few_unique_texts_are_shuffled(spark):
    digests = exact_copies.text_digests(spark.range(20_000).selectExpr("id as doc_id", "concat('text ', id % 19000) as text"))
    asked = exact_copies.possible_copies(digests, 20_000)
    assert asked.where("may_repeat and doc_id < 1000").count() == 1000
    assert asked.where("may_repeat and doc_id between 1000 and 18999").count() < 1800


def test_an_empty_table_has_no_copies(docs):
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0
