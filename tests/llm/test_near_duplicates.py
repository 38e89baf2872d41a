"""The Jaccard join finds what comparing every pair finds."""

import math

import numpy as np

from classlens.llm import near_duplicates as nd
from classlens.llm.components import components


def _shingles(text):
    words = (text or "").encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _by_hand(texts):
    sets = {i: _shingles(t) for i, t in texts.items()}
    near = {i: {j for j in sets if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    result = {}
    for i in sets:
        group, todo = {i}, [i]
        while todo:
            todo += (new := near[todo.pop()] - group)
            group |= new
        result[i] = min(group), len({sets[j] for j in near[i]} - {sets[i]})
    return result


def test_classes_and_links_match_all_pairs(docs, texts, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 5)  # the group of edited copies spans several blocks
    rows = nd.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == _by_hand(texts)


def test_one_of_each_class_keeps_columns_and_rows_without_id(spark, docs):
    odd = spark.createDataFrame([(None, "x y", None, None, None, None), (5, None, None, None, None, None)], docs.schema)
    kept = nd.one_of_each_class(docs.unionByName(odd))
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert kept.columns == docs.columns
    assert ids.count(None) == 1 and ids.count(5) == 1 and 80 in ids and not set(range(81, 92)) & set(ids)


def test_empty_table(docs):
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = nd.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= nd.MAX_HASHES and not math.isnan(bands)


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in np.random.default_rng(1).permutation(40).tolist()] + [(100, 101), (7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
