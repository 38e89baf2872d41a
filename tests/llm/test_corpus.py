"""Operators that use statistics of the whole corpus, against plain Python."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from classlens.llm import host_reputation, language_model, mixing, passages, search, toxicity
from classlens.llm.saved import saved


def test_search_matches_scoring_every_document(docs, texts):
    bags = {i: Counter((t or "").encode().lower().split()) for i, t in texts.items()}
    n, mean = len(bags), sum(sum(b.values()) for b in bags.values()) / len(bags)
    holders = Counter(w for b in bags.values() for w in b)
    queries = docs.where("doc_id % 5 = 0")
    found = {}
    for r in search.top_documents(docs, queries, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["doc_id"])
    for q in (i for i in texts if i % 5 == 0):
        scores = {}
        for i, bag in bags.items():
            size = 0.25 + 0.75 * sum(bag.values()) / mean
            terms = [(bag[w], holders[w]) for w in bags[q] if w in bag]
            scores[i] = sum(math.log(1 + (n - h + 0.5) / (h + 0.5)) * c * 2.2 / (c + 1.2 * size) for c, h in terms)
        best = sorted((-round(s, 9), i) for i, s in scores.items() if s > 0)[:7]
        assert found.get(q, []) == [i for _, i in best]
    assert search.top_documents(docs.limit(0), queries.limit(0)).count() == 0


def test_backoff_scores_match_the_formula(docs, texts):
    """Every context sums to one, and scores equal those worked out from plain counts."""
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    pairs = lambda words: zip([None, *words[:-1]], words, strict=True)
    single, double = Counter(), Counter()
    for i, words in tokens.items():
        if i % 3:
            single.update(words)
            double.update(pairs(words))
    total = sum(single.values())
    keep = [language_model.discounts([sum(n == r for n in c.values()) for r in range(1, 7)]) for c in (single, double)]
    kept = lambda level, n: keep[level][min(n, 6)] * n
    unknown = 1 - sum(kept(0, n) for n in single.values()) / total
    word = lambda w: kept(0, single[w]) / total if w in single else unknown
    after, left_over = {}, {}
    for (v, w), n in double.items():
        after.setdefault(v, {})[w] = kept(1, n) / single[v]
    for v, seen in after.items():
        if 1 - sum(seen.values()) < 1e-9:  # no rare pair here frees anything
            after[v] = seen = {w: p * single[v] / (single[v] + 1) for w, p in seen.items()}
        left_over[v] = (1 - sum(seen.values())) / (1 - sum(map(word, seen)))
        rest = sum(word(w) for w in [*single, "unknown"] if w not in seen)
        assert sum(seen.values()) + left_over[v] * rest == pytest.approx(1)
    score = lambda v, w: after.get(v, {}).get(w) or word(w) * left_over.get(v, 1)
    for r in language_model.katz_scores(docs, F.col("doc_id") % 3 > 0).collect():
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in single for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in words))
        assert r["score"] == pytest.approx(sum(math.log10(score(v, w)) for v, w in pairs(words)), rel=1e-5)


def test_language_model_of_odd_rows(docs):
    rows = language_model.katz_scores(docs, F.col("doc_id") % 3 > 0).collect()
    assert len(rows) == docs.count() and all(math.isfinite(r["score"]) for r in rows)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (60, 61, 62)} == {1}
    assert language_model.katz_scores(docs.limit(0), F.lit(True)).count() == 0
    assert language_model.katz_scores(docs.limit(3), F.lit(False)).count() == 3


def test_mix_meets_its_targets(spark):
    pick = np.random.default_rng(2)
    rows = [(i, [None, "a", "b", "c"][int(pick.integers(4))], int(pick.lognormal(5, 1))) for i in range(8000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = mixing.copies(table)
    by_source = taken.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"))
    for r in by_source.collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.01)
    assert taken.agg(F.max("copies")).first()[0] <= 2
    again = mixing.copies(table.repartition(7))
    assert taken.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).count() == 0


def test_targets_reshare_what_small_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 10), (None, 80), ("d", 0)], "source string, source_size long")
    # 300 words by weights 3, 1, 2, 3, 1: a, c and d stop at twice their size, b and null share the other 260.
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 20, "b": 130, "c": 20, "d": 0, None: 130})


def test_mixed_rows_keep_their_columns(docs):
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_url_rules_and_reputation(spark):
    outcomes = [("http://bad.example.org/x", 0)] * 60 + [("http://good.example.org/x", 1)] * 60 + [("http://one.test/", 0)]
    urls = ["https://WWW.Example.com/en/1?q", "http://a.example.com/en/1", "http://example.com", "http://xexample.com/en/",
            "http://x.net/es/1#t", "http://bad.example.org/a", "http://good.example.org/", "http://one.test/", None, "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = spark.createDataFrame(outcomes, "url string, good int")
    rows = {r["page_id"]: r for r in host_reputation.filter_urls(pages, known).collect()}
    rules = [rows[i]["rule"] for i in range(10)]
    assert rules == ["www.example.com/en/", "example.com/en/", None, "com/", "net/es/", None, None, None, None, None]
    assert [rows[i]["verdict"] for i in (0, 1, 3, 4, 5, 6, 7)] == ["allow", "block", "allow", "block", "block", "allow", "allow"]
    assert (rows[0]["host"], rows[0]["path"], rows[8]["host"], rows[9]["path"]) == ("www.example.com", "/en/1", "", "")
    assert host_reputation.filter_urls(pages, known.limit(0)).count() == 10


def test_sites_under_two_label_suffixes_are_judged_apart(spark):
    outcomes = [("http://www.bad.co.uk/", 0)] * 60 + [(f"http://www.good{i % 3}.co.uk/", 1) for i in range(180)]
    urls = ["http://new.bad.co.uk/", "http://new.good1.co.uk/", "http://co.uk/", "http://a.b.example.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = spark.createDataFrame(outcomes, "url string, good int")
    verdicts = {r["page_id"]: r["verdict"] for r in host_reputation.filter_urls(pages, known).collect()}
    assert verdicts == {0: "block", 1: "allow", 2: "allow", 3: "allow"}
    levels = host_reputation.with_levels(spark.createDataFrame([("a.b.co.uk",), ("a.b.org",), ("co.uk",), ("",)], "host string"))
    assert [tuple(r)[1:] for r in levels.collect()] == [("b.co.uk", "co.uk"), ("b.org", "org"), ("co.uk", "co.uk"), ("", "")]


def test_repeated_passages(spark):
    words = iter(f"w{i}" for i in range(10**6))
    fresh = lambda n: [next(words) for _ in range(n)]
    passage, edited, short = fresh(60), fresh(90), fresh(40)
    changed = edited[:30] + ["x"] + edited[32:60] + ["y", "z"] + edited[60:]
    texts = {1: fresh(100) + passage + fresh(100), 2: passage + fresh(30), 3: fresh(10) + edited, 4: fresh(40) + changed,
             5: short + fresh(50), 6: fresh(5) + short, 7: fresh(70) + passage + fresh(40) + passage, 8: [], 9: passage}
    rows = [(i, " ".join(t), "s") for i, t in texts.items()] + [(10, None, "s"), (None, " ".join(passage), "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start_word string")
    found = passages.repeated_passages(docs)
    spans = sorted((r["doc_id"], r["start_word"], r["end_word"], r["first_doc_id"]) for r in found.collect())
    assert spans == [(2, 0, 60, 1), (4, 40, 131, 3), (7, 70, 130, 1), (7, 170, 230, 1), (9, 0, 60, 1)]
    left = {r["doc_id"]: len((r["text"] or "").split()) for r in passages.without_passages(docs, found).collect()}
    assert left == {1: 260, 2: 30, 3: 100, 4: 40, 5: 90, 6: 45, 7: 110, 8: 0, 10: 0, None: 60}
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_exact_repeats_of_an_altered_first_copy(spark):
    """Later copies agree with each other, whatever their seeds' first places hold."""
    words = iter(f"w{i}" for i in range(10**6))
    fresh = lambda n: [next(words) for _ in range(n)]
    texts, expected = {}, {}
    for i in range(0, 150, 3):
        passage = fresh(50 + i % 40)
        middle = len(passage) // 2
        texts[i] = fresh(30) + passage[: middle - 2] + fresh(1000) + passage[middle + 3 :] + fresh(30)
        texts[i + 1] = fresh(20) + passage + fresh(25)
        texts[i + 2] = fresh(35) + passage + fresh(15)
        expected[i + 2] = (35, 35 + len(passage))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: (r["start_word"], r["end_word"]) for r in passages.repeated_passages(docs).collect()}
    assert found == expected


def test_passages_with_larger_edits(spark):
    """All pieces of a passage count, and a text that repeats one word is not taken for its own copy."""
    words = iter(f"w{i}" for i in range(10**6))
    fresh = lambda n: [next(words) for _ in range(n)]
    one, many, apart = fresh(90), fresh(225), fresh(80)
    texts = {1: fresh(20) + one, 2: fresh(10) + one[:42] + fresh(5) + one[47:] + fresh(20), 3: many,
             4: fresh(5) + [w for k in range(0, 225, 45) for w in many[k : k + 40] + fresh(5)],
             5: apart, 6: apart[:40] + fresh(400) + apart[40:],
             7: fresh(60) + ["same"] * 60 + fresh(60), 8: fresh(7) + ["same"] * 60}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    spans = sorted((r["doc_id"], r["start_word"], r["end_word"]) for r in passages.repeated_passages(docs).collect())
    pieces = [(4, 5 + k, 45 + k) for k in range(0, 225, 45)]
    assert spans == [(2, 10, 52), (2, 57, 100), *pieces, (7, 61, 120), (8, 7, 67)]


@pytest.mark.parametrize("quoted", [0, 30, 40])
def test_edited_repeats_behind_a_document_that_quotes_parts(spark, quoted):
    """Each passage has two copies that differ in a word; the first document holds only a part of it."""
    words = iter(f"w{i}" for i in range(10**6))
    fresh = lambda n: [next(words) for _ in range(n)]
    quotes, texts = [], {}
    for i in range(1, 201, 2):
        passage = fresh(90)
        at = i * 7 % (91 - quoted)
        quotes += passage[at : at + quoted] + fresh(20)
        texts[i] = fresh(20) + passage + fresh(20)
        edited = i * 13 % 90
        texts[i + 1] = fresh(20) + passage[:edited] + fresh(1) + passage[edited + 1 :] + fresh(20)
    texts[0] = quotes
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert {r["doc_id"] for r in passages.repeated_passages(docs).collect()} == set(range(2, 201, 2))


def test_toxicity_of_held_out_texts(spark):
    """Made-up texts: toxic ones hold some of a few invented insults."""
    pick = np.random.default_rng(4)
    syllables = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "es", "of", "or", "nt"]
    word = lambda: "".join(pick.choice(syllables, int(pick.integers(1, 5))))
    rows = []
    for i in range(900):
        words = [word() for _ in range(150)]
        if i % 3 == 0:
            for at in pick.integers(0, 150, 6):
                words[at] = str(pick.choice(["grumblefuzz", "snorkwit", "blatherskull"]))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"), F.col("doc_id") % 5 > 0)
    held = toxicity.score(table.where("doc_id % 5 = 0"), model).join(table, "doc_id").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in held]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 5000)], "doc_id long, text string")
    assert {r["predicted"] for r in toxicity.score(odd, model).collect()} == {0}
    assert toxicity.score(odd, toxicity.fit(odd, table.select("doc_id", "toxic").limit(0))).count() == 3


def test_saved_tables_bound_what_is_held_of_large_rows(spark):
    def large(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"data": [os.urandom(2 << 20) for _ in range(batch.num_rows)]})

    rows = saved(spark.range(30).coalesce(1).mapInArrow(large, "data binary"))
    (path,) = rows.inputFiles()
    groups = pq.ParquetFile(path.removeprefix("file://")).metadata
    sizes = [groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)]
    assert max(sizes) < 24 << 20
    assert rows.where(F.length("data") == 2 << 20).count() == 30


def test_search_keeps_the_best_over_many_shards(docs, monkeypatch):
    queries = docs.where("doc_id % 10 = 0")
    want = search.top_documents(docs, queries, 3).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(search, "SHARD_WORDS", 200)
    monkeypatch.setattr(search, "QUERY_WORDS", 100)
    got = search.top_documents(docs, queries, 3).orderBy("query_id", "rank").collect()
    assert want and [r[:3] for r in got] == [r[:3] for r in want]
    assert [r.score for r in got] == pytest.approx([r.score for r in want])


def test_search_reads_few_postings_of_frequent_words(monkeypatch):
    """Queries that share only common words with most documents need not read all their postings."""
    pick = random.Random(4)
    texts = [" ".join(pick.choices([f"w{i}" for i in range(90)], k=60)) for _ in range(600)]
    docs = pa.RecordBatch.from_pydict({"doc_id": range(600), "text": texts})
    (block,) = search._pack(search.SHARD_WORDS)(iter([docs]))
    row = {name: block[name][0] for name in block.schema.names}
    holders = np.unique(np.frombuffer(row["terms"].as_py(), np.uint64), return_counts=True)[1]
    monkeypatch.setattr(search, "joined", lambda replies, kind: holders.astype(kind) << np.uint64(1))
    asked = {"asked_terms": row["terms"], "asked_rows": row["rows"], "query_ids": row["doc_ids"], "replies": row["terms"]}
    shard, queries, read = search.Shard(row, 60.0), search.Queries(asked, 600, 5), []
    ranges = search._ranges
    monkeypatch.setattr(search, "_ranges", lambda starts, ends: read.append(int((ends - starts).sum())) or ranges(starts, ends))
    queries.visit(shard)
    assert queries.best["doc_id"].to_pylist()[::5] == list(range(600))  # each text is most like itself
    assert sum(read) < 600 * holders.sum() / 20
