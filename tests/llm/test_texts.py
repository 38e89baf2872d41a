"""Operators that look at one text at a time, against plain Python and the tokenizer libraries."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from classlens.llm import bpe, quality, token_counts

ODD = ["", "  ", "  hello\n\tworld  x ", "é ﬁ ▁▁a ▁", "a<s>b</s>", "x　y\xa0z \x1cr", "ΑΣ ΟΔΟΣ İstanbul", "<|endoftext|>ab",
       "don't we'll 123 ½", "日本語 한국어 👩‍👩‍👧", "\x00 \x7f", "a" * 200, "!?" * 40, "\r\n a\r"]
WORD = r"[^\x20\x09-\x0D]+"


def test_statistics_match_their_definitions(docs, texts):
    for row in quality.text_statistics(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(WORD, text)
        grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert tuple(row[c] for c in quality.COUNTS[:5]) == want


def test_rules_recover_a_planted_condition():
    pick = np.random.default_rng(0)
    table = {"a": pick.random(3000), "b": pick.random(3000), "c": pick.random(3000)}
    bad = (table["a"] > 0.7) & (table["b"] < 0.4)
    rules = quality.learn_rules(table, bad)
    caught = np.any([np.all([c.holds(table) for c in rule], axis=0) for rule in rules], axis=0)
    assert (caught == bad).mean() > 0.98 and {c.feature for rule in rules for c in rule} <= {"a", "b"}
    assert quality.learn_rules(table, np.zeros(3000, bool)) == []


def test_accepted_documents_keep_their_columns(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    kept = quality.accepted(docs, labels)
    assert kept.columns == docs.columns
    assert not {60, 61, 62, 63, 64} & {r["doc_id"] for r in kept.collect()}
    assert quality.judge(docs.limit(0), labels.limit(0)).count() == 0


def test_token_counts_of_every_prefix_match_the_library():
    path = token_counts.model_path()
    model, counter = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.PrefixCounter(path)
    for text in [*ODD, "Thering onthe, unbelievable tokenisation."]:
        assert counter.total(text) == len(model.encode(text))
        assert counter.prefixes(text) == [len(model.encode(text[:i])) for i in range(1, len(text) + 1)]


def test_token_budget(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=token_counts.model_path())
    tables = token_counts.prefix_counts(docs.where("doc_id < 65"), token_counts.model_path())
    for row in tables.select("doc_id", token_counts.fitting_chars(F.col("prefix_tokens"), 20).alias("n")).collect():
        text, n = texts[row["doc_id"]] or "", row["n"]
        assert len(model.encode(text[:n])) <= 20 and (n == len(text) or len(model.encode(text[: n + 1])) > 20)


def test_encoding_and_decoding_match_the_library(spark):
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    rows = spark.createDataFrame([*enumerate(ODD), (99, None)], "doc_id long, text string")
    encoded = bpe.encode(rows, path)
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    decoded = {r["doc_id"]: r["text"] for r in bpe.decode(encoded, path).collect()}
    for i, text in [*enumerate(ODD), (99, "")]:
        want = library.encode(text, add_special_tokens=False).ids
        assert ids[i] == want and decoded[i] == library.decode(want, skip_special_tokens=False)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_empty_tables(docs):
    empty = docs.limit(0)
    assert bpe.round_trip(empty, bpe.vocabulary_path()).count() == 0
    assert token_counts.token_counts(empty, token_counts.model_path()).count() == 0
