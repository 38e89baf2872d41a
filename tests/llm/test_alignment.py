"""Token alignments, against a plain search for shared ends in whole texts."""

import os
import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from classlens.llm import alignment
from classlens.llm.bpe import vocabulary_path

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def brute_force(texts):
    """Whole texts through the libraries the vocabularies were made for."""
    import sentencepiece
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(vocabulary_path(FILES[0]))
    one.encode_special_tokens = True
    symbols = alignment._symbol_bytes()
    two = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(FILES[1]))
    linked, groups = {}, {}
    for i, text in texts.items():
        a = one.encode(" " + (text or ""), add_special_tokens=False)
        a = [(t, bytes(map(symbols.__getitem__, s))) for t, s in zip(a.ids, a.tokens, strict=True)]
        b = [
            (t, bytes([int(two.id_to_piece(t)[3:5], 16)]) if two.is_byte(t) else two.id_to_piece(t).replace("▁", " ").encode())
            for t in two.encode(text or "")
        ]
        spelled = (" " + (text or "")).encode()
        groups[i] = []
        if text and b"".join(s for _, s in a) == spelled == b"".join(s for _, s in b):
            left, right, ends = [], [], [0, 0]
            while a or b:  # the side that is behind takes its next token
                if ends[0] <= ends[1]:
                    left.append(a[0][0])
                    ends[0] += len(a.pop(0)[1])
                else:
                    right.append(b[0][0])
                    ends[1] += len(b.pop(0)[1])
                if ends[0] == ends[1]:
                    groups[i].append((left, right))
                    left, right = [], []
        linked[i] = [(x, y) for g in groups[i] for x in g[0] for y in g[1]]
    counts = Counter(p for pairs in linked.values() for p in set(pairs))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(most.get(x, 0), n)
    for i, pairs in linked.items():
        shown = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups[i])
        yield (
            i, sum(len(g[0]) for g in groups[i]), sum(len(g[1]) for g in groups[i]), len(groups[i]), len(pairs),
            sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs),
            sha256(shown.encode()).hexdigest() if shown else "",
        )


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.mark.parametrize("block_bytes", [alignment.BLOCK_BYTES, 3000])
def test_alignments_match_whole_texts(spark, texts, block_bytes):
    pick = random.Random(2)
    odd = ["  two  spaces ", "a\tb\r\n c", "<|endoftext|> <s>▁x</s>", "naïve ﬁne 東京 🙂🙂", "x" * 900, "\x00 ﻿", " ", "don't 12345 !!"]
    odd += ["".join(chr(pick.choice([32, 97, 101, 233, 0x4E00, 0x1F600]) + pick.randrange(9)) for _ in range(60)) for _ in range(30)]
    texts = dict(texts) | {500 + i: t for i, t in enumerate(odd)}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, block int, pairs string")
    found = alignment.alignments(docs.repartition(3), *map(vocabulary_path, FILES), block_bytes).select(COLUMNS)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(texts))


def test_given_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    found = alignment.document_alignments(spark, path).select(COLUMNS)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(texts))


def test_no_documents(docs):
    assert alignment.alignments(docs.limit(0), *map(vocabulary_path, FILES)).count() == 0


def test_document_alignments_bound_batches_for_python(spark, tmp_path):
    spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(64 << 20))
    try:
        rows = alignment.document_alignments(spark, str(tmp_path)).collect()
        assert int(spark.conf.get(setting)) <= 4 << 20
    finally:
        spark.conf.set(setting, before)
    assert len(rows) == 2


def test_each_distinct_word_is_tokenised_once(monkeypatch):
    """The work for a block follows its distinct words, not its length."""
    sizes = []
    for side in (alignment.ByteLevel, alignment.Pieces):
        encode = side.encode
        size = lambda texts: len(texts) if isinstance(texts, str) else sum(map(len, texts))
        monkeypatch.setattr(side, "encode", lambda self, texts, encode=encode: sizes.append(size(texts)) or encode(self, texts))
    words = [f"made{i}up" for i in range(50)]
    docs = pa.RecordBatch.from_pydict({"doc_id": range(40), "text": [" ".join(random.Random(i).choices(words, k=300)) for i in range(40)]})
    (block,) = alignment._align_blocks(*map(vocabulary_path, FILES), alignment.BLOCK_BYTES)(iter([docs]))
    assert block["n_a"][0].as_py()[0] > 300
    assert sum(sizes) < 5000


def test_white_space_and_unspelled_words_between_windows(spark):
    """Texts made up of odd white space; ``▁`` is read as a space, so its text has no tokens."""
    pick = random.Random(8)
    parts = [" ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "　", "\x1c", "\x85", "a", "the", "'s", "12", "!?", "é", "東"]
    texts = {i: "".join(pick.choices(parts, k=pick.randrange(1, 25))) for i in range(400)}
    texts |= {400: "the ▁ cat", 401: "the cat ", 402: "the cat", 403: " ", 404: "  the cat  "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = alignment.alignments(docs, *map(vocabulary_path, FILES)).select(COLUMNS)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(texts))
