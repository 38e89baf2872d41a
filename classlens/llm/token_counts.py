"""Exact token counts of every prefix of a text, by dynamic programming.

A byte-pair encoding has a handy property: a sequence of tokens is the
encoding of its text exactly when every two neighbours are the encoding of
theirs. So the last token of a prefix, and with it the prefix's token count,
follows from shorter prefixes: it is the one vocabulary entry that ends there
and may follow the last token of what precedes it. The table answers "how
many tokens is this prefix" and "how much text fits this budget" for any
point of the text without encoding it again.

Vocabulary entries of the models read here never cross the start of a word,
so the table of a text is assembled from tables of its words, which are kept
while they are in use.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.recent import Recent

SPACE = "▁"  # how the models write a space
# Punctuation and signs, which no vocabulary entry joins to letters.
MARKS = r"!-/:-@\[-`{-~\r\x80-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f"
# A word is a run of marks or of other characters, with the spaces before it.
WORDS = re.compile(rf" *[^ \n{MARKS}]+| *[{MARKS}]+| +|\n").findall
TOKEN_LIMIT = 4096


class PrefixCounter:
    """Token counts of prefixes under one SentencePiece BPE model."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self.score = {model.id_to_piece(i): model.get_score(i) for i in range(len(model)) if not special(i)}
        if any(len(WORDS(piece.replace(SPACE, " "))) > 1 for piece in self.score):
            raise ValueError("entries of this vocabulary reach across word starts")
        self.ends = {piece[i:] for piece in self.score for i in range(len(piece))}
        self.follows: dict[tuple[str, str], bool] = {}
        self.totals = Recent(lambda word: self.table(word)[-1])

    def _encode(self, text: str) -> list[str]:
        """The merges of the encoding itself, for a text of one or two tokens."""
        parts = list(text)
        while True:
            joined = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            if not joined or max(joined) == -np.inf:
                return parts
            i = joined.index(max(joined))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether the encoding of both together keeps them apart as they are."""
        if len(self.follows) > 400_000:
            self.follows.clear()
        self.follows[before, token] = fits = self._encode(before + token) == ([before, token] if before else [token])
        return fits

    def table(self, word: str) -> list[int]:
        """Token counts of the prefixes of ``word``, one for each character."""
        word = word.replace(" ", SPACE)
        counts, last = [0], [""]  # "": nothing before it can merge with what follows
        score, ends, follows = self.score, self.ends, self.follows
        for end in range(1, len(word) + 1):
            if word[end - 1] not in score:  # spelt in bytes
                counts.append(counts[-1] + len(word[end - 1].encode()))
                last.append("")
                continue
            start = end - 1
            while start and word[start - 1 : end] in ends:
                start -= 1
            while True:  # one token that ends here may follow what precedes it
                token = word[start:end]
                if token in score:
                    fits = follows.get((last[start], token))
                    if fits or fits is None and self._may_follow(last[start], token):
                        break
                start += 1
            counts.append(counts[start] + 1)
            last.append(token)
        return counts[1:]

    def total(self, text: str) -> int:
        """Tokens of the whole text: the count of its longest prefix."""
        return sum(map(self.totals.__getitem__, WORDS(_prepared(text))))

    def prefixes(self, text: str) -> list[int]:
        """Token counts of the prefixes of 1, 2, ... characters."""
        counts: list[int] = []
        before = 0
        for word in WORDS(_prepared(text)):
            counts += [before + n for n in self.table(word)]
            before = counts[-1]
        return counts[1:]  # without the space that the model puts in front


def _prepared(text: str) -> str:
    return " " + text.replace(SPACE, " ") if text else ""


@lru_cache(maxsize=2)
def counter(model_file: str) -> PrefixCounter:
    """One counter for each Python process."""
    return PrefixCounter(model_file)


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prefix_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``prefix_tokens``: the token count of each prefix, one a character.

    Null and empty texts have an empty array. One row per row of ``docs``
    (``doc_id``, ``text``); other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                tables = [counter(model_file).prefixes(text or "") for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(tables, pa.list_(pa.int32()))], names=["doc_id", "prefix_tokens"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, prefix_tokens array<int>")


def fitting_chars(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    from_end = F.array_position(F.reverse(F.transform(prefix_tokens, lambda n: n <= budget)), True)
    return F.when(from_end > 0, F.size(prefix_tokens) - from_end + 1).otherwise(0)


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    The same tables as ``prefix_counts``, keeping each text's last entry.
    Null texts count as empty: no bytes, no tokens. One row per row of ``docs``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = counter(model_file).total
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                n_bytes.append(len(text.encode()))
                n_tokens.append(total(text))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document and whether it exceeds the context of 4096 tokens."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return token_counts(docs, model_path()).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
