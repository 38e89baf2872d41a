"""Katz backoff scores of whole texts under a bigram model of the same corpus.

Counts are discounted by Good-Turing estimates, and the mass that this frees
in each context goes to the words never seen there, in proportion to their
own probability, so that every context sums to one exactly.

Documents are packed into blocks of word codes. Words, pairs and contexts are
counted in tables partitioned by key, to which each block sends its distinct
keys once and from which it gets their sums back (see ``keyed_sums``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.keyed_sums import MESSAGE, TALLIED, answer, joined, messages, partition_bits, tallies_of, with_replies
from classlens.llm.saved import saved
from classlens.llm.words import hashed_words, mix

BLOCK_TOKENS = 1_000_000
DISCOUNTED = TALLIED - 1  # counts up to this one are discounted
END = np.uint64(0x454E44)  # closes every text and stands before its first word


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens, sizes, ids, learn = [], [], [], []

    def block() -> pa.RecordBatch:
        words, codes = np.unique(np.concatenate(tokens), return_inverse=True)
        columns = {
            "block": pa.array([uuid.uuid4().int >> 65], pa.int64()),
            "doc_ids": pa.ListArray.from_arrays([0, sum(map(len, ids))], pa.concat_arrays(ids)),
            "learn": pa.array([np.concatenate(learn).tobytes()], pa.binary()),
            "sizes": pa.array([np.concatenate(sizes).astype(np.int64).tobytes()], pa.binary()),
            "words": pa.array([words.tobytes()], pa.binary()),
            "codes": pa.array([codes.astype(np.uint32).tobytes()], pa.binary()),
        }
        for held in (tokens, sizes, ids, learn):
            held.clear()
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for first, words, offsets in hashed_words(batch["text"], lower=True):
            n = len(offsets) - 1
            tokens.append(np.insert(words, offsets[1:], END))
            sizes.append(np.diff(offsets) + 1)
            ids.append(batch["doc_id"].slice(first, n))
            learn.append(batch["learn"].slice(first, n).to_numpy(zero_copy_only=False).astype(bool))
            if sum(map(len, tokens)) >= BLOCK_TOKENS:
                yield block()
    if tokens:
        yield block()


class Block:
    """One block's documents and the answers it has so far."""

    def __init__(self, row: dict):
        self.id = row["block"]
        self.learn = np.frombuffer(row["learn"], bool)
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        self.words = np.frombuffer(row["words"], np.uint64)
        self.codes = np.frombuffer(row["codes"], np.uint32).astype(np.int64)
        self.learned = np.repeat(self.learn, self.sizes)
        self.word_counts = joined(row.get("word_replies"), np.uint64)
        self.pair_counts = joined(row.get("pair_replies"), np.uint64)
        self.masses = joined(row.get("mass_replies"), np.float32).reshape(-1, 2)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs by key: keys, both words' codes, and each token's pair."""
        before = np.concatenate([[np.searchsorted(self.words, END)], self.codes[:-1]])
        distinct, pair = np.unique(before << 32 | self.codes, return_inverse=True)
        left, right = distinct >> 32, distinct & 0xFFFFFFFF
        keys = mix(mix(self.words[left]) + self.words[right])
        order = np.argsort(keys)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return keys[order], left[order], right[order], place[pair]


def _ask(blocks: DataFrame, ask: Callable[[Block], tuple[np.ndarray, np.ndarray]], bits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0])
                yield messages(block.id, *ask(block), bits)

    return blocks.mapInArrow(run, MESSAGE)


def discounts(by_count: list[int]) -> np.ndarray:
    """What remains of each count: entry r of ``DISCOUNTED + 2``, the last for all larger ones.

    ``by_count[r - 1]`` is how many events were seen r times. Where a corpus
    is too small for the Good-Turing estimate to fall between 0 and 1, half a
    count is taken off instead.
    """
    keep = np.ones(DISCOUNTED + 2)
    n = [0, *by_count]
    spare = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        value = ((r + 1) * n[r + 1] / (r * n[r]) - spare) / (1 - spare) if n[r] and spare < 1 else 0.0
        keep[r] = value if 0 < value < 1 else 1 - 0.5 / r
    return keep


class Katz:
    """Discounts and totals; small enough to travel with every task."""

    def __init__(self, words: list[int], pairs: list[int]):
        self.total, self.distinct = words[-1], words[-2]
        self.keep_word, self.keep_pair = discounts(words[:-2]), discounts(pairs[:-2])
        r = np.arange(1, DISCOUNTED + 1)
        freed = float(((1 - self.keep_word[1:-1]) * r * np.array(words[:DISCOUNTED])).sum())
        self.scale = 1.0 if freed else self.total / (self.total + 1)  # nothing freed: as if one more word had been seen
        self.unknown = freed / self.total if freed else 1 / (self.total + 1)

    def word(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by count; words never seen share one event."""
        kept = self.keep_word[np.minimum(counts, DISCOUNTED + 1)] * counts / max(self.total, 1) * self.scale
        return np.where(counts > 0, kept, self.unknown)

    def freed_masses(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """By context: the mass its seen pairs free, and what their words would take of it."""
        _, left, right, _ = block.pairs()
        count, speaks = (block.pair_counts >> np.uint64(1)).astype(np.int64), block.pair_counts & np.uint64(1) == 1
        use = speaks & (count > 0)
        left, right, count = left[use], right[use], count[use]
        words = (block.word_counts >> np.uint64(1)).astype(np.int64)
        freed = (1 - self.keep_pair[np.minimum(count, DISCOUNTED + 1)]) * count / words[left]
        n = len(block.words)
        sums = [np.bincount(left, freed, n), np.bincount(left, self.word(words[right]), n)]
        return block.words, np.column_stack(sums).astype(np.float32)

    def log_scores(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By token: the model's log10 probability, the add-one estimate, and whether the word is known."""
        _, left, right, pair = block.pairs()
        count = (block.pair_counts >> np.uint64(1)).astype(np.int64)
        words = (block.word_counts >> np.uint64(1)).astype(np.int64)
        context, free, taken = words[left], block.masses[left, 0].astype(float), block.masses[left, 1].astype(float)
        nothing_freed = (context > 0) & (free < 1e-12)
        scale = np.where(nothing_freed, context / (context + 1), 1)
        free = np.where(nothing_freed, 1 / (context + 1), free)
        seen = self.keep_pair[np.minimum(count, DISCOUNTED + 1)] * count / np.maximum(context, 1) * scale
        backed_off = self.word(words[right]) * np.where(context > 0, free / np.maximum(1 - taken, 1e-6), 1)
        model = np.log10(np.where(count > 0, seen, backed_off))
        base = np.log10((words + 1) / (self.total + self.distinct + 1))
        return model[pair], base[block.codes], words[block.codes] > 0


def katz_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text with a model learned from the rows where ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (add-one word probabilities) and
    ``score`` (the backoff model), both sums of log10. A-Z count as a-z. A
    null text is empty: it has its end only. With nothing to learn from,
    every token is unknown. One row per row of ``docs``.
    """
    bits = partition_bits(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = saved(
        rows.mapInArrow(
            _pack_blocks,
            f"block long, doc_ids array<{kind}>, learn binary, sizes binary, words binary, codes binary",
        )
    )

    def own_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
        return block.words, np.bincount(block.codes[block.learned], minlength=len(block.words)).astype(np.uint32)

    def own_pairs(block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys, _, _, pair = block.pairs()
        return keys, np.bincount(pair[block.learned], minlength=len(keys)).astype(np.uint32)

    texts = blocks.drop("doc_ids")
    words = answer(_ask(texts, own_words, bits), counts=True)
    pairs = answer(_ask(texts, own_pairs, bits), counts=True)
    model = Katz(tallies_of(words), tallies_of(pairs))
    informed = with_replies(with_replies(texts, words, "word_replies"), pairs, "pair_replies")
    masses = answer(_ask(informed, model.freed_masses, bits), counts=False)
    informed = with_replies(with_replies(with_replies(blocks, words, "word_replies"), pairs, "pair_replies"), masses, "mass_replies")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.drop_columns(["doc_ids"]).slice(i, 1).to_pylist()[0])
                starts = np.cumsum(block.sizes) - block.sizes
                tokens, base, known = (np.add.reduceat(x, starts) for x in map(np.float64, model.log_scores(block)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_ids"].slice(i, 1).flatten(),
                        pa.array(block.sizes),
                        pa.array(known.astype(np.int64)),
                        pa.array(np.full(len(starts), model.total, np.int64)),
                        pa.array(base),
                        pa.array(tokens),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return informed.mapInArrow(score, schema)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document; a seventh of the ids (``held_out``) is not learned from."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return katz_scores(docs, ~held_out).withColumn("held_out", held_out)
