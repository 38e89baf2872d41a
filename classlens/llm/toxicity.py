"""Toxicity by compression distance.

Text compresses better with a dictionary that holds its typical pieces. Two
zstandard dictionaries are trained, one on toxic and one on ordinary text;
each window of a document is compressed with both, and how much shorter the
toxic dictionary makes it says how toxic the window is. A calibrated logistic
curve turns a document's window savings into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_BYTES = 200
TRAIN_DOCUMENTS = 2_000  # labelled documents of each kind that are learned from, at most
TRAIN_WINDOWS = 20_000  # windows of each kind that come to the driver, at most
DICTIONARY_BYTES = 4_096
NOISE_BYTES = 1
MIN_SHARE = 0.005  # of the windows, that a dictionary's piece must occur in
PIECE_BYTES = range(5, 14)  # a word's start with the space before it


def windows(text: bytes) -> Iterator[bytes]:
    """The whole text in pieces of about ``WINDOW_BYTES``, cut at spaces where there are any."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + WINDOW_BYTES, start + 2 * WINDOW_BYTES)
        end = end if end > 0 else start + 2 * WINDOW_BYTES
        yield b" " + text[start:end]
        start = end


def _pieces(window: bytes) -> set[bytes]:
    words = {b" " + word for word in window.split()}
    return {word[:n] for word in words for n in PIECE_BYTES if n <= len(word)} | {w + b" " for w in words if len(w) > 4}


def train_dictionary(samples: list[bytes], others: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """Dictionary of the pieces that recur in ``samples`` far more than in ``others``.

    Pieces as common on both sides would shorten both kinds of text alike,
    so they are left out. The most useful ones come last, where zstandard
    refers to them most cheaply.
    """
    here, there = Counter(), Counter()
    for counts, texts in ((here, samples), (there, others)):
        for text in texts:
            counts.update(_pieces(text))
    scale = (len(samples) + 1) / (len(others) + 1)
    least = max(3, MIN_SHARE * len(samples))
    useful = {p: n for p, n in here.items() if n >= least and n > 4 * scale * (there[p] + 1)}
    chosen: list[bytes] = []
    room = size
    for piece in sorted(useful, key=lambda p: (-useful[p] * (len(p) - 3), p)):
        if room >= len(piece) and not any(piece in c or c in piece for c in chosen):
            chosen.append(piece)
            room -= len(piece)
    return b"".join(reversed(chosen))


@dataclass(frozen=True)
class Model:
    """Both dictionaries and the logistic curve over a document's savings."""

    toxic: bytes = b""
    ordinary: bytes = b""
    weights: tuple[float, ...] = (-3.0, 0.0, 0.0, 0.0)

    def score(self, savings: np.ndarray) -> np.ndarray:
        x = np.clip(self.weights[0] + savings @ np.asarray(self.weights[1:]), -30, 30)
        return 1 / (1 + np.exp(-x))


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # The thorough parser: a hasty one loses more bytes on short windows than a dictionary saves.
    settings = zstandard.ZstdCompressionParameters.from_level(
        19, window_log=12, hash_log=10, chain_log=10, min_match=3, write_content_size=0, write_checksum=0, write_dict_id=0
    )
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(compression_params=settings)
    held = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=held)


def window_savings(text: bytes, model: Model) -> tuple[float, float, float]:
    """Bytes the toxic dictionary saves over the ordinary one: most in a window, in all and on average.

    A byte in a window is chance and counts only for the most.
    """
    toxic, ordinary = _compressor(model.toxic).compress, _compressor(model.ordinary).compress
    saved = [len(ordinary(w)) - len(toxic(w)) for w in windows(text)]
    if not saved:
        return 0.0, 0.0, 0.0
    clear = sum(max(s - NOISE_BYTES, 0) for s in saved)
    return float(max(saved)), float(np.sqrt(clear)), clear / len(saved)


def _savings(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``savings`` (see ``window_savings``) and ``score`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            rows = np.array([window_savings(text.as_py() or b"", model) for text in texts], float).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(list(rows), pa.list_(pa.float64())), pa.array(model.score(rows))],
                names=["doc_id", "savings", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, savings array<double>, score double")


def _labelled(docs: DataFrame, labels: DataFrame, usable: Column, part: int) -> DataFrame:
    """At most ``TRAIN_DOCUMENTS`` labelled documents of each kind, in hash order.

    ``part`` 0 trains the dictionaries and 1 the curve, on different
    documents. Only the bounded list of ids is broadcast.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.where(usable & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == part))
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(TRAIN_DOCUMENTS) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, lightly held towards zero."""
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9)
    x = np.column_stack([np.ones(len(x)), x / scale])
    hold = np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (y - p) - hold @ w)
    return (float(w[0]), *(w[1:] / scale).tolist())


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> Model:
    """Train on labelled documents (``labels``: ``doc_id``, ``toxic`` 0/1).

    ``usable`` is a condition on ``doc_id`` that training rows must meet.
    Without labels of both kinds every document scores alike, below 0.5.
    """
    usable = F.lit(True) if usable is None else usable

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                pieces = list(windows(text.as_py() or b""))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([toxic] * len(pieces), pa.int32()), pa.array(pieces, pa.binary())], names=["toxic", "window"]
                )

    sample = _labelled(docs, labels, usable, 0).select(F.col("toxic").cast("int"), "text")
    cuts = sample.mapInArrow(cut, "toxic int, window binary")
    kinds = []
    for kind in (0, 1):
        rows = cuts.where(F.col("toxic") == kind).distinct().orderBy(F.xxhash64("window"), "window").limit(TRAIN_WINDOWS)
        kinds.append([bytes(r["window"]) for r in rows.collect()])
    ordinary, toxic = kinds
    if not ordinary or not toxic:
        return Model()
    model = Model(train_dictionary(toxic, ordinary), train_dictionary(ordinary, toxic))
    sample = _labelled(docs, labels, usable, 1)
    scored = _savings(sample, model).join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id")
    rows = scored.orderBy("doc_id").select("savings", "toxic").collect()
    y = np.array([r["toxic"] for r in rows], float)
    if len(set(y)) < 2:
        return Model()
    return Model(model.toxic, model.ordinary, _fit_curve(np.array([r["savings"] for r in rows]), y))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every whole text.

    Null and empty texts score as a text without savings. One row per row of ``docs``.
    """
    return _savings(docs, model).select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids (``held_out``) is never learned from."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score(docs, fit(docs, labels, ~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
