"""Short codes for vectors: the nearest codebook entry of each quarter.

Components become whole numbers, so every result is exact and the same on any
cluster. A quarter's codebook is improved in rounds: all quarters move to
their nearest entry, then each entry becomes the mean of its quarters.

Most distances are never computed. The quarters of a few thousand vectors at
a time are ordered along a Hilbert curve and cut into flat blocks of similar
ones, each stored once with its bounding box and its sum. In every round the
distances between a block's box and the entries leave a short list that is
sure to hold the nearest entry of all its quarters; only those are compared.
Spark adds up the sums of all blocks, and only codebooks reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.hot_keys import join_groups
from classlens.llm.saved import saved

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 25  # of a scaled component, so that squared distances fit 64 bits
BLOCK = 64
CHUNK_VALUES = 1 << 20  # components that are ordered at once
CURVE_BITS = 64


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point on a Hilbert curve through the widest dimensions.

    Follows Skilling's transposed form ("Programming the Hilbert curve", 2004)
    for all points at once.
    """
    low, spread = points.min(axis=0), np.ptp(points, axis=0)
    widest = np.argsort(-spread, kind="stable")[:16]
    bits = CURVE_BITS // max(len(widest), 4)
    cells = (points[:, widest] - low[widest]) * ((1 << bits) - 1) // np.maximum(spread[widest], 1)
    axes = list(cells.T.astype(np.uint64))
    for level in range(bits - 1, 0, -1):
        below = np.uint64((1 << level) - 1)
        for i, axis in enumerate(axes):
            turned = (axis >> np.uint64(level) & np.uint64(1)).astype(bool)
            swap = np.where(turned, np.uint64(0), (axes[0] ^ axis) & below)
            axes[i] = axis ^ swap
            axes[0] = axes[0] ^ np.where(turned, below, swap)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(points), np.uint64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> np.uint64(level) & np.uint64(1), np.uint64((1 << level) - 1), np.uint64(0))
    keys = np.zeros(len(points), np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << np.uint64(1) | (axis ^ flips) >> np.uint64(level) & np.uint64(1)
    return keys


def _whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled components, a row for each vector, short vectors filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(float)
    table = np.zeros((len(vectors), width), np.int32)
    table[np.arange(width) < sizes[:, None]] = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST)
    return table


def _blocks(width: int):
    """Chunks of vectors; each quarter is ordered and cut into blocks of its own."""
    rows = max(BLOCK, CHUNK_VALUES // max(width, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                chunk = batch.slice(first, rows)
                table = _whole_numbers(chunk["embedding"], width)
                columns = {name: [] for name in ("places", "members", "low", "high", "sums")}
                for part in np.split(table, PARTS, axis=1):
                    order = np.argsort(hilbert_keys(part), kind="stable") if width else np.arange(len(part))
                    members, starts = part[order], np.arange(0, len(part), BLOCK)
                    columns["places"].append(order.astype(np.int32).tobytes())
                    columns["members"].append(members.tobytes())
                    columns["low"].append(np.minimum.reduceat(members, starts).tobytes())
                    columns["high"].append(np.maximum.reduceat(members, starts).tobytes())
                    columns["sums"].append(np.add.reduceat(members, starts, dtype=np.int64).tobytes())
                whole = pa.array([0, chunk.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.ListArray.from_arrays(whole, chunk[c]) for c in ("vec_id", "label")),
                        *(pa.array([values], pa.list_(pa.binary())) for values in columns.values()),
                    ],
                    names=["vec_id", "label", *columns],
                )

    return run


def _shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """By block and entry: may the entry be the nearest of one of the block's members?"""
    least = np.zeros((len(low), len(entries)), np.int64)
    most = np.zeros_like(least)
    for d in range(entries.shape[1]):
        under, over = low[:, d, None] - entries[:, d], entries[:, d] - high[:, d, None]
        least += np.maximum(np.maximum(under, over), 0) ** 2
        most += np.minimum(under, over) ** 2  # the farther side of the box
    return least <= most.min(axis=1, keepdims=True)


class Quarter:
    """The blocks of one quarter of a chunk of vectors."""

    def __init__(self, row: dict, part: int, width: int):
        read = lambda name, kind: np.frombuffer(row[name][part].as_py(), kind)
        self.places = read("places", np.int32)
        shaped = lambda name, kind, n: read(name, kind).reshape(n, width // PARTS).astype(np.int64)
        n_blocks = -(-len(self.places) // BLOCK)
        self.members = shaped("members", np.int32, len(self.places))
        self.low, self.high = shaped("low", np.int32, n_blocks), shaped("high", np.int32, n_blocks)
        self.sums = shaped("sums", np.int64, n_blocks)

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each member, ties to the first, and the blocks that share one."""
        codes, single = np.empty(len(self.members), np.int64), np.zeros(len(self.low), bool)
        # Floating point is exact for whole numbers of up to 53 bits, and faster.
        largest = max(np.abs(self.members).max(initial=0), np.abs(entries).max(initial=0))
        kind = np.float64 if 4 * entries.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
        members, twice = self.members.astype(kind), 2 * entries.T.astype(kind)
        lengths = (entries**2).sum(axis=1).astype(kind)
        for b, listed in enumerate(_shortlists(self.low, self.high, entries)):
            own, short = slice(b * BLOCK, (b + 1) * BLOCK), np.flatnonzero(listed)
            single[b] = len(short) == 1
            codes[own] = short[0] if single[b] else short[(lengths[short] - members[own] @ twice[:, short]).argmin(axis=1)]
        return codes, single

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """By entry, the sum of the members nearest to it, and their number last."""
        codes, single = self.nearest(entries)
        totals = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        np.add.at(totals[:, :-1], codes[::BLOCK][single], self.sums[single])
        others = ~np.repeat(single, BLOCK)[: len(codes)]
        for d, values in enumerate(self.members[others].T):
            totals[:, d] += np.bincount(codes[others], values, len(entries)).astype(np.int64)
        totals[:, -1] = np.bincount(codes, minlength=len(entries))
        return totals


def _quarters(batch: pa.RecordBatch, width: int) -> Iterator[tuple[dict, list[Quarter]]]:
    for i in range(batch.num_rows):
        row = {name: batch[name][i] for name in batch.schema.names}
        yield row, [Quarter(row, part, width) for part in range(PARTS)]


def _means(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's mean over the quarters nearest to it, rounded down; unused entries stay."""
    width = books.shape[2] * PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), np.int64)
        for batch in batches:
            for _, quarters in _quarters(batch, width):
                totals += [quarter.totals(book) for quarter, book in zip(quarters, books, strict=True)]
        flat = totals.ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], names=["place", "total"])

    sums = blocks.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), np.int64)
    totals.ravel()[sums["place"].to_numpy()] = sums["total"].to_numpy()
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def _codes(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    width = books.shape[2] * PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, quarters in _quarters(batch, width):
                codes = np.empty((len(quarters[0].places), PARTS), np.uint8)
                errors = np.zeros(len(codes), np.int64)
                for part, (quarter, book) in enumerate(zip(quarters, books, strict=True)):
                    nearest, _ = quarter.nearest(book)
                    codes[quarter.places, part] = nearest
                    errors[quarter.places] += ((quarter.members - book[nearest]) ** 2).sum(axis=1)
                digits = codes.tobytes().hex()
                size = 2 * PARTS
                texts = pa.array([digits[i : i + size] for i in range(0, len(digits), size)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [row["vec_id"].values, row["label"].values, texts, pa.array(errors)],
                    names=["vec_id", "label", "code", "error"],
                )

    kinds = {c: blocks.schema[c].dataType.elementType.simpleString() for c in ("vec_id", "label")}
    return blocks.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Vectors that are null or hold null or non-finite components are
    left out. A component counts as the whole number below 1024 times its
    value, within 2**25 either way. Vectors shorter than the longest, or than
    a multiple of four, are filled up with zeros.

    Codebooks start as the quarters of the 256 vectors of least ``vec_id``
    (null last, ties by components), or of all if there are fewer. The codes have
    ``vec_id``, ``label``, ``code`` (two hex digits a quarter) and ``error``
    (squared distance to the entries); the codebooks are an array by quarter,
    entry and component.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    vectors = vectors.select("vec_id", "embedding", "label").where(finite)
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-width // PARTS) * PARTS
    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    parts = ", ".join(f"{c} array<binary>" for c in ("places", "members", "low", "high", "sums"))
    schema = f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, {parts}"
    blocks = saved(vectors.mapInArrow(_blocks(width), schema))

    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").toArrow()
    first = _whole_numbers(first["embedding"].combine_chunks(), width).astype(np.int64)
    books = np.stack(np.split(first, PARTS, axis=1))
    for _ in range(rounds if len(first) else 0):
        books = _means(blocks, books)
    return _codes(blocks, books), books


def codes_with_label_errors(vectors: DataFrame) -> DataFrame:
    """``compress`` with the error of all vectors of a label together, and a digest of the codebooks.

    Labels whose vectors fit their codes badly may need codebooks of their
    own. Null labels count as one label.
    """
    codes, books = compress(vectors)
    named = F.when(F.col("label").isNull(), "").otherwise(F.concat(F.lit("="), F.col("label").cast("string")))
    codes = saved(codes.withColumn("label_key", named))
    labels = codes.groupBy("label_key").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n_vectors"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_groups(codes, saved(labels), "label_key", "n_vectors", codes.count()).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """The code of every embedding, with its error and its label's."""
    return codes_with_label_errors(spark.read.parquet(f"{base}/embeddings.parquet"))
