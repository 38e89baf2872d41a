"""Near-duplicate documents: a Jaccard join on word n-grams.

Texts whose sets of five-word shingles overlap by 0.8 or more are linked.

1. Every text becomes a fingerprint of its shingle set and a MinHash
   signature in bands. Equal sets are one text from here on, however many
   documents hold it.
2. Texts that agree in a band meet at one of them (not in pairs), which gives
   groups that no link can leave.
3. Each group is compared in full on the whole shingle sets. Large groups are
   cut into blocks, and every two blocks meet in one task, which reports
   counts and one root for each text instead of pairs.

A link is missed only where no band agrees; bands are chosen for a recall of
0.999 at the threshold itself, and more above it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.components import components
from classlens.llm.saved import saved
from classlens.llm.words import hashed_words, mix, windows

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.999
MAX_HASHES = 128
BLOCK_TEXTS = 1000  # of a group that are held at once, twice
BLOCK_SHINGLES = 1 << 20  # of those texts together, or one longer text


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows: the most selective that reach ``recall`` at ``threshold`` within ``max_hashes``."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows > max_hashes:
            return best
        best = bands, rows
    return best


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles by row, sorted; a text with fewer words is one shingle, an empty one has none."""
    for first, words, offsets in hashed_words(texts):
        grams, ends = windows(words, offsets, size)
        sets = []
        for i in range(len(offsets) - 1):
            own = grams[ends[i] : ends[i + 1]]
            if not len(own) and offsets[i] < offsets[i + 1]:
                own, _ = windows(words[offsets[i] : offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]]), offsets[i + 1] - offsets[i])
            sets.append(np.unique(own))
        counts = np.array([len(s) for s in sets])
        yield first, np.concatenate([*sets, np.empty(0, np.uint64)]), np.concatenate([[0], np.cumsum(counts)])


def _fingerprints(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One value for each shingle set, whatever its order."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    return mix(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)


def signatures(docs: DataFrame, threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> DataFrame:
    """``doc_id``, ``text_key``, ``bands`` and ``n_shingles`` of each row; key and bands are null for texts without words."""
    bands, rows = choose_bands(threshold, recall)
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, ends in _shingle_sets(batch["text"], SHINGLE_WORDS):
                full = np.flatnonzero(np.diff(ends))
                keys = np.zeros((len(ends) - 1, bands), np.uint64)
                for k in range(bands if len(full) else 0):
                    for factor in factors[k * rows : (k + 1) * rows]:
                        least = np.minimum.reduceat(shingles * factor, ends[:-1][full])
                        keys[full, k] = mix(keys[full, k] ^ least) + np.uint64(k + 1)
                empty = np.diff(ends) == 0
                flat = pa.array(keys.view(np.int64).ravel())
                starts = pa.array(np.arange(len(ends), dtype=np.int32) * bands)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(ends) - 1),
                        pa.array(_fingerprints(shingles, ends), mask=empty),
                        pa.ListArray.from_arrays(starts, flat),
                        pa.array(np.diff(ends)),
                    ],
                    names=["doc_id", "text_key", "bands", "n_shingles"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, text_key long, bands array<long>, n_shingles long")


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows that are equal in ``keys``, run by run, of input sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.column_stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if last is not None and (values[start] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = values[start]
    if held:
        yield pa.Table.from_batches(held)


def compare(sets: list[np.ndarray], blocks: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set to the others, and the first member of what it is linked with.

    With two different ``blocks`` only sets of different blocks are compared:
    those of one block meet in a task of their own.
    """
    n = len(sets)
    counts = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    links, roots = np.zeros(n, np.int64), np.arange(n)
    marked = np.zeros(ids.max() + 1, np.int32)
    across = (blocks != blocks[0]).any()
    for i in np.flatnonzero(blocks == blocks[0]) if across else range(n - 1):
        own = ids[starts[i] : starts[i] + counts[i]]
        marked[own] = 1
        first = 0 if across else i + 1
        common = np.add.reduceat(marked[ids[starts[first] :]], starts[first:] - starts[first])
        marked[own] = 0
        similar = common >= threshold * (counts[i] + counts[first:] - common) - 1e-9
        if across:
            similar &= blocks != blocks[0]
        near = np.flatnonzero(similar) + first
        if len(near):
            links[i] += len(near)
            links[near] += 1
            joined = np.unique(roots[np.append(near, i)])
            roots[np.isin(roots, joined)] = joined[0]
    return links, roots


def _compare_groups(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_runs(batches, ["root", "one", "two"]):
            sets = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
            links, roots = compare(sets, group["block"].to_numpy(), threshold)
            keys = group["text_key"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(links), pa.array(keys[roots])], names=["text_key", "links", "linked_to"]
            )

    return run


def _shingles_of(docs: DataFrame) -> DataFrame:
    """``text_key`` and the packed shingle set of each row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, shingles, ends in _shingle_sets(batch["text"], SHINGLE_WORDS):
                sets = [shingles[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_fingerprints(shingles, ends)), pa.array(sets, pa.binary())], names=["text_key", "shingles"]
                )

    return docs.select("text").mapInArrow(pack, "text_key long, shingles binary")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Returns ``doc_id``, ``class_id`` (the least ``doc_id`` of all documents
    joined by links or equal shingle sets), ``n_links`` (other texts with a
    similarity of ``threshold`` or more) and ``n_copies`` (documents with the
    same shingle set, itself included), one row per row of ``docs``
    (``doc_id``, ``text``). Null texts and texts without words have no links
    and are a class each. Rows without ``doc_id`` have no class.
    """
    signed = saved(signatures(docs, threshold, recall))
    texts = signed.where("text_key is not null and doc_id is not null").groupBy("text_key")
    texts = texts.agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n_copies"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    met = texts.select("text_key", F.explode("bands").alias("band"))
    hubs = met.groupBy("band").agg(F.min("text_key").alias("hub"), F.max("text_key").alias("last")).where("hub <> last")
    hubs = saved(hubs.drop("last"))  # read anew, so that a band shared by very many texts can be split over tasks
    groups = saved(components(met.join(hubs, "band").select("text_key", "hub")))

    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = groups.join(texts.select(F.col("text_key").alias("node"), "n_shingles"), "node").groupBy("root").agg(blocks.alias("blocks"))
    members = groups.join(sizes, "root").select(
        F.col("node").alias("text_key"), "root", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
    )
    wanted = texts.join(members.select("text_key"), "text_key", "left_semi").select(F.col("first_doc").alias("doc_id"))
    shingles = _shingles_of(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")).dropDuplicates(["text_key"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = members.join(shingles, "text_key").select("*", other)
    tiles = tiles.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
    tiles = tiles.select("root", "one", "two", "block", "text_key", "shingles").repartition("root", "one", "two")
    compared = tiles.sortWithinPartitions("root", "one", "two", "text_key").mapInArrow(
        _compare_groups(threshold), "text_key long, links long, linked_to long"
    )
    compared = saved(compared)
    links = compared.groupBy("text_key").agg(F.sum("links").alias("n_links"))
    classes = components(compared.select("text_key", "linked_to")).withColumnRenamed("node", "text_key")

    texts = texts.drop("bands", "n_shingles").join(links, "text_key", "left").join(classes, "text_key", "left")
    texts = texts.withColumn("root", F.coalesce("root", "text_key"))
    firsts = texts.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    texts = texts.join(firsts, "root").select("text_key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return signed.join(texts, "text_key", "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )


def one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> DataFrame:
    """``docs`` with one document of every near-duplicate class, the one with the least ``doc_id``.

    Of rows with one ``doc_id`` one stays; rows without ``doc_id`` all stay.
    """
    firsts = near_duplicates(docs, threshold, recall).where("doc_id = class_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
