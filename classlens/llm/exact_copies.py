"""Exact copies of texts, found with a Bloom filter in two passes.

Most texts of a corpus occur once and need not move. The first pass marks
each text's digest in a Bloom filter that tells places hit once from places
hit again. The second pass asks the filter about each digest: a text with a
place that was hit only once is unique and passes straight through. Only the
others are shuffled, as digests, and grouped exactly, so a false alarm of the
filter costs a little work and never changes a result.

No task holds more than one page of the filter while it is built. The places
that a batch of rows hits travel as sorted offsets, at most eight bytes a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.hot_keys import join_groups
from classlens.llm.near_duplicates import sorted_runs
from classlens.llm.saved import saved

BITS_PER_ROW = 8
PROBES = 2
PAGE_BITS = 1 << 23
FILTER_BYTES = 1 << 26  # of one filter; more rows than it serves are split by digest


def text_digests(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``n_chars`` and the SHA-256 ``digest`` of each text without ASCII white space.

    ``row`` numbers the rows, so that rows equal in all else stay apart.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)).alias("digest"),
    )


def _places(digests: pa.Array, bits: int) -> np.ndarray:
    """Places of each digest in the filter, a column for each probe."""
    start = digests.offset * 32
    words = np.frombuffer(digests.buffers()[2] or b"", np.uint64, len(digests) * 4, start)
    return (words.reshape(-1, 4)[:, 1 : PROBES + 1] % np.uint64(bits)).astype(np.int64)


def _hits(bits: int):
    """The places that each batch hits, by page: once, and more often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _places(batch["digest"], bits)
            places[places[:, 0] == places[:, 1], 1] = -1  # one row hits a place once
            place, times = np.unique(places[places >= 0], return_counts=True)
            pages, starts = np.unique(place // PAGE_BITS, return_index=True)
            spans = list(zip(starts, [*starts[1:], len(place)], strict=True))
            packed = lambda keep: [
                (place[a:b][keep(times[a:b])] % PAGE_BITS).astype(np.uint32).tobytes() for a, b in spans
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(pages, pa.int32()),
                    pa.array(packed(lambda n: n == 1), pa.binary()),
                    pa.array(packed(lambda n: n > 1), pa.binary()),
                ],
                names=["page", "once", "again"],
            )

    return run


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One page of the filter: the places hit more than once by all batches."""
    for part in sorted_runs(batches, ["page"]):
        seen, again = np.zeros(PAGE_BITS, bool), np.zeros(PAGE_BITS, bool)
        for once, more in zip(part["once"], part["again"], strict=True):
            at = np.frombuffer(once.as_py(), np.uint32)
            again[at[seen[at]]] = True
            seen[at] = True
            again[np.frombuffer(more.as_py(), np.uint32)] = True
            seen[np.frombuffer(more.as_py(), np.uint32)] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([part["page"][0].as_py()], pa.int32()), pa.array([np.packbits(again).tobytes()], pa.binary())],
            names=["page", "bits"],
        )


def possible_copies(digests: DataFrame, n_rows: int) -> DataFrame:
    """``digests`` with ``may_repeat``: false only where no other row has the digest."""
    spark = digests.sparkSession
    bits = -(-max(n_rows * BITS_PER_ROW, 1) // PAGE_BITS) * PAGE_BITS
    hits = digests.select("digest").mapInArrow(_hits(bits), "page int, once binary, again binary")
    pages = hits.repartition("page").sortWithinPartitions("page").mapInArrow(_pages, "page int, bits binary")
    table = np.zeros(bits // 8, np.uint8)
    for page in pages.toLocalIterator():
        start = page["page"] * PAGE_BITS // 8
        table[start : start + PAGE_BITS // 8] = np.frombuffer(page["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(table)

    def ask(digest: pa.Array) -> pa.Array:
        places = _places(digest, bits)
        hit = shared.value[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1
        return pa.array(hit.all(axis=1))

    return digests.withColumn("may_repeat", F.arrow_udf(ask, "boolean")("digest"))


def exact_copies(docs: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """The group of equal texts that each document belongs to, one row per row of ``docs``.

    Texts are equal if they are identical without ASCII white space; null
    counts as empty, and all empty texts are equal. Returns ``doc_id``,
    ``keep_id`` (of the document that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space). The text with most
    characters stays, then the least ``doc_id`` (null last); of rows equal in
    both, one. Other columns of ``docs`` are ignored.

    A filter takes ``filter_bytes`` of memory at most. A larger corpus is
    divided by digest, and each division has its own filter.
    """
    spark, digests = docs.sparkSession, saved(text_digests(docs))
    total = digests.count()
    divisions = -(-total * BITS_PER_ROW // (8 * filter_bytes))
    if divisions > 1:
        division = F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(divisions))
        digests = saved(digests.withColumn("division", division.cast("int")), "division")
        parts = [digests.where(F.col("division") == i).drop("division") for i in range(divisions)]
    else:
        parts = [digests]
    asked = saved(reduce(DataFrame.unionByName, [possible_copies(p, -(-total // len(parts))) for p in parts]))

    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    repeated = asked.where("may_repeat").drop("may_repeat")
    groups = repeated.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("first"))
    groups = saved(groups.select("digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row")))
    unique = asked.where("not may_repeat").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    found = join_groups(repeated, groups, "digest", "group_size", total)
    found = found.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
    return unique.unionByName(found).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of exact copies of every document, and which one stays."""
    return exact_copies(spark.read.parquet(f"{base}/documents.parquet"))
