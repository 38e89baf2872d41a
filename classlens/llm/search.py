"""Exact BM25 top-k search over an inverted index in shards.

A shard holds the postings of some thousand documents. Most of what two texts
share are the few words that most texts have, so these are kept as a matrix,
and one product scores them for many queries and all documents of a shard.
Postings add the rarer words. Such sums are slightly rounded; documents that
could still be among a query's best, given the k-th score found so far in this
shard or those before, are then scored exactly. Shards use the word statistics
of the whole corpus, so their results merge exactly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlens.llm.keyed_sums import MESSAGE, answer, joined, messages, partition_bits, with_replies
from classlens.llm.saved import saved
from classlens.llm.words import hashed_words, rows_of
from classlens.session import configure

K1, B = 1.2, 0.75
SHARD_WORDS = 2_000_000  # words in a shard's documents
FREQUENT = 512  # words of a shard that are scored by a matrix product
CELLS = 1 << 22  # of a matrix, at most
ROUNDED = 1e-4  # more than sums of single precision can be off, as a share
QUERY_WORDS = 500_000  # words in queries that are answered together
ASKED_TOGETHER = 8  # blocks of queries that visit a shard while it is in memory
LANES = 32  # parts of the shards; a query gets its best documents from each
TOP_K = 10


def _postings(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each row: the words, their rows and how often they occur, by row."""
    rows = rows_of(offsets)
    order = np.lexsort((words, rows))
    words, rows = words[order], rows[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    return words[at], rows[at], np.diff(np.append(at, len(words)))


def _pack(limit: int):
    """Pack documents into blocks of about ``limit`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, rows, counts, sizes = [], [], [], [], []

        def block() -> pa.RecordBatch:
            term, row, count = map(np.concatenate, (terms, rows, counts))
            order = np.lexsort((row, term))
            arrays = {"terms": term[order], "rows": row[order].astype(np.uint32), "counts": count[order].astype(np.uint32), "sizes": np.concatenate(sizes)}
            packed = {k: pa.array([v.tobytes()], pa.binary()) for k, v in arrays.items()}
            packed["doc_ids"] = pa.ListArray.from_arrays([0, sum(map(len, ids))], pa.concat_arrays(ids))
            packed["words"] = pa.array([int(arrays["sizes"].sum())], pa.int64())
            packed["block"] = pa.array([uuid.uuid4().int >> 65], pa.int64())
            for held in (ids, terms, rows, counts, sizes):
                held.clear()
            return pa.RecordBatch.from_pydict(packed)

        for batch in batches:
            for first, words, offsets in hashed_words(batch["text"], lower=True):
                term, row, count = _postings(words, offsets)
                terms.append(term)
                rows.append(row + sum(map(len, ids)))
                counts.append(count)
                sizes.append(np.diff(offsets))
                ids.append(batch["doc_id"].slice(first, len(offsets) - 1))
                if sum(int(s.sum()) for s in sizes) >= limit:
                    yield block()
        if ids:
            yield block()

    return run


def _blocks(docs: DataFrame, limit: int) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"terms binary, rows binary, counts binary, sizes binary, doc_ids array<{kind}>, words long, block long"
    return saved(docs.select("doc_id", "text").mapInArrow(_pack(limit), schema))


def _document_counts(blocks: DataFrame, counted: bool, bits: int) -> DataFrame:
    """Each distinct term of a block with its number of documents (0 where only asking)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, terms in zip(batch["block"].to_pylist(), batch["terms"], strict=True):
                distinct, n = np.unique(np.frombuffer(terms.as_py(), np.uint64), return_counts=True)
                yield messages(block, distinct, (n * counted).astype(np.uint32), bits)

    return blocks.select("block", "terms").mapInArrow(run, MESSAGE)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Shard:
    """Weighted postings of one shard, by term and by document, and the matrix of its frequent terms."""

    def __init__(self, row: dict, mean_size: float):
        terms, self.rows = np.frombuffer(row["terms"].as_py(), np.uint64), np.frombuffer(row["rows"].as_py(), np.uint32).astype(np.int64)
        counts, sizes = np.frombuffer(row["counts"].as_py(), np.uint32), np.frombuffer(row["sizes"].as_py(), np.int64)
        self.ids = pa.concat_arrays([row["doc_ids"].values])  # a copy, so that the batch is let go
        self.ranks = np.empty(len(self.ids), np.int64)  # these decide between equal scores
        self.ranks[pc.array_sort_indices(self.ids).to_numpy()] = np.arange(len(self.ids))
        self.n = len(sizes)
        self.weights = counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes / mean_size)[self.rows])
        new = np.ones(len(terms), bool)
        new[1:] = terms[1:] != terms[:-1]
        self.starts = np.append(np.flatnonzero(new), len(terms))  # postings of each term
        self.terms, held = terms[self.starts[:-1]], np.diff(self.starts)

        size = min(FREQUENT, CELLS // max(self.n, 1), len(held))
        frequent = np.argpartition(-held, size - 1)[:size] if size else np.empty(0, np.int64)
        self.columns = np.full(len(held), -1)  # of the matrix, for each term
        self.columns[frequent] = np.arange(size)
        self.matrix = np.zeros((size, self.n), np.float32)
        postings = _ranges(self.starts[frequent], self.starts[frequent + 1])
        self.matrix[np.repeat(np.arange(size), held[frequent]), self.rows[postings]] = self.weights[postings]

        order = np.argsort(self.rows.astype(np.uint16) if self.n <= 1 << 16 else self.rows, kind="stable")
        self.row_terms, self.row_weights = np.repeat(np.arange(len(held)), held)[order], self.weights[order]
        self.row_starts = np.append(0, np.cumsum(np.bincount(self.rows, minlength=self.n)))
        self.asked = np.zeros(len(held))  # the current query's weight of each term

    def add_rare(self, scores: np.ndarray, terms: np.ndarray, idf: np.ndarray) -> None:
        """Add to each document's score what its postings of ``terms`` are worth."""
        starts, ends = self.starts[terms], self.starts[terms + 1]
        postings = _ranges(starts, ends)
        scores += np.bincount(self.rows[postings], np.repeat(idf, ends - starts) * self.weights[postings], self.n)

    def exact(self, rows: np.ndarray, terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
        """Scores of some documents, summed in full precision and in the order of terms."""
        starts, ends = self.row_starts[rows], self.row_starts[rows + 1]
        postings = _ranges(starts, ends)
        self.asked[terms] = idf
        worth = self.asked[self.row_terms[postings]] * self.row_weights[postings]
        self.asked[terms] = 0
        return np.bincount(np.repeat(np.arange(len(rows)), ends - starts), worth, len(rows))

    def best(self, rounded: np.ndarray, terms: np.ndarray, idf: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the best ``k`` documents that score ``least`` or more."""
        found = np.flatnonzero((rounded > 0) & (rounded >= least * (1 - ROUNDED)))
        if len(found) > k:  # an equal score may still win the tie
            near = rounded[found]
            found = found[near >= np.partition(near, -k)[-k] * (1 - ROUNDED)]
        if not len(found):
            return found, np.empty(0)
        scores = self.exact(found, terms, idf)
        order = np.lexsort((self.ranks[found], -scores))[:k]
        order = order[scores[order] >= least]
        return found[order], scores[order]


class Queries:
    """A block of queries and the best documents of the shards they have visited."""

    def __init__(self, row: dict, total: int, k: int):
        terms, rows = np.frombuffer(row["asked_terms"].as_py(), np.uint64), np.frombuffer(row["asked_rows"].as_py(), np.uint32)
        self.ids, self.k = pa.concat_arrays([row["query_ids"].values]), k
        self.terms, term = np.unique(terms, return_inverse=True)
        n = (joined(row["replies"].as_py(), np.uint64) >> np.uint64(1)).astype(float)
        self.idf = np.log(1 + (total - n + 0.5) / (n + 0.5))
        self.words = term[np.argsort(rows, kind="stable")]  # the terms of each query, in order
        self.ends = np.append(0, np.cumsum(np.bincount(rows, minlength=len(self.ids))))
        self.least = np.zeros(len(self.ids))  # scores that a further document has to reach
        self.best = None

    def search(self, shard: Shard) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the rows and scores of its best documents in a shard."""
        places = np.searchsorted(shard.terms, self.terms)
        known = np.append(shard.terms, np.uint64(0))[places] == self.terms
        known &= places < len(shard.terms)
        step = max(1, CELLS // max(shard.n, FREQUENT))
        for first in range(0, len(self.ids), step):
            ends = self.ends[first : first + step + 1]
            words = self.words[ends[0] : ends[-1]]
            held = known[words]
            query = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[held]
            terms, idf = places[words[held]], self.idf[words[held]]
            column = shard.columns[terms]
            frequent, rare = column >= 0, column < 0
            asked = np.zeros((len(ends) - 1, len(shard.matrix)), np.float32)
            asked[query[frequent], column[frequent]] = idf[frequent]
            scores = asked @ shard.matrix
            cuts = np.searchsorted(query, np.arange(len(ends))).tolist()
            for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                some = rare[a:b]
                shard.add_rare(scores[i], terms[a:b][some], idf[a:b][some])
                yield shard.best(scores[i], terms[a:b], idf[a:b], self.k, self.least[first + i])

    def visit(self, shard: Shard) -> None:
        rows, scores = zip(*self.search(shard), strict=True)
        query = np.repeat(np.arange(len(rows)), [len(found) for found in rows])
        new = pa.table({"query": query, "doc_id": shard.ids.take(pa.array(np.concatenate(rows))), "score": np.concatenate(scores)})
        both = new if self.best is None else pa.concat_tables([self.best, new])
        both = both.take(pc.sort_indices(both, [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
        query, scores = both["query"].to_numpy(), both["score"].to_numpy()
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[place == self.k - 1]] = scores[place == self.k - 1]
        self.best = both.filter(pa.array(place < self.k)).combine_chunks()

    def found(self) -> Iterator[pa.RecordBatch]:
        for batch in self.best.to_batches():
            yield pa.RecordBatch.from_arrays([self.ids.take(batch["query"]), batch["doc_id"], batch["score"]], names=["query_id", "doc_id", "score"])


def top_documents(docs: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best documents for every query by BM25, over all of ``docs``.

    Both have ``doc_id`` and ``text``; a query's distinct words count once,
    A-Z as a-z. Returns ``query_id``, ``rank`` from 1, ``doc_id`` and
    ``score``. Only documents that share a word with the query are found, so
    null and empty texts neither find nor are found. Equal scores rank by
    ``doc_id``. Repeated rows are found each; other columns are ignored.
    """
    bits = partition_bits(docs.sparkSession)
    # Each block of queries visits every shard, so there should be few of them.
    shards, asked = _blocks(docs, SHARD_WORDS), _blocks(queries.select("doc_id", "text").hint("rebalance"), QUERY_WORDS)
    counts = answer(_document_counts(shards, True, bits).union(_document_counts(asked, False, bits)), counts=True)
    n_docs, words = shards.agg(F.sum(F.size("doc_ids")), F.sum("words")).first()
    informed = saved(with_replies(asked, counts, "replies").select("block", "terms", "rows", "doc_ids", "replies"))
    informed = informed.toDF("asking", "asked_terms", "asked_rows", "query_ids", "replies")
    informed = informed.coalesce(-(-informed.count() // ASKED_TOGETHER) or 1)
    # Both sides are read from files for each pair of their partitions, so no copies are shuffled.
    visits = shards.drop("words").coalesce(LANES).crossJoin(informed)
    mean_size, total = (words or 0) / max(n_docs or 0, 1) or 1.0, n_docs or 0
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, asking = None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                if row["block"].as_py() != block:
                    block, shard = row["block"].as_py(), Shard(row, mean_size)
                name = row["asking"].as_py()
                if name not in asking:
                    asking[name] = Queries(row, total, k)
                asking[name].visit(shard)
        for queries in asking.values():
            yield from queries.found()

    best = visits.mapInArrow(search, f"query_id {kind}, doc_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents most like each document whose id is a multiple of 100."""
    configure(spark)  # a batch for Python workers holds one shard, not all of a task
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return top_documents(docs, docs.where("doc_id % 100 = 0"))
