"""Which tokens of two vocabularies cover the same text.

Both tokenizers spell the whole text, so token ends that fall on one byte cut
it into groups that correspond. The pairs of ids that meet in groups, counted
over the corpus, say how one vocabulary translates into the other.

No token of either vocabulary reaches from a word over the space behind it, so
texts are cut there into windows, mostly of one word. Equal windows have equal
tokens, whatever stands around them: each distinct one in a block of documents
is tokenised and aligned once, all of them together, and then looked up.

Counts cover all documents without bringing them together: each block of
documents sends every id pair it holds once, with its number of documents,
and gets back how it stands in the whole corpus.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.bpe import vocabulary_path
from classlens.llm.saved import saved
from classlens.session import configure

BLOCK_BYTES = 1 << 22  # of text aligned at once, or one longer text
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A window goes from a space to the next one that follows a word. Spaces after other white
# space, and one at the end of the text, stay with what is before them.
WINDOWS = re.compile(r" (?:[^ ]++|(?<=\s) | \Z)*+").findall
PAIR = np.int64(1) << np.int64(32)  # a pair of ids is one number: first * PAIR + second


def _symbol_bytes() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens(NamedTuple):
    """Token ids of one vocabulary, list after list, with the number in each list."""

    ids: np.ndarray
    counts: np.ndarray

    def where(self, kept: np.ndarray) -> Tokens:
        return Tokens(self.ids[np.repeat(kept, self.counts)], self.counts[kept])


def _joined(lists: list[list[int]]) -> Tokens:
    counts = np.array([len(x) for x in lists], np.int64)
    return Tokens(np.fromiter(chain.from_iterable(lists), np.int64, counts.sum()), counts)


class Spelling:
    """The bytes of each token id and their number."""

    def __init__(self, tokens: dict[int, bytes]):
        self.bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in self.bytes])

    def same(self, tokens: Tokens, texts: list[bytes]) -> np.ndarray:
        """Which lists of tokens spell their text."""
        spelled = np.frombuffer(b"".join(map(self.bytes.__getitem__, tokens.ids.tolist())), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        found = np.bincount(np.repeat(np.arange(len(texts)), tokens.counts), self.sizes[tokens.ids], len(texts)).astype(np.int64)
        same = found == sizes
        wrong = spelled[np.repeat(same, found)] != np.frombuffer(b"".join(texts), np.uint8)[np.repeat(same, sizes)]
        same[np.repeat(np.flatnonzero(same), sizes[same])[wrong]] = False
        return same


class ByteLevel:
    """A byte-level BPE vocabulary file of the tokenizers library, read as merge ranks."""

    def __init__(self, vocabulary_file: str):
        import tiktoken

        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec["added_tokens"]}
        symbols = _symbol_bytes()
        # Ids follow the order of merges, so they are the ranks.
        ranks = {bytes(map(symbols.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.model = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spelling = Spelling({i: t for t, i in ranks.items()})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return list(map(self.model.encode_ordinary, texts))


class Pieces:
    """A SentencePiece model, which puts a space before the text itself."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        piece = lambda i: self.model.id_to_piece(i)
        spelled = lambda i: bytes([int(piece(i)[1:-1], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode()
        self.spelling = Spelling({i: spelled(i) for i in range(len(self.model))})
        self.within_words = not any(b" " in token.lstrip(b" ") for token in self.spelling.bytes)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _expand(counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Places in a ragged array of the elements of the ``chosen`` lists, one list after the other."""
    sizes, starts = counts[chosen], (np.cumsum(counts) - counts)[chosen]
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Windows(NamedTuple):
    """Aligned windows: their groups as text, the number of groups, and the id pairs within groups."""

    texts: list[str]
    n_groups: np.ndarray
    links: np.ndarray
    n_links: np.ndarray


class Aligner:
    """Tokenises texts with two vocabularies and aligns them window by window."""

    def __init__(self, first: ByteLevel, second: Pieces):
        self.first, self.second = first, second
        size = max(len(first.spelling.bytes), len(second.spelling.bytes))
        self.shown = [f"{i}{mark}" for i in range(size) for mark in ",|;"]
        self.windows = WINDOWS if second.within_words else lambda text: [text]

    def split(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct windows of all texts, each text's windows by number, and how many it has."""
        numbers = defaultdict(count().__next__)
        used = [array("i", map(numbers.__getitem__, self.windows(" " + text))) if text else array("i") for text in texts]
        return list(numbers), np.frombuffer(b"".join(used), np.int32).astype(np.int64), np.array([len(u) for u in used], np.int64)

    def tokens(self, windows: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Ids of both vocabularies for each window, and whether both spell it as it is."""
        a, b = _joined(self.first.encode(windows)), _joined(self.second.encode([window[1:] for window in windows]))
        texts = [window.encode() for window in windows]
        return a, b, self.first.spelling.same(a, texts) & self.second.spelling.same(b, texts)

    def tokenised(self, texts: list[str | None]) -> tuple[Tokens, Tokens, np.ndarray, np.ndarray]:
        """Tokens of distinct windows, and the windows of each text: none if one of them is not spelled as it is."""
        windows, used, n_used = self.split(texts)
        a, b, same = self.tokens(windows)
        document = np.repeat(np.arange(len(texts)), n_used)
        spelled = np.bincount(document, ~same[used], len(texts)) == 0
        used, n_used = used[spelled[document]], n_used * spelled
        held = np.bincount(used, minlength=len(windows)) > 0
        return a.where(held), b.where(held), (np.cumsum(held) - 1)[used], n_used

    def align(self, a: Tokens, b: Tokens) -> Windows:
        """Cut windows into groups where tokens of both sides end together."""
        ends = [np.cumsum(s.sizes[t.ids]) for s, t in ((self.first.spelling, a), (self.second.spelling, b))]
        shared = np.intersect1d(*ends, assume_unique=True)
        a_group, b_group = (np.searchsorted(shared, e) for e in ends)
        a_size, b_size = (np.bincount(g, minlength=len(shared)) for g in (a_group, b_group))
        window = np.repeat(np.arange(len(a.counts)), a.counts)  # of each first-side token
        n_links = np.bincount(window, b_size[a_group], len(a.counts)).astype(np.int64)
        links = np.repeat(a.ids, b_size[a_group]) * PAIR + b.ids[_expand(b_size, a_group)]

        last = [np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_group, b_group)]
        shown = np.empty(len(a.ids) + len(b.ids), np.int64)  # each group's first side, then its second
        shown[np.arange(len(a.ids)) + (np.cumsum(b_size) - b_size)[a_group]] = a.ids * 3 + last[0]
        shown[np.arange(len(b.ids)) + np.cumsum(a_size)[b_group]] = b.ids * 3 + 2 * last[1]
        words = list(map(self.shown.__getitem__, shown.tolist()))
        cuts = np.append(0, np.cumsum(a.counts + b.counts)).tolist()
        texts = ["".join(words[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]
        return Windows(texts, np.bincount(window[last[0]], minlength=len(a.counts)), links, n_links)


@lru_cache(maxsize=2)
def aligner(first_file: str, second_file: str) -> Aligner:
    """One aligner for each Python process."""
    return Aligner(ByteLevel(first_file), Pieces(second_file))


def _blocks(batch: pa.RecordBatch, block_bytes: int) -> Iterator[tuple[pa.Array, list[str | None]]]:
    start, size, texts = 0, 0, []
    for text in batch["text"]:
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= block_bytes:
            yield batch["doc_id"].slice(start, len(texts)), texts
            start, size, texts = start + len(texts), 0, []
    if texts:
        yield batch["doc_id"].slice(start), texts


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def _align_blocks(first_file: str, second_file: str, block_bytes: int):
    """A row for each block: its documents, their windows, and the id pairs of each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(first_file, second_file)
        for batch in batches:
            for doc_ids, texts in _blocks(batch, block_bytes):
                a, b, used, n_used = tools.tokenised(texts)
                found = tools.align(a, b)
                cuts = np.append(0, np.cumsum(n_used)).tolist()
                shown = ("".join(map(found.texts.__getitem__, used[i:j].tolist()))[:-1] for i, j in zip(cuts, cuts[1:], strict=False))
                digests = [sha256(text.encode()).hexdigest() if text else "" for text in shown]

                document = np.repeat(np.arange(len(texts)), n_used)
                by_text = lambda values: np.bincount(document, values[used], len(texts)).astype(np.int64)
                measures = map(by_text, (a.counts, b.counts, found.n_groups, found.n_links))
                pairs, links = np.unique(found.links, return_inverse=True)
                held = _distinct(document * len(a.counts) + used)  # each window once a document
                owner, window = np.divmod(held, max(len(a.counts), 1))
                owner = np.repeat(owner, found.n_links[window])
                held = _distinct(owner * len(pairs) + links[_expand(found.n_links, window)]) % max(len(pairs), 1)
                arrays = {
                    "windows": used.astype(np.int32),
                    "n_windows": n_used.astype(np.int32),
                    "links": links.astype(np.int32),
                    "n_links_by_window": found.n_links.astype(np.int32),
                }
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                columns = {
                    "block": pa.array([int.from_bytes(os.urandom(8), "little", signed=True)], pa.int64()),
                    "doc_id": whole(doc_ids),
                    "groups_sha256": whole(pa.array(digests, pa.string())),
                    **{m: whole(pa.array(values)) for m, values in zip(MEASURES, measures, strict=True)},
                    "pairs": whole(pa.array(pairs, pa.int64())),
                    "documents": whole(pa.array(np.bincount(held, minlength=len(pairs)), pa.int64())),
                    **{name: pa.array([values.tobytes()], pa.binary()) for name, values in arrays.items()},
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def _score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's links, by what the corpus says about their id pairs."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i] for name in batch.schema.names}
            read = lambda name: np.frombuffer(row[name].as_py(), np.int32).astype(np.int64)
            used, n_used, links, n_links = map(read, ("windows", "n_windows", "links", "n_links_by_window"))
            order = np.arange(len(n_links)).repeat(n_links)
            document = np.arange(len(n_used)).repeat(n_used)
            # Replies come in the order of the pairs, which the block has sorted.
            answers = row["answers"].values
            columns = {name: row[name].values for name in ("doc_id", *MEASURES)}
            for name in ("best", "count"):
                values = answers.field(name).to_numpy(zero_copy_only=False).astype(np.int64) if answers is not None else np.empty(0, np.int64)
                by_window = np.bincount(order, values[links], len(n_links))
                columns[name] = pa.array(np.bincount(document, by_window[used], len(n_used)).astype(np.int64))
            columns["groups_sha256"] = row["groups_sha256"].values
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """In how many documents each id pair is linked, and whether that is the most for its first id."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
    counts = pairs.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.documents").alias("count"))
    counts = saved(counts.withColumn("a", F.shiftright("pair", 32)))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("pair", "a", F.col("pair").bitwiseAND(2**32 - 1).alias("b"), "count", (F.col("count") == F.col("most")).cast("int").alias("best"))


def aligned_blocks(docs: DataFrame, first_file: str, second_file: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All documents aligned, some megabytes of text a row, as ``pair_counts`` and ``alignments`` read them."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    lists = ", ".join(f"{m} array<long>" for m in (*MEASURES, "pairs", "documents"))
    packed = "windows binary, n_windows binary, links binary, n_links_by_window binary"
    schema = f"block long, doc_id array<{kind}>, groups_sha256 array<string>, {lists}, {packed}"
    return saved(docs.select("doc_id", "text").mapInArrow(_align_blocks(first_file, second_file, block_bytes), schema))


def alignments(docs: DataFrame, first_file: str, second_file: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary align in each text.

    One row per row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored): the numbers of tokens ``n_a`` and ``n_b``, of groups between
    shared ends, and of links (pairs of tokens in one group); ``n_best``,
    links whose id pair occurs in as many documents as any of its first id;
    ``count_sum``, those numbers of documents over all links; and a digest of
    the groups. Null and empty texts, and texts that one of the vocabularies
    does not spell byte by byte, have no tokens: zeros and an empty digest.
    """
    blocks = aligned_blocks(docs, first_file, second_file, block_bytes)
    asked = blocks.select("block", F.explode("pairs").alias("pair")).join(pair_counts(blocks), "pair")
    answers = asked.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pair", "best", "count"))).alias("answers"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    measures = ", ".join(f"{m} long" for m in (*MEASURES, "best", "count"))
    scored = blocks.drop("pairs", "documents").join(answers, "block", "left")
    scored = scored.mapInArrow(_score_blocks, f"doc_id {kind}, {measures}, groups_sha256 string")
    return scored.withColumnsRenamed({"best": "n_best", "count": "count_sum"})


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """Token alignment of every document under two public vocabularies."""
    configure(spark)  # a batch for Python workers holds a block or two, not most of a task
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return alignments(docs, vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
