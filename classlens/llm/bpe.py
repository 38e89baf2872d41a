"""Byte-pair encoding and decoding with contiguous rank arrays.

A word is held as a row of parts and, beside it, the merge rank of every two
neighbours. Words are short, so the smallest rank is found by scanning the
row; its two parts become one and only the two ranks beside it change. The
rows of very many words lie one after the other in the same arrays, so that
each step is taken for all of them at once. Words seen before keep their
encoding for a while.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

NO_MERGE = 1 << 30
BLOCK_BYTES = 1 << 20  # text encoded at once; a longer text is encoded alone
KEPT_CHUNKS = 400_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print as themselves in Latin-1 do so; the others get the
    characters from U+0100 on, in order.
    """
    itself = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in itself else chr(next(others)) for b in range(256)]


class WordBpe:
    """A vocabulary file with merges, lower-casing and word-end marks."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in spec["model"]["merges"]])
        self.size, self.merged = len(vocabulary), merges[:, 2]
        pairs = merges[:, 0] * self.size + merges[:, 1]
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]

        end = spec["model"]["end_of_word_suffix"]
        self.inner = np.array([vocabulary[s] for s in _byte_symbols()])
        self.final = np.array([vocabulary[s + end] for s in _byte_symbols()])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # UTF-8 has no bytes from 0xF8 on: each special token is a word of one such byte.
        self.special = {token: bytes([0xFF - i]) for i, token in enumerate(special)}
        self.final[[0xFF - i for i in range(len(special))]] = list(special.values())
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split

        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(split + r"|\n").findall
        self.symbol_bytes = {s: b for b, s in enumerate(_byte_symbols())}
        self.library = Tokenizer.from_file(vocabulary_file)
        names = {i: s for s, i in (vocabulary | special).items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.known: dict[bytes, bytes] = {}

    def _ranks(self, parts: np.ndarray, last: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge ranks of the parts ``at`` with their right neighbours in the same word."""
        pairs = parts[at] * self.size + parts[np.minimum(at + 1, len(parts) - 1)]
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pairs) & ~last[at], self.pair_ranks[found], NO_MERGE)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Token ids of all words, in order.

        A merge never makes a pair of lower rank than its own, so equal pairs
        of a word are merged in one step, from the left where they overlap.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(word) for word in words]) - 1
        parts, last = self.inner[data], np.zeros(len(data), bool)
        parts[ends], last[ends] = self.final[data[ends]], True
        place = np.arange(len(data))
        ranks = self._ranks(parts, last, place)
        ids = np.full(len(data), -1)
        while len(parts):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            least = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(parts))))
            done = least == NO_MERGE
            ids[place[done]] = parts[done]

            at = np.flatnonzero((ranks == least) & ~done)
            nth = np.arange(len(at))
            nth -= np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, nth, 0))
            at = at[nth % 2 == 0]  # of overlapping pairs every other one
            parts[at], last[at] = self.merged[ranks[at]], last[at + 1]
            keep = ~done
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            parts, last, place, ranks = parts[keep], last[keep], place[keep], ranks[keep]
            ranks[at] = self._ranks(parts, last, at)
            before = at[at > 0] - 1
            ranks[before] = self._ranks(parts, last, before)
        return ids[ids >= 0]

    def _split(self, chunk: bytes) -> Iterator[bytes]:
        """Words of a chunk with special tokens or text beyond the Latin blocks.

        Unicode tables differ between versions in scripts that still grow, so
        the tokenizer library normalises and splits such text.
        """
        for i, part in enumerate(self.find_special(chunk.decode())):
            if i % 2:
                yield self.special[part]
            else:
                for word, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)):
                    yield bytes(map(self.symbol_bytes.__getitem__, word))

    def _encode_chunks(self, chunks: set[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Chunks of text without ASCII white space, each with its ids."""
        unusual = [chunk for chunk in chunks if _UNUSUAL(chunk)]
        usual = list(chunks.difference(unusual))
        text = b"".join(chunk + b"\n" for chunk in usual).decode().lower()
        words = [word.encode() for word in self.find_words(text)]
        for chunk in unusual:
            words += [*self._split(chunk), b"\n"]
        ids = self.merge(words)
        stops = np.flatnonzero(ids == self.final[ord("\n")]) * 4
        packed = ids.astype("<u4").tobytes()
        starts = [0, *(stops + 4).tolist()]
        return zip(usual + unusual, (packed[a:b] for a, b in zip(starts, stops.tolist(), strict=False)), strict=True)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of UTF-8 texts, as little-endian 32-bit integers.

        No token reaches across white space, so texts are encoded by their
        space-separated chunks.
        """
        split = [text.split() for text in texts]
        chunks = set(chain.from_iterable(split))
        if len(self.known) > KEPT_CHUNKS:
            self.known = {}
        if new := chunks.difference(self.known):
            self.known.update(self._encode_chunks(new))
        return [b"".join(map(self.known.__getitem__, own)) for own in split]

    def decode(self, ids: bytes) -> bytes:
        """The text of ids in UTF-8: the vocabulary's spelling of each, separated by spaces."""
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


# Special tokens, which start like this, and characters from U+0240 on.
_UNUSUAL = re.compile(rb"<\||[\xc9-\xff]").search


@lru_cache(maxsize=2)
def tokenizer(vocabulary_file: str) -> WordBpe:
    """One tokenizer for each Python process."""
    return WordBpe(vocabulary_file)


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and texts (null: empty) of some rows at a time."""
    start, size, texts = 0, 0, []
    for text in batch["text"].cast(pa.binary()):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= BLOCK_BYTES:
            yield batch["doc_id"].slice(start, len(texts)), texts
            start, size, texts = start + len(texts), 0, []
    yield batch["doc_id"].slice(start), texts


def encode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ``ids`` of every whole text.

    Null and empty texts have no ids. One row per row of ``docs``
    (``doc_id``, ``text``); other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(vocabulary_file)
        for batch in batches:
            for doc_ids, texts in _blocks(batch):
                ids = bpe.encode(texts)
                ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(np.diff(ends), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), flat)],
                    names=["doc_id", "n_tokens", "ids"],
                )
        bpe.known = {}  # Spark keeps the process for later steps, which need the memory

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids array<int>")


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` that the ``ids`` spell (null ids: an empty text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(vocabulary_file)
        for batch in batches:
            texts = [bpe.decode(array("I", ids.as_py() or [])).decode() for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def round_trip(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of the ids and of the text decoded from them.

    Digests let two systems compare their encodings without moving the ids.
    Null texts count as empty. One row per row of ``docs``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(vocabulary_file)
        for batch in batches:
            for doc_ids, texts in _blocks(batch):
                encoded = bpe.encode(texts)
                sizes = pa.array([len(ids) // 4 for ids in encoded], pa.int64())
                id_digests = pa.array([sha256(ids).hexdigest() for ids in encoded], pa.string())
                text_digests = pa.array([sha256(bpe.decode(ids)).hexdigest() for ids in encoded], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, sizes, id_digests, text_digests], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document's encoding and decoding."""
    return round_trip(spark.read.parquet(f"{base}/documents.parquet"), vocabulary_path())
