"""Word fingerprints of whole texts, computed on Arrow string buffers.

Words are maximal runs of characters other than ASCII white space. Several
operators only need to know which words are equal, so each word becomes a
64-bit fingerprint (a polynomial over its UTF-8 bytes, then mixed), computed
for a whole batch at once with numpy instead of one Python string per word.
Two different words share a fingerprint with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20  # text handled at once; a longer text is handled alone

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE))
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _step_powers(n: int) -> np.ndarray:
    """Powers of the step and of its inverse, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, n), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:] = _STEP
        steps[1, 1:] = pow(_STEP, -1, 1 << 64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its rows (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Fingerprints of every word, a run of rows at a time.

    Yields ``(first_row, words, offsets)``: row ``first_row + i`` has the
    words ``words[offsets[i]:offsets[i + 1]]`` in text order. ``lower`` treats
    A-Z as a-z. Working memory follows ``CHUNK_BYTES`` or the longest text.
    """
    data, offsets = text_buffer(texts)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        chunk, ends = data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        yield row, *_hash_chunk(chunk, ends, lower)
        row = last


def _hash_chunk(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends where its text does
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = _step_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[lower][data] * powers[0, : len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * powers[1, starts]), np.searchsorted(starts, offsets)


def windows(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every window of ``size`` words inside one text.

    Returns them with their offsets by row; rows with fewer words have none.
    """
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    if not ends[-1]:
        return np.empty(0, np.uint64), ends
    n = len(words) - size + 1
    sums = np.zeros(n, np.uint64)
    for k in range(size):
        sums += words[k : k + n] * np.uint64(pow(_STEP, k + 1, 1 << 64))
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    return mix(sums[at]), ends


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
