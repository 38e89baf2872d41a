"""Repeated passages: seeds, collinear chains and alignment.

1. Seeds are fingerprints of eight words in a row, thinned out so that any
   31 words two documents share hold a common seed.
2. Every place where a seed occurs is matched with the first place of all
   (least document, then position), never with each other place.
3. The matches of a document with one other are chained: ordered matches add
   up, gaps between them cost, and a Fenwick tree finds the best predecessor.
4. Chains are aligned word by word, which finds the exact ends of the passage
   and accepts small edits inside it. A larger edit parts the passage into
   pieces; the words of all pieces count towards ``MIN_WORDS``, and only the
   pieces are reported.
5. The first place of a seed may only quote a passage that later documents
   repeat whole. Places that no passage covers are matched once more, with the
   first among themselves, for ``ROUNDS`` rounds in all.
6. Where after that all seeds of ``MIN_WORDS`` words occur earlier
   and no passage was found, the fingerprint of the whole window is matched
   with its own first place, so no exact repeat is missed.

The first occurrence of a passage is never reported, so removing what is
reported leaves one copy of everything.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlens.llm.saved import saved
from classlens.llm.words import hashed_words, mix, windows

SEED_WORDS = 8
SEED_WINDOW = 24  # of this many seeds in a row, the least is kept
MIN_WORDS = 50
GAP_COST = 0.05  # for each word between two matches, in either document
WINDOWS_INSIDE = MIN_WORDS - SEED_WORDS - SEED_WINDOW + 2  # seed windows within ``MIN_WORDS`` words
MAX_EDIT = 3  # words changed, added or dropped at one place
RESUME_WORDS = 4  # equal words that must follow an edit
ROUNDS = 3  # places of a seed that the later ones are matched with, one after the other

LATER = "doc_id <> other_id or at <> other_at"  # not the first place itself

WORD = re.compile(rb"[^ \t\n\v\f\r]+")


def _seed_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the seeds to keep, the least of every window, and the first window of each."""
    if len(keys) <= SEED_WINDOW:
        place = np.array([keys.argmin()]) if len(keys) else np.empty(0, np.int64)
        return place, np.zeros(len(place), np.int64)
    least = np.lib.stride_tricks.sliding_window_view(keys, SEED_WINDOW).argmin(axis=1)
    return np.unique(least + np.arange(len(least)), return_index=True)


def seeds(docs: DataFrame) -> DataFrame:
    """The kept seeds: ``doc_id``, ``seed``, ``at`` (its first word's number), and the windows that keep it.

    These are ``windows`` windows in a row, the first of them ``ahead`` words before ``at``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, offsets in hashed_words(batch["text"]):
                grams, ends = windows(words, offsets, SEED_WORDS)
                places, ahead, kept_by = [], [], []
                for a, b in zip(ends[:-1], ends[1:], strict=True):
                    at, window = _seed_places(grams[a:b])
                    places.append(at)
                    ahead.append(at - window)
                    kept_by.append(np.diff(window, append=max(b - a - SEED_WINDOW + 1, 1)) if len(at) else at)
                rows = np.repeat(np.arange(len(places)), [len(p) for p in places])
                at, ahead, kept_by = (np.concatenate([*x, np.empty(0, np.int64)]) for x in (places, ahead, kept_by))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(rows + first)),
                        pa.array(grams[ends[rows] + at].view(np.int64)),
                        pa.array(at.astype(np.int32)),
                        pa.array(ahead.astype(np.int8)),
                        pa.array(kept_by.astype(np.int8)),
                    ],
                    names=["doc_id", "seed", "at", "ahead", "windows"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, seed long, at int, ahead byte, windows byte")


def with_first(found: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs at several places, with the first: ``other_id`` and ``other_at``."""
    place = F.struct("doc_id", "at")
    first = found.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    first = saved(first.drop("last"))  # read anew, so that a key in very many places can be split over tasks
    return found.join(first, key).select(*found.columns, F.col("first.doc_id").alias("other_id"), F.col("first.at").alias("other_at"))


def chains(at: np.ndarray, other_at: np.ndarray) -> list[list[int]]:
    """Indices of the matches in each chain, best chains first.

    Matches come ordered by ``at``. A chain goes forward in both documents;
    its score is the words matched less ``GAP_COST`` for every word passed.
    The tree holds, for each place in the other document, the best chain that
    ends at or before it, with the cost of the way there already taken off.
    """
    ranks = np.unique(other_at, return_inverse=True)[1] + 1
    size = int(ranks.max())
    tree: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)
    score, before = [0.0] * len(at), [-1] * len(at)
    waiting: list[int] = []  # matches at the same place in this document do not follow each other
    for i, (here, there, rank) in enumerate(zip(at.tolist(), other_at.tolist(), ranks.tolist(), strict=True)):
        if waiting and at[waiting[0]] < here:
            for j in waiting:
                value = score[j] + GAP_COST * (int(at[j]) + int(other_at[j])), j
                k = int(ranks[j])
                while k <= size:
                    if value > tree[k]:
                        tree[k] = value
                    k += k & -k
            waiting = []
        best, k = (0.0, -1), rank - 1
        while k:
            if tree[k] > best:
                best = tree[k]
            k &= k - 1
        gain = best[0] - GAP_COST * (here + there)
        score[i], before[i] = (SEED_WORDS + gain, best[1]) if best[1] >= 0 and gain > 0 else (SEED_WORDS, -1)
        waiting.append(i)
    used = [False] * len(at)
    result = []
    for i in sorted(range(len(at)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            result.append(chain[::-1])
    return result


# Words skipped in either text at an edit, the smallest first.
_EDITS = np.array(sorted(((x, y) for x in range(MAX_EDIT + 1) for y in range(MAX_EDIT + 1) if x + y), key=lambda e: (max(e), sum(e))))
_RUN = np.arange(32)  # words compared in one step
_NEXT = np.arange(MAX_EDIT + RESUME_WORDS)


def _extend(a: np.ndarray, b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray, left_a: np.ndarray, left_b: np.ndarray, step: int, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``a`` and ``b`` that align from each pair of places on, small edits included.

    Place ``k`` has ``left_a[k]`` and ``left_b[k]`` words to go in direction
    ``step``. Edits shift the two by less than ``apart`` words, so that a text
    is never aligned with itself.
    """
    on_a, on_b = np.zeros(len(from_a), np.int64), np.zeros(len(from_a), np.int64)

    def ahead(words, start, on, left, places):
        at = on[:, None] + places
        inside = at < left[:, None]
        return words[np.where(inside, start[:, None] + step * at, 0)], inside

    todo = np.flatnonzero((left_a > 0) & (left_b > 0))
    while len(todo):
        own, inside = ahead(a, from_a[todo], on_a[todo], left_a[todo], _RUN)
        other, other_inside = ahead(b, from_b[todo], on_b[todo], left_b[todo], _RUN)
        differs = (own != other) | ~inside | ~other_inside
        stops = differs.any(axis=1)
        run = np.where(stops, differs.argmax(axis=1), len(_RUN))
        on_a[todo] += run
        on_b[todo] += run
        more = todo[~stops]
        edited = todo[stops]
        edited = edited[(on_a[edited] < left_a[edited]) & (on_b[edited] < left_b[edited])]
        own, inside = ahead(a, from_a[edited], on_a[edited], left_a[edited], _NEXT)
        other, other_inside = ahead(b, from_b[edited], on_b[edited], left_b[edited], _NEXT)
        equal = (own[:, :, None] == other[:, None, :]) & inside[:, :, None] & other_inside[:, None, :]
        x, y = _EDITS.T
        resumes = np.abs((on_a - on_b)[edited, None] + x - y) < apart[edited, None]
        for k in range(RESUME_WORDS):
            resumes &= equal[:, x + k, y + k]
        goes_on = resumes.any(axis=1)
        edited, edit = edited[goes_on], resumes[goes_on].argmax(axis=1)
        on_a[edited] += x[edit]
        on_b[edited] += y[edit]
        todo = np.concatenate([more, edited])
    return on_a, on_b


def align(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, anchors: np.ndarray, anchor_ends: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Pieces that two texts share along a chain, for many chains at once.

    Chain ``k`` has the words ``a[a_ends[k]:a_ends[k + 1]]`` and likewise of
    ``b``, and the matches ``anchors`` (a place in each, in order). Where both
    are parts of one text, the first starts ``ahead[k]`` words after the
    second; otherwise that is infinite. Returns rows of chain, start and end
    in ``a``, then in ``b``, by chain and place.
    """
    chain = np.repeat(np.arange(len(anchor_ends) - 1), np.diff(anchor_ends))
    order = (chain << 32) + anchors[:, 0]
    now = anchor_ends[:-1][np.diff(anchor_ends) > 0]
    found = [np.empty((0, 5), np.int64)]
    while len(now):
        of, (i, j) = chain[now], anchors[now].astype(np.int64).T
        at_a, at_b, apart = a_ends[of] + i, b_ends[of] + j, ahead[of] + i - j
        back_a, back_b = _extend(a, b, at_a - 1, at_b - 1, i, j, -1, apart)
        on_a, on_b = _extend(a, b, at_a, at_b, a_ends[of + 1] - at_a, b_ends[of + 1] - at_b, 1, apart)
        found.append(np.column_stack([of, i - back_a, i + on_a, j - back_b, j + on_b]))
        now = np.maximum(np.searchsorted(order, (of << 32) + i + on_a), now + 1)  # the next match outside the piece
        now = now[now < anchor_ends[of + 1]]
    pieces = np.concatenate(found)
    return pieces[np.argsort(pieces[:, 0], kind="stable")]


def long_enough(pieces: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The pieces of passages that have ``MIN_WORDS`` words or more in all.

    A passage goes on after a gap that costs less than the words on either side of it are worth.
    """
    passages: list[tuple[list, int, float]] = []  # pieces, words and words less the cost of gaps
    for piece in pieces:
        start, end, other_start, _ = piece
        passages.append(([piece], end - start, end - start))
        while len(passages) > 1:
            (before, words, worth), (after, more, gain) = passages[-2:]
            _, last, _, other_last = before[-1]
            start, _, other_start, _ = after[0]
            cost = GAP_COST * (max(start - last, 0) + max(other_start - other_last, 0))
            if cost >= min(worth, gain):
                break
            passages[-2:] = [(before + after, words + more - max(last - start, 0), worth + gain - cost)]
    return [piece for found, words, _ in passages if words >= MIN_WORDS for piece in found]


def _short_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and two bytes of each word's fingerprint: enough to compare words side by side."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, offsets in hashed_words(batch["text"]):
                short = words.astype(np.uint16)
                rows = [short[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(rows)), pa.array(rows, pa.binary())], names=["doc_id", "words"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, words binary")


def _chain_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of the matches of every two documents; the matches come sorted."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if len(rows) < 2:
            held = rows
            continue
        new = np.zeros(len(rows) - 1, bool)
        for column in (rows["doc_id"], rows["other_id"]):
            new |= pc.not_equal(column.slice(1), column.slice(0, len(rows) - 1)).to_numpy()
        starts = np.flatnonzero(new) + 1
        last = int(starts[-1]) if len(starts) else 0
        if last:
            yield _chained(rows.slice(0, last), np.concatenate([[0], starts]))
        held = rows.slice(last)
    if held is not None and len(held):
        yield _chained(held, np.array([0, len(held)]))


def _chained(matches: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
    """One row for each chain; matches ``ends[k]`` to ``ends[k + 1]`` are those of one pair of documents."""
    at, other_at = (matches[c].to_numpy().astype(np.int64) for c in ("at", "other_at"))
    ahead, other_ahead = np.diff(at), np.diff(other_at)
    follows = (ahead > 0) & (other_ahead > 0) & (GAP_COST * (ahead + other_ahead) < SEED_WORDS)
    follows[ends[1:-1] - 1] = True
    breaks = np.concatenate([[0], np.cumsum(~follows)])
    tangled = breaks[ends[1:] - 1] > breaks[ends[:-1]]  # the others are one chain as they stand
    order, sizes = [], []
    for a, b, search in zip(ends[:-1].tolist(), ends[1:].tolist(), tangled.tolist(), strict=True):
        for chain in chains(at[a:b], other_at[a:b]) if search else [range(b - a)]:
            order.extend(a + i for i in chain)
            sizes.append(len(chain))
    order, ends = np.array(order), np.concatenate([[0], np.cumsum(sizes)])
    at, other_at, first, last = at[order], other_at[order], ends[:-1], ends[1:] - 1
    start, other_start = np.maximum(at[first] - MIN_WORDS, 0), np.maximum(other_at[first] - MIN_WORDS, 0)
    spans = [start, at[last] + SEED_WORDS + MIN_WORDS - start, other_start, other_at[last] + SEED_WORDS + MIN_WORDS - other_start]
    anchors = np.column_stack([at - np.repeat(start, sizes), other_at - np.repeat(other_start, sizes)]).astype(np.int32)
    packed = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends * 8), pa.py_buffer(anchors.tobytes())])
    ids = matches.select(["doc_id", "other_id"]).take(pa.array(order[first])).combine_chunks()
    return pa.RecordBatch.from_arrays(
        [*(ids[c].combine_chunks() for c in ids.column_names), *(pa.array(s.astype(np.int32)) for s in spans), packed.cast(pa.binary())],
        names=["doc_id", "other_id", "start", "size", "other_start", "other_size", "anchors"],
    )


def _packed(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values packed in a binary column, and where those of each row start and end."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    return data.view(kind), (ends - ends[0]) // np.dtype(kind).itemsize


def _align_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, ends = _packed(batch["anchors"], np.int32)
        start, other_start = (batch[c].to_numpy().astype(np.int64) for c in ("start", "other_start"))
        ahead = np.where(batch["same"].to_numpy(zero_copy_only=False), start - other_start, np.inf)
        pieces = align(*_packed(batch["words"], np.uint16), *_packed(batch["other_words"], np.uint16), anchors.reshape(-1, 2), ends // 2, ahead)
        words = np.bincount(pieces[:, 0], pieces[:, 2] - pieces[:, 1], batch.num_rows)
        single = np.bincount(pieces[:, 0], minlength=batch.num_rows) == 1
        pieces = pieces[words[pieces[:, 0]] >= MIN_WORDS]
        parts = pieces[~single[pieces[:, 0]]]
        kept = [pieces[single[pieces[:, 0]]]]
        for chain in np.split(parts, np.flatnonzero(np.diff(parts[:, 0])) + 1) if len(parts) else []:
            whole = long_enough([tuple(p) for p in chain[:, 1:].tolist()])
            kept.append(np.array([(chain[0, 0], *p) for p in whole], np.int64).reshape(-1, 5))
        row, begin, end, other_begin, _ = np.concatenate(kept).T
        places = [begin + start[row], end + start[row], other_begin + other_start[row]]
        begin, end, other_begin = (pa.array(p.astype(np.int32)) for p in places)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(row)), begin, end, batch["other_id"].take(pa.array(row)), other_begin],
            names=["doc_id", "start_word", "end_word", "first_doc_id", "first_start_word"],
        )


def _lists(column: pa.ListArray) -> Iterator[list[np.ndarray]]:
    """The fields of each row's list of structs."""
    fields = [f.to_numpy(zero_copy_only=False) for f in column.flatten().flatten()]
    ends = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield [f[a:b] for f in fields]


def _marked(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.minimum(starts, size), 1)
    np.add.at(edges, np.minimum(stops, size), -1)
    return np.cumsum(edges[:-1]) > 0


def _full(marked: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` places whether all are marked."""
    sums = np.concatenate([[0], np.cumsum(marked)])
    return sums[size:] - sums[:-size] == size


def _unexplained_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds of the ``MIN_WORDS``-word windows whose seeds all occur earlier and that no passage covers."""
    for batch in batches:
        found = [np.empty(0, np.int64)]
        for (seed, start, stop), (begin, end) in zip(_lists(batch["seeds"]), _lists(batch["passages"]), strict=True):
            size = int(stop.max())
            if size < WINDOWS_INSIDE:
                continue
            open_at = _full(_marked(start, stop, size), WINDOWS_INSIDE)
            open_at &= ~_full(_marked(begin, end, len(open_at) + MIN_WORDS - 1), MIN_WORDS)
            at = np.flatnonzero(open_at)
            if len(at):
                sums = np.concatenate([[0], np.cumsum(_marked(at, at + WINDOWS_INSIDE, size))])
                found.append(seed[sums[stop] > sums[start]])
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)))], names=["seed"])


def _whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of the ``MIN_WORDS``-word windows that hold no other seeds than the given ones."""
    for batch in batches:
        for row, (start, stop) in enumerate(_lists(batch["seeds"])):
            words = np.frombuffer(batch["words"][row].as_py(), np.uint16).astype(np.uint64)
            size = len(words) - MIN_WORDS + WINDOWS_INSIDE
            if size < WINDOWS_INSIDE:
                continue
            at = np.flatnonzero(_full(_marked(start, stop, size), WINDOWS_INSIDE))
            if len(at):
                keys, _ = windows(mix(words + np.uint64(1)), np.array([0, len(words)]), MIN_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(np.full(len(at), row))), pa.array(at.astype(np.int32)), pa.array(keys[at].view(np.int64))],
                    names=["doc_id", "at", "window"],
                )


def exact_repeats(repeated: DataFrame, found: DataFrame, words: DataFrame) -> DataFrame:
    """Windows of ``MIN_WORDS`` words that occur earlier, wherever ``found`` leaves such a repeat possible."""
    kind = found.schema["doc_id"].dataType.simpleString()
    kept_by = [(F.col("at") - F.col("ahead")).alias("start"), (F.col("at") - F.col("ahead") + F.col("windows")).alias("stop")]
    later = repeated.where(LATER).groupBy("doc_id").agg(F.collect_list(F.struct("seed", *kept_by)).alias("seeds"))
    passages = found.groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("passages"))
    wanted = later.join(passages, "doc_id", "left").select("seeds", "passages").mapInArrow(_unexplained_seeds, "seed long")
    wanted = saved(wanted.distinct())
    places = repeated.join(wanted, "seed", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct(*kept_by)).alias("seeds"))
    whole = words.join(places, "doc_id").mapInArrow(_whole_windows, f"doc_id {kind}, at int, window long")
    return with_first(saved(whole), "window").where(LATER).select(
        "doc_id", F.col("at").alias("start_word"), (F.col("at") + MIN_WORDS).alias("end_word"),
        F.col("other_id").alias("first_doc_id"), F.col("other_at").alias("first_start_word"),
    )


def shared_passages(matches: DataFrame, words: DataFrame) -> DataFrame:
    """Passages along the chains of ``matches`` (``doc_id``, ``at``, ``other_id``, ``other_at``)."""
    kind = matches.schema["doc_id"].dataType.simpleString()
    pairs = matches.select("doc_id", "at", "other_id", "other_at").repartition("doc_id")
    linked = saved(pairs.sortWithinPartitions("doc_id", "other_id", "at", "other_at").mapInArrow(
        _chain_documents,
        f"doc_id {kind}, other_id {kind}, start int, size int, other_start int, other_size int, anchors binary",
    ))
    cut = lambda start, size: F.expr(f"substring(words, 2 * {start} + 1, 2 * {size})")
    own = linked.join(words, "doc_id").withColumn("own_words", cut("start", "size")).drop("words")
    both = own.join(words.withColumnRenamed("doc_id", "other_id"), "other_id").select(
        "doc_id", "other_id", "start", "other_start", "anchors",
        (F.col("doc_id") == F.col("other_id")).alias("same"),
        F.col("own_words"), cut("other_start", "other_size").alias("other_words"),
    ).withColumnRenamed("own_words", "words")
    return both.mapInArrow(
        _align_chains, f"doc_id {kind}, start_word int, end_word int, first_doc_id {kind}, first_start_word int"
    )


def unexplained(matches: DataFrame, found: DataFrame) -> DataFrame:
    """The seeds (``doc_id``, ``seed``, ``at``) of ``matches`` that lie in no passage of ``found``."""
    spans = found.select("doc_id", F.col("start_word").alias("at"), F.col("end_word").alias("end"))
    rows = matches.select("doc_id", "seed", "at").unionByName(spans, allowMissingColumns=True)
    reached = F.max("end").over(Window.partitionBy("doc_id").orderBy("at"))
    rows = rows.withColumn("reached", F.coalesce(reached, F.lit(0)))
    return rows.where(F.col("seed").isNotNull() & (F.col("reached") < F.col("at") + SEED_WORDS)).select("doc_id", "seed", "at")


def repeated_passages(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Passages of ``MIN_WORDS`` words or more that occur earlier, in another document or the same.

    A passage with a larger edit inside comes as several pieces, which may be shorter.
    Exact repeats are all found; an altered one may be missed where ``rounds``
    or more earlier documents quote less than a passage of it.
    Returns ``doc_id``, ``start_word`` and ``end_word`` (exclusive, counted
    from 0), and where the passage occurs first: ``first_doc_id`` and
    ``first_start_word``. Passages of one document that overlap are returned
    as one, with the longest part's first place. Null and short texts, and
    rows without ``doc_id``, have none; rows with one ``doc_id`` count as one
    document. Other columns of ``docs`` are ignored.
    """
    docs = docs.where("doc_id is not null")
    repeated = saved(with_first(saved(seeds(docs)), "seed"))
    words = saved(_short_words(docs))
    found = saved(shared_passages(repeated.where(LATER), words))
    matched = repeated
    for _ in range(rounds - 1):
        matched = saved(with_first(saved(unexplained(matched.where(LATER), found)), "seed"))
        found = saved(found.unionByName(shared_passages(matched.where(LATER), words)))
    found = found.unionByName(exact_repeats(repeated, found, words))
    by_start = Window.partitionBy("doc_id").orderBy("start_word", "end_word", "first_doc_id")
    reached = F.max("end_word").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("apart", F.coalesce((F.col("start_word") > reached).cast("int"), F.lit(1)))
    found = found.withColumn("passage", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    longest = F.max(F.struct(F.col("end_word") - F.col("start_word"), "first_doc_id", "first_start_word"))
    return (
        found.groupBy("doc_id", "passage")
        .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), longest.alias("of"))
        .select("doc_id", "start_word", "end_word", "of.first_doc_id", "of.first_start_word")
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of ``text``; a document left without words goes.

    ``n_chars``, where present, is counted anew. Documents without passages
    come back unchanged, those that had no words before included.
    """
    cuts = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start_word", "end_word"))).alias("_cuts"))

    @F.pandas_udf("string")
    def cut_text(texts, cuts):
        return texts.combine(cuts, lambda text, spans: _cut(text, [(s["start_word"], s["end_word"]) for s in spans]))

    joined = docs.select("doc_id", "text", F.struct("*").alias("_row")).join(cuts, "doc_id", "left")
    whole = joined.where("_cuts is null").select("_row.*")
    part = joined.where("_cuts is not null").select("_row", cut_text("text", "_cuts").alias("text")).where("text <> ''")
    row = F.col("_row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.unionByName(part.select(row.alias("_row")).select("_row.*"))


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    raw = text.encode()
    starts = [m.start() for m in WORD.finditer(raw)] + [len(raw)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : starts[min(start, len(starts) - 1)]])
        at = starts[min(end, len(starts) - 1)]
    rest = b"".join([*kept, raw[at:]])
    return rest.decode() if rest.strip() else ""


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every passage of 50 words or more that a document repeats."""
    return repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))
