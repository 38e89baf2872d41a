"""Quality rules: a learned decision list over statistics of whole texts.

``text_statistics`` measures every document once. ``learn_rules`` grows a
short ordered list of readable rules ("reject when a and b") from labelled
measurements by sequential covering: grow one conjunction of thresholds on
part of the rows, prune it on the rest, remove what it covers, repeat.
``verdict`` turns the list into one ordered Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.words import WHITESPACE, hashed_words, mix, rows_of, text_buffer, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MAX_LABELLED = 20_000  # labelled documents the rules are learned from, at most

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_digits", "n_marks", "n_lines", "n_distinct_words",
]

# What the rules may test: each is a ratio, so a rule fits texts of any length.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the counts in ``COUNTS``.

    ``word_chars`` counts code points in words; ``n_repeat_words`` the words
    inside five-word windows that occur twice or more in the text, the first
    included; ``n_dup_lines`` the lines with a word that equal an earlier
    line. A null text counts as empty: every count is 0. Other columns of
    ``docs`` are ignored; repeated rows are measured each.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(_measure, schema)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = _count(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts.flatten()], names=["doc_id", *COUNTS])


def _count(texts: pa.Array) -> pa.Array:
    columns = {c: np.zeros(len(texts), np.int64) for c in COUNTS}
    for first, words, offsets in hashed_words(texts):
        rows = slice(first, first + len(offsets) - 1)
        columns["n_words"][rows] = np.diff(offsets)
        columns["n_repeat_words"][rows], columns["n_distinct_words"][rows] = _repeats(words, offsets)
    data, offsets = text_buffer(texts)
    raw = data.tobytes()
    for i, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        text = raw[start:stop]
        solid = text.translate(None, WHITESPACE)
        letters = solid.translate(None, _CONTINUATION)
        columns["word_chars"][i] = len(letters)
        columns["n_symbols"][i] = len(solid) - len(solid.translate(None, SYMBOLS))
        columns["n_upper"][i] = len(letters) - len(letters.translate(None, _UPPER))
        columns["n_digits"][i] = len(letters) - len(letters.translate(None, b"0123456789"))
        columns["n_marks"][i] = len(letters) - len(letters.translate(None, b"!?.,;:\"'"))
        lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
        columns["n_lines"][i] = len(lines)
        columns["n_dup_lines"][i] = len(lines) - len(set(lines))
    return pa.StructArray.from_arrays([pa.array(columns[c]) for c in COUNTS], names=COUNTS)


_CONTINUATION = bytes(range(0x80, 0xC0))  # all but the first byte of a code point
_UPPER = bytes(range(ord("A"), ord("Z") + 1))


def _repeats(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By row: words in windows that occur again in the row, and distinct words."""
    grams, ends = windows(words, offsets, REPEAT_WINDOW)
    again = _occurs_again(grams, ends)
    starts = np.flatnonzero(again)
    starts = starts + (offsets[:-1] - ends[:-1])[rows_of(ends)[starts]]
    opened = np.bincount(starts, minlength=len(words) + 1)
    closed = np.bincount(starts + REPEAT_WINDOW, minlength=len(words) + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(opened - closed)[:-1] > 0)])
    return np.diff(covered[offsets]), _distinct(words, offsets)


def _by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Values made different between rows, so that one sort serves all rows."""
    return mix(values ^ mix(rows_of(offsets).astype(np.uint64) + np.uint64(1)))


def _occurs_again(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    keys = _by_row(values, offsets)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again


def _distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    keys = _by_row(values, offsets)
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    return np.bincount(rows_of(offsets)[order[new]], minlength=len(offsets) - 1)


def features(stats: DataFrame) -> DataFrame:
    """The ratios in ``FEATURES`` beside the counts (0 where nothing is counted)."""
    return stats.withColumns(
        {name: F.col(over) / F.greatest(F.col(under), F.lit(1)) for name, (over, under) in FEATURES.items()}
    )


@dataclass(frozen=True)
class Condition:
    """``feature >= bound``, or ``feature < bound`` when ``above`` is false."""

    feature: str
    above: bool
    bound: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.bound if self.above else values < self.bound

    def column(self) -> Column:
        return F.col(self.feature) >= self.bound if self.above else F.col(self.feature) < self.bound


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for condition in rule:
        hit &= condition.holds(table)
    return hit


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, hit: np.ndarray) -> Condition | None:
    """The threshold with the largest information gain over the rows in ``hit``."""
    p0, n0 = (bad & hit).sum(), (~bad & hit).sum()
    base, best, found = np.log2(p0 / (p0 + n0)), 1e-9, None
    for feature, values in table.items():
        order = np.argsort(values[hit], kind="stable")
        value, y = values[hit][order], bad[hit][order]
        cut = np.flatnonzero(value[1:] > value[:-1]) + 1
        below_p, below = np.cumsum(y)[cut - 1], cut
        for above, p, total in ((True, p0 - below_p, len(y) - below), (False, below_p, below)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p > 0, p * (np.log2(p / total) - base), 0)
            if len(gain) and gain.max() > best:
                k = int(gain.argmax())
                best = float(gain[k])
                found = Condition(feature, above, float((value[cut[k] - 1] + value[cut[k]]) / 2))
    return found


def learn_rules(
    table: dict[str, np.ndarray],
    bad: np.ndarray,
    min_precision: float = 0.95,
    max_conditions: int = 4,
    max_rules: int = 16,
    min_cover: int = 3,
) -> list[Rule]:
    """Ordered rules that reject the rows marked ``bad`` (sequential covering).

    Every third row is held back to prune each rule and to judge it; a rule
    is kept only if ``min_precision`` of the rows it covers there are bad.
    Without rows of both kinds there is nothing to learn: no rules.
    """
    left = np.ones(len(bad), bool)
    grow = np.arange(len(bad)) % 3 != 0
    rules: list[Rule] = []
    while len(rules) < max_rules:
        part = left & grow
        rule: Rule = ()
        hit = part.copy()
        while (bad & hit).any() and (~bad & hit).any() and len(rule) < max_conditions:
            condition = _best_condition(table, bad, hit)
            if condition is None:
                break
            rule += (condition,)
            hit &= condition.holds(table)
        if not rule:
            break

        def worth(rule: Rule) -> tuple[float, int]:
            seen = _covered(rule, table, len(bad)) & left & ~grow
            p, total = int((bad & seen).sum()), int(seen.sum())
            return ((2 * p - total) / total if total else -1.0), total

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        value, total = worth(rule)
        if total < min_cover or (value + 1) / 2 < min_precision:
            break
        rules.append(tuple({(c.feature, c.above): c for c in rule}.values()))  # a later bound is the tighter one
        left &= ~_covered(rule, table, len(bad))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The position of the first rule that rejects a row, null if none does."""
    if not rules:
        return F.lit(None).cast("int")
    chain = F
    for i, rule in enumerate(rules, 1):
        hit = rule[0].column()
        for condition in rule[1:]:
            hit = hit & condition.column()
        chain = chain.when(hit, F.lit(i))
    return chain


def labelled_features(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Features of at most ``max_labelled`` labelled documents, with ``good`` (0/1).

    The labelled ids are picked in hash order, so reruns agree. Only this
    bounded list of ids is broadcast.
    """
    picked = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi")
    return features(text_statistics(sample)).join(F.broadcast(picked), "doc_id")


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn the rules from labelled documents (``labels``: ``doc_id``, ``quality`` 0/1)."""
    rows = labelled_features(docs, labels, max_labelled).select("doc_id", "good", *FEATURES).toPandas()
    rows = rows.sort_values(["doc_id", *FEATURES]).sample(frac=1, random_state=0)
    return learn_rules({f: rows[f].to_numpy(float) for f in FEATURES}, rows["good"].to_numpy() == 0)


def _judged(stats: DataFrame, rules: list[Rule]) -> DataFrame:
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        features(stats)
        .withColumn("base_failed", failed)
        .withColumn("rejected_by", verdict(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
        .drop(*FEATURES)
    )


def judge(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Statistics of every document with ``base_failed``, ``rejected_by`` and ``kept``.

    A text of fewer than ten words, or with more than a fifth of its words in
    repeated windows, fails outright (so do null and empty texts); the learned
    rules judge the others. One row per row of ``docs``.
    """
    return _judged(text_statistics(docs), fit(docs, labels, max_labelled))


def accepted(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    counts = F.arrow_udf(_count, "struct<" + ",".join(f"{c}:long" for c in COUNTS) + ">")
    measured = docs.select(F.struct("*").alias("row"), counts("text").alias("counts")).select("row", "counts.*")
    return _judged(measured, fit(docs, labels, max_labelled)).where("kept").select("row.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    return judge(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
