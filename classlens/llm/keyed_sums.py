"""Sums over keys that many blocks of data share, answered to each block.

Each block sends every distinct key it holds once, with its own amount, to
the table partition the key belongs to. The partition adds up what all blocks
sent and answers each message key by key. Keys travel packed in arrays, and
no block or partition needs more memory than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.near_duplicates import sorted_runs
from classlens.llm.saved import saved

TALLIED = 6  # keys are tallied by count up to this one
MESSAGE = "part int, block long, keys binary, data binary"
REPLY = "part int, block long, reply binary, tallies array<long>"


def partition_bits(spark: SparkSession) -> int:
    """Two to this power is the number of table partitions: a few for each shuffle partition."""
    return max(6, (2 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def joined(replies: list[dict] | None, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(r["reply"] for r in replies or []), kind)


def messages(block: int, keys: np.ndarray, data: np.ndarray, bits: int) -> pa.RecordBatch:
    """Ordered keys and their data, a row for each table partition."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    cuts = [0, *cuts.tolist(), len(keys)]
    spans = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([p for p, _, _ in spans], pa.int32()),
            pa.array([block] * len(spans), pa.int64()),
            pa.array([keys[a:b].tobytes() for _, a, b in spans], pa.binary()),
            pa.array([data[a:b].tobytes() for _, a, b in spans], pa.binary()),
        ],
        names=["part", "block", "keys", "data"],
    )


def answer(messages: DataFrame, counts: bool) -> DataFrame:
    """Add up each key over all blocks and answer every message, key by key.

    Counts are answered as twice the sum, plus one for the first message that
    holds the key: of all blocks, that one speaks for the key later. Each
    partition also tallies keys by count, their number and the sum.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sorted_runs(batches, ["part"]):
            lists = [np.frombuffer(k.as_py(), np.uint64) for k in part["keys"]]
            ends = np.cumsum([0] + [len(k) for k in lists])
            distinct, first, key = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
            data = b"".join(d.as_py() for d in part["data"])
            tallies = None
            if counts:
                sums = np.bincount(key, np.frombuffer(data, np.uint32), len(distinct)).astype(np.uint64)
                answers = sums[key] * np.uint64(2)
                answers[first] += np.uint64(1)
                by_count = np.bincount(np.minimum(sums, TALLIED + 1).astype(np.int64), minlength=TALLIED + 2)
                tallies = [*by_count[1 : TALLIED + 1].tolist(), int((sums > 0).sum()), int(sums.sum())]
            else:
                values = np.frombuffer(data, np.float32).reshape(-1, 2)
                answers = np.column_stack([np.bincount(key, v, len(distinct)) for v in values.T]).astype(np.float32)[key]
            replies = [answers[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    part["part"].combine_chunks(),
                    part["block"].combine_chunks(),
                    pa.array(replies, pa.binary()),
                    pa.array([tallies] + [None] * (len(replies) - 1), pa.list_(pa.int64())),
                ],
                names=["part", "block", "reply", "tallies"],
            )

    return saved(messages.repartition("part").sortWithinPartitions("part", "block").mapInArrow(run, REPLY))


def with_replies(blocks: DataFrame, replies: DataFrame, name: str) -> DataFrame:
    """Give each block its replies in key order; a block's replies are no larger than its texts."""
    own = replies.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "reply"))).alias(name))
    return blocks.join(own, "block")


def tallies_of(replies: DataFrame) -> list[int]:
    rows = replies.select(F.posexplode("tallies")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").collect()
    return [r["n"] for r in rows] or [0] * (TALLIED + 2)
