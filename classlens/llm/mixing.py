"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same number of expected copies: the
source's target over its size. Walking through the source in a fixed order,
the expected copies add up; a random offset is added once, and a document is
emitted once for every whole number that the sum crosses at it. Documents are
walked roughly by size, so the mix also meets its target in words, not only
in documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlens.llm.saved import saved

WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
MIX_SHARE = 1.5  # size of the mix, as a share of all sources
MAX_REPEAT = 2  # a source may be taken this many times at most
STRIPES = 64  # parts of a size class, so that no source or size is one task's work
ONE = 1 << 28  # expected copies are whole multiples of 1 / ONE: sums are exact in any order


def word_count(text: Column) -> Column:
    """Words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_repeat: float = MAX_REPEAT,
) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources share the mix by weight. One that would exceed ``max_repeat``
    times its size stops there and the rest share its excess, again by
    weight. That ends at ``min(limit, level * weight)`` with one level for
    all; walking the sources by limit over weight finds it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", max_repeat * F.col("source_size"))
    everything = Window.partitionBy()
    walk = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = walk.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(
        "level",
        (F.sum("source_size").over(everything) * mix_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / F.sum("weight").over(walk.rowsBetween(0, Window.unboundedFollowing)),
    )
    reached = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    rows = rows.withColumn("level", F.min(reached).over(everything)["level"])
    return rows.withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit")).drop(
        "weight", "limit", "level"
    )


def copies(docs: DataFrame, seed: int = 0, **mix: object) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size``) with ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix takes the row, at most the repeat limit
    rounded up. Null sources form one source of their own; a source without
    words has nothing to take and takes nothing. Other columns are kept, but
    for those named like the three that are added. Reruns agree, whatever the partitioning.
    """
    size_class = F.floor(8 * F.log2(F.col("size") + 1)).cast("int")
    stripe = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(STRIPES)).cast("int")
    named = F.coalesce("source", F.lit(""))
    group = {"_named": named, "_no_name": F.col("source").isNull(), "_class": size_class, "_stripe": stripe}
    keys = list(group)
    rows = docs.drop("source_size", "target", "copies").withColumns(group)
    groups = rows.groupBy(*keys).agg(
        F.first("source").alias("_source"), F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_size")
    )
    sizes = groups.groupBy(F.col("_source").alias("source")).agg(
        F.sum("_size").alias("source_size"), F.sum("_rows").alias("_all")
    )
    targets = source_targets(sizes, **mix).select(
        F.coalesce("source", F.lit("")).alias("_named"), F.col("source").isNull().alias("_no_name"), "source_size", "target"
    )
    earlier = Window.partitionBy("_named", "_no_name").orderBy("_class", "_stripe").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    groups = groups.join(targets, ["_named", "_no_name"]).select(*keys, "_before", "source_size", "target")
    within = Window.partitionBy(*keys).orderBy("size", F.xxhash64("doc_id"), "doc_id")
    rows = rows.withColumn("_place", F.row_number().over(within)).join(groups, keys)
    step = F.coalesce(F.round(F.try_divide("target", "source_size") * ONE), F.lit(0)).cast("long")
    offset = F.pmod(F.xxhash64("_named", "_no_name", F.lit(seed)), F.lit(ONE))
    end = (F.col("_before") + F.col("_place")) * step + offset
    crossed = F.shiftright(end, 28) - F.shiftright(end - step, 28)
    return rows.withColumn("copies", crossed).drop(*keys, "_place", "_before")


def mix_documents(docs: DataFrame, seed: int = 0, **mix: object) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with the same columns."""
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = copies(packed, seed, **mix).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))  # texts are read once
    return copies(sized).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
