"""From raw documents to token ids for training, in five stages.

Each stage works on what the one before it kept; its result is written as a
table and read again, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from classlens.llm import bpe, mixing, near_duplicates, passages, quality
from classlens.llm.saved import saved
from classlens.session import configure

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def configured(stage: Stage) -> Stage:
    """``stage`` with the session settings it relies on, whether it runs first or resumes alone."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
        return stage(configure(spark), docs, base)

    return run_stage


@configured
def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.accepted(docs, spark.read.parquet(f"{base}/labels.parquet"))


@configured
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_class(docs)


@configured
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of 50 words or more out of all documents but the first that has them."""
    return passages.without_passages(docs, passages.repeated_passages(docs))


@configured
def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each source as often as its target weight asks for."""
    return mixing.mix_documents(docs)


@configured
def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return bpe.encode(docs, bpe.vocabulary_path())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of the documents in ``base``, after all stages.

    Null, empty and very short texts fail the quality rules, so they never
    reach the mix. Of rows with one ``doc_id`` one stays. An empty table gives
    an empty result. Columns besides those of a documents table are carried
    along up to the last stage.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, base))
    return docs
