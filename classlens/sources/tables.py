"""Readers for the input tables.

Tables live as Parquet under one base path (``<base>/<name>.parquet``). Each
reader applies the declared schema, so Catalyst prunes columns and pushes
filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classlens.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_trigger: int | None = None,
    pattern: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read the files of one table landing in ``folder`` as a stream.

    By default only files named ``<name>*.parquet`` are picked up, and the
    files inside folders of such names, so several tables may land in one
    folder; ``pattern`` overrides the name glob. ``files_per_trigger`` bounds
    each micro-batch; ``recursive`` also picks up files in sub-folders (such
    as one folder per delivery), with the glob applied to file names only.
    """
    path, glob = folder.rstrip("/"), pattern or f"{name}*.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if recursive:
        reader = reader.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    else:
        path = f"{path}/{glob}"
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the input tables under one base path."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
