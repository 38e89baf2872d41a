"""Quarantine tables for rows that reports must drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_quarantine(df: DataFrame, path: str, reason: str) -> None:
    """Add rejected rows that the quarantine table at ``path`` does not hold yet.

    Rows are stamped with the reason and the time of the run. A repeated run
    adds nothing, and stored rows are never replaced.
    """
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        df = df.exceptAll(spark.read.parquet(path).select(df.columns))
    (
        df.withColumn("quarantine_reason", F.lit(reason))
        .withColumn("quarantined_at", F.current_timestamp())
        .write.mode("append")
        .parquet(path)
    )
