"""Intermediate results kept as tables in the shared checkpoint folder.

A saved table cuts the plan behind it: later steps read files that every
executor can reach, so a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from classlens.session import checkpoint_root

# A row can hold some megabytes. Parquet looks at the size of what it gathers only
# every hundred rows unless told so, and readers take all rows of a group at once.
LAYOUT = {"compression": "zstd", "parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def saved(rows: DataFrame, *folders: str) -> DataFrame:
    """``rows`` written once to a new folder and read back, in a subfolder for each value of ``folders``."""
    path = f"{checkpoint_root(rows.sparkSession)}/corpus-{uuid.uuid4().hex}"
    rows.write.options(**LAYOUT).partitionBy(*folders).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
