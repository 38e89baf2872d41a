"""Keyed current-state tables kept as committed Parquet versions.

A table lives under ``root``. Each version is a folder: ``d=<version>-<attempt>``
holds only the rows of changed keys, ``v=<version>-<attempt>`` the whole state.
Readers merge the newest whole state with the changes since then, and every
``COMPACT_EVERY`` versions the merged state is written whole, so a small update
writes little and reading stays bounded.

A version counts once Spark's job commit has written its ``_SUCCESS`` marker,
so a job stopped half-way leaves no visible change. Nothing is ever deleted: a
retried attempt writes a fresh folder, and attempts of one version hold the
same rows because each is derived only from earlier committed versions and the
same input.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from classlens.operators.versions import latest_per_key


COMPACT_EVERY = 16
Combiner = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A current-state table under ``root`` (any Hadoop-compatible path).

    ``combine`` picks the current rows out of rows of several versions. It
    must give the same result when applied to parts first and to their union
    then, as keeping the newest row of each key does. Tables whose versions
    only add rows need none.
    """

    def __init__(self, spark: SparkSession, root: str, combine: Combiner | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.combine = combine

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def committed(self) -> dict[int, str]:
        """Committed versions and one folder holding each, a whole state before changes."""
        jvm, fs, path = self._fs()
        if not fs.exists(path):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name[:2] in ("v=", "d=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                version = int(name[2:].split("-")[0])
                found[version] = max(found.get(version, ""), status.getPath().toString())
        return found

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self.committed() if before is None or v < before]
        return max(versions) if versions else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current state (as of the newest version older than ``before`` if given)."""
        paths = []
        for version, path in sorted(self.committed().items(), reverse=True):
            if before is None or version < before:
                paths.append(path)
                if "/v=" in path:
                    break
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        return rows if len(paths) == 1 else self.combine(rows)

    def read_all(self, before: int | None = None) -> DataFrame | None:
        """All committed versions together, for tables whose versions each add rows."""
        paths = [path for version, path in self.committed().items() if before is None or version < before]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, df: DataFrame, version: int, kind: str = "v") -> None:
        """Write ``df`` as ``version`` in a fresh attempt folder."""
        df.write.mode("errorifexists").parquet(f"{self.root}/{kind}={version:012d}-{uuid.uuid4().hex}")

    def merge(self, updates: DataFrame, version: int) -> None:
        """Make ``updates`` part of the state, as ``version``.

        Only they are written, except where a whole state is due. That one is
        derived from versions older than ``version``, so running one version
        again changes nothing.
        """
        before = self.read(before=version) if version % COMPACT_EVERY == 0 else None
        if before is None:
            self.write(self.combine(updates), version, "d")
        else:
            self.write(self.combine(before.unionByName(updates)), version)

    def next_version(self) -> int:
        latest = self.latest_version()
        return 1 if latest is None else latest + 1


def keep_latest(keys: Sequence[str], version_col: str) -> Combiner:
    """Combiner keeping the newest version per key (NULL version newest)."""
    return lambda rows: latest_per_key(rows, keys, version_col)


def upsert_latest(
    spark: SparkSession, root: str, rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Merge replicated versions into the current-state table at ``root`` and
    return the new current state. Rows that the state already has are not
    written again."""
    table = KeyedTable(spark, root, keep_latest(keys, version_col))
    known = table.read()
    changed = table.combine(rows)
    table.merge(changed if known is None else changed.exceptAll(known), table.next_version())
    return table.read()
