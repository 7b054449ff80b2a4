"""A table with one row per key that grows by merging batches.

A batch is first reduced to one row per key and stored by itself.  Its columns can be merged:
counts and sums add up, the newest version is a maximum.  So the current table is the merge of all
batches, in whatever order their rows arrived, and no state outside the table is needed.

``compact`` stores the merge as a new base, named after the last batch in it; readers start from
the newest base and add the later batches.  A batch that is repeated after a failure finds itself
stored already and changes nothing.  Half-written folders lack Spark's success marker and are
ignored.  Folders are never rewritten or removed; what a base replaces can be deleted once no
reader uses it any more (see ``replaced``).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

#: Batches after which a long-running stream compacts its table.
COMPACT_AFTER = 100


class MergedTable:
    """``merges`` names every column that is no key and the aggregate that merges it."""

    def __init__(self, path: str, keys: tuple[str, ...], merges: Mapping[str, Callable[[str], Column]]):
        self.path = path.rstrip("/")
        self.keys = keys
        self.merges = merges

    def _complete(self, spark: SparkSession, kind: str) -> dict[int, str]:
        """The finished folders of a kind by batch."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}/*/_SUCCESS")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        names = (re.fullmatch(r"(\d+)-\w+", status.getPath().getParent().getName()) for status in found)
        return {int(n.group(1)): f"{self.path}/{kind}/{n.group(0)}" for n in names if n}

    def _parts(self, spark: SparkSession) -> tuple[list[str], list[str], int]:
        """The folders that make up the current table, those that they replace, and the last batch."""
        bases, batches = self._complete(spark, "base"), self._complete(spark, "batches")
        last = max(bases, default=-1)
        current = [path for batch, path in sorted(batches.items()) if batch > last]
        old = [path for n, path in (*bases.items(), *batches.items()) if n <= last and path != bases[last]]
        return ([bases[last]] if bases else []) + current, old, max((last, *batches))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*(merge(name).alias(name) for name, merge in self.merges.items()))

    def add(self, rows: DataFrame, batch: int) -> None:
        """Merge the rows of a batch, given with the table's columns; a batch counts once."""
        spark = rows.sparkSession
        if batch not in self._complete(spark, "batches") and batch > max(self._complete(spark, "base"), default=-1):
            self._merged(rows).write.parquet(f"{self.path}/batches/{batch}-{uuid.uuid4().hex}")

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per key; NULL is a key like any other."""
        paths, _, _ = self._parts(spark)
        rows = spark.read.parquet(*paths)
        return rows if len(paths) == 1 else self._merged(rows)

    def compact(self, spark: SparkSession, after: int = 1) -> None:
        """Store the current table as one folder, if more than ``after`` folders make it up."""
        paths, _, last = self._parts(spark)
        if len(paths) > after:
            self._merged(spark.read.parquet(*paths)).write.parquet(f"{self.path}/base/{last}-{uuid.uuid4().hex}")

    def stored_in(self, spark: SparkSession) -> list[str]:
        """The folders that hold the current table; just one after ``compact``."""
        return self._parts(spark)[0]

    def replaced(self, spark: SparkSession) -> list[str]:
        """Folders that no new reader needs."""
        return self._parts(spark)[1]
