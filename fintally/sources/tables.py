"""Readers for the raw tables.

A source is one Parquet dataset per table under a root folder
(``<root>/<name>.parquet``, a file or a folder of part files).  Reads use the
declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.sources.schemas import SOURCE_SCHEMAS

# Largest lookup we are willing to ship to every executor.  Lookups above it are
# joined with an ordinary shuffle join instead.
MAX_BROADCAST_ROWS = 1_000_000


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(root, name))


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check is one count of a lookup table (answered from Parquet footers); above
    the bound the table is returned unmarked and Spark picks a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


class Sources:
    """The raw tables of one root folder, read lazily and at most once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        self._lookups: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]

    def lookup(self, name: str) -> DataFrame:
        """A small reference table, marked for broadcast when its size allows (checked once)."""
        if name not in self._lookups:
            self._lookups[name] = sized_broadcast(self[name])
        return self._lookups[name]
