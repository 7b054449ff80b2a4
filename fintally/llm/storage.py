"""Intermediate tables in the cluster's shared folder, a fixed-size filter of repeated keys, and the memory of Python processes."""

from __future__ import annotations

import ctypes
import inspect
from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.session import new_run_dir

#: Bits of a key filter: 16 MB, whatever the size of the corpus.
FILTER_BITS = 27


#: Text that Spark hands to a Python worker at once.
BATCH_BYTES = 6 << 20


def small_batches(spark: SparkSession) -> None:
    """Cut the batches for Python workers by size, so that long texts do not add up in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def release_memory() -> None:
    """Give what this process has freed back to the system; Arrow and the C library keep it otherwise."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it, others keep less
        trim(0)


def lean(work: Callable) -> Callable:
    """Release memory after each batch of ``work``, a pandas UDF or a generator for ``mapInPandas``.

    Python workers live on from task to task and share an executor's memory with its JVM.  Each
    would keep the most that any batch of any earlier job has taken.  The same holds for the
    driver's Python and functions that gather rows there.
    """
    if inspect.isgeneratorfunction(work):

        def run(batches):
            for rows in work(batches):
                yield rows
                del rows
                release_memory()
            release_memory()
    else:

        def run(*columns, **named):
            try:
                return work(*columns, **named)
            finally:
                release_memory()

    return wraps(work)(run)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under spark.checkpoint.dir and return a reader of it.

    Later steps then start from files that survive the loss of an executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """What tells documents apart: the doc_id, or without one a checksum of the text."""
    return F.coalesce(docs["doc_id"].cast("string"), F.md5(docs["text"]))


class KeyFilter:
    """A bitmap of 64-bit keys: never misses a key it was built from, may let others pass.

    It only spares later steps the keys that cannot matter.  Its size is fixed, so with very
    many keys it lets more of the others pass and saves less; results do not depend on it.
    """

    def __init__(self, spark: SparkSession, bits: np.ndarray):
        self.shared = spark.sparkContext.broadcast(bits)

    def __getstate__(self) -> dict:
        return {"shared": self.shared}

    def has(self, keys: np.ndarray) -> np.ndarray:
        spots = keys & np.uint64((1 << FILTER_BITS) - 1)
        words = self.shared.value[(spots >> np.uint64(6)).astype(np.int64)]
        return (words >> (spots & np.uint64(63))) & np.uint64(1) == 1


@lean
def key_filter(keys: DataFrame, column: str) -> KeyFilter:
    """The filter of all values of a long column; at most 2**21 words of it reach the driver."""
    spot = F.col(column).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = (
        keys.select(F.shiftright(spot, 6).alias("word"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits"))
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    found = words.toArrow()
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return KeyFilter(keys.sparkSession, bits)
