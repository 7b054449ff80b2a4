"""Reversible line dedup: exact reference counts, with sharded cuckoo filters in front.

A ``LineIndex`` keeps which documents hold which lines, as a ledger of additions and removals.
Documents can be inserted and deleted in any order; the counts that follow from the ledger are
always those of the documents present.  Lines held by at least ``min_docs`` documents are
*repeated*: all documents but the one with the largest id lose them.

Repeated lines are also in cuckoo filters, one for each shard of the hash space.  Filters
support deletion, so each insert or delete of documents only adds the lines that became
repeated and takes out those that no longer are.  A filter never misses a line, so lines that
it does not know stay without a look at the exact counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.storage import small_batches, stored

_BLANKS = b" \t\n\r\x0b\x0c"
SLOTS = 4
_MAX_KICKS = 500
#: Filters are sent to the tasks up to this size; beyond it every line is looked up in the exact counts.
MAX_SENT_BYTES = 64 << 20


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit hash of the line without blanks at its ends and with A-Z folded; None if it is short."""
    line = line.strip(_BLANKS).lower()
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line)


class CuckooFilter:
    """A set of 128-bit keys as 16-bit fingerprints in buckets of four, with deletion."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells  # (buckets, SLOTS), 0: free; the number of buckets is a power of two

    @classmethod
    def sized(cls, n_keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(3, int(n_keys / SLOTS / 0.8)).bit_length(), SLOTS), np.uint16))

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[:2], "little") or 1
        one = int.from_bytes(key[4:12], "little") & (len(self.cells) - 1)
        return mark, one, self._other(one, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995) & (len(self.cells) - 1))

    def __contains__(self, key: bytes) -> bool:
        mark, one, two = self._places(key)
        return mark in self.cells[one] or mark in self.cells[two]

    def add(self, key: bytes) -> bool:
        """False if there is no room left; the filter must then be built anew, larger."""
        mark, bucket, two = self._places(key)
        for at in (bucket, two):
            free = np.flatnonzero(self.cells[at] == 0)
            if len(free):
                self.cells[at, free[0]] = mark
                return True
        for kick in range(_MAX_KICKS):
            slot = (kick + mark) % SLOTS
            mark, self.cells[bucket, slot] = int(self.cells[bucket, slot]), mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.cells[bucket] == 0)
            if len(free):
                self.cells[bucket, free[0]] = mark
                return True
        return False

    def remove(self, key: bytes) -> None:
        """``key`` must have been added."""
        mark, one, two = self._places(key)
        for at in (one, two):
            found = np.flatnonzero(self.cells[at] == mark)
            if len(found):
                self.cells[at, found[0]] = 0
                return


class LineIndex:
    """The lines of a growing and shrinking set of documents (doc_id, text)."""

    def __init__(self, spark: SparkSession, min_chars: int = 20, min_docs: int = 3, shards: int = 64):
        small_batches(spark)
        self.spark, self.min_chars, self.min_docs, self.shards = spark, min_chars, min_docs, shards
        self.ledger: DataFrame | None = None
        self.repeated = spark.createDataFrame([], "key binary, keeper long")
        self.filters = spark.createDataFrame([], "shard int, cells binary")

    def _lines(self, docs: DataFrame, change: int) -> DataFrame:
        min_chars = self.min_chars

        @F.pandas_udf("array<binary>")
        def keys(texts: pd.Series) -> pd.Series:
            return pd.Series([list(dict.fromkeys(k for x in (t or "").encode("utf-8", "replace").split(b"\n") if (k := line_key(x, min_chars)))) for t in texts])

        named = docs.filter("doc_id is not null").select("doc_id", F.explode(keys("text")).alias("key"))
        return named.select("key", "doc_id", F.lit(change).alias("change"))

    def insert(self, docs: DataFrame) -> None:
        self._change(self._lines(docs, 1))

    def delete(self, docs: DataFrame) -> None:
        """Take out documents, with the texts they were inserted with."""
        self._change(self._lines(docs, -1))

    def _change(self, lines: DataFrame) -> None:
        lines = stored(lines, "line_ledger")
        self.ledger = lines if self.ledger is None else self.ledger.unionByName(lines)
        held = self.ledger.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).filter("n > 0")
        counts = held.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        now = stored(counts.filter(F.col("docs") >= self.min_docs).select("key", "keeper"), "repeated_lines")
        before, self.repeated = self.repeated, now
        added = now.join(before, "key", "left_anti").select("key", F.lit(True).alias("added"))
        gone = before.join(now, "key", "left_anti").select("key", F.lit(False).alias("added"))
        self._update_filters(added.unionByName(gone))

    def _update_filters(self, changes: DataFrame) -> None:
        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")

        def updated(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
            number = int((old if len(old) else new)["shard"].iloc[0])
            table = CuckooFilter(np.frombuffer(old["cells"].iloc[0], np.uint16).reshape(-1, SLOTS).copy()) if len(old) else CuckooFilter.sized(2 * len(new))
            for key in new["key"][~new["added"].astype(bool)]:
                table.remove(key)
            room = all(table.add(key) for key in new["key"][new["added"].astype(bool)])
            return pd.DataFrame({"shard": [number], "cells": [table.cells.tobytes() if room else None]})

        by_shard = self.filters.groupBy("shard").cogroup(changes.select(shard, "key", "added").groupBy("shard"))
        filters = stored(by_shard.applyInPandas(updated, "shard int, cells binary"), "line_filters")
        if filters.filter("cells is null").isEmpty():
            self.filters = filters
        else:  # a shard is full: build all from the exact counts, with room for as many again
            self.filters = self.spark.createDataFrame([], "shard int, cells binary")
            self._update_filters(self.repeated.select("key", F.lit(True).alias("added")))

    def _known(self) -> dict[int, CuckooFilter] | None:
        size = self.filters.agg(F.sum(F.octet_length("cells"))).first()[0] or 0
        if size > MAX_SENT_BYTES:
            return None
        return {r["shard"]: CuckooFilter(np.frombuffer(r["cells"], np.uint16).reshape(-1, SLOTS)) for r in self.filters.collect()}

    def dedup(self, docs: DataFrame) -> DataFrame:
        """doc_id, n_lines, n_dropped, kept_text and kept_sha256 of inserted documents.

        A null or empty text is one empty line.  Rows without a doc_id keep all their lines.
        """
        lines = self._lines(docs, 0)
        filters, shards = self._known(), self.shards
        if filters is not None:
            sent = self.spark.sparkContext.broadcast({k: f.cells for k, f in filters.items()})

            def maybe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                tables = {k: CuckooFilter(cells) for k, cells in sent.value.items()}
                for rows in batches:
                    yield rows[[s in tables and k in tables[s] for s, k in zip(rows["shard"], rows["key"], strict=True)]][["key", "doc_id"]]

            shard = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")
            lines = lines.select("key", "doc_id", shard).mapInPandas(maybe, "key binary, doc_id long")
        drops = lines.join(self.repeated, "key").filter("doc_id != keeper").groupBy("doc_id").agg(F.collect_set("key").alias("drops"))
        min_chars = self.min_chars

        @F.pandas_udf("n_lines long, n_dropped long, kept_text string, kept_sha256 string")
        def cut(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
            out = []
            for text, gone in zip(texts, drops, strict=True):
                own = (text or "").encode("utf-8", "replace").split(b"\n")
                gone = set(gone) if gone is not None else ()
                kept = [x for x in own if line_key(x, min_chars) not in gone] if gone else own
                raw = b"\n".join(kept)
                out.append((len(own), len(own) - len(kept), raw.decode(), hashlib.sha256(raw).hexdigest()))
            return pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept_text", "kept_sha256"])

        return docs.select("doc_id", "text").join(drops, "doc_id", "left").select("doc_id", cut("text", "drops").alias("c")).select("doc_id", "c.*")
