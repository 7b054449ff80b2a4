"""Ranks all documents for each query text by the words that they share.

Many queries share words, and often the same sets of words.  Before the documents are read, pairs
of addends that several queries have in common are replaced by one sum, again and again, so that
the queries become the outputs of a graph of shared sums.  Each document's weights are then added
up once for every sum of the graph, however many queries use it.

The documents are read twice: for the corpus counts of the query words, then for the scores.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fintally.llm.storage import small_batches

TOP = 20
#: Words of the queries that are answered in one pass; more queries take further passes.
PASS_WORDS = 1 << 14
#: How far apart, in order of frequency, two addends may stand to be found as a pair.
NEAR = 16
#: Numbers in the table of all sums for the documents that are scored at once.
TABLE = 1 << 22

_KEPT = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(c if c >= 0x80 or c in _KEPT else 0x20 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


def share_sums(queries: list[list[int]], n_values: int) -> list[tuple[int, int]]:
    """Replace pairs of addends that several queries share by sums, changing ``queries`` in place.

    Addends below ``n_values`` are given values; the others are the returned sums, in order.
    """
    sums: list[tuple[int, int]] = []
    while True:
        users = Counter(a for q in queries for a in q)
        holders = defaultdict(list)
        for number, q in enumerate(queries):
            q.sort(key=lambda a: (-users[a], a))
            for i, a in enumerate(q):
                for b in q[i + 1 : i + 1 + NEAR]:
                    holders[a, b].append(number)
        before = len(sums)
        for (a, b), numbers in sorted(((p, n) for p, n in holders.items() if len(n) > 1), key=lambda e: (-len(e[1]), e[0])):
            both = [queries[n] for n in numbers if a in queries[n] and b in queries[n]]
            if len(both) > 1:
                for q in both:
                    q.remove(a)
                    q.remove(b)
                    q.append(n_values + len(sums))
                sums.append((a, b))
        if len(sums) == before:
            return sums


class Queries:
    """Query texts as a graph of shared sums over their words."""

    def __init__(self, rows: list[tuple[int | None, bytes | None]]):
        self.item_ids = [item_id for item_id, _ in rows]
        self.words: dict[bytes, int] = {}
        leaves: dict[tuple[int, int], int] = {}  # a word and how often the query says it
        self.parts = [
            [leaves.setdefault((self.words.setdefault(w, len(self.words)), n), len(leaves)) for w, n in Counter(terms(text)).items()] for _, text in rows
        ]
        self.sums = share_sums(self.parts, len(leaves))
        self.leaf_word, self.leaf_times = (np.array(c, np.int64) for c in zip(*leaves, strict=True)) if leaves else (np.empty(0, np.int64),) * 2

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Each query's score (rows) in each document (columns), from the value of each word there."""
        n = len(self.leaf_word)
        table = np.empty((n + len(self.sums), values.shape[1]), np.int64)
        np.multiply(values[self.leaf_word], self.leaf_times[:, None], out=table[:n])
        for i, (a, b) in enumerate(self.sums, n):
            np.add(table[a], table[b], out=table[i])
        out = np.zeros((len(self.parts), values.shape[1]), np.int64)
        for row, parts in zip(out, self.parts, strict=True):
            for part in parts:
                row += table[part]
        return out


def _counted(texts: Iterable[bytes | None], words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The length of each document in terms; then document, word and count of each query word found."""
    lengths, found, sizes = [], [], []
    for text in texts:
        said = terms(text)
        known = [words[w] for w in said if w in words]
        lengths.append(len(said))
        sizes.append(len(known))
        found += known
    keys = np.repeat(np.arange(len(sizes)), sizes) * max(1, len(words)) + np.array(found, np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    return np.array(lengths, np.int64), *np.divmod(keys, max(1, len(words))), counts


def _corpus(docs: DataFrame, words: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the number of documents that hold each query word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(words) + 2, np.int64)
        for batch in batches:
            lengths, _, word, _ = _counted(batch.column("text").to_pylist(), words)
            totals[:-2] += np.bincount(word, minlength=len(words))
            totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(totals)), pa.array(totals[totals > 0])], ["word", "n"])

    totals = np.zeros(len(words) + 2, np.int64)
    found = docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    totals[found["word"].to_numpy()] = found["n"].to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _best(rows: np.ndarray) -> np.ndarray:
    """The first rows of each query (query, score, id is null, id): highest score, then smallest id."""
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], -rows[:, 1], rows[:, 0]))]
    first = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - first < TOP]


def _search(docs: DataFrame, queries: Queries) -> DataFrame:
    n_docs, n_terms, df = _corpus(docs, queries.words)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    step = max(1, TABLE // (len(queries.leaf_word) + len(queries.sums) + len(queries.parts) + 1))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.empty((0, 4), np.int64), np.ones(len(queries.parts), np.int64)
        for whole in batches:
            for begin in range(0, whole.num_rows, step):
                batch = whole.slice(begin, step)
                lengths, doc, word, times = _counted(batch.column("text").to_pylist(), queries.words)
                damping = np.array([75 + 25 * n * n_docs // max(1, n_terms) for n in lengths.tolist()], np.int64)
                values = np.zeros((len(weights), batch.num_rows), np.int64)
                values[word, doc] = weights[word] * (10**9 * times // (1000 * times + 12 * damping[doc]))
                scores = queries.scores(values)
                query, at = np.nonzero(scores >= least[:, None])
                ids = batch.column("doc_id")
                null, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
                best = _best(np.vstack([best, np.column_stack([query, scores[query, at], null[at], ids[at]])]))
                full = np.flatnonzero(np.bincount(best[:, 0], minlength=len(least)) == TOP)
                least[full] = best[np.searchsorted(best[:, 0], full, "right") - 1, 1]
        item_ids = pa.array([queries.item_ids[q] for q in best[:, 0]], pa.int64())
        doc_ids = pa.array(best[:, 3], mask=best[:, 2] == 1)
        yield pa.RecordBatch.from_arrays([pa.array(best[:, 0]), item_ids, doc_ids, pa.array(best[:, 1])], ["query", "item_id", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(ranked, "query long, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).filter(F.col("rank") <= TOP).select("item_id", "rank", "doc_id", "score")


def _passes(items: DataFrame) -> Iterator[Queries]:
    rows, size = [], 0
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).distinct().orderBy("item_id", "text").toLocalIterator():
        rows.append((item_id, text))
        size += len(set(terms(text)))
        if size >= PASS_WORDS:
            yield Queries(rows)
            rows, size = [], 0
    if rows or not size:
        yield Queries(rows)


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the 20 documents that suit each item best.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A document scores for each word of
    the item, repeats included: more for rare words and for repeated ones, less in long documents.
    Only scores above 0 count; equal ones stand by doc_id, nulls last.  A repeated row of ``docs``
    is another document, a repeated row of ``items`` is the same item; null and empty texts have
    no words and find nothing.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return reduce(DataFrame.unionByName, (_search(docs, q) for q in _passes(items)))
