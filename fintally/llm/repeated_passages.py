"""Substring dedup by a join of phrases: cut passages that stand earlier in the corpus.

All phrases of 20 words are joined by hash over the whole corpus.  The words of each phrase that
stands earlier, in a smaller doc_id or before in the same document, go.  Overlapping and touching
phrases are reported as one factor, so factors are at least 20 words long.

Few phrases are indexed: each has an anchor, the smallest hash among its 8-word parts, and
phrases with an anchor that stands in one place only cannot be repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.llm.storage import KeyFilter, key_filter, small_batches
from fintally.llm.words import covered, hashed, words_of

PHRASE_WORDS = 20
ANCHOR_WORDS = 8
_PARTS = PHRASE_WORDS - ANCHOR_WORDS + 1


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` consecutive values."""
    width, out = 1, values
    while width * 2 <= size:
        out = pick(out[:-width], out[width:])
        width *= 2
    return pick(out[: len(values) - size + 1], out[size - width :]) if width < size else out


def phrase_anchors(parts: np.ndarray) -> np.ndarray:
    """Each phrase's anchor; ``parts`` are the hashes of all runs of ``ANCHOR_WORDS`` words."""
    return _sliding(parts, _PARTS, np.minimum) if len(parts) >= _PARTS else parts[:0]


def anchor_places(parts: np.ndarray) -> np.ndarray:
    """The hashes of all places that are an anchor of some phrase."""
    of_phrase = phrase_anchors(parts)
    if not len(of_phrase):
        return of_phrase
    padding = np.zeros(_PARTS - 1, np.uint64)
    best = _sliding(np.concatenate([padding, of_phrase, padding]), _PARTS, np.maximum)
    return parts[parts == best]


def _repeated_anchors(docs: DataFrame) -> KeyFilter:
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [anchor_places(parts) for _, parts in hashed(rows["text"], ANCHOR_WORDS)]
            keys, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint64), [])
            yield pd.DataFrame({"anchor": keys.view(np.int64), "n": n})

    counts = docs.select("text").mapInPandas(places, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return key_filter(counts.filter("n > 1"), "anchor")


def factors(starts: np.ndarray, size: int = PHRASE_WORDS) -> list[tuple[int, int]]:
    """Spans of words [from, to) covered by runs of overlapping or touching phrases at ``starts`` (ascending)."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > size)
    return [(int(a), int(b) + size) for a, b in zip(starts[np.r_[0, breaks + 1]], starts[np.r_[breaks, len(starts) - 1]], strict=True)]


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256, kept_text and the removed factors of every document.

    Kept words are joined by one blank.  Null and empty texts have no words and an empty kept
    text.  Rows with one doc_id are each parsed against the other documents and themselves.  Rows
    without a doc_id have no place in the order: they stay whole, and nothing repeats them.
    """
    small_batches(docs.sparkSession)
    repeated = _repeated_anchors(docs)

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, keys = [], []
            for doc_id, (_, parts, own) in zip(rows["doc_id"], hashed(rows["text"], ANCHOR_WORDS, PHRASE_WORDS), strict=True):
                if len(own):
                    own = own[repeated.has(phrase_anchors(parts))]
                    keys.append(own)
                    ids.append(np.full(len(own), doc_id, np.int64))
            if keys:
                found = pd.DataFrame({"phrase": np.concatenate(keys).view(np.int64), "doc_id": np.concatenate(ids)})
                yield found.groupby("phrase", sort=False, as_index=False)["doc_id"].min()

    named = docs.select("doc_id", "text").filter("doc_id is not null")
    index = named.mapInPandas(phrases, "phrase long, doc_id long").groupBy("phrase").agg(F.min("doc_id").alias("doc_id"))
    first = index.groupBy("doc_id").agg(F.collect_list("phrase").alias("first_here"))

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string, kept_text string, factors array<struct<start:int,end:int>>")
    def parsed(texts: pd.Series, firsts: pd.Series, named: pd.Series) -> pd.DataFrame:
        out = []
        for text, here, placed, (_, parts, own) in zip(texts, firsts, named, hashed(texts, ANCHOR_WORDS, PHRASE_WORDS), strict=True):
            words = words_of(text)
            starts = np.empty(0, np.int64)
            if placed and len(own):
                places = np.flatnonzero(repeated.has(phrase_anchors(parts)))
                keys, at = np.unique(own[places], return_index=True)  # at: where a phrase begins for the first time
                new = at[np.isin(keys, np.asarray(here, np.int64).view(np.uint64))] if here is not None else []
                starts = np.delete(places, new)
            if len(starts):
                gone = covered(starts, PHRASE_WORDS, len(words))
                kept = b" ".join([w for w, g in zip(words, gone, strict=True) if not g])
                out.append((len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode(), factors(starts)))
            else:
                kept = b" ".join(words)
                out.append((len(words), 0, hashlib.sha256(kept).hexdigest(), kept.decode(), []))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256", "kept_text", "factors"])

    joined = docs.select("doc_id", "text").join(first, "doc_id", "left")
    return joined.select("doc_id", parsed("text", "first_here", F.col("doc_id").isNotNull()).alias("p")).select("doc_id", "p.*")
