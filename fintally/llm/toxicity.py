"""Toxicity by multiple-instance learning: sentences are scored, documents carry the labels.

A document is toxic if any of its sentences is, so the sentence probabilities are combined
by noisy-or, ``1 - prod(1 - p)``, and the sentence model is trained through that formula from
document labels alone.  Afterwards the same sentence scores say where the offence is.

A sentence's log-odds are a bias plus one learned weight for each distinct word and for the
word's first letters, so that inflected and compounded forms of an insult count too.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.llm.storage import lean, small_batches

#: Rows of each label that are collected to fit the model; every other step reads all rows.
MAX_TRAINING_ROWS = 2_500
#: A sentence without an end is scored in pieces of so many words.
MAX_SENTENCE_WORDS = 40
REJECT_FROM = 0.7

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_BUCKETS = 1 << 18
_PREFIXES = (4, 5, 6)
_MAX_KEPT_WORDS = 200_000


def _features(word: str) -> list[int]:
    """Buckets of the word and of its beginnings."""
    parts = [word + "$", *(word[:n] for n in _PREFIXES if len(word) >= n)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % _BUCKETS for p in parts]


class _Features(dict):
    def __missing__(self, word: str) -> list[int]:
        value = self[word] = _features(word)
        return value


def sentences(text: str | None) -> list[tuple[int, int, list[str]]]:
    """(start, end, words) of each sentence of the whole text; pieces of over-long ones."""
    out = []
    for m in _SENTENCE.finditer(text or ""):
        found = _WORD.findall(m.group().lower())
        if len(found) <= MAX_SENTENCE_WORDS:
            if found:
                out.append((m.start(), m.end(), found))
            continue
        places = [w.span() for w in _WORD.finditer(m.group())]
        for i in range(0, len(places), MAX_SENTENCE_WORDS):
            piece = places[i : i + MAX_SENTENCE_WORDS]
            start, end = m.start() + piece[0][0], m.start() + piece[-1][1]
            out.append((start, end, _WORD.findall((text or "")[start:end].lower())))
    return out


class _Weights(dict):
    """The summed weight of each distinct word, looked up once per task."""

    def __init__(self, table: np.ndarray):
        super().__init__()
        self.table = table

    def __missing__(self, word: str) -> float:
        value = self[word] = float(self.table[_features(word)].sum())
        return value


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _log_none(p: np.ndarray) -> float:
    """Log of the probability that no sentence is toxic."""
    return float(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def sentence_scores(self, found: list[tuple[int, int, list[str]]], known: _Weights) -> np.ndarray:
        logits = np.array([sum(map(known.__getitem__, dict.fromkeys(ws))) for _, _, ws in found]) + self.bias
        return _chance(logits)

    def score(self, text: Column) -> Column:
        """``struct<score double, spans array<struct<start, end, score>>>`` for each whole text.

        ``spans`` are the character positions of sentences that alone reach ``REJECT_FROM``.
        Null and empty texts have no sentence: score 0, no spans.
        """
        model = self

        @F.pandas_udf("score double, spans array<struct<start:int,end:int,score:double>>")
        @lean
        def scored(batches: pd.Series) -> pd.DataFrame:
            known = _Weights(model.weights)
            rows = []
            for value in batches:
                if len(known) > _MAX_KEPT_WORDS:
                    known.clear()
                found = sentences(value)
                p = model.sentence_scores(found, known)
                spans = [(found[i][0], found[i][1], float(p[i])) for i in np.flatnonzero(p >= REJECT_FROM)]
                rows.append((-float(np.expm1(_log_none(p))), spans))
            return pd.DataFrame(rows, columns=["score", "spans"])

        return scored(text)


def sentence_features(text: str | None, known: _Features) -> tuple[np.ndarray, np.ndarray]:
    """The features of each sentence's distinct words, and how many each sentence has."""
    found = [[f for w in dict.fromkeys(ws) for f in known[w]] for _, _, ws in sentences(text)]
    return np.fromiter((f for fs in found for f in fs), np.int32), np.array([len(fs) for fs in found], np.int32)


def fit_noisy_or(found: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = 6, rate: float = 0.3, min_docs: int = 5, decay: float = 1e-4) -> ToxicityModel:
    """Stochastic gradient descent (AdaGrad steps) on the log-likelihood of the noisy-or.

    ``found`` has the ``sentence_features`` of each text.  Features of fewer than ``min_docs``
    texts keep weight 0: they would let the model learn single documents by heart instead of what
    toxic sentences have in common.
    """
    weights, squares = np.zeros(_BUCKETS), np.full(_BUCKETS, 1e-2)
    bias, bias_squares, order = -5.0, 1.0, np.random.default_rng(7)
    seen_in = np.zeros(_BUCKETS, np.int32)
    for flat, _ in found:
        seen_in[np.unique(flat)] += 1
    bags = []
    for flat, sizes in found:
        n, owner = len(sizes), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        shared = seen_in[flat] >= min_docs
        touched, where = np.unique(flat[shared], return_inverse=True)
        bags.append((touched, where.astype(np.int32), owner[shared], n))
    shuffled = order.permutation(len(bags))
    held, used = shuffled[::5], np.delete(shuffled, np.s_[::5])
    for _ in range(epochs):
        for i in used[order.permutation(len(used))]:
            touched, where, owner, n = bags[i]
            if not n:
                continue
            p = _chance(np.bincount(owner, weights[touched][where], n) + bias)
            none = np.exp(_log_none(p))
            slope = p if not labels[i] else -p * none / max(1 - none, 1e-9)
            g = np.bincount(where, slope[owner], len(touched)) + decay * weights[touched]
            squares[touched] += g * g
            weights[touched] -= rate * g / np.sqrt(squares[touched])
            total = slope.sum()
            bias_squares += total * total
            bias -= rate * total / np.sqrt(bias_squares)
    # The descent ranks sentences well before their odds have grown to size: fit scale and bias on the held-out fifth.
    sums = [(np.bincount(owner, weights[touched][where], n), labels[i]) for i in held for touched, where, owner, n in [bags[i]] if n]

    def loss(scale: float, shift: float) -> float:
        total = 1e-3 * (scale - 1) ** 2
        for z, label in sums:
            log_none = _log_none(_chance(scale * z + shift))
            total -= np.log(max(-np.expm1(log_none), 1e-9)) if label else log_none
        return total

    scale, bias = min(((a, a * bias + c) for a in (0.7, 1, 1.4, 2, 2.8) for c in np.arange(-4, 8.1, 0.5)), key=lambda x: loss(*x))
    return ToxicityModel((scale * weights).astype(np.float32), float(bias))


@lean
def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` documents of each label, drawn by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; rows with a null label are left
    out.  Without a labelled document, the model calls nothing toxic.
    """
    small_batches(docs.sparkSession)
    picked = None
    for value in (0, 1):
        rows = labels.filter(F.col("toxic") == value).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        picked = rows if picked is None else picked.unionByName(rows)

    @F.pandas_udf("flat binary, sizes binary")
    @lean
    def described(texts: pd.Series) -> pd.DataFrame:
        known = _Features()
        return pd.DataFrame([[x.tobytes() for x in sentence_features(t, known)] for t in texts], columns=["flat", "sizes"])

    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", described("text").alias("f"))
    rows = rows.select("doc_id", "toxic", "f.*").orderBy("doc_id", "flat", "sizes").toArrow()
    found = [(np.frombuffer(f.as_buffer(), np.int32), np.frombuffer(n.as_buffer(), np.int32)) for f, n in zip(rows["flat"], rows["sizes"], strict=True)]
    return fit_noisy_or(found, rows["toxic"].to_pylist())


def toxic_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score, predicted (1 from ``REJECT_FROM``) and offending spans of every document."""
    scored = docs.select("doc_id", model.score(F.col("text")).alias("s"))
    return scored.select(
        "doc_id", F.col("s.score").alias("score"), (F.col("s.score") >= REJECT_FROM).cast("int").alias("predicted"), F.col("s.spans").alias("spans")
    )


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents below ``REJECT_FROM``, with all their columns; repeated rows stay repeated."""
    return docs.filter(model.score(docs["text"])["score"] < REJECT_FROM)
