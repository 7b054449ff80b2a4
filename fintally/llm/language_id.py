"""Language identification: averaged hashed subword embeddings and a linear softmax.

Each text is the average of the embeddings of its hashed byte n-grams (letters only, words
kept apart by a blank), and a softmax over that average names the language.  Embeddings and
softmax are trained together by stochastic gradient descent.  A temperature fitted on
documents left out of the descent makes the probability honest, and a prediction whose
calibrated probability is below ``reject_below`` is marked as not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents of each language that are collected to fit the model.
MAX_TRAINING_ROWS = 800
UNDETERMINED = "und"

_BUCKETS = 1 << 14
_SIZES = (2, 3, 4)
_PIECE = 1 << 20
_LETTER = regex.compile(r"\p{L}")
# Bytes of ASCII letters (as lower case) and of all characters beyond ASCII; others are blanks.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_MULTIPLIER = np.uint32(2654435761)


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in the whole text."""
    raw = b" " + b" ".join(text.encode("utf-8", "replace").translate(_FOLD).split()) + b" "
    counts = np.zeros(_BUCKETS, np.int64)
    for at in range(0, len(raw), _PIECE):  # very long texts, in pieces that overlap by an n-gram
        codes = np.frombuffer(raw[at : at + _PIECE + max(_SIZES) - 1], np.uint8).astype(np.uint32)
        gram = codes
        for size in range(2, max(_SIZES) + 1):
            gram = (gram[:-1] << np.uint32(8)) | codes[size - 1 :]
            if size in _SIZES and len(gram):
                own = gram[:_PIECE] + np.uint32(size)
                counts += np.bincount((own * _MULTIPLIER) >> np.uint32(18), minlength=_BUCKETS)
    return counts


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # each bucket's embedding, already multiplied by the softmax weights
    bias: np.ndarray
    temperature: float
    reject_below: float

    def probabilities(self, text: str) -> np.ndarray:
        counts = subword_counts(text)
        return _softmax((counts @ self.table / max(1, counts.sum()) + self.bias) / self.temperature)

    def predict(self, text: Column) -> Column:
        """``struct<lang string, score double, accepted boolean>`` for each whole text.

        A null text, or one without a letter, is ``und`` with score 0 and not accepted.
        """
        model = self

        @F.pandas_udf("lang string, score double, accepted boolean")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for value in texts:
                if value is None or not model.languages or not _LETTER.search(value):
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                p = model.probabilities(value)
                best = int(p.argmax())
                rows.append((model.languages[best], float(p[best]), bool(p[best] >= model.reject_below)))
            return pd.DataFrame(rows, columns=["lang", "score", "accepted"])

        return predicted(text)


def fit(texts: list[str], langs: list[str], size: int = 16, epochs: int = 12, rate: float = 2.0, errors_passed: float = 0.01) -> LanguageModel:
    """Train on four fifths of the documents; calibrate temperature and rejection on the rest.

    ``reject_below`` is the probability under which ``errors_passed`` of the calibration
    documents lie, at most 0.5.
    """
    languages = sorted(set(langs))
    y = np.array([languages.index(x) for x in langs], np.int64)
    random = np.random.default_rng(11)
    embeddings = random.normal(0, 0.1, (_BUCKETS, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    bags = []
    for text in texts:
        counts = subword_counts(text)
        ids = np.flatnonzero(counts).astype(np.int32)
        bags.append((ids, (counts[ids] / max(1, counts.sum())).astype(np.float32)))
    order = random.permutation(len(texts))
    held, used = order[::5], np.delete(order, np.s_[::5])
    if not len(used):
        used = order

    def averages(rows: np.ndarray) -> np.ndarray:
        return np.stack([bags[i][1] @ embeddings[bags[i][0]] for i in rows]) if len(rows) else np.zeros((0, size), np.float32)

    for epoch in range(epochs if len(languages) > 1 else 0):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(used), max(1, len(used) // 16)):
            hidden = averages(rows)
            slope = _softmax(hidden @ weights + bias)
            slope[np.arange(len(rows)), y[rows]] -= 1
            slope /= len(rows)
            back = slope @ weights.T
            weights -= step * hidden.T @ slope
            bias -= 0.1 * step * slope.sum(axis=0)
            for i, g in zip(rows, back, strict=True):  # a bucket's share of an average is small, so its steps are larger
                embeddings[bags[i][0]] -= 20 * step * np.outer(bags[i][1], g)
    logits = averages(held) @ weights + bias
    nll = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), y[held]] + 1e-12).mean() if len(held) else 0.0
    temperature = float(min(np.geomspace(0.05, 10, 60), key=nll))
    best = _softmax(logits / temperature).max(axis=1) if len(held) else np.array([0.5])
    return LanguageModel(languages, (embeddings @ weights).astype(np.float64), bias.astype(np.float64), temperature, float(min(0.5, np.quantile(best, errors_passed))))


def train(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Fit on at most ``max_rows`` documents of each language.

    ``docs`` has doc_id, text and lang; rows without text, letters or language are left out.
    Rows are drawn by a hash of their id.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sizes = docs.filter(F.col("lang").isNotNull()).groupBy("lang").agg(F.count("*").alias("size"))
    texts: list[str] = []
    langs: list[str] = []
    # Keep a little more than needed of each language by hash, then exactly the first max_rows.
    share = (1.5 * max_rows + 50) / F.col("size")
    drawn = known.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    counts: dict[str, int] = {}
    for r in drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "text").toLocalIterator():
        if counts.get(r.lang, 0) < max_rows:
            counts[r.lang] = counts.get(r.lang, 0) + 1
            texts.append(r.text)
            langs.append(r.lang)
    return fit(texts, langs) if texts else LanguageModel([], np.zeros((_BUCKETS, 0)), np.zeros(0), 1.0, 0.5)
