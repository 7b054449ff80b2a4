"""Quality rules: how far a document's letters and common words stray from its language.

Two histograms of each document, of character classes and of its language's common words, are
compared with those of the whole corpus in each language by Jensen-Shannon distance (0 to 1).
A document is judged by the language it is closest to, so a wrong language tag harms nobody.
Documents without a language, or in one with too little text for a histogram, are measured too,
but nothing tells whether the closest language is theirs: only their counts can reject them.
Short documents have ragged histograms: each distance counts only from a minimum length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.llm.storage import stored
from fintally.llm.words import covered, hashed, words_of

#: A common word makes up at least this share of its language's words: at most 500 a language.
MIN_WORD_SHARE = 0.002
#: Words that a language must have in the whole corpus for its histograms to be steady.
MIN_REFERENCE_WORDS = 1_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"


def _classes() -> np.ndarray:
    """The class of each UTF-8 byte: letters by case, digits, blanks, marks, symbols, lead bytes."""
    out = np.full(256, 7, np.uint8)  # other ASCII marks
    for b in range(256):
        c = chr(b)
        if b >= 0xC0:
            out[b] = 8 + (b >= 0xC4) + (b >= 0xE0) + (b >= 0xF0)  # Latin letters with marks, other scripts, CJK, emoji
        elif b >= 0x80:
            out[b] = 12  # continuation bytes, not counted
        elif c.isalpha():
            out[b] = int(c.isupper())
        elif c.isdigit():
            out[b] = 2
        elif c in " \t\r\x0b\x0c":
            out[b] = 3
        elif c == "\n":
            out[b] = 4
        elif c in ".,;:!?'\"()-":
            out[b] = 5
        elif b in SYMBOLS:
            out[b] = 6
    return out


_CLASS_OF, _N_CLASSES = _classes(), 12


def class_histogram(text: str | None) -> np.ndarray:
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    total = np.zeros(_N_CLASSES + 1, np.int64)
    for at in range(0, len(raw), 1 << 20):
        total += np.bincount(_CLASS_OF[raw[at : at + (1 << 20)]], minlength=_N_CLASSES + 1)
    return total[:_N_CLASSES]


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of histogram ``p`` to each row of shares ``q``; 1 if ``p`` is empty."""
    if not p.sum():
        return np.ones(len(q))
    held = np.flatnonzero(p)  # where p has nothing, each share of q counts as it is
    p, q = p[held] / p.sum(), q[:, held]
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        part = lambda a: np.where(a > 0, a * np.log2(a / m), 0).sum(axis=1)
        return np.sqrt(np.clip((part(np.broadcast_to(p, q.shape)) + part(q) + 1 - q.sum(axis=1)) / 2, 0, 1))


@dataclass
class LanguageReferences:
    """Histograms of the corpus, one row for each language; the last word column is all other words."""

    languages: list[str]
    classes: np.ndarray
    words: np.ndarray
    common: list[bytes]
    max_class_distance: float = 0.3
    max_word_distance: float = 0.45
    min_chars: int = 200
    min_words: int = 50
    order: dict[bytes, int] = field(init=False)
    shares: tuple[np.ndarray, np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        self.order = {w: i for i, w in enumerate(self.common)}
        self.shares = tuple(h / np.maximum(h.sum(axis=1, keepdims=True), 1) for h in (self.classes, self.words))

    def word_histogram(self, words: list[bytes]) -> np.ndarray:
        other = len(self.common)
        at = np.fromiter((self.order.get(w, other) for w in words), np.int64, len(words))
        return np.bincount(at, minlength=other + 1)

    def distances(self, text: str | None, words: list[bytes]) -> tuple[float, float]:
        """(character-class distance, common-word distance) to the closest language."""
        if not self.languages:
            return 0.0, 0.0
        a = js_distance(class_histogram(text), self.shares[0])
        b = js_distance(self.word_histogram(words), self.shares[1])
        best = int((a + b).argmin())
        return float(a[best]), float(b[best])


def references(docs: DataFrame) -> LanguageReferences:
    """Count both histograms over all documents of each language with ``MIN_REFERENCE_WORDS``.

    Batches of rows leave out words with less than half of ``MIN_WORD_SHARE``.  A word with the
    whole share keeps at least half of it that way, so a first pass names at most
    2 / ``MIN_WORD_SHARE`` candidates a language and a second one counts just these, exactly.
    """
    known = docs.select("lang", "text").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                counts: Counter = Counter()
                for t in texts:
                    counts.update(words_of(t, lower=True))
                least = MIN_WORD_SHARE / 2 * counts.total()
                frequent = {w: n for w, n in counts.items() if n >= least} | {b"": counts.total()}  # no word is empty
                yield pd.DataFrame({"lang": lang, "word": list(frequent), "n": list(frequent.values())})

    sums = known.mapInPandas(candidates, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    sums = stored(sums, "language_words")
    sizes = sums.filter("word = X''").filter(F.col("n") >= MIN_REFERENCE_WORDS).select("lang", F.col("n").alias("total"))
    kept = sorted(r["lang"] for r in sizes.collect())
    named = sums.filter("word != X''").join(F.broadcast(sizes), "lang").filter(F.col("n") >= MIN_WORD_SHARE / 2 * F.col("total"))
    named = [bytes(r["word"]) for r in named.select("word").distinct().collect()]
    known = known.join(F.broadcast(sizes), "lang", "left_semi")
    shell = LanguageReferences(kept, np.zeros((0, 0)), np.zeros((0, 0)), sorted(named))

    def histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            for lang, text in zip(rows["lang"], rows["text"], strict=True):
                own = np.concatenate([class_histogram(text), shell.word_histogram(words_of(text, lower=True))])
                sums[lang] = sums[lang] + own if lang in sums else own
        for lang, own in sums.items():
            at = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "at": at, "n": own[at]})

    table = np.zeros((len(kept), _N_CLASSES + len(named) + 1), np.int64)
    for r in known.mapInPandas(histograms, "lang string, at int, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).collect():
        table[kept.index(r["lang"]), r["at"]] = r["n"]
    classes, words = table[:, :_N_CLASSES], table[:, _N_CLASSES:]
    share = words[:, :-1] / np.maximum(words.sum(axis=1, keepdims=True), 1)
    common = np.flatnonzero((share >= MIN_WORD_SHARE).any(axis=0)) if len(kept) else np.empty(0, np.int64)
    rest = words.sum(axis=1) - words[:, common].sum(axis=1)
    return LanguageReferences(kept, classes, np.column_stack([words[:, common], rest]), [shell.common[i] for i in common])


def base_counts(text: str | None, words: list[bytes], windows: np.ndarray) -> tuple[int, int, int, int]:
    """word_chars, n_symbols, n_dup_lines, n_repeat_words of a whole text with these words and window hashes."""
    raw = (text or "").encode("utf-8", "replace")
    letters = sum(map(len, words))
    if not raw.isascii():  # code points are the bytes that do not continue one; blanks are ASCII
        letters -= int(np.count_nonzero((np.frombuffer(raw, np.uint8) & 0xC0) == 0x80))
    lines = [x for x in raw.split(b"\n") if x.strip(b" \t\n\r\x0b\x0c")]
    repeated = 0
    if len(windows):
        _, which, n = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(n[which] > 1)
        repeated = int(covered(starts, REPEAT_WINDOW, len(words)).sum()) if len(starts) else 0
    return letters, sum(raw.count(bytes([s])) for s in SYMBOLS), len(lines) - len(set(lines)), repeated


RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


def judge(text: Column, lang: Column, refs: LanguageReferences) -> Column:
    """The counts, both distances and the verdict for each whole text, as a struct of ``RESULT``.

    Null and empty texts have no words and fail.  Texts below a minimum length are kept unless
    their counts fail, and so are those whose ``lang`` has no reference.
    """
    known = set(refs.languages)

    @F.pandas_udf(RESULT)
    def judged(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = []
        for value, own, (_, windows) in zip(texts, langs, hashed(texts, REPEAT_WINDOW), strict=True):
            words = words_of(value)
            counts = base_counts(value, words, windows)
            failed = len(words) < MIN_WORDS or 100 * counts[3] > MAX_REPEATED_PERCENT * len(words)
            a, b = refs.distances(value, [w.lower() for w in words])
            strays = (len(value or "") >= refs.min_chars and a > refs.max_class_distance) or (len(words) >= refs.min_words and b > refs.max_word_distance)
            rows.append((len(words), *counts, failed, not failed and not (strays and own in known), a, b))
        return pd.DataFrame(rows, columns=[x.split()[0] for x in RESULT.split(", ")])

    return judged(text, lang)


def quality_report(docs: DataFrame, refs: LanguageReferences | None = None) -> DataFrame:
    """doc_id and the fields of ``RESULT`` for every document; references come from ``docs`` itself by default."""
    refs = refs or references(docs)
    return docs.select("doc_id", judge(F.col("text"), F.col("lang"), refs).alias("q")).select("doc_id", "q.*")
