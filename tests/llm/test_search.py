"""Ranked search against a brute-force version."""

import math
import re
from collections import Counter

from fintally.llm import lexical_search
from fintally.llm.lexical_search import Queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
terms = lambda text: TERM.findall((text or "").translate(FOLD))


def by_brute_force(docs, items):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n_docs // length if c else 0
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:20], 1)]
    return sorted(out, key=str)


def test_search(spark, docs, texts, monkeypatch):
    items = [(i, " ".join((t or "").split()[:60])) for i, t in enumerate(texts)] + [(90, "Über ß 漢字 a-b A_B"), (91, None), (None, "one two words")]
    rows = spark.createDataFrame([*items, items[0]], "item_id long, text string").selectExpr("*", "'mine' score", "1 rank")
    known = [(r.doc_id, r.text) for r in docs.collect()]
    expected = by_brute_force(known, items)
    assert sorted(map(tuple, search(docs, rows).collect()), key=str) == expected
    monkeypatch.setattr(lexical_search, "PASS_WORDS", 600)
    monkeypatch.setattr(lexical_search, "TABLE", 1 << 12)
    assert sorted(map(tuple, search(docs, rows).collect()), key=str) == expected


def test_search_of_nothing_and_in_nothing(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(no_docs, items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def test_queries_share_sums():
    queries = Queries([(i, f"common words of all items and w{i}".encode()) for i in range(50)])
    assert len(queries.sums) == 5
    assert all(len(p) == 2 for p in queries.parts)
