"""Near duplicates, repeated passages and repeated lines against brute-force versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from fintally.llm.components import connected_components
from fintally.llm.line_dedup import CuckooFilter, LineIndex
from fintally.llm.near_duplicates import _differences, _hub_pairs, _may_link, _sketch, _with_hubs, near_duplicate_groups, one_of_each_group
from fintally.llm.repeated_passages import factors, without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
sha = lambda s: hashlib.sha256(s.encode()).hexdigest()


def groups_by_brute_force(by_id):
    sets = {}
    for d, t in by_id.items():
        w = WORD.findall(t.translate(FOLD))
        sets[d] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    root = {d: d for d in sets}
    for _ in sets:  # as many rounds as the longest chain could need
        before = dict(root)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return {d: (len(s), root[d]) for d, s in sets.items()}


def test_near_duplicate_groups(docs, by_id):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == groups_by_brute_force(by_id)
    assert len({root for _, root in got.values()}) < len(got)


def test_near_duplicates_that_are_mostly_a_passage_of_many_long_documents(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = words("shared", 92)
    short = f"{passage} {words('rare', 12)}"
    texts = [short, f"{short} {words('own', 25)}", *(f"{passage} {words(f'long{k}x', 400)}" for k in range(30))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(rows).collect()}
    assert got == groups_by_brute_force(dict(enumerate(texts)))
    assert got[1] == (125, 0)


def test_loose_copies_of_one_text(spark):
    """Copies at all distances from one text, and copies of these; most are linked only through others."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for k in range(60):
        copy = list(base)
        for i in rng.sample(range(200), rng.randint(0, 16)):
            copy[i] = f"x{k}-{i}"
        texts.append(copy)
        if k % 4 == 0:
            texts.append(["new" if rng.random() < 0.03 else w for w in copy] + [f"end{k}"] * rng.randint(0, 30))
    texts = [" ".join(t) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(rows).collect()}
    assert got == groups_by_brute_force(dict(enumerate(texts)))
    assert 5 < len({root for _, root in got.values()}) < 60


def test_large_group_and_texts_that_hold_most_of_it(spark):
    """The longer texts are linked to each other, some also to copies, none to the most typical copy."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    texts = []
    for k in range(90):
        copy = list(base)
        for i in rng.sample(range(80), k % 4):
            copy[i] = f"x{k}-{i}"
        texts.append(copy)
    for k in range(12):
        texts.append(base[k % 3 :] + [f"own{k // 2}-{i}" for i in range(20 + k)])
    texts = [" ".join(t) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(rows).collect()}
    assert got == groups_by_brute_force(dict(enumerate(texts)))


def test_sets_of_a_large_group_meet_its_hub_instead_of_each_other(spark):
    """A passage is one row for each set; in a large group, also sets that share too little are compared with the hub."""
    large = [(shingle, i, 20, 9, float(i == 7)) for i in range(100) for shingle in (1, 2, 3)]
    small = [(shingle, i, 20, 9, 0.0) for i in (200, 201) for shingle in (4, 5)]
    postings = _with_hubs(spark.createDataFrame([*large, *small, (6, 300, 20, 9, 0.0)], "shingle long, set_id long, n long, m int, typical double"))
    assert sorted((r.set_id, r.weight, r.sets) for r in postings.collect()) == [(i, 3, 100) for i in range(100)] + [(200, 2, 2), (201, 2, 2)]
    assert sorted(tuple(r) for r in _hub_pairs(postings).collect()) == [(7, i) for i in range(100) if i != 7]


def test_postings_are_shuffled_once(spark):
    rows = [(shingle, i, 20, 9, float(i)) for i in range(50) for shingle in range(i % 5, 9)]
    postings = spark.createDataFrame(rows, "shingle long, set_id long, n long, m int, typical double")
    found = _with_hubs(postings.repartition("shingle").dropDuplicates(["shingle", "set_id"]))
    assert {r.hub.set_id for r in found.collect()} == {45, 46, 47, 48, 49}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert ["ReusedExchange" in line for line in dealt] == [False, True]


def test_sketches_tell_unrelated_sets_apart_and_lose_no_link():
    rng = np.random.default_rng(4)
    drawn = lambda n: np.unique(rng.integers(0, 1 << 64, n, np.uint64))
    links = 0
    for size in (1, 2, 7, 50, 63, 64, 130, 500, 3000):
        for share in np.linspace(0, 0.4, 15):
            x = drawn(size)
            kept = x[rng.random(size) >= share * rng.random()]
            y = np.union1d(kept, drawn(int(size * share * rng.random())))
            if len(y) and _differences(x, y)[0]:
                links += 1
                assert _may_link(_sketch(x), _sketch(y)) and _may_link(_sketch(y), _sketch(x))
        assert size < 50 or not _may_link(_sketch(x), _sketch(drawn(size)))
    assert links > 40


def test_documents_without_an_id_link_others(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [(5, words), (None, words[:88]), (9, words[:77]), (None, ["only"] * 3), (None, ["only"] * 3)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(rows).collect()), key=str)
    assert got == [(5, 96, 5), (9, 73, 5), (None, 1, None), (None, 1, None), (None, 84, 5)]


def test_one_document_of_each_group_keeps_its_columns(spark, docs, by_id):
    kept = one_of_each_group(docs.unionByName(docs.limit(5)).unionByName(docs.limit(1).selectExpr("cast(null as long) doc_id", "* except (doc_id)")))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert Counter(ids) == Counter([*{root for _, root in groups_by_brute_force(by_id).values()}, None])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


def test_repeated_passages(docs, by_id):
    seen, want = set(), {}
    for d in sorted(by_id):
        w = WORD.findall(by_id[d])
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            phrase = tuple(w[i : i + 20])
            if phrase in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(phrase)
        want[d] = (len(w), sum(gone), sha(" ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    got = without_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    assert all(sum(f.end - f.start for f in r.factors) == r.n_removed for r in got)
    assert sum(n for _, n, _ in want.values()) > 300


def test_factors_join_overlapping_phrases():
    assert factors(np.array([0, 1, 2, 22, 43])) == [(0, 42), (43, 63)]


def lines_by_brute_force(by_id):
    key = lambda x: k if len(k := x.strip(" \t\n\r\x0b\x0c").translate(FOLD)) >= 20 else None
    held = defaultdict(set)
    for d, t in by_id.items():
        for x in t.split("\n"):
            held[key(x)].add(d)
    out = {}
    for d, t in by_id.items():
        kept = [x for x in t.split("\n") if key(x) is None or len(held[key(x)]) < 3 or max(held[key(x)]) == d]
        out[d] = (t.count("\n") + 1, t.count("\n") + 1 - len(kept), sha("\n".join(kept)))
    return out


def test_line_dedup_follows_inserts_and_deletes(spark, docs, by_id):
    result = lambda index, rows: {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in index.dedup(rows).collect()}
    index = LineIndex(spark, shards=4)
    early, late = docs.filter("doc_id % 2 = 0"), docs.filter("doc_id % 2 = 1")
    index.insert(early)
    index.insert(late)
    assert result(index, docs) == lines_by_brute_force(by_id)
    assert sum(n for _, n, _ in result(index, docs).values()) > 0
    index.delete(late)
    assert result(index, early) == lines_by_brute_force({d: t for d, t in by_id.items() if d % 2 == 0})


def test_cuckoo_filter_forgets_only_what_is_removed():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(2000)]
    table = CuckooFilter.sized(2000)
    assert all(table.add(k) for k in keys)
    for k in keys[::2]:
        table.remove(k)
    assert all(k in table for k in keys[1::2])
    assert sum(k in table for k in keys[::2]) < 20


def test_empty_tables(spark, no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
    assert without_repeated_passages(no_docs).count() == 0
    index = LineIndex(spark)
    index.insert(no_docs)
    assert index.dedup(no_docs).count() == 0


def test_texts_without_an_id_keep_their_passages(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(None, text), (3, text), (5, text)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_removed) for r in without_repeated_passages(rows).collect()), key=str)
    assert got == [(3, 0), (5, 30), (None, 0)]
