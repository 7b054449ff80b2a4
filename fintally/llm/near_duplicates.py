"""N-gram Jaccard join with adaptive multi-match prefixes: groups of near-duplicate documents.

A document is the set of its five-word shingles; two documents are linked when their sets'
Jaccard similarity is at least 3/4, and groups are the connected components of the links.

Two sets that similar share at least ``m`` of their ``n - ceil(3n/4) + m`` rarest shingles, for
every ``m``.  So each set offers only that prefix, and picks ``m`` by itself: where its prefix
holds frequent shingles, a longer prefix that must match in more places costs less than
comparing all the candidates that a single match would bring.  A pair becomes a candidate when
it shares as many prefix shingles as the less demanding of the two asks for.

A passage that some sets share brings many shingles with the same sets behind them; these count
as one shingle with a weight.

Large groups are not expanded into pairs.  Equal sets are one set.  Among the sets behind a
shingle, the most typical one, their hub, is compared first: with the sets that share enough with
it, and with those that would otherwise meet more sets than the comparison has steps.  Two sets
that this has not connected can only be linked if they also share what sets them apart from the
hub, so they are compared only where such differences meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fintally.llm.components import connected_components
from fintally.llm.storage import KeyFilter, key_filter, lean, small_batches, stored
from fintally.llm.words import distinct, hashed, occurring, window_hashes

SHINGLE_WORDS = 5
#: Frequent shingles that are sent to every task (16 bytes each); the order of prefixes depends
#: on them, results do not.
MAX_FREQUENT = 1 << 16
MAX_MATCHES = 64
#: Other sets that a shingle outside the frequent ones is expected to meet.
RARE_MEETS = 0.05


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each whole text; a shorter text is one shingle."""
    for words, shingles in hashed(texts, SHINGLE_WORDS, lower=True):
        if 0 < len(words) < SHINGLE_WORDS:
            shingles = window_hashes(words, len(words)) ^ np.uint64(len(words))
        yield distinct(shingles)


def _set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name of the set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


class Prefixes:
    """Orders a set's shingles from rare to frequent and cuts its prefix."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray):
        order = np.argsort(frequent)
        self.frequent, self.counts = frequent[order], counts[order]

    def cut(self, s: np.ndarray) -> tuple[np.ndarray, int, float]:
        """The prefix, the matches it asks for, and how typical the set is (mean frequency)."""
        n = len(s)
        least = n - -(-3 * n // 4)  # what precedes the first match that must come
        count = np.zeros(n)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, s), len(self.frequent) - 1)
            count = np.where(self.frequent[at] == s, self.counts[at], 0)
        common = np.flatnonzero(count)
        order = np.concatenate([np.flatnonzero(count == 0), common[np.argsort(count[common], kind="stable")]]) if len(common) else np.arange(n)
        # A shingle more to store, against candidates that meet by chance and are each compared in n steps.
        matches = np.arange(1, min(MAX_MATCHES, n - least) + 1)
        met = np.cumsum(count[order] + RARE_MEETS)[least - 1 + matches]
        m = int(matches[np.argmin(matches + n * met / matches**2)])
        return s[order[: least + m]], m, float(count.mean())


def _per_batch_counts(docs: DataFrame, prefixes: Prefixes | None) -> DataFrame:
    """How many distinct sets hold each shingle: of all shingles repeated within a batch, or of all prefixes."""

    @lean
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = {}
            for s in shingle_sets(rows["text"]):
                if len(s):
                    sets[_set_id(s)] = prefixes.cut(s)[0] if prefixes else s
            if sets:
                keys = np.concatenate(list(sets.values()))
                sets.clear()
                keys, n = occurring(keys, 1 if prefixes else 2)
                yield pd.DataFrame({"shingle": keys.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _frequent(docs: DataFrame) -> Prefixes:
    top = _per_batch_counts(docs, None).orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).toArrow()
    return Prefixes(top["shingle"].to_numpy().astype(np.int64).view(np.uint64), top["n"].to_numpy().astype(np.int64))


def _members(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id (null without words) of every document."""

    @F.pandas_udf("n long, id long")
    @lean
    def described(texts: pd.Series) -> pd.DataFrame:
        sets = list(shingle_sets(texts))
        return pd.DataFrame({"n": [len(s) for s in sets], "id": pd.array([_set_id(s) if len(s) else None for s in sets], dtype="Int64")})

    return docs.select("doc_id", described("text").alias("s")).select("doc_id", F.col("s.n").alias("n_shingles"), F.col("s.id").alias("set_id"))


def _postings(docs: DataFrame, prefixes: Prefixes, repeated: KeyFilter) -> DataFrame:
    """One row for each set and prefix shingle that another set may have in its prefix too."""

    @lean
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = {}
            for s in shingle_sets(rows["text"]):
                if len(s) and (name := _set_id(s)) not in found:
                    prefix, m, typical = prefixes.cut(s)
                    # Also fewer than m: a partner may ask for less.
                    found[name] = (prefix[repeated.has(prefix)], name, len(s), m, typical)
            if found:
                cuts = list(found.values())
                sizes = [len(c[0]) for c in cuts]
                columns = {k: np.repeat([c[i] for c in cuts], sizes) for i, k in ((1, "set_id"), (2, "n"), (3, "m"), (4, "typical"))}
                yield pd.DataFrame({"shingle": np.concatenate([c[0] for c in cuts]).view(np.int64), **columns})

    rows = docs.select("text").mapInPandas(listed, "shingle long, set_id long, n long, m int, typical double")
    # Dealt by shingle alone, the rows need no other shuffle for what is asked of each shingle.
    return rows.repartition("shingle").dropDuplicates(["shingle", "set_id"])


def _with_sets(pairs: DataFrame, docs: DataFrame, first_doc: DataFrame, form: Callable[[np.ndarray], np.ndarray] = np.asarray) -> DataFrame:
    """The pairs (a, b) of set ids with their whole sets x and y, or what ``form`` makes of these."""
    pairs = stored(pairs, "candidates")
    wanted = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    needed = key_filter(wanted.join(first_doc.filter("doc_id is not null"), "set_id"), "doc_id")

    @lean
    def loaded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids = rows["doc_id"].to_numpy("int64", na_value=0).view(np.uint64)
            sets = [s for s in shingle_sets(rows["text"][needed.has(ids) | rows["unnamed"].to_numpy()]) if len(s)]
            yield pd.DataFrame({"set_id": [_set_id(s) for s in sets], "shingles": [form(s).tobytes() for s in sets]})

    texts = docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"), "text")
    sets = texts.mapInPandas(loaded, "set_id long, shingles binary").dropDuplicates(["set_id"])
    return pairs.join(sets.withColumnsRenamed({"set_id": "a", "shingles": "x"}), "a").join(sets.withColumnsRenamed({"set_id": "b", "shingles": "y"}), "b")


def _shared(rows: DataFrame, apart: str, *keys: str) -> DataFrame:
    """The rows of keys that several sets hold; of all keys with the same rows behind them only one.

    ``weight`` is the number of keys it stands for, ``sets`` the number of its rows.  ``apart``
    names the column that must differ within a key.
    """
    *within, last = keys
    # Asking for the same columns and keys on both sides of the join lets them share one shuffle.
    rows = rows.filter(" and ".join(f"{k} is not null" for k in keys))
    behind = F.bit_xor(F.xxhash64(*(c for c in rows.columns if c not in keys))).alias("behind")
    held = rows.groupBy(*keys).agg(behind, F.count("*").alias("sets"), F.min(apart).alias("low"), F.max(apart).alias("high")).filter("low != high")
    return rows.join(held.groupBy(*within, "behind", "sets", "low", "high").agg(F.min(last).alias(last), F.count("*").alias("weight")).drop("behind", "low", "high"), list(keys))


def _differences(hub: np.ndarray, other: np.ndarray) -> tuple[bool, int, int, np.ndarray]:
    """Whether two sets are linked, in how many shingles they differ, and the first of these.

    Two sets that differ from a hub in p and q shingles, and share r of these, differ from each
    other in p + q - 2r; they are linked if that is at most a seventh of their sizes together.
    So two sets that the hub does not connect must share some of their differences, the more the
    farther they are from it, and meet among the first ones.  What the hub lacks comes first,
    since hardly two copies make the same change.

    A set shares more with those that are not linked to the hub either than with those that are:
    the third value says how many of the first differences are enough to meet the former.
    """
    differing = np.setxor1d(hub, other, assume_unique=True)
    d, n, size = len(differing), len(other), len(hub)
    linked = 7 * d <= n + size
    any_other = max(1, -((n + size - 7 * d) // 8))
    unlinked = max(any_other, (7 * d + size - n) // 14 + 1)
    at = np.minimum(np.searchsorted(hub, differing), size - 1)
    in_hub = hub[at] == differing
    near = max(0, d - unlinked + 1)
    return linked, d, near, np.concatenate([differing[~in_hub], differing[in_hub]])[: near if linked else max(0, d - any_other + 1)]


def _sketch(s: np.ndarray) -> np.ndarray:
    """The set's size, then a bit for each of some ``size`` spots: whether an odd number of shingles fall there."""
    spots = 1 << max(6, len(s).bit_length())
    odd = np.bincount((s & np.uint64(spots - 1)).astype(np.int64), minlength=spots) & 1
    return np.r_[np.uint64(len(s)), np.packbits(odd.astype(np.uint8)).view(np.uint64)]


def _may_link(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets may be linked, by their sketches; never false for sets that are.

    Each shingle that only one of them holds changes one spot, so they differ in at least as many
    shingles as spots.  Unrelated sets differ in about half of the spots.
    """
    size = int(x[0]) + int(y[0])
    x, y = sorted((x[1:], y[1:]), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return 7 * int(np.bitwise_count(x ^ y).sum()) <= size


def _likely(pairs: DataFrame, docs: DataFrame, first_doc: DataFrame) -> DataFrame:
    """The pairs (a, b) without most of those that met by chance; none that is linked is left out."""

    @F.pandas_udf("boolean")
    @lean
    def may_link(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_may_link(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right, strict=True)], dtype=bool)

    return _with_sets(pairs, docs, first_doc, _sketch).filter(may_link("x", "y")).select("a", "b")


def _compared(pairs: DataFrame, docs: DataFrame, first_doc: DataFrame) -> DataFrame:
    """The pairs (a, b) with n_a and n_b, the shingles of each, and what ``_differences`` says of them."""

    @F.pandas_udf("linked boolean, d int, near int, n int, first array<long>")
    @lean
    def compare(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        out = []
        for a, b in zip(left, right, strict=True):
            linked, d, near, first = _differences(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
            out.append((linked, d, near, len(b) // 8, first.view(np.int64)))
        return pd.DataFrame(out, columns=["linked", "d", "near", "n", "first"])

    return _with_sets(pairs, docs, first_doc).select("a", "b", compare("x", "y").alias("c")).select("a", "b", "c.*")


def _size_fits(a: str, b: str) -> str:
    return f"4 * least({a}, {b}) >= 3 * greatest({a}, {b})"


def _with_hubs(postings: DataFrame) -> DataFrame:
    """The postings that several sets have, each with the most typical set behind its shingle."""
    hub = F.max_by(F.struct("set_id", "n", "m"), F.struct("typical", "set_id")).over(Window.partitionBy("shingle"))
    return _shared(postings, "set_id", "shingle").withColumn("hub", hub).drop("typical")


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """Each set with the hub of one of its shingles; at most a pair for each posting.

    Left out are sets that cannot be linked to the hub, unless they stand in groups so large that
    meeting all of these takes longer than one comparison.
    """
    met = postings.filter("set_id != hub.set_id").groupBy(F.col("hub.set_id").alias("a"), F.col("set_id").alias("b")).agg(
        F.sum("weight").alias("met"), F.min(F.least("m", "hub.m")).alias("m"), F.sum("sets").alias("meets"), F.min("n").alias("n"), F.min("hub.n").alias("n_hub")
    )
    return met.filter(f"met >= m and {_size_fits('n', 'n_hub')} or meets > n + n_hub").select("a", "b")


def _other_pairs(postings: DataFrame, compared: DataFrame, roots: DataFrame) -> DataFrame:
    """All candidate pairs between sets that are not connected yet.

    Sets that were both compared with the hub of a shingle can only be linked if they share first
    differences from it; that spares the pairs within a large group of loose copies.  All others
    meet by their shingles.
    """
    root = roots.select(F.col("node").alias("set_id"), "root")
    with_root = lambda df: df.join(root, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    left = lambda df, *keys: df.select(*keys, *(F.col(c).alias("l_" + c) for c in df.columns if c not in keys))

    changes = with_root(compared.select(F.col("a").alias("hub"), F.col("b").alias("set_id"), "linked", "n", "d", "near", "first"))
    changes = changes.select("*", F.posexplode("first").alias("at", "shingle")).withColumn("near", F.expr("at < near")).drop("at", "first")
    changes = stored(_shared(changes.repartition("hub", "shingle"), "root", "hub", "shingle"), "open_changes")
    apart = "if(near, l_root < root, l_linked and l_root != root) and 7 * (d + l_d) - n - l_n <= 14 * least(d, l_d)"
    alike = left(changes.filter("near"), "hub", "shingle").join(changes, ["hub", "shingle"]).filter(apart).select(F.col("l_set_id").alias("a"), F.col("set_id").alias("b"))

    known = compared.select(F.col("a").alias("hub"), F.col("b").alias("set_id"), F.lit(True).alias("known"))
    rows = with_root(postings.withColumn("hub", F.col("hub.set_id"))).join(known, ["hub", "set_id"], "left")
    rows = rows.select("shingle", "set_id", "n", "m", "weight", "root", (F.col("known").isNotNull() | (F.col("hub") == F.col("set_id"))).alias("known"))
    open_ = rows.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("known").alias("all")).filter("low != high and not all").select("shingle")
    rows = stored(rows.join(open_, "shingle"), "open_postings")
    met = left(rows.filter("not known").drop("known", "weight"), "shingle").join(rows, "shingle").filter("l_root != root and (known or l_set_id < set_id)").filter(_size_fits("n", "l_n"))
    pair = (F.least("l_set_id", "set_id").alias("a"), F.greatest("l_set_id", "set_id").alias("b"))
    met = met.groupBy(*pair).agg(F.sum("weight").alias("met"), F.min(F.least("m", "l_m")).alias("m")).filter("met >= m").select("a", "b")
    return alike.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).unionByName(met).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the group's smallest doc_id) of every document.

    Documents without words are groups of their own, also when there are several of them.
    Repeated rows belong to one group.  Rows without a doc_id are compared like all others; a
    group that has only such rows has no component_id.
    """
    small_batches(docs.sparkSession)
    members = stored(_members(docs), "shingle_sets")
    first_doc = members.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    prefixes = _frequent(docs)
    repeated = key_filter(_per_batch_counts(docs, prefixes).filter("n > 1"), "shingle")
    postings = stored(_with_hubs(_postings(docs, prefixes, repeated)), "postings")
    compared = stored(_compared(_hub_pairs(postings), docs, first_doc), "compared")
    links = compared.filter("linked").select("a", "b")
    more = _likely(_other_pairs(postings, compared, connected_components(links)), docs, first_doc)
    more = _compared(more, docs, first_doc)
    roots = connected_components(links.unionByName(more.filter("linked").select("a", "b")))
    sets = first_doc.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    sets = sets.join(sets.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("set_id", "component_id")
    return members.join(sets, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents whose id is their group's smallest, with all their columns; one row for each id.

    Documents without an id cannot be grouped and stay as they are.
    """
    kept = near_duplicate_groups(docs.filter("doc_id is not null")).filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.filter("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id is null"))
