"""Benchmark decontamination by template canonicalisation, with Spark's own functions only.

Numbers, names and units become typed placeholders, in benchmark items and in documents alike.
Windows of eight of the resulting words are hashed and joined, so a question whose figures or
names were exchanged still meets its original.  Where a window has placeholders, the values
must play the same parts: two places with one value in the item have one value in the document,
and different ones stay different.  A document leaks an item when it has half of its windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.llm.storage import row_key
from fintally.sources.tables import sized_broadcast

WINDOW_WORDS = 8
#: A window must have this many ordinary words; rows of figures are no question.
MIN_PLAIN_WORDS = 4
MIN_SHARE = 0.5
LEAST_WORDS = 3
UNITS = "km|cm|mm|m|kg|g|mg|l|ml|km/h|mph|miles?|feet|ft|inch(?:es)?|lbs?|hours?|hrs?|minutes?|min|seconds?|sec|days?|weeks?|years?|usd|eur|dollars?|euros?|cents?"


def template_words(text: Column) -> Column:
    """The words of a text in lower case; placeholders start with a digit and keep their value.

    0: a number, 1: a name (a capitalised word within a sentence), 2: a unit after a number.
    """
    text = F.coalesce(text, F.lit(""))
    joined = F.regexp_replace(text, r"(?<=[0-9])[.,:/](?=[0-9])", "")
    numbers = F.regexp_replace(F.regexp_replace(joined, rf"(?i)(?<=[0-9]) ?({UNITS}|%|°c|€|\$)(?![\p{{L}}\p{{N}}])", " 2$1 "), r"(?<![\p{L}\p{N}])([013-9]|2(?![\p{L}%°€$]))", "0$1")
    marked = F.when(text.rlike("[0-9]"), numbers).otherwise(text)
    names = F.regexp_replace(marked, r"(?<=[\p{Ll},;] )(?=\p{Lu})", "1")
    names = F.regexp_replace(names, r" 1(?=\p{Lu})(?<= 1\p{L}{1,40} 1)", "")  # "New York" is one name
    return F.array_remove(F.split(F.lower(names), r"[^\p{L}\p{N}%°€$]+"), "")


def _windows(rows: DataFrame, key: str) -> DataFrame:
    """(key, slots, n_windows, at, window) for every window of the column ``words``."""
    value = lambda w: w < F.lit(":")
    shaped = rows.select(
        key,
        F.transform("words", lambda w: F.when(value(w), F.left(w, F.lit(1))).otherwise(w)).alias("shape"),
        F.filter(F.transform("words", lambda w, i: F.when(value(w), F.struct(i.alias("i"), w.alias("w")))), lambda s: s.isNotNull()).alias("slots"),
        F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(0)).alias("n_windows"),
    )
    shape = F.col("shape")
    hashed = F.transform(shape, lambda w, i: F.xxhash64(w, *(F.get(shape, i + k) for k in range(1, WINDOW_WORDS))))
    return shaped.select(key, "slots", "n_windows", F.posexplode(F.slice(hashed, F.lit(1), F.col("n_windows"))).alias("at", "window"))


def _parts(slots: Column, at: Column) -> Column:
    """For each placeholder in the window at ``at``: its place, and which earlier one has its value."""
    inside = F.filter(slots, lambda s: (s["i"] >= at) & (s["i"] < at + WINDOW_WORDS))
    values = F.transform(inside, lambda s: s["w"])
    return F.transform(inside, lambda s: F.struct((s["i"] - at).alias("i"), F.array_position(values, s["w"]).alias("as")))


def _exact_windows(rows: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """(key, place, window) for every run of so many words, values included."""
    words = F.col("words")
    runs = lambda k: F.slice(F.transform(words, lambda w, i: F.xxhash64(F.lit(k), w, *(F.get(words, i + j) for j in range(1, k)))), F.lit(1), F.greatest(F.size(words) - k + 1, F.lit(0)))
    return rows.select(key, F.posexplode(F.concat(*(runs(k) for k in sizes))).alias("place", "window"))


def _exact_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Leaks of items that are too short, or too much of placeholders, to be found by templates."""
    size = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    sizes = [r[0] for r in items.select(size).distinct().collect()]  # at most six numbers
    if not sizes:
        return docs.sparkSession.createDataFrame([], docs.select("doc_id").schema.add(items.schema["item_id"]).add("share", "double"))
    windows = reduce(DataFrame.unionByName, (_exact_windows(items.filter(size == k), "item_id", [k]) for k in sizes))
    windows = windows.join(windows.groupBy("item_id").agg(F.count("*").alias("usable")), "item_id")
    found = _exact_windows(docs.select("doc_id", template_words(F.col("text")).alias("words")), "doc_id", sizes).drop("place")
    places = found.join(sized_broadcast(windows), "window").groupBy("doc_id", "item_id", "usable").agg(F.countDistinct("place").alias("n"))
    return places.select("doc_id", "item_id", (F.col("n") / F.col("usable")).alias("share")).filter(F.col("share") >= MIN_SHARE)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and share (of the item's windows) for each benchmark item that a document has.

    ``benchmark`` has item_id and text.  Null texts have no windows.  Items with fewer than eight
    words, or with hardly any ordinary ones, are found only with their own figures and names; one
    or two words are too common to prove a leak.
    """
    known = benchmark.select("item_id", template_words(F.col("text")).alias("words")).distinct()
    items = _windows(known, "item_id")
    items = items.withColumn("parts", _parts(F.col("slots"), F.col("at"))).filter(F.size("parts") <= WINDOW_WORDS - MIN_PLAIN_WORDS)
    items = items.select("item_id", "window", "parts", F.col("at").alias("place"), "n_windows")
    templated = items.select(F.col("item_id").alias("templated")).distinct()
    plain = known.join(templated, F.col("item_id").eqNullSafe(F.col("templated")), "left_anti").filter(F.size("words") >= LEAST_WORDS)
    items = items.join(items.groupBy("item_id").agg(F.countDistinct("place").alias("usable")), "item_id").drop("n_windows")
    found = _windows(docs.select("doc_id", template_words(F.col("text")).alias("words")), "doc_id").join(sized_broadcast(items), "window")
    same = found.filter((F.size("slots") == 0) & (F.size("parts") == 0) | (_parts(F.col("slots"), F.col("at")) == F.col("parts")))
    places = same.groupBy("doc_id", "item_id", "usable", "place").agg(F.lit(1).alias("one"))
    share = F.count("*") / F.col("usable")
    alike = places.groupBy("doc_id", "item_id", "usable").agg(share.alias("share")).filter(F.col("share") >= MIN_SHARE).select("doc_id", "item_id", "share")
    return alike.unionByName(_exact_leaks(docs, plain))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that have no benchmark item, with all their columns; those without an id are told apart by text."""
    found = leaks(docs.select(row_key(docs).alias("doc_id"), "text"), benchmark).select("doc_id").distinct()
    return docs.join(found, row_key(docs) == found["doc_id"], "left_anti")
