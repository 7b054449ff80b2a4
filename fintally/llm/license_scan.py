"""License scan by diagonal voting, with Spark's own functions only.

All runs of three words of every document are hashed and joined with those of license notices.
A document that quotes a notice meets it at the same offset again and again, so hits are counted
for each (document, notice, offset): a diagonal.  Neighbouring diagonals are merged, which
forgives a word added or left out, and a span counts if it has most of the notice.  Words that
tell licenses apart are not forgiven: the notice's version must be there, and no ``NonCommercial``,
``Lesser`` or the like that the notice does not have.

Phrases that name a license (``gnu general public license``, ...) are counted besides.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fintally.llm.storage import row_key

#: Phrases that name a license, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Notices as they are put into works and files, with the labels of the exact licenses.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("mit-license", "Released under the MIT License"),
    ("mit-license", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
)
GRAM_WORDS = 3
#: Offsets that differ by no more than this belong to one span.
MAX_SHIFT = 2
MIN_SHARE = 0.6
VERSIONS = frozenset("1234")
#: Words that make another license of one with the same name, or deny it.
QUALIFIERS = frozenset(
    "noncommercial non commercial nc sharealike share alike sa noderivatives noderivs derivatives derivs nd lesser library affero not".split()
)
#: Notices that only say "the License" belong to the license named in the words before, if any is.
NAMED_BEFORE = {"you may not use this file": "apache"}
WORDS_BEFORE = 12


def _spaced(text: Column) -> Column:
    """The words in lower case with one blank between them; letters beyond ASCII are part of words."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _count_words(spaced: Column) -> Column:
    return F.when(spaced == "", F.lit(0)).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "))) + 1).cast("long")


def _grams(rows: DataFrame, *keep: str) -> DataFrame:
    """(keep, at, gram) for every run of ``GRAM_WORDS`` words in the column ``words``."""
    words = F.col("words")
    hashed = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, GRAM_WORDS))))
    return rows.select(*keep, F.posexplode(F.slice(hashed, F.lit(1), F.greatest(F.size(words) - GRAM_WORDS + 1, F.lit(0)))).alias("at", "gram"))


def _notices(spark: SparkSession) -> DataFrame:
    """notice, label, place, gram, grams: some hundred rows, whatever the corpus."""
    rows = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(NOTICES)], "notice int, label string, text string")
    rows = rows.select("notice", "label", F.split(_spaced(F.col("text")), " ").alias("words"))
    return _grams(rows.withColumn("grams", F.size("words") - GRAM_WORDS + 1), "notice", "label", "grams").withColumnRenamed("at", "place")


def _telling_words(spark: SparkSession) -> DataFrame:
    """notice, needs, bars: the telling words each notice has and must not have; name: see ``NAMED_BEFORE``."""
    rows = []
    for i, (_, text) in enumerate(NOTICES):
        own = set(re.findall("[a-z0-9]+", text.lower()))
        name = next((n for start, n in NAMED_BEFORE.items() if text.startswith(start)), None)
        rows.append((i, sorted(own & (VERSIONS | QUALIFIERS)), sorted(QUALIFIERS - own), name))
    return spark.createDataFrame(rows, "notice int, needs array<string>, bars array<string>, name string")


def _of_this_license(spans: DataFrame, words: DataFrame) -> DataFrame:
    """The spans whose telling words are those of their notice."""
    wanted = sorted(VERSIONS | QUALIFIERS | {"license", *NAMED_BEFORE.values()})
    telling = F.transform("words", lambda w, i: F.when(w.isin(wanted), F.struct(i.alias("i"), w.alias("w"))))
    places = words.select("doc_id", F.filter(telling, lambda t: t.isNotNull()).alias("telling"))
    between = lambda a, b: F.transform(F.filter("telling", lambda t: t["i"].between(a, b)), lambda t: t["w"])
    rows = spans.join(places, "doc_id").join(F.broadcast(_telling_words(words.sparkSession)), "notice")
    rows = rows.withColumn("inside", between(F.col("first_word"), F.col("last_word")))
    rows = rows.withColumn("before", between(F.col("first_word") - WORDS_BEFORE, F.col("first_word") - 1))
    same = (F.size(F.array_except("needs", "inside")) == 0) & ~F.arrays_overlap("inside", "bars")
    named = F.col("name").isNull() | ~F.array_contains("before", "license") | F.array_contains("before", F.col("name"))
    return rows.filter(same & named)


def license_spans(words: DataFrame) -> DataFrame:
    """doc_id, label, first_word, last_word, share of each notice found; ``words`` has doc_id and words."""
    hits = _grams(words, "doc_id").join(F.broadcast(_notices(words.sparkSession)), "gram")
    diagonals = hits.groupBy("doc_id", "notice", "label", "grams", (F.col("at") - F.col("place")).alias("offset")).agg(
        F.count("*").alias("votes"), F.min("at").alias("from"), F.max("at").alias("to")
    )
    along = Window.partitionBy("doc_id", "notice").orderBy("offset")
    new = F.coalesce(F.col("offset") - F.lag("offset").over(along) > MAX_SHIFT, F.lit(True))
    spans = diagonals.withColumn("new", new.cast("int")).withColumn("span", F.sum("new").over(along))
    merged = spans.groupBy("doc_id", "notice", "label", "grams", "span").agg(
        F.sum("votes").alias("votes"), F.min("from").alias("first_word"), (F.max("to") + GRAM_WORDS - 1).alias("last_word")
    )
    share = F.least(F.col("votes") / F.col("grams"), F.lit(1.0))
    length = F.col("last_word") - F.col("first_word") + 1
    found = merged.withColumn("share", share).filter((F.col("share") >= MIN_SHARE) & (length <= F.col("grams") + GRAM_WORDS - 1 + 2 * MAX_SHIFT))
    return _of_this_license(found, words).select("doc_id", "label", "first_word", "last_word", "share")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for every document: word and phrase counts, labels and a score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about ``PHRASES`` alone;
    ``labels`` also has those of verified notices.  ``score`` is the largest share of a notice
    found, and at least 0.5 where a phrase stands.  Null and empty texts have no words, no labels
    and score 0.  Rows with one doc_id share the labels of their notices; rows without one are
    told apart by their text.
    """
    spaced = docs.select("doc_id", row_key(docs).alias("row_key"), _spaced(F.col("text")).alias("s"))
    padded = F.concat(F.lit(" "), F.col("s"), F.lit(" "))
    any_phrase = "|".join(PHRASES)
    has = F.col("s").rlike(f"(?:^| )(?:{any_phrase})(?= |$)")
    before = lambda c: F.length(c) - F.length(F.replace(c, F.lit(" ")))
    first = before(F.regexp_extract(padded, f"(?s)^(.*?) (?:{any_phrase})(?= )", 1))
    last = before(F.regexp_extract(padded, f"(?s)^(.*) (?:{any_phrase})(?= )", 1))
    counts = {p: F.regexp_count(padded, F.lit(f" {p}(?= )")) for p in PHRASES}
    base = spaced.select(
        "doc_id", "row_key",
        _count_words(F.col("s")).alias("n_words"),
        F.when(has, sum(counts.values(), F.lit(0))).otherwise(0).cast("long").alias("n_base"),
        F.when(has, first).cast("long").alias("first_word"),
        F.when(has, last).cast("long").alias("last_word"),
        F.when(has, F.array_compact(F.array(*(F.when(n > 0, F.lit(PHRASES[p])) for p, n in counts.items())))).otherwise(F.array().cast("array<string>")).alias("names"),
    )
    words = spaced.filter("s != ''").select(F.col("row_key").alias("doc_id"), F.split("s", " ").alias("words"))
    found = license_spans(words).groupBy(F.col("doc_id").alias("row_key")).agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    joined = base.join(found, "row_key", "left")
    more = F.coalesce("more", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", text(F.col("names")).alias("base_labels"), text(F.concat("names", more)).alias("labels"),
        F.greatest(F.coalesce("share", F.lit(0.0)), F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
