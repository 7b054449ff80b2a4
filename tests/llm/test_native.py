"""License scan, benchmark leaks and mixing."""

import re

from pyspark.sql import functions as F

from fintally.llm import decontamination, license_scan, mixing

NOTICE = "You may not use this file except in strict compliance with the License. You may obtain a copy of the License at"


def test_license_phrases_and_notices(spark, docs, no_docs):
    rows = [
        (1, "Apache license, CC-BY cc by! The MIT\nLicense"), (2, "before " * 30 + NOTICE), (3, None), (4, "..."), (5, "capache license"),
        (6, "gnu general public license " * 2), (7, "the license is a copy of the file"), (8, "éapache license cc byé"),
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    phrases = {p.split()[0] + " ": (p.split(), label) for p, label in license_scan.PHRASES.items()}
    for d, text in rows:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        at = [(i, label) for p, label in phrases.values() for i in range(len(words)) if words[i : i + len(p)] == p]
        want = (len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({x for _, x in at})))
        assert (got[d].n_words, got[d].n_base, got[d].first_word, got[d].last_word, got[d].base_labels) == want
    assert got[2].labels == "apache-2.0" and got[2].score > 0.6
    assert got[7].labels == "" and got[3].score == 0
    assert license_scan.scan_licenses(docs).count() == docs.count()
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_similar_notices_of_other_licenses(spark):
    cc, gnu = "This work is licensed under a Creative Commons Attribution{} International License", "This work is licensed under the GNU {}"
    terms = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    defined = "Licensed under the {} (the 'License'); you may not use this file except in compliance with the License. You may obtain a copy of the License at"
    cases = [
        (cc.format(" 4.0"), "cc-by-4.0"), (cc.format("-NonCommercial 4.0"), ""), (cc.format("-ShareAlike 4.0"), ""), (cc.format(" 3.0"), ""),
        (gnu.format("General Public License, version 3"), "gpl,gpl-3.0"), (gnu.format("General Public License, version 2"), "gpl"),
        (gnu.format("Lesser General Public License, version 3"), ""), (gnu.format("Affero General Public License, version 3"), ""),
        (terms.format("", 3), "gpl,gpl-3.0"), (terms.format("", 2), "gpl"), (terms.format("Lesser ", 3), ""),
        (defined.format("Apache License, Version 2.0"), "apache,apache-2.0"), (defined.format("Mozilla Public License, Version 1.1"), ""),
        ("Licensed under CC BY-NC 4.0", "cc-by,cc-by-nc-4.0"), ("Licensed under CC BY-NC-SA 4.0", "cc-by"),
    ]
    docs = spark.createDataFrame([(i, f"Some words. {text} and more") for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert {text: got[i] for i, (text, _) in enumerate(cases)} == dict(cases)


def test_leaks_with_other_figures_but_the_same_parts(spark, no_docs):
    question = "A train leaves {} at {} and goes {} km in {} hours, so how fast does it go when {} more people get on at the stop"
    benchmark = spark.createDataFrame([(1, question.format("Berlin", 9, 120, 2, 2)), (2, "too short"), (3, None)], "item_id long, text string")
    rows = [
        (10, "Well. " + question.format("Paris", 7, 300, 4, 4) + " and so on"),  # the same value in the same two places
        (11, "An ordinary text about trains that leave at 9 and people who get on, but no question from anywhere at all"),
        (12, None), (13, ""), (10, "Well. " + question.format("Paris", 7, 300, 4, 4) + " and so on"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("mine"))
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()} == {(10, 1)}
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [11, 12, 13]
    assert decontamination.leaks(no_docs, benchmark).count() == 0


def test_shortage_goes_to_siblings_first(spark):
    # long/en/b can give 10 of its 50; its sibling a takes the rest, and nothing goes to short.
    rows = [(i, 10, "long", "en", "a") for i in range(20)] + [(100, 10, "long", "en", "b")] + [(200 + i, 10, "short", "en", "a") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens long, domain string, lang string, source string")
    target = mixing.MixTarget(budget_share=200 / 510, max_epochs=1, weights={})
    taken = {(r.domain, r.source): r.n for r in mixing.select_mix(docs, target).groupBy("domain", "source").agg(F.sum("taken").alias("n")).collect()}
    assert taken == {("long", "a"): 90, ("long", "b"): 10, ("short", "a"): 100}


def test_epochs_repeat_documents_and_budgets_are_met(spark, docs, no_docs):
    sized = mixing.by_length(docs)
    total = sized.agg(F.sum("tokens")).first()[0]
    mix = mixing.select_mix(sized, mixing.MixTarget(budget_share=1.5, max_epochs=2))
    assert abs(mix.agg(F.sum("taken")).first()[0] - 1.5 * total) <= 12  # a rounding for each leaf
    assert mix.groupBy("doc_id", "epoch").count().filter("count > 1").isEmpty()
    assert mixing.mixed_documents(docs, mixing.MixTarget()).columns == docs.columns
    assert mixing.select_mix(mixing.by_length(no_docs)).count() == 0


def test_short_items_and_longer_names(spark):
    route = "The express from {} to {} was late again today because of heavy snow on the line"
    items = [(1, "What is the capital of France?"), (2, "yes"), (3, "3 + 4 + 5 + 6 + 7 + 8 + 9 = 42"), (4, route.format("Berlin", "Paris"))]
    texts = [
        (10, "so what is the capital of France, they asked"), (11, "what is the capital of Spain yes"), (12, "3+4+5 and 6"), (13, "first 3 + 4 + 5 + 6 + 7 + 8 + 9 = 42 then"),
        (None, "And " + route.format("New York City", "Rome")), (None, "a clean text"), (None, None),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(((r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()), key=str) == [(10, 1), (13, 3), (None, 4)]
    kept = decontamination.without_leaks(docs, benchmark)
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [11, 12, None, None]


def test_documents_without_an_id_are_mixed_and_scanned(spark):
    rows = [(None, "one two three", "en", "a"), (None, NOTICE, "en", "a"), (None, None, "en", "a"), (1, "four", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert mixing.mixed_documents(docs, mixing.MixTarget(budget_share=1.0, max_epochs=1)).count() == 3
    assert sorted(r.labels for r in license_scan.scan_licenses(docs).collect()) == ["", "", "", "apache-2.0"]


def test_a_leaf_of_weight_0_gives_its_parent_no_room(spark):
    rows = [(i, 10, "long", "en", s) for i, s in enumerate("ab" * 10)] + [(100 + i, 10, "short", "en", "a") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens long, domain string, lang string, source string")
    target = mixing.MixTarget(budget_share=0.6, max_epochs=1, weights={"source": {"b": 0.0}})
    taken = {(r.domain, r.source): r.n for r in mixing.select_mix(docs, target).groupBy("domain", "source").agg(F.sum("taken").alias("n")).collect()}
    assert taken == {("long", "a"): 100, ("short", "a"): 200}
