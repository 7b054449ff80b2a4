"""Ready-made jobs: each applies one operator to the whole documents table under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm import (
    decontamination,
    language_id,
    lexical_search,
    license_scan,
    line_dedup,
    mixing,
    near_duplicates,
    quality_divergence,
    repeated_passages,
    token_blocks,
    toxicity,
)
from fintally.session import new_run_dir


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by the checksum of their id, is kept from every model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, score, predicted and offending spans; the model learns from the other two thirds."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    model = toxicity.train(docs, labels.filter(~held_out(F.col("doc_id"))))
    return toxicity.toxic_scores(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "spans")


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score and whether the calibrated score is high enough to accept."""
    docs = _read(spark, root, "documents")
    model = language_id.train(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), F.col("p.accepted").alias("accepted"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, counts, distances to the corpus of each language and the verdict."""
    return quality_divergence.quality_report(_read(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, size of its shingle set, and the smallest doc_id of its near-duplicate group."""
    return near_duplicates.near_duplicate_groups(_read(spark, root, "documents"))


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 after cutting passages that stand earlier."""
    found = repeated_passages.without_repeated_passages(_read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def encode_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, store them as token blocks and report on each document from the blocks.

    doc_id, start (ids of all documents before it), n_tokens and ids_crc32.  The environment
    variable TOKENIZER_DIR names the folder of tokenizer files.
    """
    path = new_run_dir(spark, "token_blocks")
    token_blocks.write_tokens(_read(spark, root, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", path)
    return token_blocks.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept_sha256 after dropping lines that three or more documents hold."""
    docs = _read(spark, root, "documents")
    index = line_dedup.LineIndex(spark)
    index.insert(docs)
    return index.dedup(docs).select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, item_id and share of each benchmark item that a document has, also with other figures or names."""
    return decontamination.leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, domain, lang, source, epoch, tokens and taken tokens of a mix with the default weights."""
    return mixing.select_mix(mixing.by_length(_read(spark, root, "documents")))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, word and phrase counts, license labels and a score for every document."""
    return license_scan.scan_licenses(_read(spark, root, "documents"))


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """item_id, rank, doc_id and score of the 20 documents nearest to each benchmark item in words."""
    return lexical_search.search(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
