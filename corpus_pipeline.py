"""From raw documents to training tokens: five stages over the documents table.

Each stage takes what the one before it kept, as a table written to the shared folder:

1. documents with toxic sentences go;
2. one document of each near-duplicate group stays;
3. documents that hold benchmark items go;
4. languages and document lengths are brought to their target weights;
5. the rest is encoded as token blocks, ready for training.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm import decontamination, mixing, near_duplicates, token_blocks, toxicity
from fintally.llm.storage import stored
from fintally.session import new_run_dir

#: Nine tenths of the tokens, each document at most once.
TARGET = mixing.MixTarget(budget_share=0.9, max_epochs=1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs, TARGET)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the token blocks; doc_id, start, n_tokens and ids_crc32 of each document as read back."""
    path = new_run_dir(spark, "training_tokens")
    token_blocks.write_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", path)
    return token_blocks.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_to_target),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``; the result is that of the last one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
