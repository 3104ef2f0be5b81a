"""Prepare a document corpus for training a language model.

Five stages, each over all that the one before kept: drop texts in no known
language, keep one document of each near-duplicate group, cut out passages that
repeat across documents, drop documents that hold benchmark questions, and pack
the rest into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, languages, near_duplicates, packing, repeated_passages
from tessera.llm.tables import keep, read


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text fits one of the languages of the corpus."""
    return languages.in_known_language(docs, languages.train_on_labelled(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    groups = near_duplicates.near_duplicates(docs, percent=COPIES_PERCENT)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that repeat; those that were nothing else go."""
    return repeated_passages.remove_repeats(docs).where("trim(text) != ''")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.contaminated(docs, read(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids and places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


#: Texts that agree to this many percent count as copies of each other.
COPIES_PERCENT = 80

STAGES = [
    ("languages", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in a row, each written before the next one starts."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
