"""Preparing the documents table for training: filter, deduplicate, decontaminate, tokenise.

Each stage takes (spark, docs, data folder) and works on what the stage before it kept. All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, exact_copies, leakage, near_copies, resampling
from tessera.llm.documents import stored
from tessera.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that importance resampling towards good text leaves out."""
    return resampling.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with linked SimHash fingerprints."""
    return near_copies.drop_near_copies(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leakage.drop_leaked(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    path = bpe.default_tokenizer()
    encoded = bpe.encode_documents(docs, path).select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids")
    return bpe.decode_documents(encoded, path)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
