"""Corpus pipeline: quality rules, near-duplicates, benchmark leaks, secrets, tokens.

Each stage takes (spark, docs, root) and returns what it keeps of ``docs``; the last returns token ids.
``run`` writes every stage's result to the shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourwise.llm import decontaminate, jobs, line_rules, secrets, simhash
from tourwise.sources.sinks import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly made of their host's frequent lines; remove such lines."""
    return line_rules.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return simhash.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_leaked(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in all texts."""
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return jobs.encoded(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
