"""The training corpus, from raw documents to stored token ids.

Each stage takes the session, the documents that the stage before kept, and the
folder of the input tables, and returns a DataFrame. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlane.llm.decontaminate import without_benchmark
from costlane.llm.mixing import mixed_documents
from costlane.llm.ngram_join import one_per_group
from costlane.llm.quality import kept_documents
from costlane.llm.spool import Spool
from costlane.llm.token_store import tokenize_to_store


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality, and failed lines from the others."""
    return kept_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take of each source what its weight asks for."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Store the token ids and list where each document lies."""
    return tokenize_to_store(docs)


STAGES = [("clean", clean), ("deduplicate", deduplicate), ("decontaminate", decontaminate), ("mix", mix),
          ("tokenize", tokenize)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's result is written as Parquet
    and read again for the next."""
    spool = Spool(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = spool.table(stage(spark, docs, data_dir), name)
    return docs
