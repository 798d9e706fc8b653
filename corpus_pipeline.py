"""From raw documents to token ids for training.

Stages in order: learned quality rules, near copies, benchmark items, secrets,
token ids.  Each stage reads what the one before it wrote.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.llm.bpe import default_vocabulary, encode_documents, read_definition
from tradewind.llm.decontamination import without_benchmark_items
from tradewind.llm.near_duplicates import keep_one_per_group
from tradewind.llm.quality_rules import keep_good_documents
from tradewind.llm.secret_scan import redact_documents
from tradewind.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the fixed or the learned quality rules reject."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document."""
    return encode_documents(docs, read_definition(default_vocabulary()))


STAGES = [("quality rules", quality), ("near copies", near_copies), ("benchmark items", benchmark_items),
          ("secrets", secrets), ("token ids", token_ids)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
