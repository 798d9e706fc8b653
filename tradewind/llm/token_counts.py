"""Token counts of texts, kept in a cache between runs.

The cache is a Parquet folder of (tokenizer, content, n_tokens), where
``tokenizer`` and ``content`` are SHA-256 digests of the vocabulary file and of
the text.  A run joins the digests of its texts to the cache, encodes each text
that is not there once, however many rows have it, and appends the new counts.
Only texts that must be encoded are moved.  A new
vocabulary file has a new digest, so old counts never answer for it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.bpe import codec, default_vocabulary, read_definition
from tradewind.operators.lookup import join_unique
from tradewind.session import new_run_dir

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens bigint"


def normalized(text: Column) -> Column:
    """What texts of equal counts may share: byte-level vocabularies tell all texts apart but null and ''."""
    return F.coalesce(text, F.lit(""))


def stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """(content, n_tokens) of one tokenizer, once each even if two runs added a text at the same time."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == tokenizer)
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))


def with_token_counts(docs: DataFrame, definition: str, cache: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs`` (doc_id, text).

    ``definition`` is the content of a tokenizers file and ``cache`` the
    folder of the cache, which is created if absent.  A null text counts as
    empty; repeated rows stay.
    """
    spark = docs.sparkSession
    tokenizer = hashlib.sha256(definition.encode()).hexdigest()

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) // 4 for ids in codec(definition).encode(texts.to_pylist())], pa.int64())

    folder = new_run_dir(spark, "token_counts")
    text = normalized(F.col("text"))
    content = F.unhex(F.sha2(text, 256))
    (docs.select("doc_id", content.alias("content"), F.octet_length(text).cast("bigint").alias("n_bytes"))
     .write.parquet(f"{folder}/digests"))
    digests = spark.read.parquet(f"{folder}/digests")
    (digests.select("content").distinct().join(stored_counts(spark, cache, tokenizer), "content", "left_anti")
     .write.parquet(f"{folder}/missing"))
    missing = (docs.select(content.alias("content"), text.alias("text"))
               .join(spark.read.parquet(f"{folder}/missing"), "content", "left_semi")
               .groupBy("content").agg(F.first("text").alias("text")))
    (missing.select(F.lit(tokenizer).alias("tokenizer"), "content", tokens("text").alias("n_tokens"))
     .write.mode("append").parquet(cache))
    return (join_unique(digests, stored_counts(spark, cache, tokenizer), ["content"])
            .select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, sf_dir: str, vocabulary: str | None = None,
                          cache: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document its bytes, its tokens and whether they exceed ``limit``.

    ``vocabulary`` is the path of a tokenizers file, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.  Without
    ``cache`` the run starts with an empty one of its own; name a shared
    folder to keep counts from run to run.
    """
    definition = read_definition(vocabulary or default_vocabulary())
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = with_token_counts(docs, definition, cache or new_run_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
