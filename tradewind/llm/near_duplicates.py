"""SimHash fingerprints of documents and their groups of near copies.

A fingerprint has one bit per bit position of the 64-bit hashes of a text's
word shingles: 1 where more than half of the hashes have a 1.  Texts whose
fingerprints differ in few bits are linked, and linked texts form groups.

Finding the links takes vantage-point trees.  Two fingerprints that differ in
at most three of 64 bits differ in at most one bit of their upper or of their
lower half, so each half has a tree of its own and a search reaches only one
bit across a boundary.  A tree over a bounded sample deals the distinct
fingerprints to shards; a fingerprint is a resident of one shard and visits
the shards beyond the boundaries it is close to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.vantage import VantageTree, linked_pairs
from tradewind.operators.components import connected_components
from tradewind.operators.lookup import join_unique
from tradewind.session import new_run_dir

HALVES = (0, 32)
_PIECE = 1 << 16  # hashes whose bits are counted at a time


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 without words.

    A-Z are lower-cased, words are runs other than ASCII white space, and a
    text of fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    total = len(words) - n + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, total)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, total, _PIECE):
        octets = hashes[at:at + _PIECE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_key (a hash that tells rows of one doc_id apart) and fp, a signed 64-bit fingerprint."""
    @F.arrow_udf("bigint")
    def fp(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       fp(F.col("text").cast("binary")).alias("fp"))


def _shard_trees(distinct: DataFrame, count: int, shard_size: int, sample_size: int) -> list[VantageTree]:
    """One tree per half over a sample of at most about ``sample_size`` fingerprints."""
    share = min(1.0, sample_size / max(1, count))
    picked = distinct.filter(F.pmod(F.xxhash64("fp"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = picked.select("fp").toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    leaf = max(8, int(shard_size * len(sample) / max(1, count)))
    return [VantageTree((sample >> np.uint64(shift)).astype(np.uint32), leaf) for shift in HALVES]


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, shard_size: int = 20_000,
                      sample_size: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has each fingerprint once, in the bigint column ``fp``.
    Every link is a true pair; within a group only the pairs that connect it
    are returned.  A shard that holds more than twice ``shard_size``
    fingerprints, as around a text with very many variants, is dealt over
    several tasks, each holding a part of its residents.
    """
    spark = distinct.sparkSession
    reach = max_bits // len(HALVES)
    count = distinct.count()
    trees = _shard_trees(distinct, count, shard_size, sample_size)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            for half, (shift, tree) in enumerate(zip(HALVES, trees)):
                row, leaf, home = tree.route((fps >> np.uint64(shift)).astype(np.uint32), reach)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(leaf.astype(np.int32) * len(HALVES) + half),
                    "fp": pa.array(fps[row].view(np.int64)), "home": pa.array(home)})

    folder = new_run_dir(spark, "fingerprint_shards")
    distinct.select("fp").mapInArrow(deal, "shard int, fp bigint, home boolean").write.parquet(folder)
    dealt = spark.read.parquet(folder)
    # One row per shard, and there are at most as many shards as sampled fingerprints.
    parts = (dealt.groupBy("shard").agg(F.count_if("home").alias("n"))
             .select("shard", F.ceil(F.col("n") / (2 * shard_size)).cast("int").alias("parts")))
    spread = (dealt.join(F.broadcast(parts), "shard")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest("parts", F.lit(1)) - 1)))
              .withColumn("home", F.col("home") & (F.pmod(F.xxhash64("fp"), F.greatest("parts", F.lit(1)))
                                                   == F.col("part"))))

    def pairs(key: tuple, shard: pa.Table) -> pa.Table:
        fps = shard.column("fp").to_numpy().view(np.uint64)
        a, b = linked_pairs(fps, shard.column("home").to_numpy().astype(bool),
                            HALVES[key[0].as_py() % len(HALVES)], reach, max_bits)
        return pa.table({"a": fps[a].view(np.int64), "b": fps[b].view(np.int64)})

    return (spread.select("shard", "part", "fp", "home").groupBy("shard", "part")
            .applyInArrow(pairs, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its fingerprint and the root of its group.

    Columns: doc_id, text_key, fp, root (a fingerprint, the same for all rows
    of a group) and component_id, the smallest doc_id in the group.  Rows
    without words share the fingerprint 0.  A null doc_id counts for
    component_id only if the group has no other.  Repeated rows stay.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "fingerprints")
    with_fingerprint(docs, shingle_words).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = (distinct.join(roots, distinct.fp == roots.node, "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    rooted.join(least, "root").select("fp", "root", "component_id").write.parquet(f"{folder}/groups")
    return join_unique(rows, spark.read.parquet(f"{folder}/groups"), ["fp"]).select("doc_id", "text_key", "fp", "root", "component_id")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and the smallest doc_id among its near copies."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest doc_id.

    Rows of one doc_id are told apart by their text; of equal rows one stays.
    Rows without doc_id come last in their group, so they stay only if no
    other row of the group has one.  All columns are kept as they are.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_copies")
    near_duplicate_groups(docs, shingle_words, max_bits).write.parquet(folder)
    rows = spark.read.parquet(folder)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    (rows.groupBy("root").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
     .filter("n > 1").write.parquet(f"{folder}_first"))  # only groups of several rows have anything to remove
    copies = join_unique(rows, spark.read.parquet(f"{folder}_first"), ["root"])
    removed = copies.filter(order != F.col("first")).select("doc_id", "text_key").distinct()
    repeated = (copies.filter(order == F.col("first")).groupBy("doc_id", "text_key").count()
                .filter("count > 1").select("doc_id", "text_key"))
    removed.write.parquet(f"{folder}_removed")
    repeated.write.parquet(f"{folder}_repeated")
    removed, repeated = spark.read.parquet(f"{folder}_removed"), spark.read.parquet(f"{folder}_repeated")

    nested = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))

    def same(other: DataFrame):
        return nested.id.eqNullSafe(other.doc_id) & (nested.key == other.text_key)

    once = nested.join(removed, same(removed), "left_anti").join(repeated, same(repeated), "left_anti")
    again = nested.join(repeated, same(repeated), "left_semi").dropDuplicates(["id", "key"])
    return once.union(again).select("doc.*")
