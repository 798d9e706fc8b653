"""Documents that contain items of a benchmark.

A short item inside a long document makes the two sets of shingles very
unlike, so the search asks how much of the item the document contains.  An
item's MinHash sketch is made of its shingles with the smallest hashes.  Items
are partitioned by size; in each partition the sketches are so wide that a
document with enough of an item's shingles has at least one of the sketch, and
a document is only compared with partitions whose items fit into it.  What the
search finds is verified by counting the item's shingles in the document.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.session import new_run_dir

SLOT_BITS = 24  # of the filter that each task holds: one byte per slot
_CHUNK = 1 << 16  # slots that are filled together
_ITEM, _CLASS = 0x80, 0x1F
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


class WordHashes(dict):
    """The 64-bit hash of each word, computed when first seen; forgets all when it holds ``limit``."""

    limit = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(text: str | None, known: WordHashes) -> tuple[list[bytes], np.ndarray]:
    """The words in lower case without ASCII punctuation, and their hashes."""
    words = (text or "").lower().encode().translate(_SPACED).split()
    return words, np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def shingle_hashes(each: np.ndarray, size: int) -> np.ndarray:
    """One hash for each ``size`` consecutive words."""
    total = max(0, len(each) - size + 1)
    hashes = np.full(total, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ each[i:i + total]) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes * _MULTIPLIER


def size_class(shingles: int) -> int:
    """Partition of an item: it holds items of 2**class to 2**(class + 1) - 1 shingles."""
    return shingles.bit_length() - 1


def sketch_width(cls: int, least: float) -> int:
    """Shingles of an item that a document with a share ``least`` of them can lack, plus one."""
    largest = 2 ** (cls + 1) - 1
    return largest - math.ceil(least * largest) + 1


def item_shingles(items: DataFrame, size: int, least: float) -> DataFrame:
    """(item_key, item_id, n_shingles, shingle, words, slot, class) of all items' distinct shingles.

    An item of fewer words than ``size`` is one shingle of ``words`` words.
    ``class`` is null for shingles outside the item's sketch.
    """
    @F.arrow_udf("array<struct<shingle: binary, words: int, slot: int, class: int, n: int>>")
    def shingles(texts: pa.Array) -> pa.Array:
        known, out = WordHashes(), []
        for text in texts.to_pylist():
            words, each = word_hashes(text, known)
            k = min(size, len(words))
            distinct = {b" ".join(words[i:i + k]): int(h) for i, h in enumerate(shingle_hashes(each, k))} if k else {}
            ranked = sorted(distinct.items(), key=lambda item: (item[1], item[0]))
            cls = size_class(len(ranked)) if ranked else 0
            width = sketch_width(cls, least)
            out.append([{"shingle": s, "words": k, "slot": h >> (64 - SLOT_BITS), "class": cls if i < width else None,
                         "n": len(ranked)} for i, (s, h) in enumerate(ranked)])
        return pa.array(out, pa.list_(pa.struct([("shingle", pa.binary()), ("words", pa.int32()), ("slot", pa.int32()),
                                                 ("class", pa.int32()), ("n", pa.int32())])))

    return (items.select("item_id", "text").distinct()
            .select(F.xxhash64("item_id", "text").alias("item_key"), "item_id",
                    F.explode(shingles("text")).alias("s"))
            .select("item_key", "item_id", F.col("s.n").alias("n_shingles"), "s.shingle", "s.words", "s.slot", "s.class"))


def slot_marks(shingles: DataFrame) -> np.ndarray:
    """One byte for each of the 2**SLOT_BITS slots: 0 without a shingle, else a mark and the least class there plus one."""
    def chunk(key: tuple, slots: pa.Table) -> pa.Table:
        marks = np.zeros(_CHUNK, np.uint8)
        classes = slots.column("class").fill_null(-1).to_numpy()
        marks[slots.column("slot").to_numpy() % _CHUNK] = _ITEM | (classes + 1).astype(np.uint8)
        return pa.table({"chunk": pa.array([key[0].as_py()], pa.int32()), "marks": [marks.tobytes()]})

    slots = (shingles.groupBy("slot").agg(F.min("class").alias("class"))
             .withColumn("chunk", (F.col("slot") / _CHUNK).cast("int")))
    marks = np.zeros(((1 << SLOT_BITS) // _CHUNK, _CHUNK), np.uint8)
    for row in slots.groupBy("chunk").applyInArrow(chunk, "chunk int, marks binary").collect():  # 16 MB at most
        marks[row.chunk] = np.frombuffer(row.marks, np.uint8)
    return marks.reshape(-1)


def benchmark_matches(docs: DataFrame, items: DataFrame, shingle_words: int = 5,
                      least: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of which it has a share ``least`` of the shingles.

    Columns: doc_id, text_key (a hash that tells rows of one doc_id apart),
    item_id, n_shingles, n_found and containment.  Case and punctuation don't
    count.  An item of fewer words than a shingle is found where its words
    stand together; leave items out that are too short to tell anything.
    Texts without words match nothing.  Repeated rows, of either table, count
    once; a null doc_id or item_id is kept.

    Each task holds one filter of 2**SLOT_BITS bytes whatever the number of
    items; shingles that pass it by chance go when they are joined by text.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "benchmark_matches")
    item_shingles(items, shingle_words, least).write.parquet(f"{folder}/items")
    held = spark.read.parquet(f"{folder}/items")
    sizes = [row.words for row in held.select("words").distinct().collect()]  # shingle_words of them at most
    shared = spark.sparkContext.broadcast(slot_marks(held))

    @F.arrow_udf("array<binary>")
    def found(texts: pa.Array) -> pa.Array:
        table, known, out = shared.value, WordHashes(), []
        for text in texts:
            words, each = word_hashes(text.as_py(), known)
            fits = size_class(max(1, int((len(words) - shingle_words + 1) / least)))
            shingles, near = set(), False
            for size in sizes:
                marked = table[shingle_hashes(each, size) >> np.uint64(64 - SLOT_BITS)]
                at = np.flatnonzero(marked)
                classes = marked[at] & _CLASS
                near = near or bool(len(at) and ((classes > 0) & (classes <= fits + 1)).any())
                shingles.update(b" ".join(words[i:i + size]) for i in at)
            out.append(list(shingles) if near else [])
        return pa.array(out, pa.list_(pa.binary()))

    (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(found("text")).alias("shingle"))
     .write.parquet(f"{folder}/found"))
    hits = spark.read.parquet(f"{folder}/found").distinct()
    keys = ["doc_id", "text_key", "item_key", "item_id", "n_shingles"]
    return (hits.join(held.select("item_key", "item_id", "n_shingles", "shingle"), "shingle")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_found"))
            .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .filter(F.col("containment") >= least).drop("item_key"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return (benchmark_matches(docs, items)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def without_benchmark_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5,
                            least: float = 0.8) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item, all columns as they are."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "contaminated")
    (benchmark_matches(docs, items, shingle_words, least).select("doc_id", "text_key").distinct()
     .write.parquet(folder))
    found = spark.read.parquet(folder)
    nested = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    return (nested.join(found, nested.id.eqNullSafe(found.doc_id) & (nested.key == found.text_key), "left_anti")
            .select("doc.*"))
