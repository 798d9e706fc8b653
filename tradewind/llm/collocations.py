"""Phrases whose words stand together more often than their parts would suggest.

Phrases of one to three words are counted in a HAT-trie per task: a shallow
trie of word ids whose leaves are hash containers.  A container that grows too
large bursts into one container per following word; when the trie is full, its
largest subtrees leave as sorted runs.  Runs are merged per prefix of two words,
so that the phrases after one very frequent word are spread over many tasks.

Most phrases are rare.  A first pass therefore counts phrases by their hash, in
a table of fixed size, and the trie takes those only that may be frequent.
Phrases that share a place with others only cost time, as the trie's counts are
exact.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradewind.session import new_run_dir

SLOT_BITS = 27  # phrases are hashed to 2**27 places of 4 bits: 64 MB in a task, and a bitmap of 16 MB
_MOST = 15  # that a place counts to
_CHUNK = 1 << 16  # places that are handed on and merged together
_ID_BITS = 21  # three word ids fit into 63 bits
_ID = (1 << _ID_BITS) - 1
_BLOCK = 1 << 20  # bytes of a text that are split into words together
_AT_ONCE = 1 << 19  # words whose phrases are counted together
_BREAK = b"."
_SIGNS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", _BREAK * 10 + b" ")
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in blocks, ASCII letters in lower case; ``.`` stands between pieces."""
    text = text.lower().translate(_SIGNS)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _BLOCK)
        end = len(text) if end < 0 else end
        yield text[start:end].replace(_BREAK, b" . ").split()
        start = end


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            yield lang, text.as_py() or b""


class WordIds(dict):
    """Ids from 1 in the order in which words come; 0 stands between pieces.  ``hashes`` has a hash per id."""

    def __init__(self):
        super().__init__({_BREAK: 0})
        self.words, self.hashes = [None], array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self.words)
        self.words.append(word)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return value


def lines_of(batches: Iterator[pa.RecordBatch], held: int) -> Iterator[tuple[WordIds, dict[str, np.ndarray]]]:
    """The word ids of many texts at once, joined by language with gaps between texts.

    Ids start anew when there are more than ``held`` words.
    """
    ids, lines, words = WordIds(), defaultdict(list), 0
    for lang, text in _rows(batches):
        for block in words_of(text):
            lines[lang].append(np.fromiter(map(ids.__getitem__, block), np.int64, len(block)))
            words += len(block)
        lines[lang].append(np.zeros(2, np.int64))
        if words > _AT_ONCE:
            yield ids, {lang: np.concatenate(parts) for lang, parts in lines.items()}
            lines, words = defaultdict(list), 0
            ids = ids if len(ids) <= held else WordIds()
    yield ids, {lang: np.concatenate(parts) for lang, parts in lines.items()}


def phrases_from(line: np.ndarray, ids: WordIds) -> list[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one, two and three words: the place of the one from each word on, and whether there is one."""
    hashes, size = np.frombuffer(ids.hashes, np.uint64)[line], len(line) - 2
    place, there, found = np.zeros(size, np.uint64), np.ones(size, bool), []
    for i in range(3):
        place, there = (place + hashes[i:i + size]) * _ODD[0], there & (line[i:i + size] != 0)
        found.append(((place ^ place >> np.uint64(32)) * _ODD[1] >> np.uint64(64 - SLOT_BITS), there))
    return found


def add_counts(table: np.ndarray, places: np.ndarray, n: np.ndarray) -> None:
    """Add ``n`` to distinct places of a table that holds two of them in each byte."""
    for shift in (0, 4):
        here = places & 1 == shift // 4
        at = places[here] >> 1
        counts = np.minimum((table[at] >> shift & 15) + n[here], _MOST).astype(np.uint8)
        table[at] = table[at] & (0xF0 >> shift) | counts << shift


def frequent_places(texts: DataFrame, least: int, held: int = 500_000) -> np.ndarray:
    """A bitmap of 2**SLOT_BITS places, set where phrases occur ``least`` times or more together.

    A higher ``least`` than _MOST sets more places.
    """
    least = min(least, _MOST)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << SLOT_BITS - 1, np.uint8)
        for ids, lines in lines_of(batches, held):
            for line in lines.values():
                add_counts(table, *np.unique(np.concatenate([place[there] for place, there in phrases_from(line, ids)])
                                             .astype(np.int64), return_counts=True))
        for chunk, pairs in enumerate(table.reshape(-1, _CHUNK // 2)):
            counts = np.stack([pairs & 15, pairs >> 4], axis=1).reshape(-1)
            used = np.flatnonzero(counts)
            if len(used):
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([chunk], pa.int32()), "places": [used.astype("<u2").tobytes()],
                    "counts": [counts[used].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(i).to_pylist() for i in range(3)]))
        for chunk, parts in groupby(rows, itemgetter(0)):
            total = np.zeros(_CHUNK, np.int64)
            for _, places, counts in parts:
                total[np.frombuffer(places, "<u2")] += np.frombuffer(counts, np.uint8)
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()),
                                              "bits": [np.packbits(total >= least, bitorder="little").tobytes()]})

    bits = np.zeros(((1 << SLOT_BITS) // _CHUNK, _CHUNK // 8), np.uint8)
    for row in (texts.mapInArrow(count, "chunk int, places binary, counts binary").repartition("chunk")
                .sortWithinPartitions("chunk").mapInArrow(merge, "chunk int, bits binary").collect()):  # 16 MB
        bits[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


class PhraseTrie:
    """Counts of phrases under their language and first word.

    A subtree is one hash container of (second, third) words, or, once that
    held more than ``burst`` phrases, one container of third words for each
    second word.
    """

    def __init__(self, burst: int = 4096):
        self.burst, self.size = burst, 0
        self.flat: dict[tuple[str, int], dict[int, int]] = {}
        self.deep: dict[tuple[str, int], dict[int, dict[int, int]]] = {}

    def add(self, lang: str, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add distinct, ascending packed phrases."""
        first = phrases >> (2 * _ID_BITS)
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        rest, counts = (phrases & ((1 << 2 * _ID_BITS) - 1)).tolist(), counts.tolist()
        for word, start, end in zip(first[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(rest)]):
            self._add((lang, word), rest[start:end], counts[start:end])

    def _add(self, key: tuple[str, int], rest: list[int], counts: list[int]) -> None:
        deep = self.deep.get(key)
        if deep is not None:
            for tail, n in zip(rest, counts):
                held = deep.setdefault(tail >> _ID_BITS, {})
                before = len(held)
                held[tail & _ID] = held.get(tail & _ID, 0) + n
                self.size += len(held) - before
            return
        held = self.flat.setdefault(key, {})
        before = len(held)
        for tail, n in zip(rest, counts):
            held[tail] = held.get(tail, 0) + n
        self.size += len(held) - before
        if len(held) > self.burst:
            self.deep[key] = deep = defaultdict(dict)
            for tail, n in self.flat.pop(key).items():
                deep[tail >> _ID_BITS][tail & _ID] = n

    def take_largest(self, keep: int) -> dict[str, list[tuple[int, dict[int, int]]]]:
        """Remove whole subtrees, the largest first, until ``keep`` phrases are left; returned by language."""
        sizes = [(len(held), key, None) for key, held in self.flat.items()]
        sizes += [(len(held), key, second) for key, deep in self.deep.items() for second, held in deep.items()]
        taken = defaultdict(list)
        for size, key, second in sorted(sizes, key=lambda subtree: -subtree[0]):
            if self.size <= keep:
                break
            held = self.flat.pop(key) if second is None else self.deep[key].pop(second)
            taken[key[0]].append((key[1] << (2 * _ID_BITS) | (second or 0) << _ID_BITS, held))
            self.size -= size
        return taken


def sorted_runs(taken: dict[str, list[tuple[int, dict[int, int]]]], words: list) -> Iterator[pa.RecordBatch]:
    """The phrases of removed subtrees in the order of their words, one batch per language."""
    texts = pa.array(words, pa.binary())
    for lang, subtrees in taken.items():
        size = sum(len(held) for _, held in subtrees)
        phrases = np.fromiter((prefix | tail for prefix, held in subtrees for tail in held), np.int64, size)
        counts = np.fromiter((n for _, held in subtrees for n in held.values()), np.int64, size)
        ids = [phrases >> (2 * _ID_BITS), phrases >> _ID_BITS & _ID, phrases & _ID]
        used = np.unique(np.concatenate(ids))
        place = np.zeros(len(words), np.int64)
        place[sorted(used.tolist(), key=lambda i: words[i] or b"")] = np.arange(len(used))
        order = np.lexsort([place[i] for i in reversed(ids)])
        columns = {name: texts.take(pa.array(i[order])) for name, i in zip(("first", "second", "third"), ids)}
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * size, pa.string()), **columns,
                                          "n": pa.array(counts[order])})


def phrase_runs(texts: DataFrame, places: np.ndarray, held: int = 500_000, most: int = 1_200_000) -> DataFrame:
    """(lang, first, second, third, n): the longest phrase from each word on that may be frequent, counted.

    They come as sorted runs of each task, which holds about ``held`` words and
    ``most`` phrases.  Words beyond the phrase's end are null, and a row
    without any word has the number of all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(places)  # of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = PhraseTrie(), None
        for ids, lines in lines_of(batches, held):
            if known is not None and known is not ids:
                yield from sorted_runs(trie.take_largest(0), known.words)
            known = ids
            for lang, line in lines.items():
                phrases, frequent, total = 0, True, np.count_nonzero(line)
                for i, (place, there) in enumerate(phrases_from(line, ids)):
                    marked = shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 != 0
                    frequent = frequent & there & marked
                    phrases = phrases << _ID_BITS | np.where(frequent, line[i:len(line) - 2 + i], 0)
                found, n = np.unique(phrases[phrases != 0], return_counts=True)
                trie.add(lang, np.append(0, found), np.append(total, n))
            if trie.size > most:
                yield from sorted_runs(trie.take_largest(most // 2), ids.words)
        yield from sorted_runs(trie.take_largest(0), known.words)

    return texts.mapInArrow(count, "lang string, first binary, second binary, third binary, n bigint")


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of one to three words that occur ``least`` times or more, per language.

    Returns (lang, phrase, words, n), and (lang, n) with the number of all
    words of each language.  ``docs`` has lang and text.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    (phrase_runs(texts, frequent_places(texts, least)).repartition("lang", "first", "second")
     .groupBy("lang", "first", "second", "third").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/merged"))
    merged = spark.read.parquet(f"{folder}/merged")
    words = ["first", "second", "third"]
    for size in (1, 2, 3):
        used = words[:size]
        (merged.filter(F.col(used[-1]).isNotNull()).groupBy("lang", *used).agg(F.sum("n").alias("n"))
         .filter(F.col("n") >= least)
         .select("lang", F.concat_ws(" ", *[F.col(w).cast("string") for w in used]).alias("phrase"),
                 F.lit(size).alias("words"), "n").write.mode("append").parquet(f"{folder}/phrases"))
    return spark.read.parquet(f"{folder}/phrases"), merged.filter("first IS NULL").select("lang", "n")


def _cuts(phrase: Column, words: Column) -> Column:
    """Each way to cut a phrase in two, as structs (k, left, right)."""
    def part(count: Column) -> Column:
        return F.call_function("substring_index", phrase, F.lit(" "), count)

    return F.transform(F.sequence(F.lit(1), words - 1),
                       lambda k: F.struct(k.alias("k"), part(k).alias("left"), part(k - words).alias("right")))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, swallowed: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, by how firmly their words stand together.

    Columns: lang, rank, phrase, a (its count), l and r (those of its two
    parts), n (all words of the language) and score: 1,000,000 * a * a / (l * r)
    without the fraction, at the cut where it is lowest.  A phrase needs
    ``least`` occurrences and goes if a longer one that holds it has
    ``swallowed`` percent of them.  Phrases don't cross punctuation or line
    ends.  A null lang counts as ``und`` and a null text as empty; repeated
    rows all count, and other columns are ignored.
    """
    counts, totals = phrase_counts(docs, least)
    parts = counts.filter("words < 3").select("lang", "phrase", "n")
    candidates = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    longer = (candidates.filter("words = 3")
              .select("lang", "a", F.explode(_cuts(F.col("phrase"), F.col("words"))).alias("cut"))
              .select("lang", F.when(F.col("cut.k") == 1, F.col("cut.right")).otherwise(F.col("cut.left")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (candidates.join(longer, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < swallowed * F.col("a"))))

    a, l, r = (F.col(name).cast("decimal(15,0)") for name in "alr")  # their products fit into 38 digits
    scored = (kept.select("lang", "phrase", "a", F.explode(_cuts(F.col("phrase"), F.col("words"))).alias("cut"))
              .select("lang", "phrase", "a", "cut.*")
              .join(parts.toDF("lang", "left", "l"), ["lang", "left"])
              .join(parts.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.call_function("div", a * a * 1_000_000, l * r))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.*"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("bigint")).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The firmest phrases of each language in ``documents``."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
