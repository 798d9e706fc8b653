"""The language of a text, told by which letter sequences are frequent in it.

The profile of a language lists its most frequent n-grams of one to three
letters in order.  A text gets a profile of its own, which is compared with
each language's by the out-of-place distance: how far each n-gram's place is
from its place there.  The language of the nearest profile is the answer.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
_BITS = 21  # of a code point; three fit into 63 bits
_SPACE = ord(" ")
_BLOCK = 1 << 20  # characters or n-grams that are counted together


@cache
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter or a mark on one, else a space."""
    return np.array([c if unicodedata.category(chr(c))[0] in "LM" else _SPACE for c in range(0x110000)], np.int64)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def summed(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, ascending, with the sum of its counts."""
    distinct, at = np.unique(np.concatenate([np.empty(0, np.int64), *codes]), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate([np.empty(0), *counts]), len(distinct)).astype(np.int64)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text's words in lower case as packed code points, ascending, and their counts.

    A space stands for the start or end of a word; no n-gram spans two words.
    """
    codes, counts = [], []
    held = np.array([_SPACE])  # the end of the block before
    for start in range(0, len(text), _BLOCK):
        points = np.frombuffer(text[start:start + _BLOCK].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        line = np.concatenate([held, _letters()[points], held[:0] if start + _BLOCK < len(text) else [_SPACE]])
        line = line[np.append(True, (line[1:] != _SPACE) | (line[:-1] != _SPACE))]
        new = len(held)
        one, pair = line[new:], line[new - 1:-1] << _BITS | line[new:]
        new = max(new, 2)
        middle = line[new - 1:-1]
        triple = line[new - 2:-2] << 2 * _BITS | middle << _BITS | line[new:]
        found = np.unique(np.concatenate([one[one != _SPACE], pair, triple[middle != _SPACE]]), return_counts=True)
        codes.append(found[0])
        counts.append(found[1])
        held = line[-2:]
    return (codes[0], counts[0]) if len(codes) == 1 else summed(codes, counts)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, equal ones in ascending order."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(texts: DataFrame, size: int = 400) -> DataFrame:
    """(lang, place, gram): the ``size`` most frequent n-grams of each language, from all of its texts.

    ``texts`` has lang and text; rows without either teach nothing.  A gram
    is its packed code points, and places count from 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, tuple[list, list]] = defaultdict(lambda: ([], []))

        def handed_on() -> Iterator[pa.RecordBatch]:
            for lang, parts in waiting.items():
                codes, counts = summed(*parts)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()),
                                                  "gram": pa.array(codes), "n": pa.array(counts)})
            waiting.clear()

        grams = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                found = gram_counts(text.as_py())
                for part, new in zip(waiting[lang], found):
                    part.append(new)
                grams += len(found[0])
                if grams > _BLOCK:
                    waiting.update({k: tuple([x] for x in summed(*parts)) for k, parts in waiting.items()})
                    grams = sum(len(codes[0]) for codes, _ in waiting.values())
                    if grams > _BLOCK // 2:
                        yield from handed_on()
                        grams = 0
        yield from handed_on()

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return (texts.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
            .mapInArrow(count, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", place).filter(F.col("place") < size).select("lang", "place", "gram"))


class Profiles:
    """The profiles of all languages as one table: a row per n-gram, a column per language."""

    def __init__(self, langs: np.ndarray, places: np.ndarray, grams: np.ndarray, size: int):
        self.size = size
        self.langs, lang = np.unique(langs, return_inverse=True)
        self.grams, gram = np.unique(grams, return_inverse=True)
        self.places = np.full((len(self.grams) + 1, len(self.langs)), size, np.int32)  # the last row: not there
        self.places[gram, lang] = places

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language of a text and how clearly it wins: by what share it is nearer than the next."""
        mine = most_frequent(*gram_counts(text or ""), self.size)
        if not len(mine) or not len(self.langs):
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, mine)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != mine] = len(self.grams)
        away = np.abs(self.places[at] - np.arange(len(mine))[:, None]).sum(axis=0)
        best = int(away.argmin())
        following = min(np.delete(away, best).min(initial=self.size * len(mine)), self.size * len(mine))
        return str(self.langs[best]), float(max(0, following - away[best]) / max(1, following))


def with_language(docs: DataFrame, labelled: DataFrame, size: int = 400) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1, how clearly the language won) in place of columns so named.

    ``docs`` has text and any other columns; ``labelled`` has lang and text.
    Texts that are null or have no letter are ``und`` with score 0, and so
    are all if nothing is labelled.  Of equally near languages the first by
    name wins.  Each task holds ``size`` n-grams of each language.
    """
    learned = language_profiles(labelled, size).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        Profiles(learned["lang"].to_numpy(str), learned["place"].to_numpy(int), learned["gram"].to_numpy(np.int64), size))

    @F.arrow_udf("struct<lang: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = zip(*[shared.value.nearest(text.as_py()) for text in texts]) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = F.when(has_letter(F.col("text")), nearest("text"))
    nested = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() not in ("lang_pred", "score")]
    return nested.select(*kept, F.coalesce("found.lang", F.lit(UNKNOWN)).alias("lang_pred"),
                         F.coalesce("found.score", F.lit(0.0)).alias("score"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its language, learned from the two thirds of the documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "lang", "text", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"))
    return (with_language(docs.select("doc_id", "text", "held_out"), docs.filter(~F.col("held_out")))
            .select("doc_id", "held_out", "lang_pred", "score"))
