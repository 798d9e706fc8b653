"""Licence notices in texts, found with built-in Spark expressions only.

An index holds the rarest words of each licence template with their places in
it, by how many documents have the word.  The indexed words of a text are
looked up there; every hit says where the template would start, and only
starts on which all indexed words of a template agree are kept.  At such a
start the key phrases of the template must stand word for word.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``words`` of a notice; a part in ``keys`` (from, to) must stand word for word, the whole by default."""
    label: str
    text: str
    keys: tuple[tuple[int, int], ...] = ()

    @property
    def words(self) -> list[str]:
        return self.text.split()


# Names by which licences are referred to.
NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
# Longer names, and first sentences of notices that need not name their licence.
NOTICES = (
    Template("agpl", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files", ((2, 7), (9, 13))),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or "
                    "without fee is hereby granted", ((0, 5), (10, 17))),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ((0, 8), (11, 14))),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ((2, 7),)),
)
INDEXED_WORDS = 2  # of each template


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hint(words: list[str]) -> str:
    """Matches texts that have one of ``words``, in capitals or not."""
    edge = WORD[:-1]
    return f"(?i)(?<!{edge})(?:{'|'.join(sorted(words))})(?!{edge})"


def _words_of(text: Column) -> Column:
    return F.regexp_extract_all(_ascii_lower(text), F.lit(WORD), F.lit(0))


def word_weights(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """The inverse document frequency of each word of the templates, over all rows of ``docs``."""
    vocabulary = sorted({w for t in templates for w in t.words})
    held = F.array_intersect(_words_of(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counted = (docs.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word"))  # '' counts the rows
               .groupBy("word").count())
    counts = {row["word"]: row["count"] for row in counted.collect()}  # one row per word of the templates
    rows = counts.get("", 0)
    return {w: math.log((rows + 1) / (counts.get(w, 0) + 1)) + 1 for w in vocabulary}


def _index(template: Template, weights: dict[str, float]) -> list[tuple[str, int]]:
    """The rarest words of a template that stand in it once, with their places."""
    words = template.words
    once = [w for w in words if words.count(w) == 1]
    return [(w, words.index(w)) for w in sorted(once, key=lambda w: (-weights[w], w))[:INDEXED_WORDS]]


def _starts(words: Column, hits: Column, template: Template, weights: dict[str, float]) -> Column:
    """Places in ``words`` where the template starts; ``hits`` are the indexed words of the text."""
    def starts_by(word: str, place: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - place)

    agreed = reduce(F.array_intersect, [starts_by(*posting) for posting in _index(template, weights)])

    def stands(start: Column) -> Column:
        holds = start >= 0
        for low, high in template.keys or ((0, len(template.words)),):
            phrase = F.array(*map(F.lit, template.words[low:high]))
            holds = holds & (F.slice(words, F.greatest(start, F.lit(0)) + low + 1, high - low) == phrase)
        return holds

    return F.filter(agreed, stands)


def license_matches(docs: DataFrame, names: tuple[Template, ...] = NAMES,
                    notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """doc_id, n_words, named, noticed and score of every row of ``docs`` (doc_id, text).

    ``named`` and ``noticed`` are arrays of (label, start), start in words from 0.
    ``score`` is the largest share, by weight, of a template's indexed words
    that the text has: 1 with a match.  Null and empty texts have no words.
    """
    templates = names + notices
    weights = word_weights(docs, templates)
    index = {t: _index(t, weights) for t in templates}
    rare = sorted({w for pairs in index.values() for w, _ in pairs})
    text = F.coalesce(F.col("text"), F.lit(""))
    # A template matches only where its rarest word stands.
    hint = _hint(sorted({pairs[0][0] for pairs in index.values()}))
    counted = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words"),
                          F.when(text.rlike(hint), _words_of(text)).otherwise(F.array().cast("array<string>")).alias("words"),
                          F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_hint(rare)), F.lit(0)),
                                                       _ascii_lower)).alias("held"))
    hits = counted.withColumn("hits", F.filter(
        F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: h["word"].isin(rare)))

    def places(t: Template) -> Column:
        return F.transform(_starts(F.col("words"), F.col("hits"), t, weights),
                           lambda s: F.struct(F.lit(t.label).alias("label"), s.cast("bigint").alias("start")))

    def found(some: tuple[Template, ...]) -> Column:
        return F.concat(*map(places, some))

    shares = [sum(F.when(F.array_contains("held", w), weights[w]).otherwise(0.0) for w, _ in pairs)
              / sum(weights[w] for w, _ in pairs) for pairs in index.values()]
    return hits.select("doc_id", "n_words", found(names).alias("named"), found(notices).alias("noticed"),
                       F.when(F.size("held") == 0, 0.0).otherwise(F.least(F.lit(1.0), F.greatest(*shares))).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how often and where licences are named, and all licences found."""
    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    matches = license_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    starts = F.transform("named", lambda f: f["start"])
    return matches.select(
        "doc_id", "n_words", F.size("named").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("named")).alias("base_labels"),
        labels(F.concat("named", "noticed")).alias("labels"), "score")
