"""Quality rules learned as a decision list over text statistics.

Rules are learned one at a time by sequential covering: a conjunction of
thresholds grows on one part of the labelled rows until it covers few good
texts, loses its last conditions again where another part says that they don't
help, and the texts it covers are set aside before the next rule.  The list is
applied as one ordered Spark CASE expression, so a verdict can be read.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_digits", "n_marks", "n_distinct_words")
_SPACE = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def _repeated(words: list[bytes], number: defaultdict) -> int:
    """Words inside three-word windows that occur at least twice."""
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    if len(ids) < 4:
        return 0
    pairs, size = ids[:-2] * len(number) + ids[1:-1], len(number)
    if size > 1 << 20:  # three numbers would not fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, counts = np.unique(pairs * size + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[which] > 1
    inside = np.zeros(len(ids), dtype=bool)
    for i in range(3):
        inside[i:i + len(twice)] |= twice
    return int(inside.sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """COUNTS of a UTF-8 text; all 0 for null.

    Words are runs other than ASCII white space.  Lines without a word are
    not counted; n_dup_lines are those equal to an earlier line.
    """
    text = text or b""
    words = text.split()
    octets = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    number: defaultdict = defaultdict(itertools.count().__next__)
    repeated = _repeated(words, number)
    return (len(words), len(text) - int(octets[0x80:0xC0].sum() + octets[_SPACE].sum()), int(octets[_SYMBOLS].sum()),
            len(lines) - len(set(lines)), repeated, len(lines), int(octets[65:91].sum()),
            int(octets[48:58].sum()), int(octets[[33, 63]].sum()), len(number))


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def counts_of(texts: pa.Array) -> pa.Array:
    rows = np.array([text_counts(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(COUNTS))], list(COUNTS))


def features(counts: Column) -> dict[str, Column]:
    """The named ratios that rules compare with thresholds; 0 for texts without words."""
    def per(top: str, bottom: str) -> Column:
        return F.coalesce(F.try_divide(counts[top].cast("double"), counts[bottom]), F.lit(0.0))
    return {"symbols_per_word": per("n_symbols", "n_words"), "chars_per_word": per("word_chars", "n_words"),
            "duplicate_lines": per("n_dup_lines", "n_lines"), "repeated_words": per("n_repeat_words", "n_words"),
            "words_per_line": per("n_words", "n_lines"), "capitals": per("n_upper", "word_chars"),
            "digits": per("n_digits", "word_chars"), "marks_per_word": per("n_marks", "n_words"),
            "distinct_words": per("n_distinct_words", "n_words"), "words": counts["n_words"].cast("double")}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        v = values[self.feature]
        return v > self.threshold if self.above else v <= self.threshold

    def column(self, named: dict[str, Column]) -> Column:
        c = named[self.feature]
        return c > self.threshold if self.above else c <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for condition in rule:
        among = among & condition.holds(values)
    return among


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray, longest: int) -> Rule:
    """Add the condition of the highest information gain until only bad texts are covered."""
    rule: Rule = ()
    while len(rule) < longest and (among & ~bad).any() and (among & bad).any():
        before = np.log2((among & bad).sum() / among.sum())
        best, gain = None, 0.0
        for name, column in values.items():
            held, is_bad = column[among], bad[among]
            order = np.argsort(held, kind="stable")
            held, bads = held[order], np.cumsum(is_bad[order])
            ends = np.flatnonzero(held[1:] > held[:-1])  # thresholds lie between different values
            for above in (True, False):
                p = bads[-1] - bads[ends] if above else bads[ends]
                n = len(held) - ends - 1 if above else ends + 1
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = np.where(p > 0, p * (np.log2(p / n) - before), 0.0)
                if len(gains) and gains.max() > gain + 1e-9:
                    at = ends[int(gains.argmax())]
                    best, gain = Condition(name, above, float((held[at] + held[at + 1]) / 2)), gains.max()
        if best is None:
            break
        rule, among = (*rule, best), among & best.holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, longest: int = 4, most: int = 20,
                precision: float = 0.9) -> list[Rule]:
    """Rules that tell bad texts, in the order in which they were learned.

    A random third of the rows prunes and the others grow.  Learning ends when a rule is
    right for less than ``precision`` of the pruning rows it covers.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    pruning = np.random.default_rng(0).permutation(len(bad)) % 3 == 0
    while len(rules) < most and (left & ~pruning & bad).any():
        rule = _grow(values, bad, left & ~pruning, longest)

        def worth(k: int) -> float:
            covered = _covered(rule[:k], values, left & pruning)
            return (2 * (covered & bad).sum() - covered.sum()) / max(1, covered.sum())

        if not rule:
            break
        rule = rule[:max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))]
        covered = _covered(rule, values, left & pruning)
        if not covered.any() or (covered & bad).sum() < precision * covered.sum():
            break
        rules.append(rule)
        left = left & ~_covered(rule, values, left)
    return rules


def decision_column(rules: list[Rule], named: dict[str, Column]) -> Column:
    """The number of the first rule that holds, from 1; null if none does."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(named)
        verdict = F.when(holds, F.lit(number)).otherwise(verdict)
    return verdict


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> list[Rule]:
    """Rules learned from at most about ``max_rows`` labelled documents, picked by a hash of doc_id.

    ``labels`` has doc_id and quality (1 good, 0 bad).  Null ids and
    qualities are ignored, and of several labels the lowest counts.  Without
    labelled documents there are no rules.
    """
    judged = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, max_rows / max(1, judged.count()))
    picked = judged.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= int(share * (1 << 20)))
    counts = (docs.select("doc_id", "text").join(picked, "doc_id")
              .select("doc_id", "quality", counts_of(F.col("text").cast("binary")).alias("c")))
    named = features(F.col("c"))
    rows = counts.select("doc_id", "quality", *[v.alias(k) for k, v in named.items()]).toPandas()
    rows = rows.sort_values(list(rows.columns))
    return learn_rules({k: rows[k].to_numpy(float) for k in named}, rows["quality"].to_numpy() == 0)


def with_verdict(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc, counts, base_failed, rule, kept) per row of ``docs``; ``doc`` holds the row itself.

    base_failed: fewer than 50 words, or more than half of them in repeated
    three-word windows.  rule is the first learned rule that rejects the text.
    """
    counted = docs.select(F.struct("*").alias("doc"), counts_of(F.col("text").cast("binary")).alias("counts"))
    c = F.col("counts")
    failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
    return (counted.withColumn("base_failed", failed)
            .withColumn("rule", decision_column(rules, features(c)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its text counts and whether the fixed and the learned rules keep it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rules = fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_verdict(docs, rules).select(
        "doc.doc_id", *[f"counts.{c}" for c in COUNTS[:5]], "base_failed", "kept", "rule")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that a rule rejects, all columns as they are.

    Null and empty texts have fewer words than the fixed rules ask for, so they go.
    """
    return with_verdict(docs, fit_rules(docs, labels)).filter("kept").select("doc.*")
