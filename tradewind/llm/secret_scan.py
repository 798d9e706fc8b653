"""Secrets in texts, found with built-in Spark expressions only.

Two kinds of scans give spans of a text.  Pattern scans take what is written
like a credential.  Entropy scans take long runs of letters, digits and a few
signs, slide a window over each and measure the Shannon entropy of the
characters in it; random keys lie above what words reach.  Keys of few
different characters reach less, so stretches of such characters are measured
on their own, also where a name or a path is joined to them.  The entropy of a
window follows from that of the one before: one character leaves and one
enters, so two counts change.  Words, numbers and what an allow-list names, such
as public identifiers, never count; what stands beside them in a run does.

Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REDACTED = "[secret]"


@dataclass(frozen=True)
class Scan:
    """``parts`` maps a match of ``pattern`` to an array of what is secret in it, as (from, to), or to null.

    Texts without a match of ``hint`` have no secret of this kind.
    """
    kind: str
    pattern: str
    hint: str
    parts: Callable[[Column], Column]


@dataclass(frozen=True)
class CharacterClass:
    """Characters of one kind of key, and the entropy in bits that a window of them must reach."""
    kind: str
    alphabet: str
    window: int
    bits: float


def _whole(match: Column) -> Column:
    return F.array(F.struct(F.lit(0).alias("from"), F.length(match).alias("to")))


ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERN_SCANS = (
    Scan("assign", ASSIGNED, ASSIGNED.replace("]+)", "]{8})"),
         lambda m: F.when(F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 8, _whole(m))),
    Scan("access", "AKIA[A-Z0-9]{12,}", "AKIA[A-Z0-9]{12}", _whole),
    Scan("hex", "(?<![0-9a-f])[0-9a-f]{32,}", "[0-9a-f]{32}", _whole),
)

RUN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# In each run, the stretches of each class are measured; those that an earlier class has whole are left to it.
CLASSES = (
    CharacterClass("entropy_hex", string.digits + "abcdef", 20, 3.0),
    CharacterClass("entropy_upper", string.digits + string.ascii_uppercase, 20, 3.6),
    CharacterClass("entropy_mixed", string.ascii_letters + string.digits + "+/_=-", 20, 3.8),
)
ORDINARY = (
    "^[^0-9]*$",  # words, and names joined by signs
    "^[0-9_=/+-]*$",  # numbers, dates and rulers
)
# Taken out of a run before the rest is measured.
ALLOWED = (
    "(?<![0-9a-f])[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}(?![0-9a-f])",  # UUIDs
    "(?i)example|sample|placeholder|changeme|xxxx|01234567|abcdefgh",
)


def _found(text: Column, pattern: str, parts: Callable[[Column], Column]) -> Column:
    """What ``parts`` gives for each match of ``pattern``, as an array of (from, to) in ``text``."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("length"),
        F.when(match.isNotNull(), parts(match)).alias("parts")))

    def step(state: Column, piece: Column) -> Column:
        at = state["at"] + piece["gap"]
        placed = F.transform(piece["parts"], lambda p: F.struct((at + p["from"]).alias("from"), (at + p["to"]).alias("to")))
        return F.struct((at + piece["length"]).alias("at"),
                        F.when(F.size(piece["parts"]) > 0, F.concat(state["found"], placed))
                        .otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from:int,to:int>>").alias("found"))
    return F.aggregate(pieces, start, step, lambda s: s["found"])


def _characters(cls: CharacterClass) -> str:
    return "[" + cls.alphabet.replace("-", r"\-") + "]"


def _entropy_parts(stretch: Column, cls: CharacterClass, earlier: tuple[CharacterClass, ...]) -> Column:
    """From the first to the last window of ``stretch`` whose entropy reaches the class's bits."""
    width = cls.window

    def weight(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)).cast("double"))

    def slot(position: Column) -> Column:
        return F.instr(F.lit(cls.alphabet), F.substring(stretch, position, F.lit(1)))

    def step(state: Column, i: Column) -> Column:
        """``total`` is the sum of count x log2(count), so the entropy is log2(width) - total / width."""
        enters = slot(i)
        leaves = F.when(i > width, slot(i - width)).otherwise(0)
        old_in = F.element_at(state["counts"], enters)
        old_out = F.when(leaves > 0, F.element_at(state["counts"], F.greatest(leaves, F.lit(1))))
        change = F.when(leaves == enters, F.lit(0.0)).otherwise(
            weight(old_in + 1) - weight(old_in)
            + F.coalesce(weight(old_out - 1) - weight(old_out), F.lit(0.0)))
        total = state["total"] + change
        counts = F.transform(state["counts"], lambda c, j: c + (j + 1 == enters).cast("int")
                             - (j + 1 == leaves).cast("int"))
        hot = (i >= width) & (F.log2(F.lit(float(width))) - total / width >= cls.bits)
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.when(hot, F.coalesce(state["from"], i - width)).otherwise(state["from"]).alias("from"),
                        F.when(hot, i).otherwise(state["to"]).alias("to"))

    start = F.struct(F.array_repeat(F.lit(0), len(cls.alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(None).cast("int").alias("from"), F.lit(None).cast("int").alias("to"))
    found = F.aggregate(F.sequence(F.lit(1), F.length(stretch)), start, step,
                        lambda s: F.when(s["to"].isNotNull(), F.array(F.struct(s["from"].alias("from"), s["to"].alias("to")))))
    ordinary = (*ORDINARY, *(f"^{_characters(c)}+$" for c in earlier))
    return F.when(~stretch.rlike("|".join(ordinary)), found)


def _blanked(run: Column, allowed: tuple[str, ...]) -> Column:
    """``run`` with spaces for what matches ``allowed``, so that all else keeps its place."""
    if not allowed:
        return run
    pattern = "|".join(f"(?:{p})" for p in allowed)
    pieces = F.zip_with(F.split(run, pattern, -1), F.regexp_extract_all(run, F.lit(pattern), F.lit(0)), lambda gap, match:
                        F.concat(gap, F.repeat(F.lit(" "), F.coalesce(F.length(match), F.lit(0)))))
    return F.when(run.rlike(pattern), F.array_join(pieces, "")).otherwise(run)


def entropy_scans(classes: tuple[CharacterClass, ...] = CLASSES,
                  allowed: tuple[str, ...] = ALLOWED) -> tuple[Scan, ...]:
    def scan(place: int, cls: CharacterClass) -> Scan:
        def parts(run: Column) -> Column:
            return _found(_blanked(run, allowed), f"{_characters(cls)}{{{cls.window},}}",
                          lambda s: _entropy_parts(s, cls, classes[:place]))

        return Scan(cls.kind, RUN, RUN, parts)

    return tuple(scan(place, cls) for place, cls in enumerate(classes))


SCANS = PATTERN_SCANS + entropy_scans()


def secret_spans(text: Column, scans: tuple[Scan, ...] = SCANS) -> Column:
    """All spans as an array of (start, place of the kind in ``scans``, kind, end), sorted; null gives none."""
    kind_type = "array<struct<start:int,place:int,kind:string,end:int>>"
    text = F.coalesce(text, F.lit(""))
    spans = []
    for place, scan in enumerate(scans):
        found = F.transform(_found(text, scan.pattern, scan.parts), lambda p: F.struct(
            p["from"].alias("start"), F.lit(place).alias("place"), F.lit(scan.kind).alias("kind"), p["to"].alias("end")))
        spans.append(F.when(text.rlike(scan.hint), found).otherwise(F.array().cast(kind_type)))
    return F.array_sort(F.concat(*spans))


def redacted(text: Column, spans: Column, instead: str = REDACTED) -> Column:
    """``text`` with each of ``spans``, as secret_spans gives them, replaced; spans that overlap become one mark."""
    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["kept"], before, F.lit(instead)))
                        .otherwise(state["kept"]).alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    return F.aggregate(spans, start, step, lambda s: F.concat(
        s["kept"], F.substring(text, s["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the places of secrets: counts of the pattern scans and the list of all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["place"] < len(PATTERN_SCANS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *[count(scan.kind) for scan in PATTERN_SCANS], F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark and n_chars, if there, counted anew.

    Null texts stay null and keep their n_chars.
    """
    clean = docs.select(F.struct("*").alias("doc"), redacted(F.col("text"), secret_spans(F.col("text"))).alias("clean"))
    length = F.coalesce(F.length("clean"), F.col("doc.n_chars")) if "n_chars" in docs.columns else None
    new = {"text": F.col("clean"), "n_chars": length}
    return clean.select([new.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
