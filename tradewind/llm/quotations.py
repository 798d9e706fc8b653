"""Conversations in reply order, from messages that quote each other.

Replies repeat what they answer in lines that start with '>', once more for
every reply in between.  Each quoted passage is looked up by its hash among
what earlier messages of the conversation said themselves; where several said
it, the latest of them counts.  The message quoted at the lowest level is the
one answered.  Messages that hang together by
answers form a thread, and the quotes are left out of their texts.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.last_before import with_last_before
from tradewind.session import new_run_dir

_MARKS = re.compile(r"\s*(?:>\s?)+")
_ANNOUNCED = re.compile(r"\s*\S.*\b(wrote|writes|schrieb|a écrit|escribió)\s*:\s*")
_PASSAGES = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("length", pa.int32())]))


def passage_hash(passage: str) -> int:
    """Equal for passages that differ in white space, case or the form of their characters."""
    plain = " ".join(unicodedata.normalize("NFKC", passage).casefold().split())
    return xxhash.xxh64_intdigest(plain) - (1 << 63)


def parse_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """What the message says itself, and its passages as (level, text).

    A passage is a run of lines of one quote level, level 0 for the message's
    own words, without an empty line between them.  The line that announces a
    quote ("... wrote:") belongs to the quote.
    """
    own: list[str] = []
    passages: list[tuple[int, list[str]]] = []
    open_level = None
    lines = (text or "").split("\n")
    for i, line in enumerate(lines):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        said = line[marks.end():] if marks else line
        if not level:
            if _ANNOUNCED.fullmatch(line) and i + 1 < len(lines) and _MARKS.match(lines[i + 1]):
                open_level = None
                continue
            own.append(line)
        if not said.strip():
            open_level = None
        elif level == open_level:
            passages[-1][1].append(said)
        else:
            passages.append((level, [said]))
            open_level = level
    return "\n".join(own).strip("\n"), [(level, "\n".join(held)) for level, held in passages]


def _parsed(texts: pa.Array) -> pa.Array:
    own, found = [], []
    for text in texts.to_pylist():
        said, passages = parse_quotes(text)
        own.append(None if text is None else said)
        # A reply may quote one line of a passage, so the lines are passages too.
        parts = {(level, part) for level, passage in passages for part in (passage, *passage.split("\n")) if part.strip()}
        found.append([{"level": level, "hash": passage_hash(part), "length": len(part)} for level, part in parts])
    return pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.array(found, _PASSAGES)], ["own", "passages"])


def _answers(parsed: DataFrame) -> DataFrame:
    """(conv_id, turn, reply_to): the turn that each turn with a known quote answers."""
    passages = parsed.select("conv_id", "turn", F.explode("passages").alias("p")).select("conv_id", "turn", "p.*")
    # Quotes come before what their own turn says, so they only find earlier turns.
    placed = passages.withColumn("said", F.when(F.col("level") == 0, F.col("turn")))
    quoted = (with_last_before(placed, ["conv_id", "hash"], ["turn", "said"], "said", "earlier")
              .filter("level > 0 AND earlier IS NOT NULL"))
    nearest = F.max(F.struct(-F.col("level"), F.col("length"), F.col("earlier").alias("said")))
    return quoted.groupBy("conv_id", "turn").agg(nearest["said"].alias("reply_to"))


def _threads(turns: DataFrame) -> DataFrame:
    """Add thread (the first turn of the chain of answers) and depth to (conv_id, turn, reply_to), one row per turn.

    Each round doubles the number of answers that a turn has looked back, so
    a chain of n answers takes about log2(n) rounds.  Turns that have reached
    the start of their chain are settled: later rounds look them up but don't
    move them again.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "threads")
    starts = F.col("reply_to").isNull()
    moved = turns.select("conv_id", "turn", "reply_to", F.coalesce("reply_to", "turn").alias("thread"),
                         (~starts).cast("int").alias("depth"), starts.alias("settled"))
    written: list[str] = []
    while True:
        written.append(f"{folder}/{len(written)}")
        moved.write.parquet(written[-1])
        settled = spark.read.parquet(*written).filter("settled")
        waiting = spark.read.parquet(written[-1]).filter("NOT settled")
        if waiting.isEmpty():
            return settled.drop("settled")
        up = settled.union(waiting).select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"),
                                           F.col("depth").alias("more"), "settled")
        moved = waiting.drop("settled").join(up, ["conv_id", "thread"]).select(
            "conv_id", "turn", "reply_to", F.col("further").alias("thread"),
            (F.col("depth") + F.col("more")).alias("depth"), "settled")


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Every row of ``messages`` (conv_id, turn, role, text), by conversation, thread and turn.

    Columns: conv_id, thread, turn, depth (answers back to the thread's
    first turn), reply_to, role and text without quotes.  An answer comes
    after what it answers.  Turns without a quote of an earlier turn start a
    thread.  Rows that share a turn share its place; rows with a null conv_id
    or turn are in no thread.  A null text stays null.
    """
    spark = messages.sparkSession
    folder = new_run_dir(spark, "messages")
    parse = F.arrow_udf(_parsed, "struct<own: string, passages: array<struct<level: int, hash: bigint, length: int>>>")
    (messages.select("conv_id", "turn", "role", parse("text").alias("m")).select("conv_id", "turn", "role", "m.*")
     .write.parquet(folder))
    parsed = spark.read.parquet(folder)
    placed = parsed.filter("conv_id IS NOT NULL AND turn IS NOT NULL")
    turns = placed.select("conv_id", "turn").distinct().join(_answers(placed), ["conv_id", "turn"], "left")
    return (parsed.select("conv_id", "turn", "role", F.col("own").alias("text"))
            .join(_threads(turns), ["conv_id", "turn"], "left")
            .select("conv_id", "thread", "turn", "depth", "reply_to", "role", "text")
            .orderBy("conv_id", "thread", "turn", "role", "text"))
