"""The cheapest repair of conversations whose turns were lost, doubled or mixed up.

A repaired conversation is empty, or it has pairs of a user turn and an
assistant turn, with or without a system turn before them.  Turns are kept,
given another role, deleted or inserted, each at a cost.  What the rest of a
conversation costs depends on what stands before it in four ways only, so one
vector of four costs describes it.

Vectors are found from the last turn to the first.  Less their smallest cost
there are few of them, so a table tells for every vector and every block of
BLOCK turns which vector comes before the block, and one lookup passes the whole
block (the Four-Russians method).  The edits are then read off from the first turn on: each
block is expanded backward from the vector after it, and of equally cheap edits
the first by name is taken.

Both passes stream over sorted rows, so a task holds one block of turns and
the edits of one conversation, however long its texts are.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
BLOCK = 4  # turns that one lookup passes

# What a conversation can have before a turn: nothing, a system turn, a user turn, an assistant turn.
# Per case, the places that each role leads to, and the role that may be inserted or given.
_FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_NEEDED = ("u", "u", "a", "u")
_ROLE = {"u": "user", "a": "assistant"}

# What matters of a turn: whether it must go, whether its text is cut off, and its role's initial.
GONE = 0
_SYMBOLS = [(None, False)] + [(role, cut) for cut in (False, True) for role in "sua-"]
_ROWS = 1000  # of the result that are handed on together
_WHITE = " \t\n\x0b\x0c\r"


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):  # no repair inserts more than two turns in a row
        costs = [min(c, INSERT_COST + costs[_FOLLOWS[i][_NEEDED[i]]]) for i, c in enumerate(costs)]
    return tuple(costs)


LAST = _with_inserts([0, 99, 99, 0])  # after the last turn: a conversation may end empty or after an assistant


def edits_of(symbol: int, before: int) -> Iterator[tuple[str, int, int]]:
    """What can be done at a turn, in order of name: (edit, cost, what then stands before the next turn)."""
    role, cut = _SYMBOLS[symbol]
    needed = _FOLLOWS[before][_NEEDED[before]]
    yield DELETE, DELETE_COST, before
    yield INSERT, INSERT_COST, needed
    if role in _FOLLOWS[before]:
        yield KEEP, TRUNCATED_COST * cut, _FOLLOWS[before][role]
    if symbol != GONE:
        yield REROLE, REROLE_COST + TRUNCATED_COST * cut, needed


def earlier(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """The costs before a turn from those after it."""
    return _with_inserts([min(cost + costs[then] for edit, cost, then in edits_of(symbol, before) if edit != INSERT)
                          for before in range(4)])


class Tables(NamedTuple):
    vectors: list[tuple[int, ...]]  # all that occur, less their smallest cost; the first is LAST
    block: np.ndarray  # [vector, block]: the vector before BLOCK turns


@cache
def tables() -> Tables:
    vectors = [LAST]
    number, single = {LAST: 0}, []
    for vector in vectors:  # grows while new vectors are found
        row = []
        for symbol in range(len(_SYMBOLS)):
            costs = earlier(vector, symbol)
            before = tuple(c - min(costs) for c in costs)
            if before not in number:
                number[before] = len(vectors)
                vectors.append(before)
            row.append(number[before])
        single.append(row)
    block = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):  # the last digit of a block's number is its first turn
        block = np.array(single)[block].reshape(len(vectors), -1)
    return Tables(vectors, block)


class BackwardPass:
    """Goes through turns from last to first and tells each one's block and the vector after that block."""

    def __init__(self):
        self.conv_id, self.turns, self.vector, self.number = None, 0, 0, 0

    def place(self, conv_id: object, symbol: int) -> tuple[int, int]:
        if conv_id != self.conv_id:
            self.conv_id, self.turns, self.vector, self.number = conv_id, 0, 0, 0
        elif self.turns and self.turns % BLOCK == 0:
            self.vector, self.number = int(tables().block[self.vector, self.number]), 0
        self.number = self.number * len(_SYMBOLS) + symbol
        self.turns += 1
        return (self.turns - 1) // BLOCK, self.vector


class Turn(NamedTuple):
    conv_id: object
    turn: int | None
    role: str
    text: str
    fault: str | None
    symbol: int
    block: int
    after: int


class Edit(NamedTuple):
    edit: str
    cost: int
    turn: Turn | None  # None if inserted
    role: str  # afterwards


def cheapest_edits(turns: Iterator[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation in order; of equally cheap ones, those first by name."""
    before = 0
    for _, block in groupby(turns, attrgetter("block")):
        block = list(block)
        costs = [tables().vectors[block[0].after]]
        for turn in reversed(block):
            costs.append(earlier(costs[-1], turn.symbol))
        for turn in block:
            now = costs.pop()
            edit = INSERT
            while edit == INSERT:
                edit, cost, then = next((edit, cost, then) for edit, cost, then in edits_of(turn.symbol, before)
                                        if cost + (now if edit == INSERT else costs[-1])[then] == now[before])
                role = turn.role if edit in (KEEP, DELETE) else _ROLE[_NEEDED[before]]
                yield Edit(edit, cost, None if edit == INSERT else turn, role)
                before = then
    while LAST[before]:
        yield Edit(INSERT, INSERT_COST, None, _ROLE[_NEEDED[before]])
        before = _FOLLOWS[before][_NEEDED[before]]


def judged(turns: DataFrame) -> DataFrame:
    """``turns`` as (conv_id, turn, role, text, copy, fault, symbol), each conversation within one partition.

    A turn's first fault counts: blank, duplicate (an earlier turn has its
    role and text) or truncated (its last visible character doesn't end a
    sentence).
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    trimmed, initial = F.rtrim("text", F.lit(_WHITE)), F.left("role", F.lit(1))
    place = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    return (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition(parts, "conv_id").withColumn("copy", copy)
            .withColumn("fault", F.when(trimmed == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~F.right(trimmed, F.lit(1)).isin(*".!?"), "truncated"))
            .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), GONE)
                        .otherwise(place + F.when(F.col("fault") == "truncated", 4).otherwise(0))))


def _repair(turns: DataFrame, results: Callable[[object, Iterator[Turn]], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``results`` yields for each conversation, given its id and its turns in order."""
    def backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns_before = BackwardPass()
        for batch in batches:
            if batch.num_rows:
                block, after = zip(*map(turns_before.place, batch.column("conv_id").to_pylist(),
                                        batch.column("symbol").to_pylist()))
                yield (batch.append_column("block", pa.array(block, pa.int64()))
                       .append_column("after", pa.array(after, pa.int32())))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (Turn(*row) for batch in batches
                for row in zip(*[batch.column(name).to_pylist() for name in Turn._fields]))
        out = chain.from_iterable(results(conv_id, group) for conv_id, group in groupby(rows, attrgetter("conv_id")))
        while some := list(islice(out, _ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), arrow)],
                                             schema=arrow)

    rows, ties = judged(turns), ["role", "text", "copy"]
    id_type = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, {schema}"
    arrow = to_arrow_schema(T._parse_datatype_string(schema))
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    return (rows.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), *[F.desc(name) for name in ties])
            .mapInArrow(backward, f"{columns}, block bigint, after int")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), *ties)
            .mapInArrow(forward, schema))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation after its cheapest repair, and what was done to them.

    ``turns`` has conv_id, turn, role and text, and may have other columns;
    nulls in role and text count as empty, and turns without number come
    first.  Turns of one number are ordered by role and text.  Columns:
    conv_id, place (from 1, deleted turns included), edit (D, I, K or R:
    deleted, inserted, kept, given another role), cost, fault (see
    ``judged``), turn, role (the new one) and text.  Inserted turns have no
    number and an empty text.
    """
    def rows(conv_id: object, held: Iterator[Turn]) -> Iterator[tuple]:
        for place, (edit, cost, turn, role) in enumerate(cheapest_edits(held), 1):
            yield (conv_id, place, edit, cost, turn and turn.fault, turn and turn.turn, role, turn.text if turn else "")

    return _repair(turns, rows, "place bigint, edit string, cost bigint, fault string, turn bigint, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, its repair and a digest of the result.

    gaps counts the turn numbers that are missing between the first and the
    last, illegal the neighbours other than system-user, user-assistant and
    assistant-user.  cost and audit are the sum and the letters of the edits
    of ``repaired_turns``, repaired_sha256 is taken of the remaining turns as
    lines ``role:text``.
    """
    def report(conv_id: object, held: Iterator[Turn]) -> Iterator[tuple]:
        faults, digest, audit = Counter(), hashlib.sha256(), []
        total = numbers = illegal = lines = 0
        first = last = before = None
        for edit, cost, turn, role in cheapest_edits(held):
            audit.append(edit)
            total += cost
            if edit != DELETE:
                digest.update(f"{chr(10) * (lines > 0)}{role}:{turn.text if turn else ''}".encode())
                lines += 1
            if turn:
                faults[turn.fault] += 1
                if turn.turn is not None and turn.turn != last:
                    first, last, numbers = turn.turn if first is None else first, turn.turn, numbers + 1
                illegal += before is not None and before + turn.role[:1] not in ("su", "ua", "au")
                before = turn.role[:1]
        gaps = last - first + 1 - numbers if numbers else 0
        yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, total, "".join(audit),
               digest.hexdigest())

    return _repair(turns, report, "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                   "cost bigint, audit string, repaired_sha256 string")
