"""Flattening nested lists: one level for typed arrays, to the leaves for ragged JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def flatten_one_level(nested: Column) -> Column:
    """Remove exactly one level of nesting, keeping order and null elements.

    A null inner list would make ``flatten`` return null for the whole row,
    so such rows give null here on purpose; callers filter them first.
    """
    return F.when(F.exists(nested, lambda inner: inner.isNull()), F.lit(None)).otherwise(F.flatten(nested))


def nesting_depth(text: Column) -> Column:
    """How many lists of a JSON text stand inside each other at most."""
    brackets = F.regexp_replace(F.regexp_replace(text, _JSON_STRING, ""), r"[^\[\]]", "")

    def step(seen: Column, bracket: Column) -> Column:
        now = seen["now"] + F.when(bracket == "[", 1).when(bracket == "]", -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(seen["most"], now).alias("most"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    return F.aggregate(F.split(brackets, ""), start, step)["most"]


def flatten_levels(text: Column, depth: int) -> Column:
    """The elements of a JSON list after ``depth`` levels of lists are opened, each as JSON text so types stay apart.

    Empty lists vanish and nulls stay, as ``null``.  A value that is no list
    is its own element; text that isn't JSON gives null.
    """
    def opened(values: Column) -> Column:
        return F.flatten(F.transform(values, lambda v: F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array(v))))

    value = F.try_parse_json(text)
    elements = F.array(value)
    for _ in range(depth):
        elements = opened(elements)
    return F.when(value.isNotNull(), F.transform(elements, lambda v: F.to_json(v)))


def with_leaves(rows: DataFrame, column: str, name: str = "leaves") -> DataFrame:
    """``rows`` plus the leaves of the JSON lists in ``column``, in order and whatever their depth.

    The deepest list of all rows is found first; then one expression opens
    all levels.
    """
    depth = rows.agg(F.max(nesting_depth(F.col(column)))).first()[0] or 0
    return rows.withColumn(name, flatten_levels(F.col(column), depth))
