"""Column expressions for record validation and text checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (Java regex needs the (?U) flag for that).
_BLANK = r"^(?U)\s*$"
_WS = r"(?U)\s"


def is_blank(column: Column) -> Column:
    """Null, empty, or only white space."""
    return column.isNull() | column.rlike(_BLANK)


def has_white_space(column: Column) -> Column:
    return column.rlike(_WS)


def trim_ws(column: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` strips only spaces)."""
    return F.regexp_replace(column, r"^(?U)\s+|(?U)\s+$", "")


def rule_errors(rules: list[tuple[str, Column]]) -> Column:
    """Sorted names of the rules whose condition holds; empty when none does.

    Every rule is evaluated, so all violations are reported, not only the
    first.  A null condition counts as not violated.
    """
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def ordered_errors(rules: list[tuple[str, Column]]) -> Column:
    """Like ``rule_errors`` but keeping the rules' own order."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_compact(F.array(*flagged))


# Bracket pairs checked for nesting: opening character -> closing character.
BRACKET_PAIRS = {"(": ")", "[": "]", "{": "}"}


def _bracket_step(acc: Column, c: Column) -> Column:
    """One fold step: push an opener, pop a matching closer, else mark ``!``."""
    opener = F.when(c == ")", "(").when(c == "]", "[").otherwise("{")
    popped = F.substring(acc, F.lit(1), F.length(acc) - 1)
    return (F.when((acc == "!") | (c == ""), acc)
            .when(c.isin(*BRACKET_PAIRS), F.concat(acc, c))
            .when(F.length(acc) == 0, F.lit("!"))
            .when(F.substring(acc, F.length(acc), F.lit(1)) == opener, popped)
            .otherwise(F.lit("!")))


def brackets_balanced(text: Column) -> Column:
    """True when the ()[]{} of ``text`` nest properly; other characters are ignored.

    A JVM higher-order fold over the bracket characters only: the
    accumulator is the stack of open brackets as a string, and ``!`` marks
    a mismatch.  Null and empty text are balanced.
    """
    only = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^()\[\]{}]", "")
    chars = F.split(only, "")
    return F.aggregate(chars, F.lit(""), _bracket_step) == F.lit("")
