"""Case-insensitive text matching as JVM column expressions.

Both sides are lower-cased with Spark's Unicode-aware ``lower``, so Cyrillic
and accented letters fold as well as ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_folded(column: Column, text: str) -> Column:
    """``text`` occurs literally in ``column``, ignoring case (``%``/``_`` are ordinary)."""
    return F.lower(column).contains(F.lower(F.lit(text)))


def like_folded(column: Column, pattern: str) -> Column:
    """Case-insensitive SQL LIKE: ``%`` and ``_`` in ``pattern`` are wildcards."""
    return column.ilike(pattern)
