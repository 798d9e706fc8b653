"""Bulk table changes: keyed upserts against a snapshot.

Plain Parquet has no MERGE, so an upsert is a full outer join of the
snapshot with the latest change per key; the next snapshot is written as a
new table and never over the one being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (an aggregate, not a window)."""
    payload = [c for c in rows.columns if c != key]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in payload]))
    return rows.groupBy(key).agg(best.alias("_b")).select(
        key, *[F.col(f"_b._v_{c}").alias(c) for c in payload])


def upsert_records(target: DataFrame, changes: DataFrame, key: str, payload: Sequence[str],
                   as_of: Column) -> DataFrame:
    """Insert or overwrite ``payload`` columns by ``key``; the last write per key wins.

    ``created_at`` is kept for existing keys and set to ``as_of`` for new
    ones; ``updated_at`` becomes ``as_of`` for every written key, even when
    nothing changed.  ``changes`` must already hold one row per key.
    """
    incoming = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in payload],
                              F.lit(True).alias("_written"))
    merged = target.join(incoming, key, "full_outer")
    written = F.coalesce(F.col("_written"), F.lit(False))
    cols = [F.when(written, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in payload]
    return merged.select(
        key, *cols,
        F.coalesce(F.col("created_at"), as_of).alias("created_at"),
        F.when(written, as_of).otherwise(F.col("updated_at")).alias("updated_at"))
