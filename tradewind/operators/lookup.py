"""Joins to a table with one row per key, when a few keys may hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.session import new_run_dir

HOT_SHARE = 1000  # a key with more than a thousandth of all rows is hot, so there are fewer than a thousand


def join_unique(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to ``table``, which has one row per ``keys``; ``how`` is ``inner`` or ``left``.

    Rows of hot keys stay where they are and get their row of ``table`` by
    broadcast, so that no task gets all rows of one key.  Both tables are read
    more than once: pass stored ones.  Null keys match nothing.
    """
    spark, folder, keys = rows.sparkSession, new_run_dir(rows.sparkSession, "hot_keys"), list(keys)
    counts = rows.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))  # one row
    (counts.join(F.broadcast(total), F.col("_n") * HOT_SHARE > F.col("_total")).select(*keys)
     .join(table.withColumn("_found", F.lit(True)), keys, "left").write.parquet(folder))
    hot = spark.read.parquet(folder)
    held = hot if how == "left" else hot.filter("_found")
    others = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(held.drop("_found")), keys).unionByName(others.join(table, keys, how))
