"""Positions in a total order, computed without one-task windows.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task, and a window partitioned by a hot key puts that key in one task.
Here the rows are range-partitioned on the full sort key instead, each task
numbers its own sorted slice, and a table of per-slice row counts (one row
per slice, so bounded by the partition count) turns local numbers into global
ones.  Numbering within groups subtracts the group's first global position.

The numbered slices are written once to the run folder and read back, so the
non-deterministic partition ids are evaluated exactly once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradewind.session import new_run_dir

_SLICE_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   num_slices: int | None = None) -> DataFrame:
    """``df`` plus a 1-based ``name`` column giving each row's place in ``order``.

    ``order`` must be a total order (end it with a unique key).
    """
    spark = df.sparkSession
    slices = num_slices or _shuffle_partitions(spark)
    numbered = (df.repartitionByRange(slices, *order)
                .sortWithinPartitions(*order)
                .withColumn("_slice", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("bigint"), _SLICE_BITS)))
    path = new_run_dir(spark, "positions")
    numbered.write.parquet(path)
    stored = spark.read.parquet(path)
    # One row per slice: the number of rows in all earlier slices.
    offsets = (stored.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0).cast("bigint")))
               .select("_slice", "_before"))
    return (stored.join(F.broadcast(offsets), "_slice")
            .withColumn(name, F.col("_before") + F.col("_local") + 1)
            .drop("_slice", "_local", "_before"))


def with_group_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         name: str = "position", count_name: str | None = None) -> DataFrame:
    """``df`` plus a 1-based ``name`` column numbering rows within each ``keys`` group.

    Safe when one group holds a large share of the rows: no task ever holds
    a whole group.  ``count_name`` optionally adds the group size.
    """
    ranked = with_positions(df, [F.col(k) for k in keys] + list(order), name="_global")
    agg = [F.min("_global").alias("_first")]
    if count_name:
        agg.append(F.count(F.lit(1)).alias(count_name))
    starts = ranked.groupBy(*keys).agg(*agg)
    return (ranked.join(starts, list(keys))
            .withColumn(name, F.col("_global") - F.col("_first") + 1)
            .drop("_global", "_first"))


_SLICES = 1000  # that a range of values is cut into at a time


def _slice_at(rows: DataFrame, keys: Sequence[str], place: int, enough: int) -> tuple[DataFrame, int, int]:
    """Consecutive rows from about ``place`` (from 0) on, how many rows come before them, and their number."""
    before, n = 0, 0
    for key in keys:
        in_time = rows.schema[key].dataType.typeName() == "timestamp"
        number = F.unix_micros(key) if in_time else F.col(key)
        while True:
            low, high, n = rows.agg(F.min(number), F.max(number), F.count(F.lit(1))).first()
            if n <= enough:
                return rows, before, n
            if low == high:
                break  # the next key tells these rows apart
            width = (high - low) // _SLICES + 1
            counts = sorted(rows.groupBy(F.floor((F.lit(high) - number) / width).alias("slice")).count().collect())
            ends = [0, *accumulate(row["count"] for row in counts)]
            first = bisect_right(ends, place - before) - 1
            last = max(first, bisect_right(ends, ends[first] + enough) - 2)
            bounds = [high - (counts[last].slice + 1) * width + 1, high - counts[first].slice * width]
            rows = rows.filter(F.col(key).between(*[F.timestamp_micros(F.lit(b)) if in_time else F.lit(b) for b in bounds]))
            before += ends[first]
    return rows, before, n


def page_slice(rows: DataFrame, keys: Sequence[str], skip: int, limit: int,
               enough: int = 10_000) -> tuple[DataFrame, int, int]:
    """A part of ``rows`` that holds places skip + 1 to skip + limit in descending order of ``keys``.

    Returns it with the number of its rows that come before the page, and the
    number of all rows.  ``keys`` are timestamps or integers without nulls
    and tell all rows apart.  Rows are counted in slices of a key's range, and
    the slice that holds the page is sliced again, until about ``enough`` rows
    are left: a late page gathers no more rows than an early one.  Filters on
    stored keys reach the scan.
    """
    total, place, start = rows.count(), skip, skip
    page = rows.limit(0)
    while place < min(skip + limit, total):
        part, before, n = _slice_at(rows, keys, place, enough)
        page, start = (part, before) if place == skip else (page.union(part), start)
        place = before + n
    return page, skip - start, total
