"""Running maxima and per-key running sums without single-task windows.

The late-row rule of the event streams needs, for every row, the greatest
event time among all rows delivered before it.  A window without
``partitionBy`` would move every row into one task; instead the rows are
range-partitioned on the delivery order, each task computes its slice's
running maximum in one vectorized pass, and a table with one row per slice
supplies the maximum of all earlier slices.

Stock allocation needs running sums per offer, and one offer may be asked
for by a large share of all orders, so a window partitioned by the offer
would put that offer in one task.  The same slicing applies: rows are
range-partitioned on (key, order), so a hot key spreads over many slices,
and each task sums its slice in one vectorized pass.  Only a slice's first
key can continue from earlier slices, so the correction table has at most
one row per slice; it is bounded by the slice count and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tradewind.session import new_run_dir

_MIN = np.iinfo(np.int64).min


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carried = _MIN
    for batch in batches:
        values = batch.column("_v").to_numpy(zero_copy_only=False).astype(np.int64)
        running = np.maximum.accumulate(np.concatenate(([carried], values)))
        before = running[:-1]  # maximum of the rows before each row within the slice
        carried = int(running[-1])
        cols = {name: batch.column(name) for name in batch.schema.names}
        cols["_before"] = pa.array(np.where(before == _MIN, None, before), type=pa.int64())
        yield pa.RecordBatch.from_pydict(cols)


def with_prior_max(df: DataFrame, order: Sequence[Column], value: str, name: str,
                   num_slices: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the greatest ``value`` (a bigint) among rows earlier in ``order``.

    Null for the first row.  ``order`` must be a total order.
    """
    spark = df.sparkSession
    slices = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    prepared = (df.withColumn("_v", F.col(value).cast("bigint"))
                .repartitionByRange(slices, *order).sortWithinPartitions(*order)
                .withColumn("_slice", F.spark_partition_id()))
    out_schema = T.StructType(prepared.schema.fields + [T.StructField("_before", T.LongType())])
    path = new_run_dir(spark, "prior_max")
    prepared.mapInArrow(_running, out_schema).write.parquet(path)
    stored = spark.read.parquet(path)
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_max = (stored.groupBy("_slice").agg(F.max("_v").alias("_m"))
                 .select("_slice", F.max("_m").over(earlier).alias("_earlier")))
    # One row per slice, found once for all later reads of the result.
    slice_max = spark.createDataFrame(slice_max.toArrow())
    return (stored.join(F.broadcast(slice_max), "_slice")
            .withColumn(name, F.greatest("_earlier", "_before"))
            .drop("_slice", "_v", "_before", "_earlier"))


def _prior_sums(count: int):
    """Per-slice pass: for every row, the sums of ``_v0.._v{count-1}`` over earlier rows of its key.

    Rows arrive sorted by (``_key``, order); the sums carry across batches
    while the key stays the same.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried_key, carried = None, [0] * count
        for batch in batches:
            n = batch.num_rows
            cols = {name: batch.column(name) for name in batch.schema.names}
            if n == 0:
                for j in range(count):
                    cols[f"_p{j}"] = pa.array([], type=pa.int64())
                yield pa.RecordBatch.from_pydict(cols)
                continue
            keys = batch.column("_key").to_numpy(zero_copy_only=False)
            starts = np.empty(n, dtype=bool)
            starts[0] = carried_key is None or keys[0] != carried_key
            starts[1:] = keys[1:] != keys[:-1]
            first = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
            continued = ~np.maximum.accumulate(starts)  # rows still on the previous batch's key
            for j in range(count):
                values = batch.column(f"_v{j}").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                before = np.cumsum(values) - values
                prior = before - before[first] + np.where(continued, carried[j], 0)
                carried[j] = int(prior[-1] + values[-1])
                cols[f"_p{j}"] = pa.array(prior, type=pa.int64())
            carried_key = keys[-1]
            yield pa.RecordBatch.from_pydict(cols)
    return run


def with_prior_sums(df: DataFrame, key: str, order: Sequence[str], values: dict[str, Column],
                    num_slices: int | None = None, path: str | None = None) -> DataFrame:
    """``df`` plus one column per entry of ``values``: its sum over earlier rows of the same key.

    ``key`` is a non-null bigint column and (``key``, ``order``) must be a
    total order; the values are integers and a null counts as 0.  Rows with
    no earlier row of their key get 0.  Exact for any key distribution: a
    key holding most of the rows is summed by as many tasks as it spans.
    The rows are written to the new folder ``path`` with all their columns, so
    that a caller who names it can read them again.
    """
    spark = df.sparkSession
    slices = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    names = list(values)
    prepared = (df.withColumn("_key", F.col(key))
                .select("*", *[values[n].cast("bigint").alias(f"_v{j}") for j, n in enumerate(names)])
                .repartitionByRange(slices, F.col("_key"), *[F.col(c) for c in order])
                .sortWithinPartitions("_key", *order)
                .withColumn("_slice", F.spark_partition_id()))
    out_schema = T.StructType(prepared.schema.fields
                              + [T.StructField(f"_p{j}", T.LongType()) for j in range(len(names))])
    path = path or new_run_dir(spark, "prior_sums")
    prepared.mapInArrow(_prior_sums(len(names)), out_schema).write.parquet(path)
    stored = spark.read.parquet(path)

    # Only a slice's last key can continue into the next slice; the last row's local sums
    # plus its own values are that key's total in the slice.  One row per slice.
    last_row = F.max(F.struct(F.col("_key").alias("k"), *[F.col(c) for c in order],
                              *[(F.col(f"_p{j}") + F.coalesce(F.col(f"_v{j}"), F.lit(0).cast("bigint")))
                                .alias(f"t{j}") for j in range(len(names))]))
    ends = stored.groupBy("_slice").agg(F.min("_key").alias("_first"), last_row.alias("_end"))
    by_last = Window.partitionBy("_end.k").orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    by_slice = Window.orderBy("_slice")
    run_totals = ends.select("_slice", "_first", F.col("_end.k").alias("_last"),
                             *[F.sum(f"_end.t{j}").over(by_last).alias(f"_c{j}") for j in range(len(names))])
    # A slice's first key continues from the previous slice when that slice ended on it;
    # the running total over that key's earlier slices is then its offset.
    continues = F.lag("_last").over(by_slice) == F.col("_first")
    offsets = (run_totals.select("_slice", F.col("_first").alias("_key"), continues.alias("_cont"),
                                 *[F.lag(f"_c{j}").over(by_slice).alias(f"_o{j}") for j in range(len(names))])
               .filter(F.col("_cont")).drop("_cont"))
    joined = stored.join(F.broadcast(offsets), ["_slice", "_key"], "left")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_p{j}") + F.coalesce(F.col(f"_o{j}"), F.lit(0).cast("bigint"))).alias(n)
          for j, n in enumerate(names)])
