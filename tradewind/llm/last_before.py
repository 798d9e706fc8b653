"""The last value before each row of a key, without a window per key.

Rows are range-partitioned on their keys and order, so that a key with most of
the rows is searched by many tasks; a table with one row per slice carries the
last value over to the next ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tradewind.session import new_run_dir


def _last_before(keys: Sequence[str], value: str):
    """Per-slice pass: for every row, the last ``value`` that isn't null among earlier rows of its keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = None  # the keys of the row before the batch, and the last value up to it
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            starts = np.zeros(n, dtype=bool)
            for key in keys:
                column = batch.column(key)
                starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            starts[0] = end is None or end[0] != [batch.column(key)[0] for key in keys]
            first = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
            values = batch.column(value)
            held = np.maximum.accumulate(np.where(values.is_valid().to_numpy(zero_copy_only=False), np.arange(n), -1))
            before = np.concatenate(([-1], held[:-1]))
            known = before >= first
            last = values.take(pa.array(before, mask=~known))
            if end is not None and not starts[0]:
                last = pc.if_else(pa.array(~known & ~np.logical_or.accumulate(starts)), end[1], last)
            end = ([batch.column(key)[n - 1] for key in keys], values[n - 1] if values[n - 1].is_valid else last[n - 1])
            yield pa.RecordBatch.from_arrays([*batch.columns, last], [*batch.schema.names, "_last"])
    return run


def with_last_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str,
                     num_slices: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the last ``value`` that isn't null among earlier rows of the same ``keys``.

    Rows are ordered by ``order``, nulls first; ``keys`` hold no nulls and
    ``value`` never falls within a key.  Null without such a row.  A key
    holding most of the rows is searched by as many tasks as it spans.
    """
    spark = df.sparkSession
    slices = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    by = [*keys, *order]
    prepared = (df.repartitionByRange(slices, *by).sortWithinPartitions(*by)
                .withColumn("_slice", F.spark_partition_id()))
    out_schema = T.StructType(prepared.schema.fields + [T.StructField("_last", df.schema[value].dataType)])
    path = new_run_dir(spark, "last_before")
    prepared.mapInArrow(_last_before(keys, value), out_schema).write.parquet(path)
    stored = spark.read.parquet(path)

    # Only a slice's first key can continue from earlier slices, whose last keys are known: one row per slice.
    key = F.struct(*keys)
    ends = stored.groupBy("_slice").agg(F.min(key).alias("_first"), F.max(F.struct(
        key.alias("key"), F.coalesce(value, "_last").alias("last"))).alias("_end"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.select("_slice", "_first", F.max("_end").over(earlier).alias("_end"))
               .filter(F.col("_end.key") == F.col("_first"))
               .select("_slice", F.col("_first").alias("_key"), F.col("_end.last").alias("_carried")))
    return (stored.join(F.broadcast(carried), "_slice", "left")
            .withColumn(name, F.coalesce("_last", F.when(key == F.col("_key"), F.col("_carried"))))
            .select(*df.columns, name))
