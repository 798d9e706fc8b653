"""Micro-batch plumbing: a file stream, ``foreachBatch`` handlers and epoch-versioned tables.

A handler for micro-batch N reads the tables committed by the latest epoch
before N and writes its own tables under ``epoch=N`` (overwriting only that
folder), then appends N to a commit log.  A batch that Spark re-runs after
a failure therefore rewrites exactly the same folders, and readers only see
committed epochs: restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_BUCKETS = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("written", T.LongType())])


class EpochStore:
    """Tables versioned by micro-batch epoch under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, table: str, epoch: int) -> str:
        return f"{self.root}/{table}/epoch={epoch}"

    def last_committed(self, before: int | None = None) -> int | None:
        """The greatest committed epoch (below ``before`` when given); None if there is none."""
        try:
            commits = self.spark.read.schema("epoch bigint").json(f"{self.root}/_commits")
        except AnalysisException:
            return None
        if before is not None:
            commits = commits.filter(F.col("epoch") < before)
        row = commits.agg(F.max("epoch").alias("e")).first()
        return None if row is None or row["e"] is None else int(row["e"])

    def read(self, table: str, epoch: int | None, schema: T.StructType) -> DataFrame:
        """The table as committed at ``epoch``; empty when there is none yet."""
        if epoch is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table, epoch))

    def write(self, table: str, epoch: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table, epoch))

    def commit(self, epoch: int) -> None:
        self.spark.createDataFrame([(epoch,)], "epoch bigint").write.mode("append").json(
            f"{self.root}/_commits")

    def read_all(self, table: str, schema: T.StructType) -> DataFrame:
        """Union of the table over all committed epochs (for append-style outputs)."""
        last = self.last_committed()
        if last is None:
            return self.spark.createDataFrame([], schema)
        committed = (self.spark.read.schema("epoch bigint").json(f"{self.root}/_commits")
                     .select("epoch").distinct())
        with_epoch = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
        rows = self.spark.read.schema(with_epoch).parquet(f"{self.root}/{table}")
        return rows.join(committed, "epoch", "left_semi").drop("epoch")


class ClosingStore(EpochStore):
    """Reads the committed epochs of ``store`` and keeps what is written to ``epoch`` apart from them.

    It holds the results of closing a stream now.  They are never committed,
    so a stream that goes on later takes up its buffered rows as they were.
    """

    def __init__(self, store: EpochStore):
        super().__init__(store.spark, store.root)
        last = store.last_committed()
        self.epoch = 0 if last is None else last + 1
        self.folder = f"{self.root}/_closing/{uuid.uuid4().hex}"

    def path(self, table: str, epoch: int) -> str:
        return f"{self.folder}/{table}" if epoch == self.epoch else super().path(table, epoch)

    def commit(self, epoch: int) -> None:
        """Closing results stay outside the commit log."""

    def read_all(self, table: str, schema: T.StructType) -> DataFrame:
        return super().read_all(table, schema).unionByName(self.read(table, self.epoch, schema))


class BucketTable:
    """A keyed table of ``store`` in buckets of keys, of which an epoch writes only those it changes.

    Each epoch lists which epoch wrote each bucket last, so a bucket that a
    batch doesn't touch keeps its files, and the work of a batch follows the
    keys in it.
    """

    def __init__(self, store: EpochStore, name: str, schema: T.StructType, key: str, buckets: int = 16):
        self.store, self.name, self.schema, self.buckets = store, name, schema, buckets
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that hold the keys of ``rows``."""
        return {row.bucket for row in rows.select(self.bucket).distinct().collect()}  # ``buckets`` at most

    def written(self, epoch: int | None) -> dict[int, int]:
        """For each bucket with rows the epoch that wrote it last, as of ``epoch``."""
        rows = self.store.read(f"{self.name}_buckets", epoch, _BUCKETS).collect()
        return {row.bucket: row.written for row in rows}

    def read(self, epoch: int | None, buckets: set[int] | None = None) -> DataFrame:
        """The table as of ``epoch``, or some of its buckets."""
        paths = [f"{self.store.path(self.name, written)}/bucket={bucket}" for bucket, written in self.written(epoch).items()
                 if buckets is None or bucket in buckets]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def write(self, epoch: int, previous: int | None, buckets: set[int], rows: DataFrame) -> None:
        """Replace ``buckets`` by ``rows``; the others stay as they were in ``previous``."""
        path, spark = self.store.path(self.name, epoch), self.store.spark
        rows.withColumn("bucket", self.bucket).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        filled = spark.read.schema(T.StructType([*self.schema, _BUCKETS["bucket"]])).parquet(path).select("bucket").distinct()
        written = {b: e for b, e in self.written(previous).items() if b not in buckets}
        written |= {row.bucket: epoch for row in filled.collect()}
        self.store.write(f"{self.name}_buckets", epoch, spark.createDataFrame(list(written.items()), _BUCKETS))


def run_available_now(source: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str) -> None:
    """Process everything available in ``source`` with ``handler`` and stop.

    The checkpoint records which files each epoch took, so a restarted run
    resumes after the last finished epoch.
    """
    query = (source.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """Landed Parquet files as a stream, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
