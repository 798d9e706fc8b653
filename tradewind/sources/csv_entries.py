"""CSV entries in the order of their files, read in parallel although fields may hold line breaks.

A file is read by lines, so that large files are split.  Whether a line break
ends an entry depends on all quotes before it: entries end where their number
is even.  So the quotes of each split are counted first, and each split then
knows whether it starts inside a field.  What a split holds before its first
entry belongs to the last entry before it.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tradewind.session import new_run_dir


def _joined_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(split, entry, text): the lines of each entry joined; entry 0 is what comes before a split's first entry."""
    names = ("split", "inside", "value")
    split, entry, inside, lines, done = None, 0, False, [], []

    def batch_of(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(next(columns), t) for t in (pa.int64(), pa.int64(), pa.string())],
                                          ["split", "entry", "text"])

    for batch in batches:
        for at, starts_inside, line in zip(*[batch.column(name).to_pylist() for name in names]):
            if at != split or not inside:
                if lines:
                    done.append((split, entry, "\n".join(lines)))
                    lines = []
                if at != split:
                    split, entry, inside = at, 0, starts_inside
                entry += not inside
            lines.append(line)
            inside ^= line.count('"') % 2 == 1
        if len(done) > 1000:
            yield batch_of(done)
            done = []
    if lines:
        done.append((split, entry, "\n".join(lines)))
    if done:
        yield batch_of(done)


@F.arrow_udf(T.ArrayType(T.StringType()))
def csv_fields(texts: pa.Array) -> pa.Array:
    """The fields of each entry exactly as written; an empty line is an entry of one empty field."""
    csv.field_size_limit(sys.maxsize)
    return pa.array([next(csv.reader([text]), None) or [""] for text in texts.to_pylist()], pa.list_(pa.string()))


def read_csv_entries(spark: SparkSession, path: str) -> DataFrame:
    """(entry_no, fields) of every entry of the CSV files in ``path``, in the order of file names and lines.

    entry_no counts from 1 over all files.  Fields may be quoted with ``"``,
    doubled inside; lines end with a line feed.  A task holds one entry at a
    time, and a table of one row per split is broadcast.
    """
    folder = new_run_dir(spark, "csv_entries")
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
              .select("file", "start", F.row_number().over(Window.orderBy("file", "start")).cast("bigint").alias("split"),
                      (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside")))
    (lines.join(F.broadcast(splits), ["file", "start"]).select("split", "inside", "value")
     .mapInArrow(_joined_lines, "split bigint, entry bigint, text string").write.parquet(folder))
    stored = spark.read.parquet(folder)

    entries = stored.groupBy("split").agg(F.max("entry").alias("n"))
    before = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    placed = entries.select("split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # What a split holds before its first entry gets the number of the last entry before it: that is where it belongs.
    numbered = (stored.join(F.broadcast(placed), "split")
                .select((F.col("before") + F.col("entry")).alias("entry_no"), "split", "entry", "text"))
    more = (numbered.filter("entry = 0").groupBy("entry_no")
            .agg(F.sort_array(F.collect_list(F.struct("split", "text"))).alias("more")))  # a row per split at most
    whole = F.concat_ws("\n", "text", F.col("more.text"))
    return (numbered.filter("entry > 0").join(more, "entry_no", "left")
            .select("entry_no", csv_fields(whole).alias("fields")))
