"""Ordered folds per key: secondary sort, then one streaming pass per partition.

Some rules are inherently sequential within a key (a rate limiter counts
only earlier *allowed* requests; a cart applies its events in order).  They
are run as a secondary sort: rows are hash-partitioned by key, sorted by
(key, order) inside each partition, and an Arrow-batched Python function
walks the sorted rows once.  The function keeps only the current key's
small state, so no group is ever collected into memory; Spark spills the
sort when a partition is large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_sorted(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                step: Callable[[Iterator[dict]], Iterator[dict]], schema: T.StructType,
                num_partitions: int | None = None) -> DataFrame:
    """Run ``step`` over the rows of each partition, sorted by ``keys`` then ``order``.

    ``step`` receives the rows of one partition as dicts in sorted order and
    yields output dicts matching ``schema``; it must notice key changes
    itself.

    Rows are dealt by a hash of the keys' hash.  Spark can't know that an
    input is dealt this way already, so it never leaves the shuffle out and
    never reads it in another order: ``mapInArrow`` doesn't tell Spark that
    the rows of a key must stay together.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from batch.to_pylist()
        out = []
        for row in step(rows()):
            out.append(row)
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartition(parts, F.xxhash64(*keys)).sortWithinPartitions(*keys, *order)
    return ordered.mapInArrow(run, schema).select(*names)
