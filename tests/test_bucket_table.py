"""Tables in buckets: what a batch doesn't touch keeps its files."""

from pyspark.sql import types as T

from tradewind.streaming.engine import BucketTable, EpochStore

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_only_touched_buckets_are_written(spark, tmp_path):
    store = EpochStore(spark, str(tmp_path))
    table = BucketTable(store, "t", SCHEMA, "k", buckets=8)

    def rows(values):
        return spark.createDataFrame(list(values.items()), SCHEMA)

    def held(epoch):
        return {r.k: r.v for r in table.read(epoch).collect()}

    first = {k: "a" for k in range(40)}
    table.write(0, None, set(range(8)), rows(first))
    assert held(0) == first and held(None) == {}
    touched = table.buckets_of(rows({3: "b"}))
    assert len(touched) == 1
    for _ in range(2):  # a batch that is run again writes the same
        changed = {r.k: r.v for r in table.read(0, touched).collect()} | {3: "b"}
        table.write(1, 0, touched, rows(changed))
    assert held(1) == first | {3: "b"} and held(0) == first
    before, after = (set(table.read(epoch).inputFiles()) for epoch in (0, 1))
    assert {f.rsplit("bucket=", 1)[1][0] for f in before - after} == {str(b) for b in touched}
    table.write(2, 1, touched, rows({}))  # the bucket's rows are gone
    assert held(2) == {k: "a" for k in first if k not in changed}
