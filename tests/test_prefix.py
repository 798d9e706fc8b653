from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradewind.operators import ordering
from tradewind.operators.ordering import page_slice, with_positions
from tradewind.operators.prefix import with_prior_max, with_prior_sums


def _brute_prior_sums(rows):
    """For each (key, a, b, x, y) row, the sums of x and y over earlier rows of its key."""
    out, seen = {}, defaultdict(lambda: [0, 0])
    for key, a, b, x, y in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out[(key, a, b)] = tuple(seen[key])
        seen[key][0] += x or 0
        seen[key][1] += y or 0
    return out


@pytest.fixture
def small_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_prior_sums_match_brute_force_with_a_hot_key(spark, small_batches):
    # Key 5 holds most rows, so it spans many slices; x has nulls, y is negative at times.
    rows = [(5, i % 17, i, None if i % 11 == 0 else i % 4, (i % 5) - 2) for i in range(400)]
    rows += [(k, i, k * 1000 + i, i, -i) for k in (1, 2, 9) for i in range(3)]
    rows += [(7, 0, 1, 3, 3)]
    df = spark.createDataFrame(rows, "key bigint, a bigint, b bigint, x bigint, y bigint")
    got = with_prior_sums(df, "key", ["a", "b"], {"sx": F.col("x"), "sy": F.col("y")},
                          num_slices=12)
    assert set(got.columns) == {"key", "a", "b", "x", "y", "sx", "sy"}
    result = {(r.key, r.a, r.b): (r.sx, r.sy) for r in got.collect()}
    assert result == _brute_prior_sums(rows)


def test_prior_sums_with_one_slice_and_empty_input(spark):
    df = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (2, 1, 4)], "key bigint, t bigint, v bigint")
    got = {(r.key, r.t): r.s for r in
           with_prior_sums(df, "key", ["t"], {"s": F.col("v")}, num_slices=1).collect()}
    assert got == {(1, 1): 0, (1, 2): 2, (2, 1): 0}
    empty = df.filter(F.lit(False))
    assert with_prior_sums(empty, "key", ["t"], {"s": F.col("v")}).count() == 0


def test_positions_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(50)], "g bigint, i bigint")
    got = with_positions(df, [F.col("g"), F.col("i")], num_slices=5).collect()
    assert sorted(r.position for r in got) == list(range(1, 51))
    assert [(r.g, r.i) for r in sorted(got, key=lambda r: r.position)] == sorted((i % 3, i) for i in range(50))


def test_page_slices(spark, monkeypatch):
    """Pages of rows that lie in clusters, many of them at one time, against plain slicing."""
    monkeypatch.setattr(ordering, "_SLICES", 7)
    times = [1_000_000] * 300 + [5_000_000 + i // 3 for i in range(300)] + [9_000_000_000 + 977 * i for i in range(400)]
    rows = spark.range(1000).select(F.element_at(F.array(*map(F.lit, times)), (F.col("id") + 1).cast("int")).alias("t"), "id")
    rows = rows.select(F.timestamp_micros("t").alias("at"), "id")
    want = [i for _, i in sorted(((t, i) for i, t in enumerate(times)), reverse=True)]
    for skip, limit in ((0, 10), (395, 10), (640, 20), (850, 10), (995, 10), (2000, 5)):
        near, before, total = page_slice(rows, ["at", "id"], skip, limit, enough=60)
        page = near.orderBy(F.desc("at"), F.desc("id")).offset(before).limit(limit).collect()
        assert [r.id for r in page] == want[skip:skip + limit] and total == 1000
        assert near.count() <= 120


def test_prior_max_reads_its_rows_once(spark):
    """What earlier slices held is known by then, so each use of the result costs one scan."""
    rows = spark.range(100).select("id", (F.col("id") * 7 % 100).alias("v"))
    plan = with_prior_max(rows, [F.col("id")], "v", "m", num_slices=4)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().toString().count("parquet") == 1
