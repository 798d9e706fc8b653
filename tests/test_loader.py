import datetime as dt
import os

import pytest

from tradewind.plans import loader
from tests.compare import assert_same, duck_rows

JOBS = [
    (loader.api_record_extract, loader.API_RECORD_EXTRACT_SQL),
    (loader.api_listing_expand, loader.API_LISTING_EXPAND_SQL),
    (loader.api_character_load, loader.API_CHARACTER_LOAD_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_root, tables, job, sql):
    root = os.path.join(data_root, tables)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_backfill_counts(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    got = {r.id: r.found for r in loader.api_backfill_range(spark, root).collect()}
    _, ids = duck_rows(f"SELECT id FROM ({loader.API_RECORD_EXTRACT_SQL})", root)
    have = {r[0] for r in ids}
    assert min(got) == 1 and len(got) == max(got)
    assert got == {i: i in have for i in range(1, max(got) + 1)}


def test_statistics_shape(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = loader.people_statistics(spark, root).collect()
    people = loader.api_character_load(spark, root).collect()
    total = [r for r in rows if r.section == "total"]
    assert total[0]["count"] == len(people)
    genders = sorted((r.position, r.gender, r["count"]) for r in rows if r.section == "gender")
    assert sum(c for _, _, c in genders) == len(people)
    counts = [c for _, _, c in genders]
    assert counts == sorted(counts, reverse=True)
    first = sorted((r.position, r.id) for r in rows if r.section == "first")
    assert [i for _, i in first] == sorted(p.id for p in people)[:10]


def test_upsert_keeps_creation_time(spark):
    from pyspark.sql import functions as F
    from tradewind.operators.changes import upsert_records
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame([(1, "a", t0, t0), (2, "b", t0, t0)],
                                   "id bigint, name string, created_at timestamp, updated_at timestamp")
    changes = spark.createDataFrame([(2, "b"), (3, "c")], "id bigint, name string")
    rows = {r.id: r for r in upsert_records(target, changes, "id", ["name"], F.lit(t1)).collect()}
    naive = lambda d: d.replace(tzinfo=None)
    assert (rows[1].name, rows[1].updated_at) == ("a", naive(t0))
    assert (rows[2].created_at, rows[2].updated_at) == (naive(t0), naive(t1))
    assert (rows[3].created_at, rows[3].updated_at) == (naive(t1), naive(t1))
