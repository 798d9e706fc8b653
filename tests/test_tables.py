import os

from tradewind.plans import tables
from tests.compare import assert_same


def test_load_matches_source_counts(spark, data_root):
    root = os.path.join(data_root, "odd")
    assert_same(tables.catalog_table_load(spark, root), tables.CATALOG_TABLE_LOAD_SQL, root)
    # Loading again without reset keeps the rows that are there.
    again = {r.table_name: r.rows for r in
             tables.catalog_table_load(spark, root, reset=False).collect()}
    first = {r.table_name: r.rows for r in tables.catalog_table_load(spark, root).collect()}
    assert again == {name: 2 * rows for name, rows in first.items()}


def test_failed_load_leaves_live_table(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    tables.catalog_table_load(spark, root, tables=("categories",))
    before = spark.table(f"{tables.DATABASE}.categories").count()
    bad = spark.createDataFrame([("x",)], "category_id string").selectExpr(
        "CAST(raise_error('load failed') AS BIGINT) AS category_id", "'n' AS name")
    try:
        tables.load_table(spark, "categories", bad)
    except Exception:
        pass
    assert spark.table(f"{tables.DATABASE}.categories").count() == before
