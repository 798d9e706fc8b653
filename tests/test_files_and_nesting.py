import json
import os
import tempfile

from pyspark.sql import functions as F

from tradewind.functions.nesting import flatten_one_level, with_leaves
from tradewind.sources.catalog_files import ingest_catalog_csv, refresh_catalog_json


def plain_leaves(value):
    if isinstance(value, list):
        return [leaf for item in value for leaf in plain_leaves(item)]
    return [json.dumps(value, ensure_ascii=False, separators=(",", ":"))]


def test_leaves_keep_order_types_and_nulls(spark):
    texts = ['[["a", "b", "c"], ["d", "e", "f", "h", false], [1, 2, null], []]', '[[["a"], ["b", "c"]], "d", [[[["e"]]]], []]',
             '["[[[", "]", "\\"[", "\\\\", [["é, \\u00e9"]], {"k": [1, [2]]}]', "[]", "[[], [[]]]", "7", "null", '[1.5, -3, true, "1"]']
    rows = with_leaves(spark.createDataFrame([(t,) for t in [*texts, None, "not json", "[1", ""]], "ragged string"), "ragged")
    assert {r.ragged: r.leaves for r in rows.collect()} == {t: plain_leaves(json.loads(t)) for t in texts} | {
        None: None, "not json": None, "[1": None, "": None}
    assert "Python" not in rows._jdf.queryExecution().toString()


def test_flatten_one_level(spark):
    df = spark.createDataFrame([(1, [[1, 2], [], [None, 3]]), (2, [[4], None])], "id bigint, nested array<array<bigint>>")
    assert {r.id: r.one for r in df.select("id", flatten_one_level(F.col("nested")).alias("one")).collect()} == {
        1: [1, 2, None, 3], 2: None}


# Catalog rows made up for the test, with a bad price, a bad date and an unpadded date.
CSV = """id;name;image;price;release_date;lte_exists
1;Phone One;img/1.png;100.5;2024-3-7;True
2;Phone Two;;abc;2024-01-02;false
3;Phone Three;;10;2024-13-40;1
4;Телефон;;20;2023-12-31;TRUE
"""


def test_csv_ingest_rejects_bad_rows(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "phones.csv"), "w", encoding="utf-8") as fh:
        fh.write(CSV)
    result = ingest_catalog_csv(spark, folder)
    rows = {r.name: r for r in result["rows"].collect()}
    assert set(rows) == {"Phone One", "Телефон"}
    assert rows["Phone One"].lte_exists is True and str(rows["Phone One"].release_date) == "2024-03-07"
    assert rows["Phone One"].slug == "phone-one" and rows["Телефон"].slug == ""
    assert {r.name: r.reason for r in result["rejects"].collect()} == {
        "Phone Two": "bad_price", "Phone Three": "bad_date"}


def test_json_refresh_replaces_catalog(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "phones.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"id": 7, "name": "Café Phone", "image": null, "price": "5", '
                 '"release_date": "2024-1-2", "lte_exists": "true"}]')
    target = os.path.join(tempfile.mkdtemp(), "catalog")
    rows = refresh_catalog_json(spark, folder, target).collect()
    assert [(r.name, r.slug, r.lte_exists) for r in rows] == [("Café Phone", "cafe-phone", True)]
