import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tradewind.plans import price_lists as pl
from tradewind.sources.price_lists import landed_price_lists, parse_price_list, parse_price_lists
from tradewind.sources.tables import Tables
from tests.compare import assert_same

# Price-list bodies made up for the test, one per verdict.
GOOD = "  - {id: 1, category: 5, name: Phone, price: 10, price_rrc: 12, quantity: 3}\n"
BODIES = {
    1: ("shop: A\nurl: http://a.test/\ncategories:\n  - {id: 5, name: Phones}\ngoods:\n" + GOOD,
        (True, None, "A", 1)),
    2: ("shop: [unclosed\n", (False, "bad_yaml", None, None)),
    3: ("", (False, "empty", None, None)),
    4: ("- just\n- a list\n", (False, "empty", None, None)),
    5: ("url: x\ngoods: []\n", (False, "no_shop", None, None)),
    6: ("shop: '   '\n", (False, "no_shop", "   ", None)),
    7: ("shop: B\ngoods:\n  - {id: 1, category: 5, name: X, price_rrc: 1, quantity: 1}\n",
        (False, "bad_goods", "B", None)),
    8: ("shop: C\ngoods:\n  - {id: 1, category: 5, name: X, price: 1.5, price_rrc: 1, quantity: 1}\n",
        (False, "bad_goods", "C", None)),
    9: ("shop: D\n", (True, None, "D", 0)),
}


def test_verdicts(spark):
    rows = [(fid, 7, f"f{fid}.yaml", dt.datetime(2025, 1, fid, tzinfo=dt.timezone.utc), body)
            for fid, (body, _) in BODIES.items()]
    df = spark.createDataFrame(rows, "file_id bigint, account_id bigint, name string, "
                                     "received_at timestamp, body string")
    got = {r.file_id: (r.accepted, r.error, r.shop, r.goods_count)
           for r in parse_price_lists(df).collect()}
    assert got == {fid: want for fid, (_, want) in BODIES.items()}


def test_parameter_values_are_python_text():
    body = "shop: A\ngoods:\n  - {id: 1, category: 5, name: X, price: 1, price_rrc: 1, " \
           "quantity: 1, parameters: {Bluetooth: true, Size: 6.1, Note: null, N: 3}}\n"
    params = parse_price_list(body)["goods"][0]["parameters"]
    assert [(p["name"], p["value"]) for p in params] == [
        ("Bluetooth", "True"), ("Size", "6.1"), ("Note", "None"), ("N", "3")]


def _sequential_model(root):
    """Apply accepted feeds one at a time, the way a single-process importer would."""
    read = lambda n: pq.read_table(os.path.join(root, f"{n}.parquet")).to_pylist()
    shops, categories, products, offers = read("shops"), read("categories"), read("products"), read("offers")
    landed = {r["file_id"]: r for r in read("landed_files") if r["kind"] == "price_list"}
    feeds = []
    for r in landed.values():
        parsed = parse_price_list(r["body"])
        if parsed["accepted"]:
            feeds.append({**r, **parsed})
    feeds.sort(key=lambda f: (f["received_at"], f["file_id"]))
    shop_ids = {}
    for s in sorted(shops, key=lambda s: s["shop_id"]):
        shop_ids.setdefault((s["name"], s["account_id"]), s["shop_id"])
    next_shop = max(s["shop_id"] for s in shops)
    cats = {c["category_id"]: c["name"] for c in categories}
    pairs = {(p["name"], p["category_id"]) for p in products}
    shop_offers = {}
    for o in offers:
        p = next(iter([]), None)
        shop_offers.setdefault(o["shop_id"], []).append(o)
    report = {}
    new_goods = {}
    for f in feeds:
        key = (f["shop"], f["account_id"])
        created = key not in shop_ids
        if created:
            next_shop += 1
            shop_ids[key] = next_shop
        sid = shop_ids[key]
        for c in f["categories"]:
            cats[c["id"]] = c["name"]
        for g in f["goods"]:
            pairs.add((g["name"], g["category"]))
        new_goods[sid] = f["goods"]
        report[f["file_id"]] = (sid, created, f["goods_count"])
    return report, cats, pairs, new_goods, shop_offers


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_import_matches_sequential_apply(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    t = Tables(spark, root)
    result = pl.import_price_lists(t.shops, t.categories, t.products, t.offers,
                                   pl.accepted_feeds(spark, root))
    report, cats, pairs, new_goods, old_offers = _sequential_model(root)
    got = {r.file_id: (r.shop_id, r.shop_created, r.goods_count)
           for r in result["report"].collect()}
    assert got == report
    assert {r.category_id: r.name for r in result["categories"].collect()} == cats
    products = result["products"].collect()
    assert {(p.name, p.category_id) for p in products} == pairs
    assert len({p.product_id for p in products}) == len(products)
    names = {p.product_id: (p.name, p.category_id) for p in products}
    offers = result["offers"].collect()
    assert len({o.offer_id for o in offers}) == len(offers)
    got_offers = sorted((o.shop_id, o.external_id, names[o.product_id], o.price, o.quantity)
                        for o in offers if o.shop_id in new_goods)
    want_offers = sorted((sid, g["id"], (g["name"], g["category"]), g["price"], g["quantity"])
                         for sid, goods in new_goods.items() for g in goods)
    assert got_offers == want_offers
    untouched = sorted(o.offer_id for o in offers if o.shop_id not in new_goods)
    assert untouched == sorted(o["offer_id"] for sid, rows in old_offers.items()
                               if sid not in new_goods for o in rows)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_parameters_match_sql(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    assert_same(pl.offer_parameters_explode(spark, root), pl.OFFER_PARAMETERS_EXPLODE_SQL, root)


def test_import_publishes_a_complete_version(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    report = pl.price_list_import(spark, root)
    version = os.path.dirname(os.path.dirname(report.inputFiles()[0].replace("file://", "")))
    assert sorted(os.listdir(version)) == ["_PUBLISHED", "categories", "offer_parameters", "offers",
                                           "products", "report", "shops"]
    offers = spark.read.parquet(os.path.join(version, "offers"))
    params = spark.read.parquet(os.path.join(version, "offer_parameters"))
    expected = pl.explode_parameters(offers)
    assert params.count() == expected.count() > 0
    assert params.exceptAll(expected).count() == 0


def test_bad_values_cost_one_file(spark):
    # Feeds made up for the test; only the last is sound.
    good = "{id: 1, category: 2, name: n, price: 3, price_rrc: 4, quantity: 5}"
    bodies = {"shop: 2024-02-30\nurl: u": ("2024-02-30", "u", None), "url: u": (None, "u", "no_shop"),
              f"shop: s\ngoods: [{good.replace('id: 1', 'id: 99999999999999999999')}]": ("s", None, "bad_goods"),
              "shop: 'a": (None, None, "bad_yaml"), f"shop: 007\ngoods: [{good}]": ("007", None, None)}
    for body, want in bodies.items():
        got = parse_price_list(body)
        assert (got["shop"], got["url"], got["error"]) == want, body


def test_goods_without_name_are_imported(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    # A feed made up for the test; two of its three goods have no name.
    good = "{{id: {}, category: 1, name: {}, price: 3, price_rrc: 4, quantity: 5}}"
    body = f"shop: new shop\ngoods: [{good.format(1, 'null')}, {good.format(2, 'n')}, {good.format(3, 'null')}]"
    files = spark.sql("SELECT 1L AS file_id, 1L AS account_id, 'a.yaml' AS name, timestamp'2024-01-01' AS received_at") \
        .withColumn("body", F.lit(body))
    result = pl.import_price_lists(t.shops, t.categories, t.products, t.offers, parse_price_lists(files))
    shop_id, count = result["report"].select("shop_id", "goods_count").first()
    offers = result["offers"].filter(F.col("shop_id") == shop_id).collect()
    assert count == 3 and sorted(o.external_id for o in offers) == [1, 2, 3]
    assert len({o.product_id for o in offers}) == 2


def test_import_leaves_offers_in_place_and_writes_products_once(spark, data_root, tmp_path):
    t, threshold = Tables(spark, os.path.join(data_root, "sf0.001")), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    feeds = parse_price_lists(landed_price_lists(t.landed_files)).filter("accepted")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent around
    try:
        result = pl.import_price_lists(t.shops, t.categories, t.products, t.offers, feeds, str(tmp_path / "products"))
        plan = result["offers"]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search("BroadcastHashJoin.*LeftAnti", plan) and not re.search("SortMergeJoin.*LeftAnti", plan)
    assert [path.split("/products/")[0] for path in result["products"].inputFiles()][0].endswith(str(tmp_path))
    assert result["products"].count() >= t.products.count()
