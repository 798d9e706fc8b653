"""Sales reports against their SQL on the stored tables, and against plain models on small ones."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.compare import assert_same
from tradewind.plans import sales

JOBS = [
    (sales.category_sales_by_month, sales.CATEGORY_SALES_BY_MONTH_SQL),
    (sales.bought_together, sales.BOUGHT_TOGETHER_SQL),
    (sales.buyer_retention, sales.BUYER_RETENTION_SQL),
    (sales.basket_best_shops, sales.BASKET_BEST_SHOPS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_root, tables, job, sql):
    root = os.path.join(data_root, tables)
    assert_same(job(spark, root), sql, root)


def test_category_sales_cover_all_ordered_lines(spark, data_root):
    root = os.path.join(data_root, "odd")
    tables = {name: [row.asDict() for row in spark.read.parquet(f"{root}/{name}.parquet").collect()]
              for name in ("purchases", "purchase_lines", "products", "offers")}
    orders = {o["purchase_id"]: o for o in tables["purchases"] if o["status"] not in ("basket", "canceled")}
    category = {p["product_id"]: p["category_id"] for p in tables["products"]}
    price = {}
    for offer in sorted(tables["offers"], key=lambda o: -o["offer_id"]):
        price[offer["product_id"], offer["shop_id"]] = offer["price"]
    want = defaultdict(lambda: [set(), 0, 0])
    for line in tables["purchase_lines"]:
        if line["purchase_id"] in orders:
            month = orders[line["purchase_id"]]["dt"].date().replace(day=1)
            sums = want[month, category.get(line["product_id"])]
            sums[0].add(line["purchase_id"])
            sums[1] += line["quantity"]
            sums[2] += line["quantity"] * price.get((line["product_id"], line["shop_id"]), 0)
    got = sales.category_sales_by_month(spark, root).collect()
    assert {(r.month, r.category_id): (r.orders, r.units, r.revenue) for r in got} == {
        key: (len(ids), units, revenue) for key, (ids, units, revenue) in want.items()}
    assert len(got) == len(want)
    assert sum(r.units for r in got) == sum(x["quantity"] for x in tables["purchase_lines"] if x["purchase_id"] in orders)


def test_pairs_of_large_orders_are_counted_once(spark):
    pick = random.Random(1)
    orders = {order: pick.sample(range(60), size) for order, size in enumerate([1, 2, 2, 5, 9, 30, 60, 60])}
    want = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    items = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "purchase_id long, product_id long")
    for part_size in (1, 7, 100):
        assert {(r.a, r.b): r.n for r in sales.pair_counts(items, part_size).collect()} == want


def test_tasks_follow_the_number_of_pairs(spark, data_root, monkeypatch):
    monkeypatch.setattr(sales, "ROWS_PER_TASK", 100)
    root, partitions = os.path.join(data_root, "sf0.001"), spark.conf.get("spark.sql.shuffle.partitions")
    best = sales.bought_together(spark, root)
    assert len(best.inputFiles()) > 2 * int(partitions)
    assert_same(best, sales.BOUGHT_TOGETHER_SQL, root)
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
