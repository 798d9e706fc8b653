"""Merged products, linked accounts and unique slugs against plain models."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tradewind.functions.contacts import slugify_text, standard_phone
from tradewind.operators import lookup
from tradewind.operators.components import connected_components
from tradewind.plans import identity
from tradewind.plans.changes import onboard_users
from tradewind.sources.tables import Tables


def union_find(nodes, links):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {node: find(node) for node in nodes}


def test_components(spark):
    """Chains, stars and random links, with repeats, loops and nulls."""
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 400)] + [(i, 999) for i in range(900, 950)]
    links += [(pick.randrange(500, 800), pick.randrange(500, 800)) for _ in range(200)]
    pick.shuffle(links)
    table = spark.createDataFrame(links + links[:20] + [(None, 1), (2, None), (5, 5)], "a long, b long")
    want = union_find({node for link in links for node in link}, links)
    assert {r.node: r.root for r in connected_components(table).collect()} == {n: r for n, r in want.items() if n != r}
    assert connected_components(table.limit(0)).collect() == []


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("share", [1, 3, 1000])
def test_join_unique_equals_a_plain_join(spark, monkeypatch, how, share):
    monkeypatch.setattr(lookup, "HOT_SHARE", share)
    rows = spark.createDataFrame([(k, i) for i, k in enumerate("aaaaaaaaabbbcdeeeeee")] + [(None, 99)], "k string, i int")
    table = spark.createDataFrame([("a", 1), ("b", None), ("c", 3), ("z", 4)], "k string, v int")
    got, want = lookup.join_unique(rows, table, ["k"], how), rows.join(table, "k", how)
    assert got.columns == want.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_slugs_load_once(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    rows = identity.catalog_slug_load(spark, root).collect()
    holders, want = {}, {}
    for product in sorted(Tables(spark, root).products.collect(), key=lambda p: p.product_id):
        slug = slugify_text(product.name)
        if len(product.name) > identity.MAX_NAME:
            want[product.product_id] = (slug, "name_too_long", None)
        elif slug in holders:
            want[product.product_id] = (slug, "slug_taken", holders[slug])
        else:
            holders[slug] = product.product_id
            want[product.product_id] = (slug, "loaded", None)
    assert {r.product_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


def test_rows_that_do_not_fit_claim_no_slug(spark, tmp_path):
    names = ["a" * 101, "a" * 100 + " ", "B c", " b C ", "Ж", "Я", "b" * 101]
    spark.createDataFrame([(i, name, 1, None) for i, name in enumerate(names)],
                          "product_id long, name string, category_id long, image string").write.parquet(f"{tmp_path}/products.parquet")
    rows = {r.product_id: (r.outcome, r.holder_id) for r in identity.catalog_slug_load(spark, str(tmp_path)).collect()}
    assert rows == {0: ("name_too_long", None), 1: ("name_too_long", None), 2: ("loaded", None), 3: ("slug_taken", 2),
                    4: ("loaded", None), 5: ("slug_taken", 4), 6: ("name_too_long", None)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_merged_products(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    merged = identity.product_merge(spark, root)
    assert_same(merged, identity.PRODUCT_MERGE_SQL, root)
    folder = merged.inputFiles()[0].rsplit("/", 2)[0]
    written = {name: spark.read.parquet(f"{folder}/{name}").collect() for name in ("products", "offers", "replacements")}
    t = Tables(spark, root)
    first = {}
    for p in sorted(t.products.collect(), key=lambda p: p.product_id):
        first.setdefault((p.name, p.category_id), p)
    assert {p.product_id for p in written["products"]} == {p.product_id for p in first.values()}
    kept = {p.product_id: first[p.name, p.category_id].product_id for p in t.products.collect()}
    assert {r.product_id: r.kept_id for r in written["replacements"]} == {a: b for a, b in kept.items() if a != b}
    offers = {}
    for o in sorted(t.offers.collect(), key=lambda o: o.offer_id):
        offers.setdefault((kept.get(o.product_id, o.product_id), o.shop_id, o.external_id), o)
    assert {(o.product_id, o.shop_id, o.external_id): (o.offer_id, o.price, o.parameters) for o in written["offers"]} == {
        key: (o.offer_id, o.price, o.parameters) for key, o in offers.items()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_linked_accounts(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    t = Tables(spark, root)
    accounts = {a.account_id for a in t.accounts.collect()}
    links, first = [], {}
    for row in onboard_users(t.accounts).filter("outcome IN ('accepted', 'duplicate')").collect():
        links.append((row.account_id, first.setdefault(("email", row.email), row.account_id)))
    contacts = t.contacts.select("*", standard_phone(F.col("value")).alias("phone")).collect()
    for c in contacts:
        if c.type == "phone" and c.phone and c.account_id in accounts:
            links.append((c.account_id, first.setdefault(("phone", c.phone), c.account_id)))
    owner = {c.contact_id: c.account_id for c in contacts}
    links += [(p.account_id, owner[p.contact_id]) for p in t.purchases.collect() if p.contact_id in owner]
    groups = union_find(accounts, [(a, b) for a, b in links if a in accounts and b in accounts])
    sizes = Counter(groups.values())
    rows = identity.linked_accounts(spark, root).collect()
    assert {r.account_id: (r.group_id, r.group_size) for r in rows} == {a: (g, sizes[g]) for a, g in groups.items()}
    assert len(rows) == len(accounts) and max(sizes.values()) > 1
