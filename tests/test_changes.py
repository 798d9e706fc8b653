import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tradewind.session import new_run_dir
from tradewind.plans import changes
from tests.compare import assert_same

JOBS = [
    (changes.basket_additions, changes.BASKET_ADDITIONS_SQL),
    (changes.contact_cascade_delete, changes.CONTACT_CASCADE_DELETE_SQL),
    (changes.account_onboarding, changes.ACCOUNT_ONBOARDING_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_root, tables, job, sql):
    root = os.path.join(data_root, tables)
    assert_same(job(spark, root), sql, root)


def _blank(v):
    return v is None or not v.strip()


def _confirm_one_by_one(root):
    """Confirm open baskets one at a time in id order, as a single-process service would."""
    read = lambda n: pq.read_table(os.path.join(root, f"{n}.parquet")).to_pylist()
    offers = sorted(read("offers"), key=lambda o: o["offer_id"])
    first = {}
    for o in offers:
        first.setdefault((o["product_id"], o["shop_id"]), o)
    stock = {o["offer_id"]: o["quantity"] for o in first.values()}
    contacts = {c["contact_id"]: c for c in read("contacts")}
    lines = defaultdict(list)
    for l in sorted(read("purchase_lines"), key=lambda l: l["line_id"]):
        lines[l["purchase_id"]].append(l)
    out = {}
    for p in sorted(read("purchases"), key=lambda p: p["purchase_id"]):
        if p["status"] != "basket" or p["contact_id"] is None:
            continue
        pid, c = p["purchase_id"], contacts.get(p["contact_id"])
        if not lines[pid]:
            out[pid] = "empty"
        elif c is None or c["account_id"] != p["account_id"]:
            out[pid] = "bad_contact"
        elif c["type"] == "address" and any(_blank(c[k]) for k in ("city", "street", "house")):
            out[pid] = "incomplete_address"
        else:
            need = defaultdict(int)
            short = False
            for l in lines[pid]:
                o = first.get((l["product_id"], l["shop_id"]))
                if o is None:
                    short = short or l["quantity"] > 0
                else:
                    need[o["offer_id"]] += l["quantity"]
            short = short or any(stock[k] < q for k, q in need.items())
            if short:
                out[pid] = "insufficient_stock"
            else:
                out[pid] = "confirmed"
                for k, q in need.items():
                    stock[k] -= q
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_confirmation_matches_one_by_one(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    got = {r.purchase_id: r.outcome for r in changes.order_confirmation(spark, root).collect()}
    assert got == _confirm_one_by_one(root)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ledger_never_negative_and_consistent(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    rows = changes.stock_ledger(spark, root).collect()
    assert all(r.stock_after >= 0 for r in rows if r.offer_id is not None)
    by_offer = defaultdict(list)
    for r in rows:
        by_offer[r.offer_id].append(r)
    for offer_rows in by_offer.values():
        offer_rows.sort(key=lambda r: (r.purchase_id, r.line_id))
        for a, b in zip(offer_rows, offer_rows[1:]):
            assert b.stock_before == a.stock_after


def _allocate_one_by_one(demand_rows):
    """Accept orders in id order while every offer they touch still has the stock."""
    by_order, stock, used, out = defaultdict(list), {}, defaultdict(int), {}
    for pid, key, need, have in demand_rows:
        by_order[pid].append((key, need))
        stock[key] = have
    for pid in sorted(by_order):
        ok = all(used[k] + n <= stock[k] for k, n in by_order[pid])
        if ok:
            for k, n in by_order[pid]:
                used[k] += n
        out[pid] = "accepted" if ok else "rejected"
    return out


def _allocate(spark, rows):
    demand = spark.createDataFrame(rows, "purchase_id bigint, offer_key bigint, demand bigint, stock bigint")
    settled = changes.allocate_stock(demand.select("purchase_id").distinct(), demand,
                                     new_run_dir(spark, "allocation_test"))
    return {r.purchase_id: r.status for r in settled.collect()}


def test_allocation_along_a_chain(spark):
    # Every order shares one scarce offer with the order before it, so each outcome hangs on the last.
    rows = [(i, key, 1, 1) for i in range(1, 16) for key in (i, i + 1)]
    assert _allocate(spark, rows) == _allocate_one_by_one(rows)


def test_allocation_with_one_hot_offer(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for pid in range(1, 301):
        if pid % 13:
            rows.append((pid, 1, rnd.randint(1, 5), 500))      # the hot offer: most orders want it
        if pid % 4 == 0:
            rows.append((pid, 2, rnd.randint(1, 3), 40))       # a second, scarcer offer
        if pid % 13 == 0 or pid % 7 == 0:
            rows.append((pid, 1000 + pid, rnd.randint(0, 2), 1))  # an offer of its own
    rows.append((301, 1, 10_000, 500))                         # asks for more than all stock
    got = _allocate(spark, rows)
    want = _allocate_one_by_one(rows)
    assert got == want
    assert 0 < sum(v == "rejected" for v in want.values()) < len(want) - 50
