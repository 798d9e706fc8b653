import datetime as dt
import json
from decimal import Decimal as D

from tradewind.plans import accounts, ads

AD_SCHEMA = ("ad_id bigint, title string, description string, price decimal(10,2), author string, "
             "owner_id bigint, created_at timestamp")
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _ads(spark):
    # Ads made up for the test.
    rows = [(1, "Bike", "Red bike", D(100), "Ann", 10, T0), (2, "Lamp", "Old lamp", D(5), "Bob", 20, T0)]
    return spark.createDataFrame(rows, AD_SCHEMA)


def _patches(spark, rows):
    return spark.createDataFrame([(i, a, s, json.dumps(p) if p is not None else None)
                                  for i, a, s, p in rows],
                                 "patch_id bigint, ad_id bigint, seq bigint, payload string")


def test_patch_policies(spark):
    rows = [(1, 1, 1, {"title": "Bike 2", "author": None}), (2, 1, 2, {"price": "-1"}),
            (3, 2, 3, {"description": "Lamp, works"}), (4, 9, 4, {"title": "x"}),
            (5, 2, 5, {"title": "T" * 201}), (6, 1, 6, {"price": "150.50"})]
    for policy, first in (("ignore", "applied"), ("reject", "null_rejected"), ("assign", "null_refused")):
        result = ads.patch_records(_ads(spark), _patches(spark, rows), policy)
        got = {r.patch_id: r.outcome for r in result["outcomes"].collect()}
        assert got == {1: first, 2: "invalid", 3: "applied", 4: "not_found", 5: "invalid", 6: "applied"}
        new = {r.ad_id: r for r in result["ads"].collect()}
        assert new[1].title == ("Bike 2" if policy == "ignore" else "Bike")
        assert new[1].author == "Ann" and str(new[1].price) == "150.50"
        assert new[2].description == "Lamp, works"


def _owned_model(ad_rows, changes):
    live = {a[0]: a[5] for a in ad_rows}
    out = {}
    for cid, seq, actor, ad_id, op, payload in sorted(changes, key=lambda c: c[1]):
        p = json.loads(payload) if payload else None
        bad = op not in ("replace", "patch", "delete") or (op != "delete" and (
            not p or any(v is None for v in p.values())
            or (op == "replace" and set(p) != {"title", "description", "price", "author"})))
        if bad:
            out[cid] = "invalid"
        elif ad_id not in live:
            out[cid] = "not_found"
        elif live[ad_id] != actor:
            out[cid] = "forbidden"
        else:
            out[cid] = "applied"
            if op == "delete":
                del live[ad_id]
    return out


def test_owned_changes_match_sequential_model(spark):
    ad_rows = [(1, "Bike", "Red bike", D(100), "Ann", 10, T0), (2, "Lamp", "Old lamp", D(5), "Bob", 20, T0),
               (3, "Sofa", "Blue", D(50), "Cid", None, T0)]
    full = json.dumps({"title": "Bike!", "description": "d", "price": "90", "author": "Ann"})
    changes = [(1, 1, 10, 1, "patch", json.dumps({"title": "Bike+"})),
               (2, 2, 20, 1, "delete", None), (3, 3, 10, 1, "replace", full),
               (4, 4, 10, 1, "delete", None), (5, 5, 10, 1, "patch", json.dumps({"title": "late"})),
               (6, 6, 20, 2, "replace", json.dumps({"title": "only"})), (7, 7, 20, 2, "move", None),
               (8, 8, 10, 3, "patch", json.dumps({"title": "x"})), (9, 9, 20, 7, "delete", None),
               (10, 10, 20, 2, "patch", json.dumps({"price": None}))]
    df_changes = spark.createDataFrame(changes, "change_id bigint, seq bigint, actor_id bigint, "
                                                "ad_id bigint, op string, payload string")
    result = ads.apply_owned_changes(spark.createDataFrame(ad_rows, AD_SCHEMA), df_changes)
    got = {r.change_id: r.outcome for r in result["outcomes"].collect()}
    assert got == _owned_model(ad_rows, changes)
    assert sorted(r.ad_id for r in result["ads"].collect()) == [2, 3]


def test_shop_states(spark):
    shops = spark.createDataFrame([(1, "A", None, 10, True), (2, "B", None, 10, True), (3, "C", None, 30, False)],
                                  "shop_id bigint, name string, url string, account_id bigint, state boolean")
    accts = spark.createDataFrame([(10, "shop"), (20, "buyer"), (30, "shop"), (40, "shop")],
                                  "account_id bigint, type string")
    changes = spark.createDataFrame([(1, 1, 10, False), (2, 2, 10, True), (3, 3, 10, False),
                                     (4, 4, 20, True), (5, 5, 30, None), (6, 6, 40, True), (7, 7, 99, True)],
                                    "change_id bigint, seq bigint, account_id bigint, state boolean")
    result = accounts.apply_shop_states(shops, accts, changes)
    got = {r.change_id: r.outcome for r in result["outcomes"].collect()}
    assert got == {1: "applied", 2: "applied", 3: "applied", 4: "not_shop_user", 5: "missing_state",
                   6: "no_shop", 7: "not_shop_user"}
    assert {r.shop_id: r.state for r in result["shops"].collect()} == {1: False, 2: False, 3: False}


def test_confirmations(spark):
    # Addresses and tokens made up for the test.
    users = spark.createDataFrame([(1, "a@x.test", False), (2, "b@x.test", False)],
                                  "account_id bigint, email string, is_active boolean")
    tokens = spark.createDataFrame([(1, "k1"), (2, "k2")], "account_id bigint, key string")
    attempts = spark.createDataFrame(
        [(1, 1, "a@x.test", "k2"), (2, 2, "a@x.test", "k1"), (3, 3, "a@x.test", "k1"),
         (4, 4, "zz@x.test", "k1"), (5, 5, "A@x.test", "k1")],
        "attempt_id bigint, seq bigint, email string, key string")
    result = accounts.reconcile_confirmations(users, tokens, attempts)
    got = {r.attempt_id: r.outcome for r in result["outcomes"].collect()}
    assert got == {1: "wrong_token", 2: "activated", 3: "token_used", 4: "unknown_user", 5: "unknown_user"}
    assert {r.account_id: r.is_active for r in result["users"].collect()} == {1: True, 2: False}
    assert [r.key for r in result["tokens"].collect()] == ["k2"]
