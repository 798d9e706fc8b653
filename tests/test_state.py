import os
import random
from collections import defaultdict, deque
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tradewind.plans import state

LIMITS = {"signup": (5, 3600), "basket": (60, 60), "anon": (100, 86400), "user": (1000, 86400),
          "partner": (1000, 86400)}


def _distinct(root, name, key):
    rows = {}
    for r in pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist():
        rows.setdefault(r[key], r)
    return list(rows.values())


def _audit_model(root):
    return _limiter_model(_distinct(root, "request_log", "request_id"))


def _limiter_model(requests):
    """Replay all requests in time order, one limiter state per key."""
    out, windows = {}, defaultdict(deque)
    for r in sorted(requests, key=lambda r: (r["ts"], r["request_id"])):
        s = r["scope"]
        key = {"signup": r["email"] if r["email"] is not None else r["ip"],
               "anon": r["ip"]}.get(s, r["account_id"])
        if s not in LIMITS or key is None:
            out[r["request_id"]] = True
            continue
        group = "user" if s == "partner" else s
        limit, period = LIMITS[s]
        w = windows[(group, str(key))]
        t = r["ts"].timestamp()
        while w and w[0] <= t - period:
            w.popleft()
        out[r["request_id"]] = len(w) < limit
        if out[r["request_id"]]:
            w.append(t)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rate_limits_match_sequential_model(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    got = {r.request_id: r.allowed for r in state.rate_limit_audit(spark, root).collect()}
    want = _audit_model(root)
    assert got == want


def test_throttled_requests_do_not_count(spark):
    import datetime as dt
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # Sign-up requests made up for the test: seven from one email within an hour,
    # then one more just after the first allowed one leaves the window.
    minutes = [0, 1, 2, 3, 4, 5, 6, 61]
    rows = [(i + 1, base + dt.timedelta(minutes=m), "signup", None, "10.0.0.1", "a@x.test")
            for i, m in enumerate(minutes)]
    rows.append((99, base, "anon", None, None, None))  # no key: always allowed
    df = spark.createDataFrame(rows, "request_id bigint, ts timestamp, scope string, "
                                     "account_id bigint, ip string, email string")
    got = {r.request_id: r.allowed for r in state.audit_requests(df).collect()}
    assert [got[i] for i in range(1, 9)] == [True] * 5 + [False, False, True]
    assert got[99] is True


def test_bursts_across_period_buckets_match_sequential_model(spark):
    import datetime as dt
    import random
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rnd = random.Random(7)
    rows, rid = [], 0

    def add(seconds, scope, account=None, ip=None, email=None):
        nonlocal rid
        rid += 1
        rows.append((rid, base + dt.timedelta(seconds=seconds), scope, account, ip, email))

    # Requests made up for the test.  Account 1 bursts around minute boundaries, so busy
    # minutes chain into runs; account 2 stays under its limit; one sign-up email bursts
    # twice within two hours; one address sends anonymous bursts across a day boundary.
    for minute in (0, 1, 2, 10, 11, 30):
        for _ in range(45):
            add(minute * 60 + rnd.uniform(0, 59.9), "basket", account=1)
    for k in range(200):
        add(k * 37.0, "basket", account=2)
    for start in (100, 4000):
        for k in range(9):
            add(start + k * 60, "signup", ip="10.0.0.9", email="burst@x.test")
    day = 86_400
    for k in range(130):
        add(day - 3_000 + k * 45, "anon", ip="10.0.0.7")
    for k in range(40):
        add(k * 100, "user", account=5)
        add(k * 100 + 1, "partner", account=5)
    df = spark.createDataFrame(rows, "request_id bigint, ts timestamp, scope string, "
                                     "account_id bigint, ip string, email string")
    got = {r.request_id: r.allowed for r in state.audit_requests(df).collect()}
    want = _limiter_model([dict(zip(["request_id", "ts", "scope", "account_id", "ip", "email"], r))
                           for r in rows])
    assert got == want
    assert sum(not v for v in want.values()) > 20  # the bursts do get throttled


def _cart_model(root):
    return _replayed(_distinct(root, "cart_events", "event_id"))


def _replayed(events):
    carts = defaultdict(dict)
    for e in sorted(events, key=lambda e: (e["ts"], e["event_id"])):
        lines, op, item, q = carts[e["cart_id"]], e["op"], e["item_id"], e["quantity"]
        if op == "clear":
            lines.clear()
        elif item is None:
            continue
        elif op == "add":
            add = 1 if q is None else q
            if item in lines:
                lines[item][0] += add
            else:
                lines[item] = [add, e["price"]]
        elif op in ("change", "set") and item in lines and q is not None:
            new = lines[item][0] + q if op == "change" else q
            if 1 <= new <= 10:
                lines[item][0] = new
        elif op == "remove":
            lines.pop(item, None)
    return {(c, i): (q, p) for c, lines in carts.items() for i, (q, p) in lines.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_carts_match_sequential_model(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    assert _lines(state.cart_replay(spark, root)) == sorted((*key, *line) for key, line in _cart_model(root).items())


def _lines(carts):
    """All rows in order: a line that comes twice shows."""
    return sorted((r.cart_id, r.item_id, r.quantity, r.price) for r in carts.collect())


@pytest.fixture
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_carts_are_the_same_on_every_run(spark, data_root, few_partitions):
    root = os.path.join(data_root, "sf0.01")
    want = sorted((*key, *line) for key, line in _cart_model(root).items())
    for _ in range(5):
        assert _lines(state.cart_replay(spark, root)) == want


def test_busy_cart_lines(spark):
    """Lines with very many events, made up for the test, end as if applied one by one."""
    pick = random.Random(3)
    ops = ["add", "change", "set", "remove", "clear"]
    events = [{"event_id": i, "cart_id": pick.choice([1, 1, 1, 2]), "ts": i // 3, "op": pick.choices(ops, [30, 40, 20, 2, 0.1])[0],
               "item_id": pick.choice([1, 1, 1, 2, 3, None]), "quantity": pick.choice([None, -3, -1, 0, 1, 2, 5, 11]),
               "price": pick.choice([None, Decimal("1.50"), Decimal("2.00")])} for i in range(4000)]
    schema = "event_id bigint, cart_id bigint, ts bigint, op string, item_id bigint, quantity bigint, price decimal(10,2)"
    for some in (events, events[:5], events[:60], events[:900], []):
        rows = [tuple(e.values()) for e in some]
        got = {(r.cart_id, r.item_id): (r.quantity, r.price)
               for r in state.replay_carts(spark.createDataFrame(rows, schema)).collect()}
        assert got == _replayed(some)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cart_totals(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    model = _cart_model(root)
    want = defaultdict(lambda: [0, 0, Decimal("0.00"), 0])
    for (c, _), (q, p) in model.items():
        w = want[c]
        w[0] += 1
        w[1] += q
        if p is None:
            w[3] += 1
        else:
            w[2] += p * q
    got = {r.cart_id: [r.lines, r.units, r.value, r.unpriced_lines]
           for r in state.cart_totals(spark, root).collect()}
    assert got == {c: v for c, v in want.items()}
