"""Streaming replays of the request and cart-event logs with exact late-row handling.

Rows arrive in delivery order (received_at, then id).  A row is late, and
dropped, when its event time is more than ``tolerance`` before the greatest
event time among rows delivered before it.  On-time rows can still arrive
out of event-time order, so they wait in a buffer and are released, in
event-time order, once the greatest event time seen minus the tolerance has
passed them: no later on-time row can come before a released one.  When
the input ends, ``finish`` releases the rest.

State per key stays small: a rate-limit key keeps at most ``limit``
allowed timestamps of the last period; a cart keeps its current lines.  Both
are kept in buckets of keys, and a batch reads and writes only the buckets of
the keys that it releases rows of.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.operators.prefix import with_prior_max
from tradewind.operators.sequential import fold_sorted
from tradewind.plans.state import CART_LINE, limit_key, limit_params
from tradewind.sources.tables import SCHEMAS
from tradewind.streaming.engine import BucketTable, ClosingStore, EpochStore, file_stream, run_available_now

TEN_MINUTES = 600_000_000  # microseconds

META = T.StructType([T.StructField("max_t", T.LongType())])


def flag_late(rows: DataFrame, carried_max: int | None, id_col: str,
              tolerance: int = TEN_MINUTES) -> DataFrame:
    """``rows`` (with ``t`` in microseconds) plus ``late``, given the greatest ``t`` of earlier batches."""
    prior = with_prior_max(rows, [F.col("received_at"), F.col(id_col)], "t", "_prior")
    if carried_max is not None:
        prior = prior.withColumn("_prior", F.greatest("_prior", F.lit(carried_max).cast("bigint")))
    late = F.coalesce(F.col("t") < F.col("_prior") - tolerance, F.lit(False))
    return prior.withColumn("late", late).drop("_prior")


def _new_max(rows: DataFrame, carried: int | None) -> int | None:
    m = rows.agg(F.max("t").alias("m")).first()["m"]
    if carried is None:
        return m
    return carried if m is None else max(m, carried)


def _carried_max(store: EpochStore, prev: int | None) -> int | None:
    row = store.read("meta", prev, META).first()
    return None if row is None else row["max_t"]


# ------------------------------------------------------------- rate limits

PENDING_REQ = T.StructType([T.StructField("request_id", T.LongType()),
                            T.StructField("limit_key", T.StringType()),
                            T.StructField("t", T.LongType()),
                            T.StructField("limit", T.LongType()),
                            T.StructField("period", T.LongType())])
KEYS = T.StructType([T.StructField("limit_key", T.StringType())])
WINDOW = T.StructType([T.StructField("limit_key", T.StringType()), T.StructField("t", T.LongType())])
REQ_OUT = T.StructType([T.StructField("request_id", T.LongType()),
                        T.StructField("dropped", T.BooleanType()),
                        T.StructField("allowed", T.BooleanType())])
_FOLD_REQ = T.StructType([T.StructField("kind", T.IntegerType()),
                          T.StructField("limit_key", T.StringType()),
                          T.StructField("request_id", T.LongType()),
                          T.StructField("t", T.LongType()),
                          T.StructField("allowed", T.BooleanType())])


def _limit_step(rows: Iterator[dict]) -> Iterator[dict]:
    """Rows sorted by (limit_key, kind, t, request_id); kind 0 rows are the kept window."""
    key, window, last_t, period = None, deque(), None, None

    def kept():
        for t in window:
            if last_t is None or t > last_t - period:
                yield {"kind": 0, "limit_key": key, "request_id": None, "t": t, "allowed": None}

    for r in rows:
        if r["limit_key"] != key:
            if key is not None:
                yield from kept()
            key, window, last_t, period = r["limit_key"], deque(), None, None
        if r["kind"] == 0:
            window.append(r["t"])
            continue
        t, period, last_t = r["t"], r["period"], r["t"]
        while window and window[0] <= t - period:
            window.popleft()
        ok = len(window) < r["limit"]
        if ok:
            window.append(t)
        yield {"kind": 1, "limit_key": key, "request_id": r["request_id"], "t": t, "allowed": ok}
    if key is not None:
        yield from kept()


class RateLimitStream:
    """The request-log rate-limit audit as a stream; tables live under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str, tolerance: int = TEN_MINUTES):
        self.spark, self.tolerance = spark, tolerance
        self.store = EpochStore(spark, f"{work_dir}/tables")
        self.checkpoint = f"{work_dir}/checkpoint"

    def handle(self, batch: DataFrame, epoch: int, closing: ClosingStore | None = None) -> None:
        """Take in one batch; with ``closing`` also release all buffered rows, into that store."""
        store, finish = closing or self.store, closing is not None
        prev = store.last_committed(before=epoch)
        carried = _carried_max(store, prev)
        limit, period = limit_params(F.col("scope"))
        rows = batch.select("request_id", "received_at",
                            limit_key(F.col("scope"), F.col("account_id"), F.col("ip"),
                                      F.col("email")).alias("limit_key"),
                            F.unix_micros("ts").alias("t"), limit.alias("limit"),
                            period.alias("period"))
        flagged = flag_late(rows, carried, "request_id", self.tolerance)
        new_max = _new_max(flagged, carried)
        limited = ~F.col("late") & F.col("limit_key").isNotNull()
        unlimited = flagged.filter(~limited).select("request_id", F.col("late").alias("dropped"),
                                                    F.when(~F.col("late"), True).alias("allowed"))
        pending = (store.read("pending", prev, PENDING_REQ)
                   .unionByName(flagged.filter(limited).select(*PENDING_REQ.fieldNames())))
        ready = F.lit(True) if finish or new_max is None else F.col("t") < F.lit(new_max - self.tolerance)
        released = pending.filter(ready)
        store.write("keys", epoch, released.select("limit_key").distinct())
        keys = store.read("keys", epoch, KEYS)
        windows = BucketTable(store, "window", WINDOW, "limit_key")
        touched = windows.buckets_of(keys)
        window = windows.read(prev, touched)
        state_rows = window.join(keys, "limit_key", "left_semi").select(
            F.lit(0).alias("kind"), "limit_key", F.lit(None).cast("bigint").alias("request_id"), "t",
            F.lit(None).cast("bigint").alias("limit"), F.lit(None).cast("bigint").alias("period"))
        data_rows = released.select(F.lit(1).alias("kind"), "limit_key", "request_id", "t", "limit",
                                    "period")
        folded = fold_sorted(state_rows.unionByName(data_rows), ["limit_key"],
                             ["kind", "t", "request_id"], _limit_step, _FOLD_REQ)
        store.write("fold", epoch, folded)
        folded = self.spark.read.schema(_FOLD_REQ).parquet(store.path("fold", epoch))
        decided = folded.filter(F.col("kind") == 1).select(
            "request_id", F.lit(False).alias("dropped"), "allowed")
        new_window = (window.join(keys, "limit_key", "left_anti")
                      .unionByName(folded.filter(F.col("kind") == 0).select("limit_key", "t")))
        store.write("out", epoch, unlimited.unionByName(decided))
        store.write("pending", epoch, pending.filter(~ready))
        windows.write(epoch, prev, touched, new_window)
        store.write("meta", epoch, self.spark.createDataFrame([(new_max,)], META))
        store.commit(epoch)

    def run(self, folder: str, finish: bool = True) -> DataFrame:
        """Process every landed file, then (``finish``) release what is still buffered."""
        rows = (file_stream(self.spark, folder, SCHEMAS["request_log"])
                .withWatermark("received_at", "1 hour").dropDuplicatesWithinWatermark(["request_id"]))
        run_available_now(rows, self.handle, self.checkpoint)
        store = self.store
        if finish:
            store = ClosingStore(self.store)
            self.handle(self.spark.createDataFrame([], SCHEMAS["request_log"]), store.epoch, store)
        return store.read_all("out", REQ_OUT)


def rate_limit_stream(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """Final allowed/dropped label of every request delivered to ``landing``."""
    return RateLimitStream(spark, work_dir).run(landing)


# ------------------------------------------------------------------- carts

PENDING_EVENT = T.StructType([T.StructField("event_id", T.LongType()),
                              T.StructField("cart_id", T.LongType()),
                              T.StructField("t", T.LongType()),
                              T.StructField("op", T.StringType()),
                              T.StructField("item_id", T.LongType()),
                              T.StructField("quantity", T.LongType()),
                              T.StructField("price", T.DecimalType(10, 2))])
LATE_COUNTS = T.StructType([T.StructField("cart_id", T.LongType()),
                            T.StructField("late_events", T.LongType())])


def _cart_fold_step(rows: Iterator[dict]) -> Iterator[dict]:
    """Rows sorted by (cart_id, kind, t, event_id); kind 0 rows are the cart's current lines."""
    cart, lines = None, {}

    def emit():
        for item, (q, p) in sorted(lines.items()):
            yield {"cart_id": cart, "item_id": item, "quantity": q, "price": p}

    for r in rows:
        if r["cart_id"] != cart:
            if cart is not None:
                yield from emit()
            cart, lines = r["cart_id"], {}
        if r["kind"] == 0:
            lines[r["item_id"]] = (r["quantity"], r["price"])
            continue
        op, item, q = r["op"], r["item_id"], r["quantity"]
        if op == "clear":
            lines = {}
        elif item is None:
            continue
        elif op == "add":
            add = 1 if q is None else q
            lines[item] = (lines[item][0] + add, lines[item][1]) if item in lines else (add, r["price"])
        elif op in ("change", "set") and item in lines and q is not None:
            new = lines[item][0] + q if op == "change" else q
            if 1 <= new <= 10:
                lines[item] = (new, lines[item][1])
        elif op == "remove":
            lines.pop(item, None)
    if cart is not None:
        yield from emit()


class CartStream:
    """Carts kept from the cart-event stream; a batch writes only the buckets of the carts that it changes."""

    def __init__(self, spark: SparkSession, work_dir: str, tolerance: int = TEN_MINUTES):
        self.spark, self.tolerance = spark, tolerance
        self.store = EpochStore(spark, f"{work_dir}/tables")
        self.checkpoint = f"{work_dir}/checkpoint"

    def handle(self, batch: DataFrame, epoch: int, closing: ClosingStore | None = None) -> None:
        """Take in one batch; with ``closing`` also release all buffered rows, into that store."""
        store, finish = closing or self.store, closing is not None
        prev = store.last_committed(before=epoch)
        carried = _carried_max(store, prev)
        rows = batch.select("event_id", "cart_id", "received_at", F.unix_micros("ts").alias("t"),
                            "op", "item_id", "quantity", "price")
        flagged = flag_late(rows, carried, "event_id", self.tolerance)
        new_max = _new_max(flagged, carried)
        late = (flagged.filter("late").groupBy("cart_id")
                .agg(F.count(F.lit(1)).alias("late_events")))
        pending = (store.read("pending", prev, PENDING_EVENT)
                   .unionByName(flagged.filter(~F.col("late")).select(*PENDING_EVENT.fieldNames())))
        ready = F.lit(True) if finish or new_max is None else F.col("t") < F.lit(new_max - self.tolerance)
        released = pending.filter(ready)
        table = BucketTable(store, "carts", CART_LINE, "cart_id")
        buckets = table.buckets_of(released)
        carts = table.read(prev, buckets)
        touched = released.select("cart_id").distinct()
        state_rows = carts.join(touched, "cart_id", "left_semi").select(
            F.lit(0).alias("kind"), "cart_id", F.lit(None).cast("bigint").alias("event_id"),
            F.lit(None).cast("bigint").alias("t"), F.lit(None).cast("string").alias("op"),
            "item_id", "quantity", "price")
        data_rows = released.select(F.lit(1).alias("kind"), "cart_id", "event_id", "t", "op",
                                    "item_id", "quantity", "price")
        folded = fold_sorted(state_rows.unionByName(data_rows), ["cart_id"], ["kind", "t", "event_id"],
                             _cart_fold_step, CART_LINE)
        store.write("fold", epoch, folded)
        new_lines = self.spark.read.schema(CART_LINE).parquet(store.path("fold", epoch))
        table.write(epoch, prev, buckets, carts.join(touched, "cart_id", "left_anti").unionByName(new_lines))
        store.write("late", epoch, late)
        store.write("pending", epoch, pending.filter(~ready))
        store.write("meta", epoch, self.spark.createDataFrame([(new_max,)], META))
        store.commit(epoch)

    def run(self, folder: str, finish: bool = True) -> dict[str, DataFrame]:
        events = (file_stream(self.spark, folder, SCHEMAS["cart_events"])
                  .withWatermark("received_at", "1 hour").dropDuplicatesWithinWatermark(["event_id"]))
        run_available_now(events, self.handle, self.checkpoint)
        store = self.store
        if finish:
            store = ClosingStore(self.store)
            self.handle(self.spark.createDataFrame([], SCHEMAS["cart_events"]), store.epoch, store)
        last = store.epoch if finish else store.last_committed()
        late = (store.read_all("late", LATE_COUNTS).groupBy("cart_id")
                .agg(F.sum("late_events").alias("late_events")))
        return {"carts": BucketTable(store, "carts", CART_LINE, "cart_id").read(last), "late": late}


def cart_replay_stream(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """Final cart lines kept from the events delivered to ``landing``."""
    return CartStream(spark, work_dir).run(landing)["carts"]
