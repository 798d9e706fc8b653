"""Stateful replays over event logs: request rate limits and shopping carts.

Both logs may deliver a row twice; copies are dropped by their id first.
The per-key rules are folded in event order with ``fold_sorted`` (secondary
sort plus one streaming pass), keeping only a small state per key.

The rate limiter only folds what needs folding.  Time is cut into buckets
of one period per limit key; a request's window lies within its own bucket
and the one before, so when those two hold no more requests than the limit
the request is allowed whatever came before.  Only runs of consecutive
buckets above that bound are folded, each on its own and starting from the
bucket before the run, whose requests are then all known to be allowed.  A
busy caller that stays under its limit is never folded, and one that bursts
now and then is folded burst by burst in parallel.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tradewind.operators.sequential import fold_sorted
from tradewind.session import new_run_dir
from tradewind.sources.tables import Tables

_MINUTE, _HOUR, _DAY = 60_000_000, 3_600_000_000, 86_400_000_000  # microseconds

# Rate limits per request scope: (limit group, requests allowed, period in microseconds).
# 'user' and 'partner' share one group.
RATE_LIMITS = {
    "signup": ("signup", 5, _HOUR),
    "basket": ("basket", 60, _MINUTE),
    "anon": ("anon", 100, _DAY),
    "user": ("user", 1000, _DAY),
    "partner": ("user", 1000, _DAY),
}


def limit_key(scope: Column, account_id: Column, ip: Column, email: Column) -> Column:
    """``group:key`` of the limit a request counts against; null when its key is null."""
    key = (F.when(scope == "signup", F.coalesce(email, ip))
           .when(scope.isin("basket", "user", "partner"), account_id.cast("string"))
           .when(scope == "anon", ip))
    group = F.coalesce(*[F.when(scope == s, F.lit(g)) for s, (g, _, _) in RATE_LIMITS.items()])
    return F.when(key.isNotNull() & group.isNotNull(), F.concat(group, F.lit(":"), key))


def limit_params(scope: Column) -> tuple[Column, Column]:
    limit = F.coalesce(*[F.when(scope == s, F.lit(n)) for s, (_, n, _) in RATE_LIMITS.items()])
    period = F.coalesce(*[F.when(scope == s, F.lit(p)) for s, (_, _, p) in RATE_LIMITS.items()])
    return limit.cast("bigint"), period.cast("bigint")


_AUDIT = T.StructType([T.StructField("request_id", T.LongType()),
                       T.StructField("scope", T.StringType()),
                       T.StructField("limit_key", T.StringType()),
                       T.StructField("allowed", T.BooleanType())])


def _allow_step(rows: Iterator[dict]) -> Iterator[dict]:
    """Sliding-window limiter over rows sorted by (limit_key, run, ts, request_id).

    Each (limit_key, run) starts empty.  Context rows come before the run,
    are known to be allowed and only fill the window; no label is emitted
    for them.
    """
    current, allowed = None, deque()
    for r in rows:
        if (r["limit_key"], r["run"]) != current:
            current, allowed = (r["limit_key"], r["run"]), deque()
        t = r["t"]
        while allowed and allowed[0] <= t - r["period"]:
            allowed.popleft()
        if r["context"]:
            allowed.append(t)
            continue
        ok = len(allowed) < r["limit"]
        if ok:
            allowed.append(t)
        yield {"request_id": r["request_id"], "scope": r["scope"], "limit_key": r["limit_key"],
               "allowed": ok}


def busy_runs(limited: DataFrame) -> DataFrame:
    """Buckets whose requests must be folded, each with the run it belongs to.

    ``limited`` has limit_key, limit and bucket (time in whole periods).
    Returns limit_key, bucket, run (the first bucket of the run) and
    context: true for the bucket just before a run, whose requests are all
    allowed and seed the run's window.  A bucket is busy when it and the
    bucket before hold more requests together than the limit.  The windows
    run over one row per (key, bucket), never over the requests.
    """
    counts = limited.groupBy("limit_key", "bucket").agg(F.count(F.lit(1)).alias("_n"),
                                                         F.max("limit").alias("_limit"))
    by_bucket = Window.partitionBy("limit_key").orderBy("bucket")
    adjacent = F.lag("bucket").over(by_bucket) == F.col("bucket") - 1
    n_before = F.when(adjacent, F.lag("_n").over(by_bucket)).otherwise(F.lit(0))
    flagged = counts.select("limit_key", "bucket", adjacent.alias("_adjacent"),
                            (F.col("_n") + n_before > F.col("_limit")).alias("_busy"))
    after_busy = F.coalesce(F.col("_adjacent") & F.lag("_busy").over(by_bucket), F.lit(False))
    starts = flagged.select("limit_key", "bucket", "_busy",
                            (F.col("_busy") & ~after_busy).alias("_start"))
    so_far = by_bucket.rowsBetween(Window.unboundedPreceding, 0)
    runs = (starts.select("limit_key", "bucket", "_busy",
                          F.max(F.when(F.col("_start"), F.col("bucket"))).over(so_far).alias("run"))
            .filter(F.col("_busy"))
            .select("limit_key", "bucket", "run", F.lit(False).alias("context")))
    seeds = (starts.filter(F.col("_start"))
             .select("limit_key", (F.col("bucket") - 1).alias("bucket"), F.col("bucket").alias("run"),
                     F.lit(True).alias("context")))
    return runs.unionByName(seeds)


def audit_requests(requests: DataFrame) -> DataFrame:
    """Label every request allowed or throttled; throttled requests never count later.

    ``requests`` needs request_id, ts, scope, account_id, ip, email and
    must hold one row per request_id.  Requests with a null key are allowed.
    """
    spark = requests.sparkSession
    limit, period = limit_params(F.col("scope"))
    # The keyed requests are read by every branch below, so they are written once.
    path = new_run_dir(spark, "rate_limit_audit")
    (requests.select("request_id", "scope",
                     limit_key(F.col("scope"), F.col("account_id"), F.col("ip"),
                               F.col("email")).alias("limit_key"),
                     F.unix_micros("ts").alias("t"), limit.alias("limit"), period.alias("period"))
     .withColumn("bucket", F.expr("(t - pmod(t, period)) div period"))
     .write.parquet(path))
    keyed = spark.read.parquet(path)
    limited = keyed.filter(F.col("limit_key").isNotNull())
    marked = limited.join(busy_runs(limited), ["limit_key", "bucket"], "left")
    labels = ["request_id", "scope", "limit_key"]
    surely = (marked.filter(F.col("run").isNull() | F.col("context"))
              .select(*labels, F.lit(True).alias("allowed")))
    folded = fold_sorted(marked.filter(F.col("run").isNotNull())
                         .select("limit_key", "run", "t", "request_id", "scope", "limit", "period",
                                 "context"),
                         ["limit_key", "run"], ["t", "request_id"], _allow_step, _AUDIT)
    no_key = keyed.filter(F.col("limit_key").isNull()).select(*labels, F.lit(True).alias("allowed"))
    return surely.unionByName(folded).unionByName(no_key)


def rate_limit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every logged request labelled allowed or throttled under the per-scope limits."""
    return audit_requests(Tables(spark, root).distinct("request_log"))


# ------------------------------------------------------------------ carts

CART_LINE = T.StructType([T.StructField("cart_id", T.LongType()),
                          T.StructField("item_id", T.LongType()),
                          T.StructField("quantity", T.LongType()),
                          T.StructField("price", T.DecimalType(10, 2))])


def _cart_step(rows: Iterator[dict]) -> Iterator[dict]:
    """Fold one (cart, item) line's events, sorted by (cart, item, ts, event_id)."""
    key, line = None, None

    def emit():
        if key is not None and line is not None:
            return {"cart_id": key[0], "item_id": key[1], "quantity": line[0], "price": line[1]}
        return None

    for r in rows:
        k = (r["cart_id"], r["item_id"])
        if k != key:
            done = emit()
            if done:
                yield done
            key, line = k, None
        op, q = r["op"], r["quantity"]
        if op == "add":
            add = 1 if q is None else q
            line = (add, r["price"]) if line is None else (line[0] + add, line[1])
        elif op in ("change", "set") and line is not None and q is not None:
            new = line[0] + q if op == "change" else q
            if 1 <= new <= 10:
                line = (new, line[1])
        elif op == "remove":
            line = None
    done = emit()
    if done:
        yield done


def _from_last_restart(events: DataFrame) -> DataFrame:
    """The item events that still decide a line, so that a line with very many events is short to fold.

    What comes before a line's last remove is forgotten.  After it the line
    keeps the price of its first add, and a set within 1..10 forgets all
    quantities before it.  So an add of that quantity at that price stands for
    everything up to the last such set; without an add before it, nothing does.
    """
    line, order = ["cart_id", "item_id"], F.struct("ts", "event_id")
    effective = (F.col("op") == "set") & F.col("quantity").between(1, 10)
    marks = events.groupBy(*line).agg(
        F.max(F.when(F.col("op") == "remove", order)).alias("_removed"),
        F.max(F.when(effective, F.struct("ts", "event_id", "quantity"))).alias("_set"))
    live = (events.join(marks, line, "left")
            .filter(F.col("_removed").isNull() | (order > F.col("_removed"))))
    covered = F.col("_set").isNotNull() & (order <= F.struct("_set.ts", "_set.event_id"))
    restarts = (live.filter(covered & (F.col("op") == "add")).groupBy(*line, "_set")
                .agg(F.min(F.struct("ts", "event_id", "price")).alias("_first"))
                .select(*line, "_set.ts", "_set.event_id", F.lit("add").alias("op"), "_set.quantity", "_first.price"))
    return live.filter(~covered).select(*events.columns).unionByName(restarts)


def replay_carts(events: DataFrame) -> DataFrame:
    """Final cart lines from cart events (one row per event_id).

    A clear drops every line of its cart, so only events after a cart's last
    clear matter; they are found with one aggregate per cart.  Each
    (cart, item) line is then folded on its own from its last fresh start.
    The events that matter are written once, as three steps read them.
    """
    spark, folder = events.sparkSession, new_run_dir(events.sparkSession, "cart_replay")
    order = F.struct("ts", "event_id")
    last_clear = (events.filter(F.col("op") == "clear").groupBy("cart_id")
                  .agg(F.max(order).alias("_clear")))
    item_events = (events.filter(F.col("item_id").isNotNull() & (F.col("op") != "clear"))
                   .join(last_clear, "cart_id", "left")
                   .filter(F.col("_clear").isNull() | (order > F.col("_clear")))
                   .select("cart_id", "item_id", "ts", "event_id", "op", "quantity", "price"))
    item_events.write.parquet(f"{folder}/events")
    _from_last_restart(spark.read.parquet(f"{folder}/events")).write.parquet(f"{folder}/deciding")
    return fold_sorted(spark.read.parquet(f"{folder}/deciding"), ["cart_id", "item_id"], ["ts", "event_id"], _cart_step,
                       CART_LINE)


def cart_replay(spark: SparkSession, root: str) -> DataFrame:
    """Final carts: adds accumulate, changes and sets apply within 1..10, removes and clears drop."""
    return replay_carts(Tables(spark, root).distinct("cart_events"))


def summarize_carts(lines: DataFrame) -> DataFrame:
    """Per cart: lines, units, exact value at captured prices, and unpriced lines."""
    value = F.sum(F.col("price") * F.col("quantity")).cast(T.DecimalType(20, 2))
    return lines.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.coalesce(value, F.lit(0).cast(T.DecimalType(20, 2))).alias("value"),
        F.count_if(F.col("price").isNull()).alias("unpriced_lines"))


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per cart after replay: number of lines, units, value and unpriced lines."""
    return summarize_carts(cart_replay(spark, root))
