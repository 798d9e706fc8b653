"""Bulk changes: basket additions, order confirmation with stock allocation, cascades, sign-ups.

Each job takes a snapshot and a table of requests and returns one outcome
per request; the next snapshot is written to a new run folder.

Order confirmation is the one step with a true sequential dependency:
orders are confirmed in purchase-id order and a confirmed order uses up
stock that later orders need.  It is resolved in rounds over whole tables.
In each round every undecided order is

* confirmed if it fits even when every earlier undecided order is
  confirmed too, or
* rejected if it fails even when no earlier undecided order is confirmed.

The earliest undecided order always satisfies one of the two, so every
round settles at least one order and the rounds end with exactly the
sequential answer; in practice most orders settle in the first rounds.
A round goes on with the undecided orders and the stock left for them, and
is written to the run folder, which keeps lineage short.
Demand already claimed on an offer is a running sum per offer; it is summed
over range slices, so an offer wanted by most orders is never one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions.checks import is_blank, trim_ws
from tradewind.operators.prefix import with_prior_sums
from tradewind.operators.pricing import first_offer, price_lines
from tradewind.operators.sequential import fold_sorted
from tradewind.session import new_run_dir
from tradewind.sources.tables import Tables

# ------------------------------------------------------------ basket adds


def add_to_baskets(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Outcome of each add request; each increment is checked alone against stock.

    ``requests`` has request_id, account_id, product_id, shop_id, quantity.
    Outcomes: bad_quantity (quantity < 1), no_offer, insufficient_stock
    (the first offer's stock is below this request alone), accepted.
    """
    chosen = first_offer(offers).select("product_id", "shop_id", F.col("quantity").alias("_stock"))
    judged = requests.join(chosen, ["product_id", "shop_id"], "left")
    outcome = (F.when(F.col("quantity") < 1, "bad_quantity")
               .when(F.col("_stock").isNull(), "no_offer")
               .when(F.col("_stock") < F.col("quantity"), "insufficient_stock")
               .otherwise("accepted"))
    return judged.withColumn("outcome", outcome).drop("_stock")


def basket_lines(outcomes: DataFrame) -> DataFrame:
    """The resulting basket: accepted quantities summed per (account, product, shop)."""
    return (outcomes.filter(F.col("outcome") == "accepted")
            .groupBy("account_id", "product_id", "shop_id")
            .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("requests")))


def basket_requests(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Add requests replayed from the lines of open baskets, in line order."""
    baskets = purchases.filter(F.col("status") == "basket").select("purchase_id", "account_id")
    return (lines.join(baskets, "purchase_id")
            .select(F.col("line_id").alias("request_id"), "account_id", "product_id", "shop_id",
                    "quantity"))


def basket_additions(spark: SparkSession, root: str) -> DataFrame:
    """Replay basket additions into empty baskets; writes outcomes and the new basket snapshot."""
    t = Tables(spark, root)
    outcomes = add_to_baskets(basket_requests(t.purchases, t.purchase_lines), t.offers)
    out = new_run_dir(spark, "basket_additions")
    outcomes.write.parquet(f"{out}/outcomes")
    basket_lines(spark.read.parquet(f"{out}/outcomes")).write.parquet(f"{out}/baskets")
    return spark.read.parquet(f"{out}/baskets")


BASKET_ADDITIONS_SQL = """
WITH fo AS (SELECT product_id, shop_id, arg_min(quantity, offer_id) AS stock FROM offers
            GROUP BY 1, 2),
req AS (SELECT p.account_id, l.product_id, l.shop_id, l.quantity
        FROM purchase_lines l JOIN purchases p USING (purchase_id) WHERE p.status = 'basket')
SELECT r.account_id, r.product_id, r.shop_id, CAST(sum(r.quantity) AS BIGINT) AS quantity,
       count(*) AS requests
FROM req r JOIN fo USING (product_id, shop_id)
WHERE r.quantity >= 1 AND fo.stock >= r.quantity
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------- order confirmation

def _prechecked(requests: DataFrame, lines: DataFrame, contacts: DataFrame) -> DataFrame:
    """Outcome of the checks that do not depend on stock (null when all pass)."""
    n_lines = lines.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("_n"))
    contact = contacts.select("contact_id", F.col("account_id").alias("_owner"),
                              F.col("type").alias("_ctype"), "city", "street", "house")
    joined = requests.join(n_lines, "purchase_id", "left").join(contact, "contact_id", "left")
    incomplete = ((F.col("_ctype") == "address")
                  & (is_blank(F.col("city")) | is_blank(F.col("street")) | is_blank(F.col("house"))))
    outcome = (F.when(F.col("_n").isNull(), "empty")
               .when(F.col("_owner").isNull() | (F.col("_owner") != F.col("account_id")), "bad_contact")
               .when(incomplete, "incomplete_address"))
    return joined.select("purchase_id", "account_id", "contact_id", outcome.alias("outcome"))


def _offer_key() -> F.Column:
    return F.coalesce(F.col("offer_id"), -F.col("line_id"))  # no offer: a line of its own


def _demand(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Per (order, offer): summed demand and the offer's stock; lines without offer use stock 0."""
    return (price_lines(lines, offers).groupBy("purchase_id", _offer_key().alias("offer_key"))
            .agg(F.sum("quantity").alias("demand"),
                 F.coalesce(F.max("offer_stock"), F.lit(0).cast("bigint")).alias("stock")))


def _decide(demand: DataFrame, path: str) -> DataFrame:
    """(purchase_id, accepted) of the orders that can be settled now; the demand is written to ``path``.

    An order is accepted if its demand fits behind that of all earlier orders
    still waiting, and rejected if it exceeds what is left for anyone.  The
    first waiting order has nothing before it, so it is always settled.
    """
    queued = with_prior_sums(demand, "offer_key", ["purchase_id"], {"before": F.col("demand")}, path=path)
    return (queued.groupBy("purchase_id")
            .agg(F.bool_and(F.col("before") + F.col("demand") <= F.col("stock")).alias("accepted"),
                 F.bool_or(F.col("demand") > F.col("stock")).alias("rejected"))
            .filter("accepted OR rejected").select("purchase_id", "accepted"))


def _still_waiting(demand: DataFrame, decided: DataFrame) -> DataFrame:
    """Demand of the orders not decided, with the accepted ones taken off the stock.

    An accepted order fitted behind every waiting one before it, so taking
    its share off the stock turns none of those away.
    """
    used = (demand.join(decided.filter("accepted"), "purchase_id", "left_semi")
            .groupBy("offer_key").agg(F.sum("demand").alias("used")))
    return (demand.join(decided, "purchase_id", "left_anti").join(used, "offer_key", "left")
            .select("purchase_id", "offer_key", "demand",
                    (F.col("stock") - F.coalesce("used", F.lit(0))).alias("stock")))


def allocate_stock(candidates: DataFrame, demand: DataFrame, run_dir: str) -> DataFrame:
    """Accepted or rejected for every candidate order, as if confirmed one by one in id order.

    Each round settles all orders whose outcome no longer depends on another
    one and goes on with the rest and the stock that is left.  A round is one
    pass over the waiting demand, so the rounds get smaller; when none is
    left, a round settles nothing.  An order without demand is accepted.
    """
    spark = candidates.sparkSession
    for number in count():
        waiting, settled = f"{run_dir}/waiting_{number}", Observation()
        (_decide(demand, waiting).observe(settled, F.count(F.lit(1)).alias("orders"))
         .write.parquet(f"{run_dir}/decided/round={number}"))
        if not settled.get.get("orders"):  # empty if the round had nothing to count
            break
        demand = _still_waiting(spark.read.parquet(waiting), spark.read.parquet(f"{run_dir}/decided/round={number}"))
    decided = spark.read.parquet(f"{run_dir}/decided").select("purchase_id", "accepted")
    return (candidates.join(decided, "purchase_id", "left")
            .select("purchase_id", F.when(F.coalesce("accepted", F.lit(True)), "accepted")
                    .otherwise("rejected").alias("status")))


def confirm_orders(requests: DataFrame, lines: DataFrame, offers: DataFrame,
                   contacts: DataFrame, run_dir: str) -> DataFrame:
    """Outcome of each confirmation request (purchase_id, account_id, contact_id).

    What each order asks of each offer is written to the folder ``demand`` in
    ``run_dir``.
    """
    checked = _prechecked(requests, lines, contacts)
    candidates = checked.filter(F.col("outcome").isNull()).select("purchase_id")
    _demand(lines.join(candidates, "purchase_id", "left_semi"), offers).write.parquet(f"{run_dir}/demand")
    settled = allocate_stock(candidates, requests.sparkSession.read.parquet(f"{run_dir}/demand"), run_dir)
    return (checked.join(settled, "purchase_id", "left")
            .select("purchase_id", "account_id", "contact_id",
                    F.coalesce(F.col("outcome"),
                               F.when(F.col("status") == "accepted", "confirmed")
                               .otherwise("insufficient_stock")).alias("outcome")))


def short_lines(lines: DataFrame, offers: DataFrame, demand: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Lines for which a rejected order found too little stock, with what was left of it for that order.

    ``demand`` is what ``confirm_orders`` wrote.  Only offers that a rejected
    order asked for are looked at.
    """
    rejected = outcomes.filter("outcome = 'insufficient_stock'").select("purchase_id")
    fates = outcomes.select("purchase_id", (F.col("outcome") == "confirmed").alias("taken"))
    wanted = demand.join(rejected, "purchase_id", "left_semi").select("offer_key").distinct()
    queued = with_prior_sums(demand.join(wanted, "offer_key", "left_semi").join(fates, "purchase_id"), "offer_key",
                             ["purchase_id"], {"used": F.when(F.col("taken"), F.col("demand"))})
    left = F.col("stock") - F.col("used")
    short = (queued.filter(~F.col("taken") & (F.col("demand") > left))
             .select("purchase_id", "offer_key", "demand", left.alias("stock_left")))
    return (price_lines(lines.join(rejected, "purchase_id", "left_semi"), offers)
            .withColumn("offer_key", _offer_key()).join(short, ["purchase_id", "offer_key"])
            .select("purchase_id", "line_id", "product_id", "shop_id", F.col("quantity").alias("requested"),
                    F.col("demand").alias("requested_by_order"), "stock_left"))


def confirmation_requests(purchases: DataFrame) -> DataFrame:
    """Requests replayed from open baskets that name a contact, by the basket's owner."""
    return (purchases.filter((F.col("status") == "basket") & F.col("contact_id").isNotNull())
            .select("purchase_id", "account_id", "contact_id"))


def run_confirmation(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Confirm baskets and publish purchases and offers snapshots plus the shortages."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "order_confirmation")
    outcomes = confirm_orders(confirmation_requests(t.purchases), t.purchase_lines, t.offers,
                              t.contacts, f"{out}/rounds")
    outcomes.write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    confirmed = outcomes.filter(F.col("outcome") == "confirmed").select("purchase_id", "contact_id")
    purchases = (t.purchases.join(confirmed.withColumnRenamed("contact_id", "_new_contact")
                                  .withColumn("_ok", F.lit(True)), "purchase_id", "left")
                 .select("purchase_id", "account_id", "dt",
                         F.when(F.col("_ok"), "new").otherwise(F.col("status")).alias("status"),
                         F.coalesce("_new_contact", "contact_id").alias("contact_id")))
    purchases.write.parquet(f"{out}/purchases")
    used = (price_lines(t.purchase_lines.join(confirmed, "purchase_id", "left_semi"), t.offers)
            .filter(F.col("offer_id").isNotNull())
            .groupBy("offer_id").agg(F.sum("quantity").alias("_used")))
    (t.offers.join(used, "offer_id", "left")
     .withColumn("quantity", F.col("quantity") - F.coalesce("_used", F.lit(0).cast("bigint")))
     .drop("_used").write.parquet(f"{out}/offers"))
    short_lines(t.purchase_lines, t.offers, spark.read.parquet(f"{out}/rounds/demand"), outcomes).write.parquet(f"{out}/shortages")
    return {"outcomes": outcomes, "path": out}


def order_confirmation(spark: SparkSession, root: str) -> DataFrame:
    """Confirm open baskets in id order; earlier confirmed orders use up stock."""
    return run_confirmation(spark, root)["outcomes"].select("purchase_id", "account_id", "outcome")


def stock_ledger(spark: SparkSession, root: str, outcomes: DataFrame | None = None) -> DataFrame:
    """Stock before and after every confirmed line, with its order's total and line count.

    ``outcomes`` are those of an earlier ``order_confirmation`` over the same
    tables; without them the orders are confirmed here.
    """
    t = Tables(spark, root)
    out = new_run_dir(spark, "stock_ledger")
    if outcomes is None:
        confirm_orders(confirmation_requests(t.purchases), t.purchase_lines, t.offers, t.contacts,
                       f"{out}/rounds").write.parquet(f"{out}/outcomes")
        outcomes = spark.read.parquet(f"{out}/outcomes")
    confirmed = outcomes.filter(F.col("outcome") == "confirmed").select("purchase_id")
    lines = price_lines(t.purchase_lines.join(confirmed, "purchase_id", "left_semi"), t.offers)
    # Lines without an offer are keyed alone; their stock is unknown (null) either way.
    keyed = lines.withColumn("_offer_key", _offer_key())
    used = with_prior_sums(keyed, "_offer_key", ["purchase_id", "line_id"],
                           {"_used_before": F.col("quantity")})
    totals = lines.groupBy("purchase_id").agg(F.sum("line_total").alias("order_total"),
                                              F.count(F.lit(1)).alias("order_lines"))
    return (used.withColumn("stock_before", F.col("offer_stock") - F.col("_used_before"))
            .join(totals, "purchase_id")
            .select("line_id", "purchase_id", "offer_id", "quantity", "stock_before",
                    (F.col("stock_before") - F.col("quantity")).alias("stock_after"),
                    "order_total", "order_lines"))


# ------------------------------------------------------------ cascade delete

def delete_cascade(contacts: DataFrame, purchases: DataFrame, lines: DataFrame,
                   doomed_contacts: DataFrame) -> dict[str, DataFrame]:
    """Rows removed when ``doomed_contacts`` (contact_id) are deleted, in foreign-key order.

    Deleting a contact deletes the purchases that reference it and their lines.
    """
    gone_contacts = contacts.join(doomed_contacts, "contact_id", "left_semi").select("contact_id")
    gone_purchases = purchases.join(gone_contacts, "contact_id", "left_semi").select("purchase_id")
    gone_lines = lines.join(gone_purchases, "purchase_id", "left_semi").select("line_id")
    return {"contacts": gone_contacts, "purchases": gone_purchases, "purchase_lines": gone_lines}


def contact_cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete contacts of inactive accounts with their orders and order lines.

    Writes the three snapshots without the deleted rows and returns one row
    per deleted row.
    """
    t = Tables(spark, root)
    inactive = t.accounts.filter(~F.col("is_active")).select("account_id")
    doomed = t.contacts.join(inactive, "account_id", "left_semi").select("contact_id")
    gone = delete_cascade(t.contacts, t.purchases, t.purchase_lines, doomed)
    out = new_run_dir(spark, "contact_cascade_delete")
    keys = {"contacts": "contact_id", "purchases": "purchase_id", "purchase_lines": "line_id"}
    removed = None
    for name, key in keys.items():
        gone[name].write.parquet(f"{out}/deleted_{name}")
        ids = spark.read.parquet(f"{out}/deleted_{name}")
        getattr(t, name).join(ids, key, "left_anti").write.parquet(f"{out}/{name}")
        part = ids.select(F.lit(name).alias("table_name"), F.col(key).alias("id"))
        removed = part if removed is None else removed.unionByName(part)
    return removed


CONTACT_CASCADE_DELETE_SQL = """
WITH c AS (SELECT contact_id FROM contacts
           WHERE account_id IN (SELECT account_id FROM accounts WHERE NOT is_active)),
p AS (SELECT purchase_id FROM purchases WHERE contact_id IN (SELECT contact_id FROM c)),
l AS (SELECT line_id FROM purchase_lines WHERE purchase_id IN (SELECT purchase_id FROM p))
SELECT 'contacts' AS table_name, contact_id AS id FROM c
UNION ALL SELECT 'purchases', purchase_id FROM p
UNION ALL SELECT 'purchase_lines', line_id FROM l
"""


# ---------------------------------------------------------------- sign-ups

def normalize_email(email: F.Column) -> F.Column:
    """Trimmed email with only the part after the last '@' lower-cased."""
    trimmed = trim_ws(email)
    domain = F.substring_index(trimmed, "@", -1)
    head = F.substring(trimmed, F.lit(1), F.length(trimmed) - F.length(domain))
    return F.when(F.instr(trimmed, "@") > 0, F.concat(head, F.lower(domain))).otherwise(trimmed)


def onboard_users(signups: DataFrame) -> DataFrame:
    """Outcome of each sign-up (account_id, email) in id order: blank, bad_email, duplicate, accepted.

    The first valid sign-up of a normalized email is accepted; it is found
    by an aggregate and joined back on the unique account id.
    """
    norm = signups.select("account_id", normalize_email(F.col("email")).alias("email"))
    valid = F.col("email").rlike(r"^[^@]+@[^@]+$")
    checked = norm.withColumn("_kind", F.when(F.col("email") == "", "blank")
                              .when(~valid, "bad_email").otherwise("valid"))
    firsts = (checked.filter(F.col("_kind") == "valid").groupBy("email")
              .agg(F.min("account_id").alias("account_id"))
              .select("account_id", F.lit(True).alias("_first")))
    accepted = F.col("_first").isNotNull()
    outcome = (F.when(F.col("_kind") != "valid", F.col("_kind"))
               .when(accepted, "accepted").otherwise("duplicate"))
    return (checked.join(firsts, "account_id", "left")
            .select("account_id", "email", outcome.alias("outcome"),
                    F.when(accepted, F.col("email")).alias("username"),
                    F.when(accepted, F.lit("buyer")).alias("type"),
                    F.when(accepted, F.lit(True)).alias("is_active")))


def account_onboarding(spark: SparkSession, root: str) -> DataFrame:
    """Account rows replayed as sign-ups; accepted users and rejected sign-ups are written."""
    result = onboard_users(Tables(spark, root).accounts.select("account_id", "email"))
    out = new_run_dir(spark, "account_onboarding")
    result.write.parquet(f"{out}/outcomes")
    stored = spark.read.parquet(f"{out}/outcomes")
    stored.filter(F.col("outcome") == "accepted").write.parquet(f"{out}/users")
    stored.filter(F.col("outcome") != "accepted").write.parquet(f"{out}/rejected")
    return stored


ACCOUNT_ONBOARDING_SQL = r"""
WITH t AS (SELECT account_id, regexp_replace(email, '^\s+|\s+$', '', 'g') AS e FROM accounts),
n AS (SELECT account_id,
             CASE WHEN contains(e, '@')
                  THEN left(e, length(e) - length(split_part(e, '@', -1)))
                       || lower(split_part(e, '@', -1))
                  ELSE e END AS email FROM t),
k AS (SELECT account_id, email,
             CASE WHEN email = '' THEN 'blank'
                  WHEN NOT regexp_matches(email, '^[^@]+@[^@]+$') THEN 'bad_email'
                  ELSE 'valid' END AS kind FROM n),
f AS (SELECT email, min(account_id) AS first_id FROM k WHERE kind = 'valid' GROUP BY email)
SELECT k.account_id, k.email,
       CASE WHEN kind <> 'valid' THEN kind WHEN k.account_id = f.first_id THEN 'accepted'
            ELSE 'duplicate' END AS outcome,
       CASE WHEN k.account_id = f.first_id THEN k.email END AS username,
       CASE WHEN k.account_id = f.first_id THEN 'buyer' END AS type,
       CASE WHEN k.account_id = f.first_id THEN true END AS is_active
FROM k LEFT JOIN f ON f.email = k.email AND k.kind = 'valid'
"""


# ---------------------------------------------------------- basket removals

def remove_from_baskets(purchases: DataFrame, lines: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """Remove basket lines on request, only from the requester's own open basket.

    ``requests``: request_id, account_id, line_id.  Outcomes: ``removed``,
    ``not_found`` (no such line), ``not_open`` (the line's purchase is not a
    basket), ``not_owner``.  A line asked for twice is removed once; the
    later request finds it already removed (``not_found``).
    """
    owners = purchases.select("purchase_id", F.col("account_id").alias("_owner"), F.col("status").alias("_status"))
    line_owner = lines.select("line_id", "purchase_id").join(owners, "purchase_id", "left")
    judged = requests.join(line_owner, "line_id", "left")
    valid = ((F.col("_status") == "basket") & (F.col("_owner") == F.col("account_id")))
    first = (judged.filter(F.coalesce(valid, F.lit(False))).groupBy("line_id")
             .agg(F.min("request_id").alias("_first")))
    judged = judged.join(first, "line_id", "left")
    outcome = (F.when(F.col("purchase_id").isNull(), "not_found")
               .when(F.col("_status") != "basket", "not_open")
               .when(F.coalesce(F.col("_owner") != F.col("account_id"), F.lit(True)), "not_owner")
               .when(F.col("request_id") != F.col("_first"), "not_found")
               .otherwise("removed"))
    judged = judged.withColumn("outcome", outcome)
    removed = judged.filter(F.col("outcome") == "removed").select("line_id")
    return {"outcomes": judged.select("request_id", "account_id", "line_id", "outcome"),
            "lines": lines.join(removed, "line_id", "left_anti")}
