"""Order reports: priced lines, order documents, baskets and per-shop reports.

Every job takes ``(spark, root)``, where ``root`` holds the marketplace
tables, and returns a DataFrame.  Lines are priced at the current price of
the first offer (lowest offer id) of their (product, shop); lines without an
offer cost 0.  Each ``*_SQL`` constant states the same result in SQL over
views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.labels import status_label, status_label_sql
from tradewind.operators.ordering import with_group_positions
from tradewind.operators.pricing import first_offer as choose_first_offer
from tradewind.operators.pricing import price_lines
from tradewind.sources.tables import Tables


def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _nest(priced: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Group priced lines: total, line_count and the lines sorted by line_id."""
    return (priced.groupBy(*keys)
            .agg(F.sum("line_total").alias("total"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.sort_array(F.collect_list(F.struct(*fields))).alias("lines")))


def _empty_lines(fields_type: str) -> F.Column:
    return F.expr(f"cast(array() as array<struct<{fields_type}>>)")


# ---------------------------------------------------------------- first_offer

def first_offer(spark: SparkSession, root: str) -> DataFrame:
    """The offer with the lowest id for every (product, shop), with how many offers share it."""
    return choose_first_offer(Tables(spark, root).offers)


FIRST_OFFER_SQL = """
SELECT product_id, shop_id, min(offer_id) AS offer_id,
       arg_min(price, offer_id) AS price, arg_min(model, offer_id) AS model,
       arg_min(quantity, offer_id) AS quantity, count(*) AS offer_count
FROM offers GROUP BY product_id, shop_id
"""

# Shared SQL building block: first offers and priced lines.
_PRICED_LINES_CTE = f"""
first_offers AS ({FIRST_OFFER_SQL}),
priced AS (
  SELECT l.line_id, l.purchase_id, l.product_id, l.shop_id, l.quantity,
         coalesce(f.price, 0) AS unit_price, coalesce(f.price, 0) * l.quantity AS line_total,
         f.offer_id IS NOT NULL AS offer_found, coalesce(f.model, '') AS model,
         f.quantity AS stock
  FROM purchase_lines l LEFT JOIN first_offers f USING (product_id, shop_id))
"""


# ---------------------------------------------------------- price_order_lines

def price_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every order line priced at its first offer; 0 and offer_found=false without one."""
    t = Tables(spark, root)
    return price_lines(t.purchase_lines, t.offers).select(
        "line_id", "purchase_id", "product_id", "shop_id", "quantity", "unit_price",
        "line_total", "offer_found")


PRICE_ORDER_LINES_SQL = f"""
WITH {_PRICED_LINES_CTE}
SELECT line_id, purchase_id, product_id, shop_id, quantity, unit_price, line_total, offer_found
FROM priced
"""


# ------------------------------------------------------- partner_order_report

_REPORT_LINE = ("line_id bigint, product_id bigint, product_name string, model string, "
                "quantity bigint, unit_price bigint, line_total bigint")


def partner_order_report(spark: SparkSession, root: str, shop_id: int | None = None) -> DataFrame:
    """Per (shop, order): buyer, status and label, that shop's priced lines, total and count.

    Lines are grouped by (shop, order), never by shop alone, so a shop with
    a large share of all lines is spread over many groups.  Newest orders
    first: the lines are dealt out in that order before they are grouped, so
    that the nested lines stay where they are built.  ``shop_id`` narrows
    the report to one shop; the filter reaches the Parquet scan of the lines.
    """
    t = Tables(spark, root)
    lines = t.purchase_lines
    if shop_id is not None:
        lines = lines.filter(F.col("shop_id") == shop_id)
    # Numbers of the rows keep orders and accounts that are listed twice apart in the groups.
    headers = (t.purchases.select("purchase_id", "dt", "status", "account_id",
                                  F.monotonically_increasing_id().alias("_order"))
               .join(t.accounts.select("account_id", "email", F.monotonically_increasing_id().alias("_account")),
                     "account_id", "left"))
    priced = (price_lines(lines, t.offers)
              .join(t.products.select("product_id", F.col("name").alias("product_name")),
                    "product_id", "left")
              .withColumn("model", F.coalesce("offer_model", F.lit("")))
              .join(headers, "purchase_id"))
    newest_first = [F.col("dt").desc(), F.col("purchase_id").desc(), F.col("shop_id")]
    groups = _nest(priced.repartitionByRange(*newest_first),
                   ["shop_id", *headers.columns],
                   ["line_id", "product_id", "product_name", "model", "quantity",
                    "unit_price", "line_total"])
    return (groups.orderBy(*newest_first)
            .select("shop_id", "purchase_id", "dt", "status",
                    status_label(F.col("status")).alias("status_label"),
                    "account_id", "email", "total", "line_count", "lines"))


PARTNER_ORDER_REPORT_SQL = f"""
WITH {_PRICED_LINES_CTE}
SELECT p.shop_id, p.purchase_id, o.dt, o.status, {status_label_sql('o.status')} AS status_label,
       o.account_id, a.email, CAST(sum(p.line_total) AS BIGINT) AS total, count(*) AS line_count,
       list({{'line_id': p.line_id, 'product_id': p.product_id, 'product_name': pr.name,
              'model': p.model, 'quantity': p.quantity, 'unit_price': p.unit_price,
              'line_total': p.line_total}} ORDER BY p.line_id) AS lines
FROM priced p
JOIN purchases o USING (purchase_id)
LEFT JOIN accounts a ON a.account_id = o.account_id
LEFT JOIN products pr ON pr.product_id = p.product_id
GROUP BY p.shop_id, p.purchase_id, o.dt, o.status, o.account_id, a.email
ORDER BY o.dt DESC, p.purchase_id DESC, p.shop_id
"""


# ------------------------------------------------------------ order_documents

_DOC_LINE = ("line_id bigint, product_id bigint, product_name string, shop_id bigint, "
             "shop_name string, quantity bigint, unit_price bigint, line_total bigint")


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each order with buyer email, nested priced lines (with product and shop names) and total."""
    t = Tables(spark, root)
    priced = (price_lines(t.purchase_lines, t.offers)
              .join(t.products.select("product_id", F.col("name").alias("product_name")),
                    "product_id", "left")
              .join(t.shops.select("shop_id", F.col("name").alias("shop_name")), "shop_id", "left"))
    docs = _nest(priced, ["purchase_id"], ["line_id", "product_id", "product_name", "shop_id",
                                           "shop_name", "quantity", "unit_price", "line_total"])
    return (t.purchases
            .join(t.accounts.select("account_id", "email"), "account_id", "left")
            .join(docs, "purchase_id", "left")
            .select("purchase_id", "account_id", "email", "dt", "status", "contact_id",
                    F.coalesce("total", _zero()).alias("total"),
                    F.coalesce("line_count", _zero()).alias("line_count"),
                    F.coalesce("lines", _empty_lines(_DOC_LINE)).alias("lines")))


ORDER_DOCUMENTS_SQL = f"""
WITH {_PRICED_LINES_CTE},
docs AS (
  SELECT p.purchase_id, CAST(sum(p.line_total) AS BIGINT) AS total, count(*) AS line_count,
         list({{'line_id': p.line_id, 'product_id': p.product_id, 'product_name': pr.name,
                'shop_id': p.shop_id, 'shop_name': s.name, 'quantity': p.quantity,
                'unit_price': p.unit_price, 'line_total': p.line_total}} ORDER BY p.line_id) AS lines
  FROM priced p LEFT JOIN products pr USING (product_id) LEFT JOIN shops s USING (shop_id)
  GROUP BY p.purchase_id)
SELECT o.purchase_id, o.account_id, a.email, o.dt, o.status, o.contact_id,
       coalesce(d.total, 0) AS total, coalesce(d.line_count, 0) AS line_count,
       coalesce(d.lines, []) AS lines
FROM purchases o LEFT JOIN accounts a USING (account_id) LEFT JOIN docs d USING (purchase_id)
"""


# ----------------------------------------------------------- basket_summaries

_BASKET_LINE = ("line_id bigint, product_id bigint, shop_id bigint, quantity bigint, "
                "unit_price bigint, line_total bigint")


def basket_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Every account with its newest basket (greatest (dt, id)), priced lines and total."""
    t = Tables(spark, root)
    newest = (t.purchases.filter(F.col("status") == "basket")
              .groupBy("account_id")
              .agg(F.max(F.struct("dt", "purchase_id")).purchase_id.alias("purchase_id")))
    lines = t.purchase_lines.join(newest.select("purchase_id"), "purchase_id", "left_semi")
    baskets = _nest(price_lines(lines, t.offers), ["purchase_id"],
                    ["line_id", "product_id", "shop_id", "quantity", "unit_price", "line_total"])
    return (t.accounts.select("account_id")
            .join(newest, "account_id", "left")
            .join(baskets, "purchase_id", "left")
            .select("account_id", "purchase_id",
                    F.coalesce("total", _zero()).alias("total"),
                    F.coalesce("line_count", _zero()).alias("line_count"),
                    F.coalesce("lines", _empty_lines(_BASKET_LINE)).alias("lines")))


BASKET_SUMMARIES_SQL = f"""
WITH {_PRICED_LINES_CTE},
newest AS (
  SELECT account_id, arg_max(purchase_id, (dt, purchase_id)) AS purchase_id
  FROM purchases WHERE status = 'basket' GROUP BY account_id),
baskets AS (
  SELECT purchase_id, CAST(sum(line_total) AS BIGINT) AS total, count(*) AS line_count,
         list({{'line_id': line_id, 'product_id': product_id, 'shop_id': shop_id,
                'quantity': quantity, 'unit_price': unit_price, 'line_total': line_total}}
              ORDER BY line_id) AS lines
  FROM priced GROUP BY purchase_id)
SELECT a.account_id, n.purchase_id, coalesce(b.total, 0) AS total,
       coalesce(b.line_count, 0) AS line_count, coalesce(b.lines, []) AS lines
FROM accounts a LEFT JOIN newest n USING (account_id) LEFT JOIN baskets b USING (purchase_id)
"""


# ------------------------------------------------------------ partner_summary

def partner_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: name, state, distinct orders, lines and whether it has any order data.

    The distinct count is planned as a two-level aggregate on
    (shop, purchase) then shop, so a hot shop is deduplicated in parallel.
    """
    t = Tables(spark, root)
    per_shop = (t.purchase_lines.groupBy("shop_id")
                .agg(F.count_distinct("purchase_id").alias("order_count"),
                     F.count(F.lit(1)).alias("line_count")))
    line_count = F.coalesce("line_count", _zero())
    return (t.shops.join(per_shop, "shop_id", "left")
            .select("shop_id", "name", "state",
                    F.coalesce("order_count", _zero()).alias("order_count"),
                    line_count.alias("line_count"), (line_count > 0).alias("has_orders")))


PARTNER_SUMMARY_SQL = """
WITH per_shop AS (
  SELECT shop_id, count(DISTINCT purchase_id) AS order_count, count(*) AS line_count
  FROM purchase_lines GROUP BY shop_id)
SELECT s.shop_id, s.name, s.state, coalesce(p.order_count, 0) AS order_count,
       coalesce(p.line_count, 0) AS line_count, coalesce(p.line_count, 0) > 0 AS has_orders
FROM shops s LEFT JOIN per_shop p USING (shop_id)
"""


# -------------------------------------------------------------- order_history

def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's non-basket orders with totals, ranked newest first, and the buyer's count.

    The rank is computed from range-partitioned global positions, so a buyer
    with very many orders does not end up in one window task.
    """
    t = Tables(spark, root)
    orders = (t.purchases.filter(F.col("status") != "basket")
              .select("account_id", "purchase_id", "dt", "status"))
    # Ranked before the totals join, so only the narrow headers are sorted and written.
    ranked = with_group_positions(orders, ["account_id"],
                                  [F.col("dt").desc(), F.col("purchase_id").desc()],
                                  name="rank", count_name="order_count")
    totals = (price_lines(t.purchase_lines, t.offers).groupBy("purchase_id")
              .agg(F.sum("line_total").alias("total"), F.count(F.lit(1)).alias("line_count")))
    return (ranked.join(totals, "purchase_id", "left")
            .select("account_id", "purchase_id", "dt", "status", F.coalesce("total", _zero()).alias("total"),
                    F.coalesce("line_count", _zero()).alias("line_count"), "rank", "order_count"))


ORDER_HISTORY_SQL = f"""
WITH {_PRICED_LINES_CTE},
totals AS (SELECT purchase_id, CAST(sum(line_total) AS BIGINT) AS total, count(*) AS line_count
           FROM priced GROUP BY purchase_id)
SELECT o.account_id, o.purchase_id, o.dt, o.status, coalesce(t.total, 0) AS total,
       coalesce(t.line_count, 0) AS line_count,
       row_number() OVER (PARTITION BY o.account_id ORDER BY o.dt DESC, o.purchase_id DESC) AS rank,
       count(*) OVER (PARTITION BY o.account_id) AS order_count
FROM purchases o LEFT JOIN totals t USING (purchase_id)
WHERE o.status <> 'basket'
"""


# ------------------------------------------------------------ stock_shortages

def stock_shortages(spark: SparkSession, root: str) -> DataFrame:
    """Basket lines asking for more than their first offer's stock (no offer: stock 0)."""
    t = Tables(spark, root)
    basket_lines = t.purchase_lines.join(
        t.purchases.filter(F.col("status") == "basket").select("purchase_id"),
        "purchase_id", "left_semi")
    available = F.coalesce("offer_stock", _zero())
    return (price_lines(basket_lines, t.offers)
            .filter(available < F.col("quantity"))
            .select("line_id", "purchase_id", "product_id", "shop_id",
                    F.col("quantity").alias("requested"), available.alias("available"),
                    F.when(F.col("offer_found"), "insufficient_stock")
                    .otherwise("no_offer").alias("reason")))


STOCK_SHORTAGES_SQL = f"""
WITH {_PRICED_LINES_CTE}
SELECT line_id, purchase_id, product_id, shop_id, quantity AS requested,
       coalesce(stock, 0) AS available,
       CASE WHEN offer_found THEN 'insufficient_stock' ELSE 'no_offer' END AS reason
FROM priced
WHERE purchase_id IN (SELECT purchase_id FROM purchases WHERE status = 'basket')
  AND coalesce(stock, 0) < quantity
"""
