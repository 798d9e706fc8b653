"""Sales reports and recommendations over orders: everything bought, not what still lies in baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradewind.operators.pricing import first_offer, price_lines
from tradewind.session import new_run_dir, with_partitions
from tradewind.sources.tables import Tables

NOT_ORDERED = ("basket", "canceled")  # purchases that are no orders


def placed_orders(purchases: DataFrame) -> DataFrame:
    return purchases.filter(~F.col("status").isin(*NOT_ORDERED))


def _month(dt: Column) -> Column:
    return F.trunc(dt, "month")


# ------------------------------------------------------- category_sales_by_month

def category_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per month and category, and the category's share of its month.

    Lines of unknown products form a group of their own, without category.
    Each order is reduced to one row per category before it is counted, so a
    category with most sales is summed by many tasks.
    """
    t = Tables(spark, root)
    lines = (price_lines(t.purchase_lines, t.offers)
             .join(placed_orders(t.purchases).select("purchase_id", _month(F.col("dt")).alias("month")), "purchase_id")
             .join(t.products.select("product_id", "category_id"), "product_id", "left"))
    per_order = (lines.groupBy("month", "category_id", "purchase_id")
                 .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue")))
    sales = (per_order.groupBy("month", "category_id")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))  # over a row per category
    return (sales.join(t.categories.select("category_id", F.col("name").alias("category_name")), "category_id", "left")
            .select("month", "category_id", "category_name", "orders", "units", "revenue",
                    F.try_divide("revenue", month_total).alias("share")))


CATEGORY_SALES_BY_MONTH_SQL = """
WITH first_offers AS (
  SELECT product_id, shop_id, arg_min(price, offer_id) AS price FROM offers GROUP BY 1, 2),
sales AS (
  SELECT CAST(date_trunc('month', o.dt AT TIME ZONE 'UTC') AS DATE) AS month, p.category_id,
         count(DISTINCT l.purchase_id) AS orders, CAST(sum(l.quantity) AS BIGINT) AS units,
         CAST(sum(l.quantity * coalesce(f.price, 0)) AS BIGINT) AS revenue
  FROM purchase_lines l JOIN purchases o USING (purchase_id)
  LEFT JOIN products p USING (product_id) LEFT JOIN first_offers f USING (product_id, shop_id)
  WHERE o.status NOT IN ('basket', 'canceled') GROUP BY 1, 2)
SELECT month, s.category_id, c.name AS category_name, orders, units, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS share
FROM sales s LEFT JOIN categories c USING (category_id)
"""


# ---------------------------------------------------------------- bought_together

PART_SIZE = 100  # products of an order that are paired with each other by one task at least
ROWS_PER_TASK = 500_000  # order lines or pairs; a task holds about 400 bytes for each


def pair_counts(items: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """(a, b, n): in how many orders products a < b both occur; ``items`` has each (purchase_id, product_id) once.

    The products of a large order are dealt over parts, and each two of its
    parts are paired on their own, so that its pairs are made by many tasks.
    """
    large = (items.groupBy("purchase_id").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts"))
             .filter("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (items.join(large, "purchase_id", "left")
             .select("purchase_id", "product_id", parts.alias("parts"), F.pmod(F.xxhash64("product_id"), parts).cast("int").alias("part"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    own = F.struct("product_id", "part")
    grouped = (dealt.groupBy("purchase_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
               .agg(F.sort_array(F.collect_list(own)).alias("products")))

    def partners(one: Column, position: Column) -> Column:
        later = F.slice("products", position + 2, F.size("products"))
        wanted = F.filter(later, lambda other: (F.col("low") == F.col("high")) | (other["part"] != one["part"]))
        return F.transform(wanted, lambda other: F.struct(one["product_id"].alias("a"), other["product_id"].alias("b")))

    return (grouped.select(F.explode(F.flatten(F.transform("products", partners))).alias("pair"))
            .groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n")))


def pair_tasks(items: DataFrame) -> int:
    """The number of tasks that keeps each at about ROWS_PER_TASK pairs of products."""
    held = items.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = held.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0]
    return int(pairs or 0) // ROWS_PER_TASK + 1


def bought_together(spark: SparkSession, root: str, partners: int = 5) -> DataFrame:
    """For every product the ``partners`` others that share most orders with it, the most frequent first.

    Each pair is counted once and then seen from both sides.  Spark cuts the
    ranking to ``partners`` rows per product before it moves them.  Orders hold
    many more pairs than lines, so the pairs set the number of tasks; the
    products of the orders are written once to count them first.
    """
    out = new_run_dir(spark, "bought_together")
    by_lines = with_partitions(spark, Tables(spark, root).purchase_lines.count() // ROWS_PER_TASK + 1)
    t = Tables(by_lines, root)
    (t.purchase_lines.join(placed_orders(t.purchases), "purchase_id", "left_semi")
     .join(t.products, "product_id", "left_semi").select("purchase_id", "product_id").distinct().write.parquet(f"{out}/items"))
    items = with_partitions(spark, pair_tasks(by_lines.read.parquet(f"{out}/items"))).read.parquet(f"{out}/items")
    held_by = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_id")),
                              F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_id"))))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_id"))
    best = (pair_counts(items).select(sides.alias("side"), F.col("n").alias("orders_together"))
            .select("side.*", "orders_together").withColumn("rank", rank).filter(F.col("rank") <= partners))
    (best.join(held_by, "product_id")
     .select("product_id", F.col("rank").cast("bigint").alias("rank"), "other_id", "orders_together",
             (F.col("orders_together") / F.col("orders")).alias("share")).write.parquet(f"{out}/partners"))
    return spark.read.parquet(f"{out}/partners")


BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT purchase_id, product_id FROM purchase_lines
  JOIN purchases USING (purchase_id) JOIN products USING (product_id)
  WHERE status NOT IN ('basket', 'canceled')),
pairs AS (
  SELECT a.product_id, b.product_id AS other_id, count(*) AS orders_together
  FROM items a JOIN items b ON a.purchase_id = b.purchase_id AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_id) AS rank FROM pairs),
held AS (SELECT product_id, count(*) AS orders FROM items GROUP BY 1)
SELECT product_id, rank, other_id, orders_together, orders_together / orders AS share
FROM ranked JOIN held USING (product_id) WHERE rank <= 5
"""


# ----------------------------------------------------------------- buyer_retention

def buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first order: the buyers, orders and revenue of that month and of each later one.

    Orders are first summed per buyer and month, so what is ranked has a few
    rows per buyer at most, however many orders one buyer has.
    """
    t = Tables(spark, root)
    totals = price_lines(t.purchase_lines, t.offers).groupBy("purchase_id").agg(F.sum("line_total").alias("total"))
    months = (placed_orders(t.purchases).join(totals, "purchase_id", "left")
              .groupBy("account_id", _month(F.col("dt")).alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total"), F.lit(0)).alias("revenue")))
    first = F.min("month").over(Window.partitionBy("account_id"))
    month_no = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    cohorts = (months.withColumn("cohort", first).groupBy("cohort", month_no.cast("bigint").alias("month_no"))
               .agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    size = F.max(F.when(F.col("month_no") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))  # over months
    return (cohorts.withColumn("cohort_size", size)
            .select("cohort", "month_no", "cohort_size", "buyers", "orders", "revenue",
                    (F.col("buyers") / F.col("cohort_size")).alias("retention")))


BUYER_RETENTION_SQL = """
WITH first_offers AS (
  SELECT product_id, shop_id, arg_min(price, offer_id) AS price FROM offers GROUP BY 1, 2),
totals AS (
  SELECT purchase_id, sum(quantity * coalesce(price, 0)) AS total
  FROM purchase_lines LEFT JOIN first_offers USING (product_id, shop_id) GROUP BY 1),
ordered AS (
  SELECT account_id, CAST(date_trunc('month', dt AT TIME ZONE 'UTC') AS DATE) AS month, coalesce(total, 0) AS total
  FROM purchases LEFT JOIN totals USING (purchase_id) WHERE status NOT IN ('basket', 'canceled')),
firsts AS (SELECT account_id, min(month) AS cohort FROM ordered GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort, datediff('month', cohort, month) AS month_no, any_value(cohort_size) AS cohort_size,
       count(DISTINCT account_id) AS buyers, count(*) AS orders, CAST(sum(total) AS BIGINT) AS revenue,
       count(DISTINCT account_id) / any_value(cohort_size) AS retention
FROM ordered JOIN firsts USING (account_id) JOIN sizes USING (cohort) GROUP BY 1, 2
"""


# --------------------------------------------------------------- basket_best_shops

def cheapest_by_stock(offers: DataFrame) -> DataFrame:
    """Offers that are the cheapest of their product for some amount: (product_id, shop_id, price, above, stock).

    Such an offer serves amounts over ``above`` (null: any) up to its
    ``stock``: all offers that are cheaper have ``above`` or less.  So each
    wanted amount has one offer at most.  ``offers`` has one row per product
    and shop.
    """
    cheaper = (Window.partitionBy("product_id").orderBy("price", "shop_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (offers.withColumn("above", F.max("quantity").over(cheaper))
            .filter(F.col("above").isNull() | (F.col("quantity") > F.col("above")))
            .select("product_id", "shop_id", "price", "above", F.col("quantity").alias("stock")))


def basket_best_shops(spark: SparkSession, root: str) -> DataFrame:
    """Per product in an open basket the cheapest shop with enough of it, and what changing to it saves.

    A product's offers are reduced to those that are cheapest for some
    amount, so a product that most shops sell doesn't multiply the baskets
    that hold it.
    """
    t = Tables(spark, root)
    lines = price_lines(t.purchase_lines.join(t.purchases.filter("status = 'basket'"), "purchase_id", "left_semi"), t.offers)
    wanted = (lines.groupBy("purchase_id", "product_id")
              .agg(F.sum("quantity").alias("needed"),
                   F.when(F.bool_and("offer_found"), F.sum("line_total")).alias("current_total")))
    open_shops = t.shops.filter("state").select("shop_id")
    best = cheapest_by_stock(first_offer(t.offers).join(open_shops, "shop_id", "left_semi")).withColumnRenamed("product_id", "_product")
    enough = ((F.col("product_id") == F.col("_product")) & (F.col("needed") <= F.col("stock"))
              & (F.col("above").isNull() | (F.col("needed") > F.col("above"))))
    total = F.col("needed") * F.col("price")
    return (wanted.join(best, enough, "left")
            .select("purchase_id", "product_id", "needed", "current_total", F.col("shop_id").alias("best_shop_id"),
                    total.alias("best_total"), (F.col("current_total") - total).alias("saving")))


BASKET_BEST_SHOPS_SQL = """
WITH fo AS (
  SELECT product_id, shop_id, arg_min(price, offer_id) AS price, arg_min(quantity, offer_id) AS stock
  FROM offers GROUP BY 1, 2),
wanted AS (
  SELECT purchase_id, product_id, CAST(sum(l.quantity) AS BIGINT) AS needed,
         CASE WHEN count(*) = count(price) THEN CAST(sum(l.quantity * price) AS BIGINT) END AS current_total
  FROM purchase_lines l JOIN purchases USING (purchase_id) LEFT JOIN fo USING (product_id, shop_id)
  WHERE status = 'basket' GROUP BY 1, 2),
best AS (
  SELECT purchase_id, w.product_id, arg_min(shop_id, (price, shop_id)) AS best_shop_id, min(price) AS price
  FROM wanted w JOIN fo ON fo.product_id = w.product_id AND stock >= needed JOIN shops USING (shop_id)
  WHERE state GROUP BY 1, 2)
SELECT purchase_id, product_id, needed, current_total, best_shop_id, needed * price AS best_total,
       current_total - needed * price AS saving
FROM wanted LEFT JOIN best USING (purchase_id, product_id)
"""
