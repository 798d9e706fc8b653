"""Lookups and to-one enrichment: names, emails, nested offer documents, contact lists.

Each job keeps every row of its driving table (left joins from it) and adds
attributes of the rows it references, null when the referenced row is
missing.  Child rows are aggregated per parent *before* the join, so the
join sees one row per parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.sources.tables import MARKETPLACE_TABLES, Tables

NO_IMAGE = "/static/images/no-image.png"
MEDIA_PREFIX = "/media/"


def order_line_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with product, category and shop names and the buyer's id and email."""
    t = Tables(spark, root)
    products = (t.products.select("product_id", F.col("name").alias("product_name"), "category_id")
                .join(t.categories.select("category_id", F.col("name").alias("category_name")),
                      "category_id", "left"))
    buyers = (t.purchases.select("purchase_id", "account_id")
              .join(t.accounts.select("account_id", "email"), "account_id", "left"))
    return (t.purchase_lines.select("line_id", "purchase_id", "product_id", "shop_id")
            .join(products, "product_id", "left")
            .join(t.shops.select("shop_id", F.col("name").alias("shop_name")), "shop_id", "left")
            .join(buyers, "purchase_id", "left")
            .select("line_id", "product_name", "category_name", "shop_name", "account_id", "email"))


ORDER_LINE_ENRICHMENT_SQL = """
SELECT l.line_id, p.name AS product_name, c.name AS category_name, s.name AS shop_name,
       o.account_id, a.email
FROM purchase_lines l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN shops s ON s.shop_id = l.shop_id
LEFT JOIN purchases o ON o.purchase_id = l.purchase_id
LEFT JOIN accounts a ON a.account_id = o.account_id
"""


def image_link(path: F.Column) -> F.Column:
    """Public link of a stored image path; a placeholder for a missing one."""
    return (F.when(path.isNull() | (path == ""), F.lit(NO_IMAGE))
            .otherwise(F.concat(F.lit(MEDIA_PREFIX), path)))


def offer_documents(spark: SparkSession, root: str) -> DataFrame:
    """Nested offer: product name, category name and image link, shop name, parameters."""
    t = Tables(spark, root)
    products = (t.products.select("product_id", F.col("name").alias("product_name"),
                                  "category_id", "image")
                .join(t.categories.select("category_id", F.col("name").alias("category_name")),
                      "category_id", "left"))
    return (t.offers
            .join(products, "product_id", "left")
            .join(t.shops.select("shop_id", F.col("name").alias("shop_name")), "shop_id", "left")
            .select("offer_id", "product_id", "product_name", "category_name",
                    image_link(F.col("image")).alias("image"), "shop_id", "shop_name", "model",
                    "quantity", "price", "price_rrc", "parameters"))


OFFER_DOCUMENTS_SQL = f"""
SELECT o.offer_id, o.product_id, p.name AS product_name, c.name AS category_name,
       CASE WHEN p.image IS NULL OR p.image = '' THEN '{NO_IMAGE}'
            ELSE '{MEDIA_PREFIX}' || p.image END AS image,
       o.shop_id, s.name AS shop_name, o.model, o.quantity, o.price, o.price_rrc, o.parameters
FROM offers o
LEFT JOIN products p ON p.product_id = o.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN shops s ON s.shop_id = o.shop_id
"""


def key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each product id referenced by order lines: found or not, its name, and how often referenced.

    References are counted per key first (partial aggregation), then one
    row per key is looked up.
    """
    t = Tables(spark, root)
    keys = t.purchase_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("references"))
    found = t.products.select("product_id", "name", F.lit(True).alias("_hit"))
    return (keys.join(found, "product_id", "left")
            .select("product_id", F.coalesce("_hit", F.lit(False)).alias("found"), "name",
                    "references"))


KEY_LOOKUP_SQL = """
WITH keys AS (SELECT product_id, count(*) AS "references" FROM purchase_lines GROUP BY product_id)
SELECT k.product_id, p.product_id IS NOT NULL AS found, p.name, k."references"
FROM keys k LEFT JOIN products p USING (product_id)
"""


def scope_to_owner(rows: DataFrame, shops: DataFrame, accounts: DataFrame,
                   role: str | None = "shop") -> DataFrame:
    """Rows of shops whose owning account exists (and has type ``role``), with the owner id."""
    owners = accounts if role is None else accounts.filter(F.col("type") == role)
    shop_owner = shops.select("shop_id", "account_id").join(
        owners.select("account_id"), "account_id", "left_semi")
    return rows.join(shop_owner, "shop_id")


def owner_scope(spark: SparkSession, root: str) -> DataFrame:
    """Offers of shops owned by a shop-type account (type compared exactly)."""
    t = Tables(spark, root)
    return (scope_to_owner(t.offers.select("offer_id", "shop_id"), t.shops, t.accounts)
            .select("offer_id", "shop_id", "account_id"))


OWNER_SCOPE_SQL = """
SELECT o.offer_id, o.shop_id, s.account_id
FROM offers o JOIN shops s USING (shop_id) JOIN accounts a ON a.account_id = s.account_id
WHERE a.type = 'shop'
"""


def account_contact_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each account with its contacts sorted by id; an empty list when it has none."""
    t = Tables(spark, root)
    lists = (t.contacts.groupBy("account_id")
             .agg(F.sort_array(F.collect_list(F.struct("contact_id", "type", "value")))
                  .alias("contacts")))
    empty = F.expr("cast(array() as array<struct<contact_id:bigint,type:string,value:string>>)")
    return (t.accounts.select("account_id", "email").join(lists, "account_id", "left")
            .select("account_id", "email", F.coalesce("contacts", empty).alias("contacts")))


ACCOUNT_CONTACT_LISTS_SQL = """
WITH lists AS (
  SELECT account_id, list({'contact_id': contact_id, 'type': type, 'value': value}
                          ORDER BY contact_id) AS contacts
  FROM contacts GROUP BY account_id)
SELECT a.account_id, a.email, coalesce(l.contacts, []) AS contacts
FROM accounts a LEFT JOIN lists l USING (account_id)
"""


def row_counts(spark: SparkSession, root: str, tables=MARKETPLACE_TABLES + (
        "landed_files", "request_log", "cart_events", "ads")) -> DataFrame:
    """Rows of every table (copies included), plus ads priced over 100.00.

    One aggregate per table; the counts come from Parquet metadata where
    Spark can use it, and the union is a handful of rows.
    """
    t = Tables(spark, root)
    parts = [getattr(t, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in tables]
    parts.append(t.ads.filter(F.col("price") > 100).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("ads_priced_over_100").alias("table_name"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in MARKETPLACE_TABLES
     + ("landed_files", "request_log", "cart_events", "ads")]
    + ["SELECT 'ads_priced_over_100' AS table_name, count(*) AS rows FROM ads WHERE price > 100"])
