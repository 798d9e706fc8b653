"""Rows that stand for the same thing: doubled products, linked accounts, and names that must be unique."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.contacts import standard_phone
from tradewind.operators.components import connected_components
from tradewind.operators.lookup import join_unique
from tradewind.plans.changes import onboard_users
from tradewind.plans.contacts import slugs
from tradewind.session import new_run_dir
from tradewind.sources.tables import Tables

# ----------------------------------------------------------------- catalog_slug_load

MAX_NAME = 100  # characters that the catalog's name column holds


def catalog_slug_load(spark: SparkSession, root: str, max_name: int = MAX_NAME) -> DataFrame:
    """Load products in id order into a catalog of unique slugs; the outcome of every row.

    Of the rows whose name fits, the first of each slug loads and the others
    name it as holder; rows with a longer name claim nothing.  Loaded rows are
    written as ``catalog``, the others with their outcome as ``quarantine``.
    """
    out = new_run_dir(spark, "catalog_slug_load")
    slugs(Tables(spark, root).products).withColumn("_fits", F.length("name") <= max_name).write.parquet(f"{out}/named")
    named = spark.read.parquet(f"{out}/named")
    holders = named.filter("_fits").groupBy("slug").agg(F.min("product_id").alias("holder_id"))
    outcome = (F.when(~F.col("_fits"), "name_too_long").when(F.col("holder_id") != F.col("product_id"), "slug_taken")
               .otherwise("loaded"))
    (join_unique(named, holders, ["slug"], "left").withColumn("outcome", outcome)
     .withColumn("holder_id", F.when(F.col("outcome") == "slug_taken", F.col("holder_id"))).drop("_fits")
     .write.parquet(f"{out}/outcomes"))
    rows = spark.read.parquet(f"{out}/outcomes")
    rows.filter("outcome = 'loaded'").drop("outcome", "holder_id").write.parquet(f"{out}/catalog")
    rows.filter("outcome <> 'loaded'").write.parquet(f"{out}/quarantine")
    return rows.select("product_id", "slug", "outcome", "holder_id")


# --------------------------------------------------------------------- product_merge

def replacements(products: DataFrame) -> DataFrame:
    """(product_id, kept_id) of every product that has the name and category of one with a smaller id."""
    first = products.groupBy("name", "category_id").agg(F.min("product_id").alias("kept_id"))
    return (join_unique(products.select("product_id", "name", "category_id"), first, ["name", "category_id"])
            .filter("product_id <> kept_id").select("product_id", "kept_id"))


def product_merge(spark: SparkSession, root: str) -> DataFrame:
    """Keep one product of each name and category and join the offers and order lines that become equal.

    Writes the kept ``products``, the ``offers`` and ``purchase_lines`` with
    their new product ids, and ``replacements``; returns the new lines, each
    with the number of old ones that it stands for.
    """
    t, out = Tables(spark, root), new_run_dir(spark, "product_merge")
    replacements(t.products).write.parquet(f"{out}/replacements")
    replaced = spark.read.parquet(f"{out}/replacements")
    t.products.join(replaced, "product_id", "left_anti").write.parquet(f"{out}/products")

    def renamed(rows: DataFrame) -> DataFrame:
        return (join_unique(rows, replaced, ["product_id"], "left")
                .withColumn("product_id", F.coalesce("kept_id", "product_id")).drop("kept_id"))

    offers = renamed(t.offers)
    (offers.groupBy("product_id", "shop_id", "external_id")
     .agg(F.min(F.struct("offer_id", *[c for c in offers.columns if c not in ("offer_id", "product_id", "shop_id", "external_id")]))
          .alias("first"))
     .select("product_id", "shop_id", "external_id", "first.*").select(*t.offers.columns).write.parquet(f"{out}/offers"))
    (renamed(t.purchase_lines).groupBy("purchase_id", "product_id", "shop_id")
     .agg(F.min("line_id").alias("line_id"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("joined"))
     .select("line_id", "purchase_id", "product_id", "shop_id", "quantity", "joined").write.parquet(f"{out}/purchase_lines"))
    return spark.read.parquet(f"{out}/purchase_lines")


PRODUCT_MERGE_SQL = """
WITH kept AS (SELECT product_id, min(product_id) OVER (PARTITION BY name, category_id) AS kept_id FROM products)
SELECT min(line_id) AS line_id, purchase_id, coalesce(kept_id, l.product_id) AS product_id, shop_id,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS joined
FROM purchase_lines l LEFT JOIN kept USING (product_id)
GROUP BY purchase_id, coalesce(kept_id, l.product_id), shop_id
"""


# ------------------------------------------------------------------- linked_accounts

def account_links(accounts: DataFrame, contacts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Links (a, b) between accounts that share a mailbox or phone, or whose orders go to the other's contact.

    Accounts of one mailbox or phone are all linked to the first of them.
    """
    spark = accounts.sparkSession
    folder = new_run_dir(spark, "account_links")
    mailboxes = (onboard_users(accounts.select("account_id", "email"))
                 .filter(~F.col("outcome").isin("blank", "bad_email"))
                 .select("account_id", F.lit("email").alias("kind"), F.col("email").alias("value")))
    phones = (contacts.filter("type = 'phone'").join(accounts, "account_id", "left_semi")
              .select("account_id", F.lit("phone").alias("kind"), standard_phone(F.col("value")).alias("value"))
              .filter("value <> ''"))
    mailboxes.unionByName(phones).distinct().write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    first = shared.groupBy("kind", "value").agg(F.min("account_id").alias("first"))
    same = join_unique(shared, first, ["kind", "value"]).select(F.col("account_id").alias("a"), F.col("first").alias("b"))
    owners = contacts.join(accounts, "account_id", "left_semi").select("contact_id", F.col("account_id").alias("b"))
    delivered = (purchases.join(accounts, "account_id", "left_semi").filter("contact_id IS NOT NULL")
                 .select("contact_id", F.col("account_id").alias("a")).distinct().join(owners, "contact_id").select("a", "b"))
    return same.union(delivered).filter("a <> b")


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every account with its group: all accounts that any number of links lead to."""
    t, out = Tables(spark, root), new_run_dir(spark, "linked_accounts")
    roots = connected_components(account_links(t.accounts, t.contacts, t.purchases))
    (t.accounts.select("account_id").join(roots.withColumnRenamed("node", "account_id"), "account_id", "left")
     .select("account_id", F.coalesce("root", "account_id").alias("group_id")).write.parquet(out))
    grouped = spark.read.parquet(out)
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return join_unique(grouped, sizes, ["group_id"]).select("account_id", "group_id", "group_size")
