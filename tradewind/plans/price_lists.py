"""Supplier price-list ingestion: verdicts, dimension merges and the catalog import.

A price list names a shop, its categories and its goods.  Applying the
accepted lists in (received_at, file_id) order is expressed with set
operations instead of a loop, because each step's outcome only depends on
an ordering that aggregates can see:

* a feed's shop is the existing shop with the same (name, uploader), else
  the shop created by the *first* feed naming that pair;
* a category's name is the one from the *latest* feed listing it;
* products are only ever added, one per unseen (name, category);
* a shop's offers are the goods of the *latest* feed for that shop.

New ids continue after the largest existing id, in feed order, so a re-run
on the same files publishes the same snapshots.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.ordering import with_positions
from tradewind.session import new_run_dir
from tradewind.sources.price_lists import landed_price_lists, parse_price_lists
from tradewind.sources.tables import Tables

VERDICT_COLUMNS = ["file_id", "account_id", "name", "accepted", "error", "shop", "url",
                   "goods_count"]


def scan_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Every landed price list (one per file id) with its verdict and parsed content.

    Parsing is the costly step and later steps read the feeds several times,
    so the parsed rows are written once to the run folder and read back.
    """
    parsed = parse_price_lists(landed_price_lists(Tables(spark, root).landed_files))
    out = new_run_dir(spark, "parsed_price_lists")
    parsed.write.parquet(out)
    return spark.read.parquet(out)


def accepted_feeds(spark: SparkSession, root: str) -> DataFrame:
    return scan_feeds(spark, root).filter(F.col("accepted"))


def _feed_order() -> Column:
    return F.struct("received_at", "file_id")


def _max_id(df: DataFrame, column: str) -> DataFrame:
    """One row: the largest id (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("_max"))


def _new_ids(rows: DataFrame, order: list[Column], base: DataFrame, name: str) -> DataFrame:
    """Number ``rows`` in ``order`` and add the one-row ``base`` maximum: fresh, collision-free ids."""
    numbered = with_positions(rows, order, name="_pos").withColumn("_k", F.lit(1))
    return (numbered.join(F.broadcast(base.withColumn("_k", F.lit(1))), "_k")
            .withColumn(name, F.col("_max") + F.col("_pos")).drop("_max", "_pos", "_k"))


# ------------------------------------------------------------------ scan

def price_list_scan(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per landed price list; rejected files go to a quarantine table."""
    scanned = scan_feeds(spark, root)
    out = new_run_dir(spark, "price_list_scan")
    scanned.select(*VERDICT_COLUMNS).write.parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    verdicts.filter(~F.col("accepted")).write.parquet(f"{out}/quarantine")
    return verdicts


# -------------------------------------------------------------- categories

def merge_categories(categories: DataFrame, feeds: DataFrame) -> DataFrame:
    """Categories by id after all feeds: the latest feed's name wins; ``source`` tells the change."""
    listed = (feeds.select("file_id", "received_at", F.explode("categories").alias("c"))
              .select(F.col("c.id").alias("category_id"),
                      F.struct("received_at", "file_id", F.col("c.position"), F.col("c.name"))
                      .alias("k")))
    latest = listed.groupBy("category_id").agg(F.max("k").alias("k")).select(
        "category_id", F.col("k.name").alias("feed_name"), F.lit(True).alias("_in_feed"))
    existing = categories.select("category_id", F.col("name").alias("old_name"),
                                 F.lit(True).alias("_in_table"))
    merged = existing.join(latest, "category_id", "full_outer")
    source = (F.when(F.col("_in_table").isNull(), "new")
              .when(F.col("_in_feed").isNull(), "existing")
              .when(F.col("feed_name").eqNullSafe(F.col("old_name")), "unchanged")
              .otherwise("renamed"))
    name = F.when(F.col("_in_feed").isNotNull(), F.col("feed_name")).otherwise(F.col("old_name"))
    return merged.select("category_id", name.alias("name"), source.alias("source"))


def category_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Categories merged with those named in accepted price lists; written as the new table."""
    merged = merge_categories(Tables(spark, root).categories, accepted_feeds(spark, root))
    out = new_run_dir(spark, "category_upsert")
    merged.write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- products

def feed_goods(feeds: DataFrame) -> DataFrame:
    """One row per good of the given feeds, with the feed's ordering columns."""
    return (feeds.select("file_id", "received_at", "account_id", "shop",
                         F.explode("goods").alias("g"))
            .select("file_id", "received_at", "account_id", "shop", "g.*"))


def _same_product(goods: DataFrame, products: DataFrame, category: str) -> Column:
    return goods["name"].eqNullSafe(products["name"]) & (goods[category] == products["category_id"])


def extend_products(products: DataFrame, goods: DataFrame) -> DataFrame:
    """Products plus one new row per distinct (name, category) of ``goods`` that none has yet.

    Matching is exact, and no name equals no name.  New ids continue after the largest product id in
    (category, name) order; ``is_new`` marks the added rows.
    """
    pairs = goods.select("name", F.col("category").alias("category_id")).distinct()
    unseen = pairs.join(products, _same_product(pairs, products, "category_id"), "left_anti")
    added = _new_ids(unseen, [F.col("category_id"), F.col("name")], _max_id(products, "product_id"),
                     "product_id")
    return (products.select("product_id", "name", "category_id", "image", F.lit(False).alias("is_new"))
            .unionByName(added.select("product_id", "name", "category_id",
                                      F.lit(None).cast("string").alias("image"),
                                      F.lit(True).alias("is_new"))))


def product_dimension_extend(spark: SparkSession, root: str) -> DataFrame:
    """Products extended by the unseen (name, category) pairs of accepted price lists."""
    goods = feed_goods(accepted_feeds(spark, root))
    return extend_products(Tables(spark, root).products, goods)


# ------------------------------------------------------------------- links

def existing_links(offers: DataFrame, products: DataFrame) -> DataFrame:
    return (offers.select("product_id", "shop_id")
            .join(products.select("product_id", "category_id"), "product_id")
            .select("category_id", "shop_id").distinct())


def category_shop_links(spark: SparkSession, root: str) -> DataFrame:
    """Existing (category, shop) links plus those listed by accepted feeds of known shops."""
    t = Tables(spark, root)
    feeds = accepted_feeds(spark, root)
    shops = t.shops.select("shop_id", F.col("name").alias("shop"), "account_id")
    listed = (feeds.select("shop", "account_id", F.explode("categories").alias("c"))
              .join(shops, ["shop", "account_id"])
              .select(F.col("c.id").alias("category_id"), "shop_id"))
    return existing_links(t.offers, t.products).unionByName(listed).distinct()


# -------------------------------------------------------------- parameters

def explode_parameters(offers: DataFrame) -> DataFrame:
    """One row per (offer, parameter name); the last occurrence of a repeated name wins.

    Parameter ids number the distinct names (binary order), so equal names
    share an id and different names never do.
    """
    pairs = (offers.select("offer_id", F.posexplode("parameters").alias("pos", "p"))
             .groupBy("offer_id", F.col("p.name").alias("parameter"))
             .agg(F.max(F.struct("pos", F.col("p.value").alias("value"))).value.alias("value")))
    names = pairs.select("parameter").distinct()
    ids = with_positions(names, [F.col("parameter")], name="parameter_id")
    return pairs.join(ids, "parameter").select("offer_id", "parameter_id", "parameter", "value")


def offer_parameters_explode(spark: SparkSession, root: str) -> DataFrame:
    """Long (offer, parameter id, name, value) rows from every offer's parameter list."""
    return explode_parameters(Tables(spark, root).offers)


OFFER_PARAMETERS_EXPLODE_SQL = """
WITH e AS (SELECT offer_id, unnest(parameters) AS p, generate_subscripts(parameters, 1) AS pos
           FROM offers),
last AS (SELECT offer_id, p.name AS parameter, arg_max(p.value, pos) AS value FROM e GROUP BY 1, 2),
ids AS (SELECT parameter, row_number() OVER (ORDER BY parameter) AS parameter_id
        FROM (SELECT DISTINCT parameter FROM last))
SELECT offer_id, parameter_id, parameter, value FROM last JOIN ids USING (parameter)
"""


# ------------------------------------------------------------------ import

def import_price_lists(shops: DataFrame, categories: DataFrame, products: DataFrame,
                       offers: DataFrame, feeds: DataFrame, products_path: str | None = None) -> dict[str, DataFrame]:
    """Apply accepted feeds to a catalog; returns the new tables and the per-feed report.

    Keys of the result: ``report`` (file_id, shop_id, shop_created,
    goods_count), ``shops``, ``categories``, ``products``, ``offers``.  The
    products are already written, to ``products_path`` when given.
    """
    feeds = feeds.select("file_id", "received_at", "account_id", "shop", "url", "goods_count",
                         "categories", "goods")
    # Existing shop per (name, uploader); the smallest id if the pair repeats.
    known = (shops.groupBy(F.col("name").alias("shop"), "account_id")
             .agg(F.min("shop_id").alias("known_id")))
    matched = feeds.join(known, ["shop", "account_id"], "left")
    # Pairs without a shop: the first feed creates it.
    creators = (matched.filter(F.col("known_id").isNull())
                .groupBy("shop", "account_id")
                .agg(F.min(F.struct("received_at", "file_id", "url")).alias("first")))
    created = _new_ids(creators, [F.col("first.received_at"), F.col("first.file_id")],
                       _max_id(shops, "shop_id"), "new_id")
    # Null-safe on the uploader: a feed without one still creates (and reuses) its shop.
    made = created.select(F.col("shop").alias("_shop"), F.col("account_id").alias("_acc"),
                          "new_id", F.col("first.file_id").alias("creator_file"))
    per_feed = (matched.join(made, (F.col("shop") == F.col("_shop"))
                             & F.col("account_id").eqNullSafe(F.col("_acc")), "left")
                .drop("_shop", "_acc")
                .withColumn("shop_id", F.coalesce("known_id", "new_id"))
                .withColumn("shop_created", F.coalesce(F.col("file_id") == F.col("creator_file"),
                                                       F.lit(False))))
    report = per_feed.select("file_id", "shop_id", "shop_created", "goods_count")

    new_shops = created.select(F.col("new_id").alias("shop_id"), F.col("shop").alias("name"),
                               F.col("first.url").alias("url"), "account_id",
                               F.lit(True).alias("state"))
    all_shops = shops.select("shop_id", "name", "url", "account_id", "state").unionByName(new_shops)

    all_categories = merge_categories(categories, feeds).select("category_id", "name")
    goods = feed_goods(feeds)
    # Written once: the offers below look products up, and the caller publishes them.
    path = products_path or new_run_dir(products.sparkSession, "extended_products")
    extend_products(products, goods).drop("is_new").write.mode("overwrite").parquet(path)
    all_products = products.sparkSession.read.parquet(path)

    # Offers: the latest feed of each shop replaces that shop's offers.
    latest = (per_feed.groupBy("shop_id").agg(F.max(F.struct("received_at", "file_id")).alias("k"))
              .select("shop_id", F.col("k.file_id").alias("file_id")))
    named = goods.select("name", "category").distinct()
    product_ids = (named.join(all_products, _same_product(named, all_products, "category"))
                   .groupBy(named["name"].alias("_name"), named["category"].alias("_category"))
                   .agg(F.min("product_id").alias("product_id")))
    new_offer_rows = (goods.join(latest, "file_id")
                      .join(product_ids, F.col("name").eqNullSafe(F.col("_name"))
                            & (F.col("category") == F.col("_category")))
                      .select("received_at", "file_id", "position", "product_id", "shop_id",
                              F.col("id").alias("external_id"), "model", "quantity", "price",
                              "price_rrc", "parameters"))
    new_offers = _new_ids(new_offer_rows, [F.col("received_at"), F.col("file_id"),
                                           F.col("position")],
                          _max_id(offers, "offer_id"), "offer_id")
    offer_cols = ["offer_id", "product_id", "shop_id", "external_id", "model", "quantity", "price",
                  "price_rrc", "parameters"]
    # One id per shop with a feed goes to every task, so the offers stay where they are.
    kept = offers.join(F.broadcast(latest.select("shop_id")), "shop_id", "left_anti").select(*offer_cols)
    all_offers = kept.unionByName(new_offers.select(*offer_cols))
    return {"report": report, "shops": all_shops, "categories": all_categories,
            "products": all_products, "offers": all_offers}


def publish(spark: SparkSession, tables: dict[str, DataFrame], job: str,
            derived: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] | None = None) -> str:
    """Write every table under one new version folder; readers use only completed versions.

    ``derived`` tables are computed from the tables as written, so their
    inputs are read back instead of computed a second time.  The folder is
    marked complete (``_PUBLISHED``) only after all tables are written, so a
    failed run leaves no half-published catalog.
    """
    out = new_run_dir(spark, job)
    stored = {}
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}")
        stored[name] = spark.read.parquet(f"{out}/{name}")
    for name, make in (derived or {}).items():
        make(stored).write.parquet(f"{out}/{name}")
    spark.createDataFrame([(out,)], "version string").write.json(f"{out}/_PUBLISHED")
    return out


def price_list_import(spark: SparkSession, root: str) -> DataFrame:
    """Apply every accepted price list to the catalog and publish the new snapshots.

    Returns one row per applied feed with its shop id, whether the feed
    created the shop, and its goods count.
    """
    t = Tables(spark, root)
    result = import_price_lists(t.shops, t.categories, t.products, t.offers,
                                accepted_feeds(spark, root))
    out = publish(spark, result, "price_list_import",
                  derived={"offer_parameters": lambda stored: explode_parameters(stored["offers"])})
    return spark.read.parquet(f"{out}/report")
