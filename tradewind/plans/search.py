"""Search, filter and listing jobs: offer and ad search, pages, facets, sorted listings.

Search parameters are plain Python values; they become literal predicates,
so Catalyst pushes comparisons on stored columns into the Parquet scan.
Pages are distributed top-k sorts (``orderBy().offset().limit()``); full
listings number rows with range-partitioned positions instead of a
single-task window.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradewind.functions.text import contains_folded, like_folded
from tradewind.operators.ordering import page_slice, with_group_positions, with_positions
from tradewind.sources.tables import Tables

UTC = dt.timezone.utc


# ---------------------------------------------------------------- offer_search

def search_offers(offers: DataFrame, products: DataFrame, category_id=None, shop_id=None,
                  search: str = "", min_price=None, max_price=None) -> DataFrame:
    """Offers in stock matching every supplied filter.

    ``search`` is a literal substring (``%`` and ``_`` are ordinary
    characters) looked for in the product name or the model, ignoring case.
    A bound of 0 is still a bound.  Shop state is not consulted.
    """
    rows = offers.filter(F.col("quantity") > 0)
    if shop_id is not None:
        rows = rows.filter(F.col("shop_id") == shop_id)
    if min_price is not None:
        rows = rows.filter(F.col("price") >= min_price)
    if max_price is not None:
        rows = rows.filter(F.col("price") <= max_price)
    prods = products.select("product_id", F.col("name").alias("product_name"), "category_id")
    if category_id is not None:
        prods = prods.filter(F.col("category_id") == category_id)
    rows = rows.join(prods, "product_id")
    if search:
        rows = rows.filter(contains_folded(F.col("product_name"), search)
                           | contains_folded(F.col("model"), search))
    return rows.select("offer_id", "product_id", "shop_id", "product_name", "model", "price",
                       "quantity")


def offer_search(spark: SparkSession, root: str, category_id=107, shop_id=None, search="pro",
                 min_price=1000, max_price=50000) -> DataFrame:
    """Offers in stock of one category, priced 1000..50000, whose name or model mentions 'pro'."""
    t = Tables(spark, root)
    return search_offers(t.offers, t.products, category_id, shop_id, search, min_price, max_price)


OFFER_SEARCH_SQL = """
SELECT o.offer_id, o.product_id, o.shop_id, p.name AS product_name, o.model, o.price, o.quantity
FROM offers o JOIN products p USING (product_id)
WHERE o.quantity > 0 AND p.category_id = 107 AND o.price BETWEEN 1000 AND 50000
  AND (contains(lower(p.name), 'pro') OR contains(lower(o.model), 'pro'))
"""


# ------------------------------------------------------------------- ad_search

def search_ads(ads: DataFrame, title: str = "", description: str = "", author: str = "",
               min_price=None, max_price=None, created_after=None,
               created_before=None) -> DataFrame:
    """Ads matching all supplied filters.

    Text filters are case-insensitive LIKE '%text%' where ``%`` and ``_`` in
    the text stay wildcards; empty text is skipped.  Price and time bounds
    are inclusive; a null price fails a price bound.
    """
    rows = ads
    for column, text in (("title", title), ("description", description), ("author", author)):
        if text:
            rows = rows.filter(like_folded(F.col(column), f"%{text}%"))
    if min_price is not None:
        rows = rows.filter(F.col("price") >= min_price)
    if max_price is not None:
        rows = rows.filter(F.col("price") <= max_price)
    if created_after is not None:
        rows = rows.filter(F.col("created_at") >= F.lit(created_after))
    if created_before is not None:
        rows = rows.filter(F.col("created_at") <= F.lit(created_before))
    return rows


def ad_search(spark: SparkSession, root: str, title="a_b", description="", author="",
              min_price=0, max_price=5000,
              created_after=dt.datetime(2024, 6, 1, tzinfo=UTC),
              created_before=dt.datetime(2025, 6, 1, tzinfo=UTC)) -> DataFrame:
    """Ads whose title matches 'a_b' (``_`` a wildcard), priced 0..5000, created in a year window."""
    return (search_ads(Tables(spark, root).ads, title, description, author, min_price, max_price,
                       created_after, created_before)
            .select("ad_id", "title", "price", "author", "created_at"))


AD_SEARCH_SQL = """
SELECT ad_id, title, price, author, created_at FROM ads
WHERE lower(title) LIKE lower('%a_b%') ESCAPE '\\' AND price >= 0 AND price <= 5000
  AND created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
  AND created_at <= TIMESTAMPTZ '2025-06-01 00:00:00+00'
"""


# -------------------------------------------------------------- pages of ads

def _newest_first() -> list[Column]:
    return [F.col("created_at").desc(), F.col("ad_id").desc()]


def _page(rows: DataFrame, skip: int, limit: int) -> tuple[DataFrame, int]:
    """Rows skip+1..skip+limit newest first with their position, and the number of all rows."""
    near, before, total = page_slice(rows, ["created_at", "ad_id"], skip, limit)
    position = F.row_number().over(Window.orderBy(*_newest_first())) + skip
    return near.orderBy(*_newest_first()).offset(before).limit(limit).withColumn("position", position.cast("bigint")), total


def slice_with_total(rows: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    """Rows skip+1..skip+limit newest first, each with its position and the total before slicing.

    An empty slice gives one row with null columns that still carries the
    total.
    """
    if skip < 0:
        raise ValueError("skip must be >= 0")
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be within 1..1000")
    page, total = _page(rows, skip, limit)
    return rows.sparkSession.range(1).select(F.lit(total).cast("bigint").alias("total")).join(page, F.lit(True), "left")


def ad_page_with_total(spark: SparkSession, root: str, skip: int = 100, limit: int = 50) -> DataFrame:
    """Ads 101..150 newest first, with the number of all ads."""
    return (slice_with_total(Tables(spark, root).ads, skip, limit)
            .select("ad_id", "title", "created_at", "position", "total"))


AD_PAGE_WITH_TOTAL_SQL = """
WITH ranked AS (
  SELECT ad_id, title, created_at,
         row_number() OVER (ORDER BY created_at DESC, ad_id DESC) AS position FROM ads),
page AS (SELECT * FROM ranked WHERE position BETWEEN 101 AND 150),
total AS (SELECT count(*) AS total FROM ads)
SELECT p.ad_id, p.title, p.created_at, p.position, t.total FROM total t LEFT JOIN page p ON true
"""


def paginate(rows: DataFrame, page: int = 1, per_page: int = 20) -> DataFrame:
    """One page newest first; a page below 1 becomes 1 and a size outside 1..100 becomes 20."""
    page = max(page, 1)
    if not 1 <= per_page <= 100:
        per_page = 20
    sliced, total = _page(rows, (page - 1) * per_page, per_page)
    return sliced.select("*", *[F.lit(value).cast("bigint").alias(name) for name, value in {
        "total": total, "pages": -(-total // per_page), "page": page, "per_page": per_page}.items()])


def ad_paginate(spark: SparkSession, root: str, page: int = 3, per_page: int = 20) -> DataFrame:
    """Page 3 of 20 ads, newest first, with the total and page count."""
    return (paginate(Tables(spark, root).ads, page, per_page)
            .select("ad_id", "position", "page", "per_page", "total", "pages"))


AD_PAGINATE_SQL = """
WITH ranked AS (
  SELECT ad_id, row_number() OVER (ORDER BY created_at DESC, ad_id DESC) AS position FROM ads)
SELECT ad_id, position, CAST(3 AS BIGINT) AS page, CAST(20 AS BIGINT) AS per_page,
       (SELECT count(*) FROM ads) AS total,
       CAST(ceil((SELECT count(*) FROM ads) / 20.0) AS BIGINT) AS pages
FROM ranked WHERE position BETWEEN 41 AND 60
"""


# ---------------------------------------------------------------- admin_search

def split_terms(query: str) -> list[str]:
    """Search terms: white-space separated, a double-quoted phrase is one term."""
    terms = []
    for quoted, bare in re.findall(r'"([^"]*)"|(\S+)', query):
        term = quoted if quoted or not bare else bare
        if term.strip():
            terms.append(term)
    return terms


def search_fields(rows: DataFrame, query: str, fields: list[str]) -> DataFrame:
    """Rows where every term occurs, ignoring case, in at least one of ``fields``."""
    for term in split_terms(query):
        any_field = F.lit(False)
        for field in fields:
            any_field = any_field | F.coalesce(contains_folded(F.col(field), term), F.lit(False))
        rows = rows.filter(any_field)
    return rows


def admin_search(spark: SparkSession, root: str, query: str = '"pro max" orvo') -> DataFrame:
    """Products whose name or category name contain the phrase 'pro max' and the word 'orvo'."""
    t = Tables(spark, root)
    rows = (t.products.select("product_id", "name", "category_id")
            .join(t.categories.select("category_id", F.col("name").alias("category_name")),
                  "category_id", "left"))
    return search_fields(rows, query, ["name", "category_name"]).select(
        "product_id", "name", "category_name")


ADMIN_SEARCH_SQL = """
SELECT p.product_id, p.name, c.name AS category_name
FROM products p LEFT JOIN categories c USING (category_id)
WHERE (contains(lower(p.name), 'pro max') OR coalesce(contains(lower(c.name), 'pro max'), false))
  AND (contains(lower(p.name), 'orvo') OR coalesce(contains(lower(c.name), 'orvo'), false))
"""


# --------------------------------------------------------- order_facet_filter

def period_bounds(period: str, as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC bounds of a named period relative to ``as_of``."""
    day = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=UTC)
    if period == "today":
        return day, day + dt.timedelta(days=1)
    if period == "past_7_days":
        return day - dt.timedelta(days=7), day + dt.timedelta(days=1)
    if period == "this_month":
        start = day.replace(day=1)
        nxt = start.replace(year=start.year + (start.month == 12), month=start.month % 12 + 1)
        return start, nxt
    if period == "this_year":
        start = day.replace(month=1, day=1)
        return start, start.replace(year=start.year + 1)
    raise ValueError(f"unknown period {period!r}")


def filter_facets(rows: DataFrame, equals: dict, date_col: str | None = None,
                  period: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Equality facets plus an optional half-open period on ``date_col``."""
    for column, value in equals.items():
        rows = rows.filter(F.col(column) == value)
    if period:
        lo, hi = period_bounds(period, as_of)
        rows = rows.filter((F.col(date_col) >= F.lit(lo)) & (F.col(date_col) < F.lit(hi)))
    return rows


def order_facet_filter(spark: SparkSession, root: str, status: str = "delivered",
                       period: str = "past_7_days", as_of: dt.date = dt.date(2025, 6, 15)) -> DataFrame:
    """Delivered orders created in the seven days up to and including 15 June 2025."""
    return filter_facets(Tables(spark, root).purchases, {"status": status}, "dt", period, as_of) \
        .select("purchase_id", "account_id", "dt", "status")


ORDER_FACET_FILTER_SQL = """
SELECT purchase_id, account_id, dt, status FROM purchases
WHERE status = 'delivered' AND dt >= TIMESTAMPTZ '2025-06-08 00:00:00+00'
  AND dt < TIMESTAMPTZ '2025-06-16 00:00:00+00'
"""


# ------------------------------------------------------------ catalog_listing

def catalog_listing(spark: SparkSession, root: str, sort: str = "min_price") -> DataFrame:
    """Products with their cheapest offer price, numbered in the requested order.

    ``name``: name ascending (binary); ``min_price``: cheapest first;
    ``max_price``: dearest first; any other value: product id order.  Ties
    go to the smaller product id.
    """
    t = Tables(spark, root)
    priced = (t.offers.groupBy("product_id").agg(F.min("price").alias("price"))
              .join(t.products.select("product_id", "name"), "product_id")
              .select("product_id", "name", "price"))
    order = {"name": [F.col("name")], "min_price": [F.col("price")],
             "max_price": [F.col("price").desc()]}.get(sort, [])
    return with_positions(priced, order + [F.col("product_id")])


CATALOG_LISTING_SQL = """
SELECT p.product_id, p.name, min(o.price) AS price,
       row_number() OVER (ORDER BY min(o.price), p.product_id) AS position
FROM products p JOIN offers o USING (product_id) GROUP BY p.product_id, p.name
"""


# ------------------------------------------------------------- default_listing

def default_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every account, shop, category, product and purchase with its place in its default order.

    All five tables are numbered in one range-partitioned pass: each
    entity's sort column is null for the other entities, so it orders only
    its own rows.
    """
    t = Tables(spark, root)
    null_s, null_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp")

    def rows(df, entity, id_col, asc=null_s, desc=null_s, newest=null_t):
        return df.select(F.lit(entity).alias("entity"), F.col(id_col).alias("id"),
                         asc.alias("_asc"), desc.alias("_desc"), newest.alias("_newest"))

    union = (rows(t.accounts, "accounts", "account_id", asc=F.col("email"))
             .unionByName(rows(t.shops, "shops", "shop_id", desc=F.col("name")))
             .unionByName(rows(t.categories, "categories", "category_id", desc=F.col("name")))
             .unionByName(rows(t.products, "products", "product_id", desc=F.col("name")))
             .unionByName(rows(t.purchases, "purchases", "purchase_id", newest=F.col("dt"))))
    order = [F.col("_asc"), F.col("_desc").desc(), F.col("_newest").desc(), F.col("id")]
    return with_group_positions(union, ["entity"], order).select("entity", "id", "position")


DEFAULT_LISTING_SQL = """
SELECT 'accounts' AS entity, account_id AS id,
       row_number() OVER (ORDER BY email, account_id) AS position FROM accounts
UNION ALL SELECT 'shops', shop_id, row_number() OVER (ORDER BY name DESC, shop_id) FROM shops
UNION ALL SELECT 'categories', category_id, row_number() OVER (ORDER BY name DESC, category_id)
          FROM categories
UNION ALL SELECT 'products', product_id, row_number() OVER (ORDER BY name DESC, product_id)
          FROM products
UNION ALL SELECT 'purchases', purchase_id, row_number() OVER (ORDER BY dt DESC, purchase_id)
          FROM purchases
"""
