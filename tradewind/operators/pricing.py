"""Offer choice and order-line pricing.

Order lines carry no price: a line is priced at the *current* price of the
offer for its (product, shop).  Because (product, shop) may repeat among
offers, one offer is chosen per pair: the one with the lowest offer id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_offer(offers: DataFrame) -> DataFrame:
    """One row per (product_id, shop_id): the offer with the smallest offer_id.

    A single hash aggregate with a partial (map-side) phase: the struct's
    first field is the offer id, so ``min`` of the struct picks the lowest
    id together with its price, model and stock.  Output columns:
    product_id, shop_id, offer_id, price, model, quantity, offer_count.
    """
    chosen = F.min(F.struct("offer_id", "price", "model", "quantity")).alias("o")
    return (offers.groupBy("product_id", "shop_id")
            .agg(chosen, F.count(F.lit(1)).alias("offer_count"))
            .select("product_id", "shop_id", "o.offer_id", "o.price", "o.model", "o.quantity",
                    "offer_count"))


def price_lines(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Every order line with unit_price, line_total, offer_found and the offer's model/stock.

    A line whose (product, shop) has no offer costs 0 and has
    ``offer_found = false``; repeated lines stay separate rows.  The join is
    a left equi-join on (product_id, shop_id); neither side is forced to
    broadcast because both grow with the data (AQE converts it at run time
    when the offer side turns out small).
    """
    chosen = (first_offer(offers)
              .select("product_id", "shop_id", "offer_id",
                      F.col("price").alias("_price"), F.col("model").alias("_model"),
                      F.col("quantity").alias("_stock")))
    unit = F.coalesce(F.col("_price"), F.lit(0).cast("bigint"))
    return (lines.join(chosen, ["product_id", "shop_id"], "left")
            .select(*[F.col(c) for c in lines.columns],
                    unit.alias("unit_price"),
                    (unit * F.col("quantity")).alias("line_total"),
                    F.col("offer_id").isNotNull().alias("offer_found"),
                    F.col("offer_id"),
                    F.col("_model").alias("offer_model"),
                    F.col("_stock").alias("offer_stock")))
