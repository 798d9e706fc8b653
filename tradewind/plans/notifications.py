"""Outbound messages: order confirmations and sign-up confirmations, kept in an outbox folder.

Messages are built from whole tables with column expressions; every message
carries its own event id and the outbox is only ever appended to, so no
message overwrites another.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.operators.pricing import price_lines
from tradewind.session import checkpoint_root, new_run_dir
from tradewind.sources.tables import Tables

ORDER_SUBJECT = "Подтверждение заказа №"
SIGNUP_SUBJECT = "Подтверждение регистрации"

# One JSON object per message; order and sign-up messages share this schema.
OUTBOX_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_total", T.LongType()),
    T.StructField("token", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("message", T.StringType()),
])


def order_messages(purchases: DataFrame, lines: DataFrame, offers: DataFrame,
                   products: DataFrame, accounts: DataFrame) -> DataFrame:
    """One confirmation message per purchase with status 'new'.

    The body lists '- NAME xQ: AMOUNT руб.' per line in line order, leaving
    out lines whose (product, shop) has no offer; total sums the listed
    amounts.
    """
    orders = purchases.filter(F.col("status") == "new").select("purchase_id", "account_id", "dt")
    listed = (price_lines(lines.join(orders.select("purchase_id"), "purchase_id", "left_semi"), offers)
              .filter(F.col("offer_found"))
              .join(products.select("product_id", F.col("name").alias("_name")), "product_id", "left")
              .select("purchase_id", "line_id", "line_total",
                      F.format_string("- %s x%d: %d руб.", F.coalesce("_name", F.lit("")),
                                      F.col("quantity"), F.col("line_total")).alias("text")))
    per_order = (listed.groupBy("purchase_id")
                 .agg(F.sum("line_total").alias("total"), F.count(F.lit(1)).alias("line_count"),
                      F.sort_array(F.collect_list(F.struct("line_id", "text"))).alias("_items")))
    zero = F.lit(0).cast("bigint")
    total = F.coalesce("total", zero)
    items = F.coalesce(F.array_join(F.transform("_items", lambda x: x["text"]), "\n"), F.lit(""))
    body = F.concat_ws("\n",
                       F.format_string("Магазины получили заказ %d и начали его собирать.", F.col("purchase_id")),
                       F.concat(F.lit("Заказано: "), F.date_format("dt", "dd.MM.yyyy HH:mm")),
                       F.lit("Вы заказали:"), items,
                       F.format_string("К оплате: %d руб.", total))
    return (orders.join(per_order, "purchase_id", "left")
            .join(accounts.select("account_id", "email"), "account_id", "left")
            .select("purchase_id", F.col("email").alias("recipient"),
                    F.concat(F.lit(ORDER_SUBJECT), F.col("purchase_id").cast("string")).alias("subject"),
                    total.alias("total"), F.coalesce("line_count", zero).alias("line_count"),
                    body.alias("body")))


def order_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Confirmation messages of all new orders, also appended to the shared outbox folder."""
    t = Tables(spark, root)
    messages = order_messages(t.purchases, t.purchase_lines, t.offers, t.products, t.accounts)
    out = new_run_dir(spark, "order_notifications")
    messages.write.parquet(out)
    stored = spark.read.parquet(out)
    write_outbox(as_outbox(stored), f"{checkpoint_root(spark)}/outbox")
    return stored


ORDER_NOTIFICATIONS_SQL = f"""
WITH fo AS (SELECT product_id, shop_id, arg_min(price, offer_id) AS price FROM offers GROUP BY 1, 2),
o AS (SELECT purchase_id, account_id, dt FROM purchases WHERE status = 'new'),
l AS (SELECT l.purchase_id, l.line_id, fo.price * l.quantity AS amount,
             '- ' || coalesce(p.name, '') || ' x' || l.quantity || ': ' || (fo.price * l.quantity)
             || ' руб.' AS text
      FROM purchase_lines l JOIN fo USING (product_id, shop_id)
      LEFT JOIN products p ON p.product_id = l.product_id
      WHERE l.purchase_id IN (SELECT purchase_id FROM o)),
agg AS (SELECT purchase_id, CAST(sum(amount) AS BIGINT) AS total, count(*) AS line_count,
               string_agg(text, chr(10) ORDER BY line_id) AS items FROM l GROUP BY 1)
SELECT o.purchase_id, a.email AS recipient, '{ORDER_SUBJECT}' || o.purchase_id AS subject,
       coalesce(agg.total, 0) AS total, coalesce(agg.line_count, 0) AS line_count,
       'Магазины получили заказ ' || o.purchase_id || ' и начали его собирать.' || chr(10)
       || 'Заказано: ' || strftime(o.dt AT TIME ZONE 'UTC', '%d.%m.%Y %H:%M') || chr(10)
       || 'Вы заказали:' || chr(10) || coalesce(agg.items, '') || chr(10)
       || 'К оплате: ' || coalesce(agg.total, 0) || ' руб.' AS body
FROM o LEFT JOIN agg USING (purchase_id) LEFT JOIN accounts a ON a.account_id = o.account_id
"""


def signup_messages(requests: DataFrame) -> DataFrame:
    """A confirmation message per sign-up request that gave an email.

    The token is derived from the request id, so replaying a request gives
    the same token.
    """
    signups = requests.filter((F.col("scope") == "signup") & F.col("email").isNotNull())
    token = F.substring(F.sha2(F.concat(F.lit("signup:"), F.col("request_id").cast("string")), 256), 1, 32)
    return signups.select(
        F.concat(F.lit("signup:"), F.col("request_id").cast("string")).alias("key"),
        F.lit("confirm_email").alias("type"), F.col("email").alias("to"),
        F.lit(SIGNUP_SUBJECT).alias("subject"), F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("bigint").alias("order_total"), token.alias("token"),
        F.col("ts").alias("timestamp"),
        F.concat(F.lit("Ваш код: "), token, F.lit(
            ". Введите его в магазине, чтобы открыть счёт. Письмо пришло по ошибке? Просто удалите его.")).alias("message"))


def as_outbox(order_rows: DataFrame, key: F.Column | None = None) -> DataFrame:
    """Order messages in the outbox shape; ``key`` makes the event id (default: the order)."""
    if key is None:
        key = F.concat(F.lit("order:"), F.col("purchase_id").cast("string"))
    return order_rows.select(
        key.alias("key"),
        F.lit("order_confirmation").alias("type"), F.col("recipient").alias("to"), "subject",
        F.col("purchase_id").alias("order_id"), F.col("total").alias("order_total"),
        F.lit(None).cast("string").alias("token"), F.current_timestamp().alias("timestamp"),
        F.col("body").alias("message"))


def write_outbox_batch(messages: DataFrame, path: str, batch: int) -> None:
    """Write the messages of one numbered batch as JSON lines, with their keys as event ids.

    Writing a batch again replaces what the earlier try wrote, so each event
    has one message.
    """
    (messages.withColumn("event_id", F.col("key")).select(*OUTBOX_SCHEMA.fieldNames())
     .write.mode("overwrite").json(f"{path}/batch-{batch}"))


def write_outbox(messages: DataFrame, path: str) -> str:
    """Append messages as JSON lines; each gets an event id unique to this write.

    Returns the batch id.  Earlier files are never touched.
    """
    batch = uuid.uuid4().hex
    (messages.withColumn("event_id", F.concat(F.lit(batch + ":"), F.col("key"))).drop("key")
     .select(*[f.name for f in OUTBOX_SCHEMA.fields])
     .write.mode("append").json(path))
    return batch


def scan_outbox(spark: SparkSession, path: str) -> DataFrame:
    """Every message in the outbox folder with the file it came from; no folder gives no rows."""
    try:
        messages = (spark.read.schema(OUTBOX_SCHEMA).option("pathGlobFilter", "*.json")
                    .option("recursiveFileLookup", True).json(path))
    except AnalysisException:  # the folder does not exist yet
        empty = T.StructType(OUTBOX_SCHEMA.fields + [T.StructField("file", T.StringType())])
        return spark.createDataFrame([], empty)
    return messages.withColumn("file", F.col("_metadata.file_path"))


def outbox_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write order and sign-up messages to a fresh outbox, then read and count them by type."""
    t = Tables(spark, root)
    outbox = f"{new_run_dir(spark, 'outbox')}/messages"
    orders = order_messages(t.purchases, t.purchase_lines, t.offers, t.products, t.accounts)
    write_outbox(as_outbox(orders), outbox)
    write_outbox(signup_messages(t.distinct("request_log")), outbox)
    return (scan_outbox(spark, outbox).groupBy("type")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("file").alias("files"),
                 F.count_distinct("event_id").alias("event_ids")))
