"""Outbox messages from the request stream, reading orders at processing time.

Sign-up requests that give an email become sign-up confirmation messages.
A request to the order endpoint by an account is an order-confirmation
event: it becomes a message about that account's newest order with status
'new' as the purchases table stands when the batch runs (a stream-static
join), and only those orders are priced and written out.  An account
without such an order is counted as a failure.  Messages carry the id of
their event, and a batch that runs again replaces its own part of the
outbox, so every event has one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.plans.notifications import as_outbox, order_messages, signup_messages, write_outbox_batch
from tradewind.sources.tables import SCHEMAS, Tables
from tradewind.streaming.engine import EpochStore, file_stream, run_available_now

ORDER_PATH = "/api/v1/order/"
COUNTS = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("signups", T.LongType()),
                       T.StructField("orders", T.LongType()), T.StructField("failed", T.LongType())])


class NotificationStream:
    def __init__(self, spark: SparkSession, work_dir: str, tables_dir: str, outbox: str):
        self.spark, self.tables_dir, self.outbox = spark, tables_dir, outbox
        self.store = EpochStore(spark, f"{work_dir}/tables")
        self.checkpoint = f"{work_dir}/checkpoint"

    def handle(self, batch: DataFrame, epoch: int) -> None:
        t = Tables(self.spark, self.tables_dir)
        signups = signup_messages(batch)
        events = (batch.filter((F.col("path") == ORDER_PATH) & F.col("account_id").isNotNull())
                  .select("request_id", "account_id"))
        newest = (t.purchases.filter(F.col("status") == "new").groupBy("account_id")
                  .agg(F.max(F.struct("dt", "purchase_id")).purchase_id.alias("purchase_id")))
        self.store.write("matched", epoch, events.join(newest, "account_id", "left"))
        matched = self.spark.read.parquet(self.store.path("matched", epoch))
        wanted = matched.filter(F.col("purchase_id").isNotNull()).select("request_id", "purchase_id")
        orders, lines = (table.join(wanted, "purchase_id", "left_semi") for table in (t.purchases, t.purchase_lines))
        messages = order_messages(orders, lines, t.offers, t.products, t.accounts).join(wanted, "purchase_id")
        orders = as_outbox(messages, F.concat(F.lit("order-event:"), F.col("request_id").cast("string")))
        self.store.write("signups", epoch, signups)
        self.store.write("orders", epoch, orders)
        stored_signups = self.spark.read.parquet(self.store.path("signups", epoch))
        stored_orders = self.spark.read.parquet(self.store.path("orders", epoch))
        write_outbox_batch(stored_signups.unionByName(stored_orders), self.outbox, epoch)
        failed = matched.filter(F.col("purchase_id").isNull()).count()
        self.store.write("counts", epoch, self.spark.createDataFrame(
            [(epoch, stored_signups.count(), stored_orders.count(), failed)], COUNTS))
        self.store.commit(epoch)

    def run(self, folder: str) -> DataFrame:
        requests = (file_stream(self.spark, folder, SCHEMAS["request_log"])
                    .withWatermark("received_at", "1 hour").dropDuplicatesWithinWatermark(["request_id"]))
        run_available_now(requests, self.handle, self.checkpoint)
        return self.store.read_all("counts", COUNTS)


def notification_stream(spark: SparkSession, landing: str, work_dir: str, tables_dir: str,
                        outbox: str) -> DataFrame:
    """Counts per batch of sign-up and order messages written to ``outbox``, and failures."""
    return NotificationStream(spark, work_dir, tables_dir, outbox).run(landing)
