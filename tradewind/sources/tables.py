"""Declared schemas of the marketplace tables and their readers.

Tables are stored as Parquet, one folder or file per table under a root
path: ``{root}/{name}.parquet``.  Schemas are declared, never inferred, so a
job fails fast on a column that changed type.  Tables whose rows may arrive
twice (landed files, request and cart-event logs) have a reader that keeps
one copy per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradewind.session import ensure_utc

_L, _S, _B, _TS = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PARAMETER_LIST = T.ArrayType(_schema(("name", _S), ("value", _S)))

SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("category_id", _L), ("name", _S)),
    "accounts": _schema(("account_id", _L), ("email", _S), ("username", _S), ("first_name", _S),
                        ("last_name", _S), ("company", _S), ("position", _S), ("type", _S),
                        ("is_active", _B), ("date_joined", _TS)),
    "shops": _schema(("shop_id", _L), ("name", _S), ("url", _S), ("account_id", _L), ("state", _B)),
    "products": _schema(("product_id", _L), ("name", _S), ("category_id", _L), ("image", _S)),
    "offers": _schema(("offer_id", _L), ("product_id", _L), ("shop_id", _L), ("external_id", _L),
                      ("model", _S), ("quantity", _L), ("price", _L), ("price_rrc", _L),
                      ("parameters", PARAMETER_LIST)),
    "contacts": _schema(("contact_id", _L), ("account_id", _L), ("type", _S), ("value", _S),
                        ("city", _S), ("street", _S), ("house", _S), ("building", _S),
                        ("apartment", _S)),
    "purchases": _schema(("purchase_id", _L), ("account_id", _L), ("dt", _TS), ("status", _S),
                         ("contact_id", _L)),
    "purchase_lines": _schema(("line_id", _L), ("purchase_id", _L), ("product_id", _L),
                              ("shop_id", _L), ("quantity", _L)),
    "landed_files": _schema(("file_id", _L), ("kind", _S), ("account_id", _L), ("name", _S),
                            ("received_at", _TS), ("http_status", T.IntegerType()), ("body", _S)),
    "request_log": _schema(("request_id", _L), ("ts", _TS), ("received_at", _TS), ("scope", _S),
                           ("account_id", _L), ("ip", _S), ("email", _S), ("path", _S)),
    "cart_events": _schema(("event_id", _L), ("cart_id", _L), ("ts", _TS), ("received_at", _TS),
                           ("op", _S), ("item_id", _L), ("quantity", _L),
                           ("price", T.DecimalType(10, 2))),
    "ads": _schema(("ad_id", _L), ("title", _S), ("description", _S), ("price", T.DecimalType(10, 2)),
                   ("author", _S), ("owner_id", _L), ("created_at", _TS)),
    "tags": _schema(("tag_id", _L), ("name", _S)),
    "articles": _schema(("article_id", _L), ("title", _S), ("text", _S), ("published_at", _TS)),
    "article_tags": _schema(("link_id", _L), ("article_id", _L), ("tag_id", _L), ("is_main", _B), ("deleted", _B)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
}

# Tables whose rows can be delivered twice; rows equal in this key are copies.
COPY_KEYS = {"landed_files": "file_id", "request_log": "request_id", "cart_events": "event_id"}

MARKETPLACE_TABLES = ("accounts", "shops", "categories", "products", "offers", "contacts",
                      "purchases", "purchase_lines")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (all rows, copies included)."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_distinct(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table that may hold repeated deliveries, keeping one copy per key."""
    return read_table(spark, root, name).dropDuplicates([COPY_KEYS[name]])


class Tables:
    """Lazy accessor: ``Tables(spark, root).offers`` reads ``offers``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def distinct(self, name: str) -> DataFrame:
        return read_distinct(self.spark, self.root, name)
