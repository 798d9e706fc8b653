"""Phone catalog files: semicolon CSV with a header, and JSON arrays that replace the catalog.

Both are read with declared schemas.  Casting uses the ``try_`` functions,
so a bad value turns into a rejected row with its reason instead of failing
the load.  Input ids are ignored: the catalog keys rows by their slug.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions.checks import is_blank
from tradewind.plans.contacts import slugs

CSV_COLUMNS = ("id", "name", "image", "price", "release_date", "lte_exists")
RAW = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])
JSON_ROW = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                         T.StructField("image", T.StringType()), T.StructField("price", T.StringType()),
                         T.StructField("release_date", T.StringType()),
                         T.StructField("lte_exists", T.StringType())])


def typed_catalog(raw: DataFrame) -> DataFrame:
    """Cast raw text rows; ``reason`` names the first problem, null for a good row.

    Price is a decimal, the date is ``yyyy-M-d``, and the flag is true only
    when its lower-case text is ``true``.
    """
    price = F.col("price").try_cast("decimal(10,2)")
    day = F.try_to_date(F.col("release_date"), "yyyy-M-d")
    reason = (F.when(is_blank(F.col("name")), "name_required")
              .when(price.isNull(), "bad_price")
              .when(day.isNull(), "bad_date"))
    return raw.select(
        "name", "image", price.alias("price"), day.alias("release_date"),
        F.coalesce(F.lower(F.col("lte_exists")) == "true", F.lit(False)).alias("lte_exists"),
        reason.alias("reason"))


def ingest_catalog_csv(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read ';'-separated catalog CSV files with a header: accepted rows (with slugs) and rejects."""
    raw = (spark.read.schema(RAW).option("sep", ";").option("header", True)
           .option("mode", "PERMISSIVE").csv(path))
    typed = typed_catalog(raw)
    good = slugs(typed.filter(F.col("reason").isNull()).drop("reason"))
    return {"rows": good, "rejects": typed.filter(F.col("reason").isNotNull())}


def load_catalog_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write accepted rows to ``target`` and rejects to ``target``_rejects; returns all with their ``reason``."""
    found = ingest_catalog_csv(spark, path)
    found["rows"].write.parquet(target)
    found["rejects"].write.parquet(f"{target}_rejects")
    rows = spark.read.parquet(target).withColumn("reason", F.lit(None).cast("string"))
    return rows.unionByName(spark.read.parquet(f"{target}_rejects"), allowMissingColumns=True)


def refresh_catalog_json(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Replace the catalog at ``target`` with the rows of JSON array files at ``path``.

    Input ids are dropped and slugs are derived from names; the new catalog
    is written whole to ``target`` (a fresh folder), bad rows to
    ``target_rejects``.
    """
    raw = spark.read.schema(JSON_ROW).option("multiLine", True).json(path).drop("id")
    typed = typed_catalog(raw)
    slugs(typed.filter(F.col("reason").isNull()).drop("reason")).write.parquet(target)
    typed.filter(F.col("reason").isNotNull()).write.parquet(f"{target}_rejects")
    return spark.read.parquet(target)
