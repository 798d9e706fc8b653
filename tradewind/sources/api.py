"""Landed API responses (person records and listing pages), parsed with ``from_json``.

Bodies are JSON text stored in ``landed_files``; parsing uses declared
schemas in the JVM.  A body that is not JSON parses to null and is treated
as a failed response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text properties of a person record, in their stored order.
PERSON_FIELDS = ("name", "birth_year", "eye_color", "gender", "hair_color", "homeworld", "mass",
                 "skin_color")

RECORD_BODY = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("result", T.StructType([
        T.StructField("uid", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    ])),
])

PAGE_BODY = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("total_pages", T.LongType()),
    T.StructField("previous", T.StringType()),
    T.StructField("next", T.StringType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("uid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]))),
])


def _parse(body: Column, schema: T.StructType) -> Column:
    return F.from_json(body, schema, {"mode": "PERMISSIVE"})


def landed_of_kind(landed: DataFrame, kind: str) -> DataFrame:
    """Landed rows of one kind, one per file id (repeated deliveries dropped)."""
    return landed.filter(F.col("kind") == kind).dropDuplicates(["file_id"])


def extract_records(responses: DataFrame) -> DataFrame:
    """Typed person records from successful record responses, all of them (ids may repeat).

    A response counts only with http_status 200, a JSON body, message
    exactly 'ok' and an integer text uid that fits into a bigint.  An absent property becomes '';
    a JSON null stays null.
    """
    parsed = responses.withColumn("_doc", _parse(F.col("body"), RECORD_BODY))
    uid = F.col("_doc.result.uid")
    props = F.col("_doc.result.properties")
    ok = ((F.col("http_status") == 200) & (F.col("_doc.message") == "ok")
          & uid.rlike(r"^[0-9]+$") & uid.try_cast("bigint").isNotNull())
    fields = [F.when(F.map_contains_key(props, f), F.try_element_at(props, F.lit(f)))
              .otherwise(F.lit("")).alias(f) for f in PERSON_FIELDS]
    return (parsed.filter(F.coalesce(ok, F.lit(False)))
            .select(uid.try_cast("bigint").alias("id"), *fields, "file_id", "received_at"))


def failed_records(responses: DataFrame) -> DataFrame:
    """Record responses that do not yield a record."""
    good = extract_records(responses).select("file_id")
    return responses.join(good, "file_id", "left_anti")


def listing_pages(responses: DataFrame) -> DataFrame:
    """Listing pages with their chain (``feed``), page number, status and parsed body."""
    url = F.col("name")
    return responses.select(
        "file_id", "received_at", "http_status",
        F.regexp_extract(url, r"[?&]feed=([^&]*)", 1).alias("feed"),
        F.regexp_extract(url, r"[?&]page=([0-9]+)", 1).try_cast("bigint").alias("page"),
        _parse(F.col("body"), PAGE_BODY).alias("doc"))
