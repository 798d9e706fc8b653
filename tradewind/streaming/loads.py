"""Streaming loads of landed files: person records upserted as they land, price lists applied.

Both keep their tables per micro-batch epoch (see ``engine``), so a
restarted batch rewrites the same epoch and nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.plans.price_lists import import_price_lists
from tradewind.sources.api import PERSON_FIELDS, extract_records
from tradewind.sources.price_lists import parse_price_lists
from tradewind.sources.tables import SCHEMAS, read_table
from tradewind.streaming.engine import BucketTable, EpochStore, file_stream, run_available_now

PEOPLE = T.StructType([T.StructField("id", T.LongType())]
                      + [T.StructField(f, T.StringType()) for f in PERSON_FIELDS]
                      + [T.StructField("received_at", T.TimestampType()),
                         T.StructField("file_id", T.LongType()),
                         T.StructField("created_at", T.TimestampType()),
                         T.StructField("updated_at", T.TimestampType())])
LOAD_STATS = T.StructType([T.StructField("epoch", T.LongType()),
                           T.StructField("loaded", T.LongType()),
                           T.StructField("failed", T.LongType())])


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return (file_stream(spark, folder, SCHEMAS["landed_files"])
            .withWatermark("received_at", "1 hour").dropDuplicatesWithinWatermark(["file_id"]))


class RecordUpsertStream:
    """Person records from API responses, upserted by id as they land; only buckets with new records are written."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.store = EpochStore(spark, f"{work_dir}/tables")
        self.people = BucketTable(self.store, "people", PEOPLE, "id")
        self.checkpoint = f"{work_dir}/checkpoint"

    def handle(self, batch: DataFrame, epoch: int) -> None:
        store, spark = self.store, self.spark
        prev = store.last_committed(before=epoch)
        responses = batch.filter(F.col("kind") == "api_record")
        records = extract_records(responses)
        newest = (records.groupBy("id")
                  .agg(F.max(F.struct("received_at", "file_id", *PERSON_FIELDS)).alias("r"))
                  .select("id", "r.*"))
        touched = self.people.buckets_of(newest)
        people = self.people.read(prev, touched)
        now = F.current_timestamp()
        incoming = newest.select(*[F.col(c).alias(f"n_{c}") for c in newest.columns])
        merged = people.join(incoming, people["id"] == incoming["n_id"], "full_outer")
        newer = incoming["n_id"].isNotNull() & (
            people["id"].isNull()
            | (F.struct(incoming["n_received_at"], incoming["n_file_id"])
               > F.struct(people["received_at"], people["file_id"])))
        cols = [F.when(newer, F.col(f"n_{c}")).otherwise(people[c]).alias(c)
                for c in ["id", *PERSON_FIELDS, "received_at", "file_id"]]
        written = incoming["n_id"].isNotNull()
        self.people.write(epoch, prev, touched, merged.select(
            *cols, F.coalesce(people["created_at"], now).alias("created_at"),
            F.when(written, now).otherwise(people["updated_at"]).alias("updated_at")))
        total = responses.count()
        loaded = records.select("file_id").distinct().count()
        store.write("stats", epoch, spark.createDataFrame([(epoch, loaded, total - loaded)], LOAD_STATS))
        store.commit(epoch)

    def run(self, folder: str) -> dict[str, DataFrame]:
        run_available_now(_landed(self.spark, folder), self.handle, self.checkpoint)
        last = self.store.last_committed()
        return {"people": self.people.read(last),
                "stats": self.store.read_all("stats", LOAD_STATS)}


def api_upsert_stream(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """People table after every landed record response has been upserted."""
    people = RecordUpsertStream(spark, work_dir).run(landing)["people"]
    return people.select("id", *PERSON_FIELDS)


# ------------------------------------------------------------- price lists

VERDICTS = T.StructType([T.StructField("file_id", T.LongType()),
                         T.StructField("accepted", T.BooleanType()),
                         T.StructField("error", T.StringType()),
                         T.StructField("shop_id", T.LongType()),
                         T.StructField("goods_count", T.LongType())])
CATALOG_TABLES = ("shops", "categories", "products", "offers")


class PriceListStream:
    """Price lists applied to the catalog as they land; one catalog version per batch."""

    def __init__(self, spark: SparkSession, work_dir: str, catalog_dir: str):
        self.spark, self.catalog_dir = spark, catalog_dir
        self.store = EpochStore(spark, f"{work_dir}/tables")
        self.checkpoint = f"{work_dir}/checkpoint"

    def _catalog(self, prev: int | None) -> dict[str, DataFrame]:
        if prev is None:
            return {name: read_table(self.spark, self.catalog_dir, name) for name in CATALOG_TABLES}
        return {name: self.spark.read.parquet(self.store.path(name, prev)) for name in CATALOG_TABLES}

    def handle(self, batch: DataFrame, epoch: int) -> None:
        store = self.store
        prev = store.last_committed(before=epoch)
        seen = store.read_all("out", VERDICTS).select("file_id")
        files = batch.filter(F.col("kind") == "price_list").join(seen, "file_id", "left_anti")
        store.write("parsed", epoch, parse_price_lists(files))
        parsed = self.spark.read.parquet(store.path("parsed", epoch))
        catalog = self._catalog(prev)
        result = import_price_lists(catalog["shops"], catalog["categories"], catalog["products"],
                                    catalog["offers"], parsed.filter("accepted"), store.path("products", epoch))
        for name in ("shops", "categories", "offers"):  # the products are written
            store.write(name, epoch, result[name])
        report = result["report"].select("file_id", "shop_id")
        out = (parsed.select("file_id", "accepted", "error", "goods_count")
               .join(report, "file_id", "left")
               .select("file_id", "accepted", "error", "shop_id",
                       F.when(F.col("accepted"), F.col("goods_count")).alias("goods_count")))
        store.write("out", epoch, out)
        store.write("quarantine", epoch, parsed.filter(~F.col("accepted")))
        store.commit(epoch)

    def run(self, folder: str) -> DataFrame:
        run_available_now(_landed(self.spark, folder), self.handle, self.checkpoint)
        return self.store.read_all("out", VERDICTS)


def price_list_stream(spark: SparkSession, landing: str, work_dir: str, catalog_dir: str) -> DataFrame:
    """Verdict, shop and goods count of every landed price list, applied in arrival order."""
    return PriceListStream(spark, work_dir, catalog_dir).run(landing)
