"""API loader: person records and listing chains landed as JSON, loaded into a people table.

The loader follows each listing chain from page 1, extracts every listed
record, upserts the records by id and reports statistics.  Chains are
followed with aggregates rather than page-by-page requests: the pages taken
are 1..K, where K is the first page with no next link or the page before
the first missing or failed one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradewind.operators.changes import latest_per_key, upsert_records
from tradewind.operators.ordering import with_positions
from tradewind.session import new_run_dir
from tradewind.sources.api import (PERSON_FIELDS, extract_records, landed_of_kind,
                                   listing_pages)
from tradewind.sources.tables import Tables

PEOPLE_COLUMNS = ["id", *PERSON_FIELDS]


# ------------------------------------------------------------ record extract

def latest_records(responses: DataFrame) -> DataFrame:
    """One record per id: the successful response with the greatest (received_at, file_id)."""
    records = extract_records(responses)
    return latest_per_key(records.select("id", "received_at", "file_id", *PERSON_FIELDS), "id",
                          ["received_at", "file_id"]).select(*PEOPLE_COLUMNS, "file_id")


def api_record_extract(spark: SparkSession, root: str) -> DataFrame:
    """Typed person records from successful record responses, one per id."""
    responses = landed_of_kind(Tables(spark, root).landed_files, "api_record")
    return latest_records(responses)


_PROPS_SQL = ",\n       ".join(
    f"CASE WHEN json_exists(body, '$.result.properties.{f}') "
    f"THEN json_extract_string(body, '$.result.properties.{f}') ELSE '' END AS {f}"
    for f in PERSON_FIELDS)

_RECORDS_CTE = f"""
rec_rows AS (SELECT DISTINCT file_id, received_at, http_status, body FROM landed_files
             WHERE kind = 'api_record'),
ok_rec AS (
  SELECT CAST(json_extract_string(body, '$.result.uid') AS BIGINT) AS id,
       {_PROPS_SQL},
       file_id, received_at
  FROM rec_rows
  WHERE http_status = 200 AND json_valid(body)
    AND json_extract_string(body, '$.message') = 'ok'
    AND regexp_matches(json_extract_string(body, '$.result.uid'), '^[0-9]+$')),
records AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_id DESC) AS rn
    FROM ok_rec) WHERE rn = 1)
"""

API_RECORD_EXTRACT_SQL = f"""
WITH {_RECORDS_CTE}
SELECT id, {', '.join(PERSON_FIELDS)}, file_id FROM records
"""


# ------------------------------------------------------------ listing chains

def expand_listings(pages: DataFrame) -> DataFrame:
    """(feed, id, page) for every record named by the pages each chain takes.

    A page is usable when it has status 200 and a JSON body.  A chain takes
    pages 1..K: K is the smallest of (first usable page whose next link is
    null or empty) and (first page number that is missing or unusable) - 1.
    Ids named twice keep their lowest page.  Of a page landed twice the latest counts.
    """
    parsed = listing_pages(pages)
    usable = (parsed.filter((F.col("http_status") == 200) & F.col("doc").isNotNull()
                            & F.col("page").isNotNull())
              .groupBy("feed", "page").agg(F.max(F.struct("received_at", "file_id", "doc")).doc.alias("doc")))
    numbers = usable.select("feed", "page")
    # First gap: the smallest p + 1 (p in {0} + usable pages) that is not usable.
    starts = numbers.unionByName(numbers.select("feed").distinct().withColumn("page", F.lit(0).cast("bigint")))
    gaps = (starts.select("feed", (F.col("page") + 1).alias("page"))
            .join(numbers, ["feed", "page"], "left_anti")
            .groupBy("feed").agg(F.min("page").alias("gap")))
    last = (usable.filter(F.coalesce(F.col("doc.next"), F.lit("")) == "")
            .groupBy("feed").agg(F.min("page").alias("terminal")))
    bounds = (gaps.join(last, "feed", "left")
              .select("feed", F.least(F.col("gap") - 1,
                                      F.coalesce("terminal", F.col("gap") - 1)).alias("k")))
    taken = usable.join(bounds, "feed").filter(F.col("page") <= F.col("k"))
    ids = (taken.select("feed", "page", F.explode("doc.results").alias("r"))
           .filter(F.coalesce(F.col("r.url"), F.lit("")) != "")
           .select("feed", "page", F.substring_index("r.url", "/", -1).alias("tail"))
           .filter(F.col("tail").rlike(r"^[0-9]+$"))
           .select("feed", F.col("tail").try_cast("bigint").alias("id"), "page").filter("id IS NOT NULL"))
    return ids.groupBy("feed", "id").agg(F.min("page").alias("page"))


def api_listing_expand(spark: SparkSession, root: str) -> DataFrame:
    """Record ids named by each listing chain, followed from page 1 until it ends or fails."""
    pages = landed_of_kind(Tables(spark, root).landed_files, "api_page")
    return expand_listings(pages).select("feed", "id", "page")


API_LISTING_EXPAND_SQL = r"""
WITH p AS (
  SELECT DISTINCT file_id, http_status, body,
         regexp_extract(name, '[?&]feed=([^&]*)', 1) AS feed,
         CAST(regexp_extract(name, '[?&]page=([0-9]+)', 1) AS BIGINT) AS page
  FROM landed_files WHERE kind = 'api_page'),
usable AS (SELECT * FROM p WHERE http_status = 200 AND json_valid(body)),
starts AS (SELECT feed, page FROM usable UNION SELECT DISTINCT feed, 0 FROM usable),
gaps AS (SELECT feed, min(page + 1) AS gap FROM starts s
         WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.feed = s.feed AND u.page = s.page + 1)
         GROUP BY feed),
term AS (SELECT feed, min(page) AS terminal FROM usable
         WHERE coalesce(json_extract_string(body, '$.next'), '') = '' GROUP BY feed),
bounds AS (SELECT g.feed, least(g.gap - 1, coalesce(t.terminal, g.gap - 1)) AS k
           FROM gaps g LEFT JOIN term t USING (feed)),
res AS (SELECT u.feed, u.page, unnest(json_extract_string(body, '$.results[*].url')) AS url
        FROM usable u JOIN bounds b USING (feed) WHERE u.page <= b.k)
SELECT feed, CAST(regexp_extract(url, '[^/]*$') AS BIGINT) AS id, min(page) AS page
FROM res WHERE coalesce(url, '') <> '' AND regexp_matches(regexp_extract(url, '[^/]*$'), '^[0-9]+$')
GROUP BY 1, 2
"""


# ------------------------------------------------------------- whole load

def _load_time(as_of: dt.datetime | None):
    return F.lit(as_of) if as_of is not None else F.current_timestamp()


def load_people(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Run the loader: expand chains, extract listed records, upsert them, count outcomes.

    Returns ``people`` (with created_at and updated_at), ``stats`` (loaded,
    failed) and the run folder under ``path``.  The people table is written
    before anything is reported; a failed write fails the job.
    """
    landed = Tables(spark, root).landed_files
    listed = expand_listings(landed_of_kind(landed, "api_page")).select("id").distinct()
    records = latest_records(landed_of_kind(landed, "api_record")).drop("file_id")
    loaded = records.join(listed, "id", "left_semi")
    empty = spark.createDataFrame([], "id bigint, " + ", ".join(f"{f} string" for f in PERSON_FIELDS)
                                  + ", created_at timestamp, updated_at timestamp")
    people = upsert_records(empty, loaded, "id", list(PERSON_FIELDS), _load_time(as_of))
    out = new_run_dir(spark, "people")
    people.write.parquet(f"{out}/people")
    stored = spark.read.parquet(f"{out}/people")
    stats = (listed.join(stored.select("id", F.lit(True).alias("_ok")), "id", "left")
             .agg(F.count_if(F.col("_ok").isNotNull()).alias("loaded"),
                  F.count_if(F.col("_ok").isNull()).alias("failed")))
    stats.write.parquet(f"{out}/stats")
    return {"people": stored, "stats": spark.read.parquet(f"{out}/stats"), "path": out}


def api_character_load(spark: SparkSession, root: str) -> DataFrame:
    """People loaded from the listed records, one row per loaded id."""
    return load_people(spark, root)["people"].select(*PEOPLE_COLUMNS)


API_CHARACTER_LOAD_SQL = f"""
WITH {_RECORDS_CTE},
listed AS (SELECT DISTINCT id FROM ({API_LISTING_EXPAND_SQL.strip()}))
SELECT {', '.join(PEOPLE_COLUMNS)} FROM records WHERE id IN (SELECT id FROM listed)
"""


def people_statistics(spark: SparkSession, root: str) -> DataFrame:
    """After the load: total people, gender frequencies (most frequent first), first ten by id."""
    people = load_people(spark, root)["people"]
    genders = people.groupBy("gender").agg(F.count(F.lit(1)).alias("count"))
    ranked = with_positions(genders, [F.col("count").desc(), F.col("gender").asc_nulls_last()])
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    gender_rows = ranked.select(F.lit("gender").alias("section"), "position", "gender", "count",
                                null_l.alias("id"), null_s.alias("name"), null_s.alias("birth_year"))
    total = people.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("total").alias("section"), F.lit(1).cast("bigint").alias("position"),
        null_s.alias("gender"), "count", null_l.alias("id"), null_s.alias("name"),
        null_s.alias("birth_year"))
    first = (people.orderBy("id").limit(10)
             .select(F.lit("first").alias("section"),
                     F.row_number().over(Window.orderBy("id")).cast("bigint").alias("position"),
                     "gender", null_l.alias("count"), "id", "name", "birth_year"))
    return gender_rows.unionByName(total).unionByName(first)


# ----------------------------------------------------------- id range backfill

def backfill_range(records: DataFrame, start: int, end: int) -> DataFrame:
    """Every id in [start, end] with whether a record exists; distributed ``range``."""
    spark = records.sparkSession
    ids = spark.range(start, end + 1)
    have = records.select("id", F.lit(True).alias("_hit"))
    return ids.join(have, "id", "left").select("id", F.coalesce("_hit", F.lit(False)).alias("found"))


def range_end(pages: DataFrame) -> int:
    """total_records of page 1 of the smallest feed, or 100 when that is 0 or absent (one scalar)."""
    parsed = listing_pages(pages).filter(F.col("page") == 1)
    row = (parsed.select("feed", F.col("doc.total_records").alias("t"))
           .orderBy("feed").limit(1).collect())
    total = row[0]["t"] if row else None
    return total if total else 100


def api_backfill_range(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Ids start..end with found true when a successful record exists for them."""
    landed = Tables(spark, root).landed_files
    end = range_end(landed_of_kind(landed, "api_page"))
    return backfill_range(latest_records(landed_of_kind(landed, "api_record")), start, end)


def backfill_summary(found: DataFrame) -> DataFrame:
    """Hits and misses of a backfill."""
    return found.agg(F.count_if("found").alias("hits"), F.count_if(~F.col("found")).alias("misses"))
