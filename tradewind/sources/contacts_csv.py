"""Contact lists as CSV: positional scan in file order, and export of the merged book.

Columns are taken by position (0-2 the name parts, 5 the phone); a header is
only skipped when asked.  "First seen" needs the file order, so each file is
read unsplit and every row gets (file, position) as its ordering key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.sources.csv_entries import read_csv_entries

CONTACT_COLUMNS = ("lastname", "firstname", "surname", "organization", "position", "phone", "email")
RAW = T.StructType([T.StructField(c, T.StringType()) for c in CONTACT_COLUMNS])


def scan_contacts_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Contact rows with ``file`` and ``seq`` giving their order within each file.

    Files are read whole (``multiLine``), so a task holds one file and the
    row position within it is its order; parallelism comes from the number
    of files.  Short rows get null in the missing columns.
    """
    rows = (spark.read.schema(RAW).option("header", header).option("multiLine", True)
            .option("escape", '"').option("mode", "PERMISSIVE").csv(path)
            .withColumn("file", F.col("_metadata.file_path"))
            .withColumn("seq", F.monotonically_increasing_id()))
    return rows


def export_contacts_csv(book: DataFrame, path: str, order_col: str = "first_seen") -> None:
    """Write a merged book as UTF-8 CSV with a header, in first-seen order."""
    (book.orderBy(order_col).write.option("header", True).option("escape", '"')
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


PHONE_BOOK_COLUMNS = ("last", "first", "middle", "company", "position", "phone", "email")
LEAST_FIELDS = 6  # an entry needs all fields up to the phone


def scan_phone_book(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Every entry of a phone book without header, by column position and in file order.

    Entries with fewer than six fields are ``short``: their columns are null,
    and they are written to the folder ``quarantine`` with what they hold.
    All others are ``ok`` and keep their fields exactly as written.
    """
    entries = read_csv_entries(spark, path).withColumn(
        "status", F.when(F.size("fields") < LEAST_FIELDS, "short").otherwise("ok"))
    entries.filter("status = 'short'").select("entry_no", "fields").write.parquet(quarantine)
    fields = [F.when(F.col("status") == "ok", F.coalesce(F.get("fields", F.lit(i)), F.lit(""))).alias(name)
              for i, name in enumerate(PHONE_BOOK_COLUMNS)]
    return entries.select("entry_no", "status", *fields)
