"""Managed tables: load a marketplace snapshot into the session catalog for later scans.

Each table is declared with its schema (never inferred) and loaded through
a staging table that replaces the live one only after a complete load, so
a failed load leaves no partial table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.session import new_run_dir
from tradewind.sources.tables import MARKETPLACE_TABLES, SCHEMAS, read_table

DATABASE = "tradewind_snapshot"


def _ddl(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)


def ensure_database(spark: SparkSession, database: str = DATABASE) -> None:
    """Create the database in a fresh folder under the shared folder when it does not exist.

    An existing database (from a persistent catalog) keeps its location.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
                  f"LOCATION '{new_run_dir(spark, 'warehouse')}/{database}'")


def load_table(spark: SparkSession, name: str, rows: DataFrame, database: str = DATABASE,
               reset: bool = False) -> None:
    """Create ``database.name`` if absent (or drop and recreate it with ``reset``) and load ``rows``.

    A new table is loaded under another name and renamed when the load has
    finished; the old one is dropped last, and comes back if the renaming fails.  Without ``reset`` an existing table keeps its rows, and the new
    ones are appended in one commit.
    """
    ensure_database(spark, database)
    columns = SCHEMAS[name].fieldNames()
    if not reset and spark.catalog.tableExists(f"{database}.{name}"):
        rows.select(*columns).write.insertInto(f"{database}.{name}")
        return
    live, run = f"{database}.{name}", uuid.uuid4().hex[:12]
    staging, replaced = f"{live}__loading_{run}", f"{live}__replaced_{run}"
    spark.sql(f"CREATE TABLE {staging} ({_ddl(name)}) USING parquet")
    try:
        rows.select(*columns).write.insertInto(staging)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")  # only the staging table this call made
        raise
    exists = spark.catalog.tableExists(live)
    if exists:
        spark.sql(f"ALTER TABLE {live} RENAME TO {replaced}")
    try:
        spark.sql(f"ALTER TABLE {staging} RENAME TO {live}")
    except Exception:
        if exists:
            spark.sql(f"ALTER TABLE {replaced} RENAME TO {live}")
        raise
    if exists:
        spark.sql(f"DROP TABLE {replaced}")


def catalog_table_load(spark: SparkSession, root: str, tables=MARKETPLACE_TABLES,
                       reset: bool = True) -> DataFrame:
    """Load every marketplace table as a managed table; rows and columns read back from each."""
    counts = []
    for name in tables:
        load_table(spark, name, read_table(spark, root, name), reset=reset)
        stored = spark.table(f"{DATABASE}.{name}")
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows",
                              F.lit(len(stored.columns)).cast("bigint").alias("columns")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


CATALOG_TABLE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, "
    f"CAST({len(SCHEMAS[n].fields)} AS BIGINT) AS columns FROM {n}" for n in MARKETPLACE_TABLES)
