"""Data-quality jobs: rule validation, quarantines, unique and foreign-key audits.

Validation collects *all* violated rules of a row into a sorted array with
plain column expressions (one pass, no Python).  Audits are aggregates and
anti-joins: a key group is reduced to one row before it is joined back, and
a relation is checked with a ``left_anti`` join, so no group is ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.checks import (brackets_balanced, has_white_space, is_blank,
                                        ordered_errors, rule_errors)
from tradewind.session import new_run_dir
from tradewind.sources.tables import Tables, read_table

# ------------------------------------------------------------------ ads


def ad_rules() -> list[tuple[str, F.Column]]:
    """Rules of a valid ad; lengths count Unicode code points of the untrimmed text."""
    title, author, price = F.col("title"), F.col("author"), F.col("price")
    return [
        ("title_required", is_blank(title)),
        ("title_too_long", F.length(title) > 200),
        ("description_required", F.col("description").isNull()),
        ("author_required", is_blank(author)),
        ("author_too_long", F.length(author) > 100),
        ("price_required", price.isNull()),
        ("price_not_positive", price <= 0),
    ]


def validate_ads(ads: DataFrame) -> DataFrame:
    """Every ad with ``errors`` (sorted rule names) and ``valid``."""
    errors = rule_errors(ad_rules())
    return ads.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def ad_validation(spark: SparkSession, root: str) -> DataFrame:
    """All rule violations of every ad; invalid ads also land in a quarantine table."""
    checked = validate_ads(Tables(spark, root).ads)
    out = new_run_dir(spark, "ad_validation")
    checked.filter(~F.col("valid")).write.parquet(f"{out}/quarantine")
    return checked.select("ad_id", "valid", "errors")


AD_VALIDATION_SQL = r"""
WITH e AS (
  SELECT ad_id, list_sort(list_filter([
    CASE WHEN title IS NULL OR regexp_matches(title, '^\s*$') THEN 'title_required' END,
    CASE WHEN length(title) > 200 THEN 'title_too_long' END,
    CASE WHEN description IS NULL THEN 'description_required' END,
    CASE WHEN author IS NULL OR regexp_matches(author, '^\s*$') THEN 'author_required' END,
    CASE WHEN length(author) > 100 THEN 'author_too_long' END,
    CASE WHEN price IS NULL THEN 'price_required' END,
    CASE WHEN price <= 0 THEN 'price_not_positive' END], lambda x: x IS NOT NULL)) AS errors
  FROM ads)
SELECT ad_id, len(errors) = 0 AS valid, errors FROM e
"""


def ad_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append valid ads to a clean table (ids and creation times kept); quarantine the rest.

    All rows are validated first; then both tables are written in the run
    folder.  The clean table keeps one row per ad_id (exact copies of a row
    collapse to one).
    """
    checked = validate_ads(Tables(spark, root).ads)
    out = new_run_dir(spark, "ad_ingest")
    columns = ["ad_id", "title", "description", "price", "author", "owner_id", "created_at"]
    checked.filter(~F.col("valid")).select(*columns, "errors").write.parquet(f"{out}/quarantine")
    clean = (checked.filter(F.col("valid"))
             .groupBy("ad_id").agg(F.min(F.struct(*columns[1:])).alias("r"))
             .select("ad_id", *[F.col(f"r.{c}").alias(c) for c in columns[1:]]))
    clean.write.parquet(f"{out}/ads")
    return spark.read.parquet(f"{out}/ads")


AD_INGEST_SQL = r"""
SELECT DISTINCT ad_id, title, description, price, author, owner_id, created_at FROM ads
WHERE NOT (title IS NULL OR regexp_matches(title, '^\s*$')) AND length(title) <= 200
  AND description IS NOT NULL
  AND NOT (author IS NULL OR regexp_matches(author, '^\s*$')) AND length(author) <= 100
  AND price IS NOT NULL AND price > 0
"""


# -------------------------------------------------------------- accounts

# Form of a valid email: one '@', no white space, a '.' inside the domain.
EMAIL_FORM = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def account_validation(spark: SparkSession, root: str) -> DataFrame:
    """All rule violations per account: email form, username length, known type."""
    email, username, kind = F.col("email"), F.col("username"), F.col("type")
    blank = is_blank(email)
    rules = [
        ("email_required", blank),
        ("email_invalid", ~blank & (has_white_space(email) | ~email.rlike(EMAIL_FORM))),
        ("username_length", username.isNotNull()
         & ((F.length(username) < 3) | (F.length(username) > 50))),
        ("type_invalid", ~F.coalesce(kind.isin("buyer", "shop"), F.lit(False))),
    ]
    return (Tables(spark, root).accounts
            .select("account_id", rule_errors(rules).alias("errors"))
            .select("account_id", (F.size("errors") == 0).alias("valid"), "errors"))


ACCOUNT_VALIDATION_SQL = r"""
WITH e AS (
  SELECT account_id, list_sort(list_filter([
    CASE WHEN email IS NULL OR regexp_matches(email, '^\s*$') THEN 'email_required' END,
    CASE WHEN NOT (email IS NULL OR regexp_matches(email, '^\s*$'))
              AND NOT regexp_matches(email, '^[^@\s]+@[^@\s]+\.[^@\s]+$') THEN 'email_invalid' END,
    CASE WHEN username IS NOT NULL AND (length(username) < 3 OR length(username) > 50)
         THEN 'username_length' END,
    CASE WHEN type IS NULL OR type NOT IN ('buyer', 'shop') THEN 'type_invalid' END],
    lambda x: x IS NOT NULL)) AS errors
  FROM accounts)
SELECT account_id, len(errors) = 0 AS valid, errors FROM e
"""


# -------------------------------------------------------------- contacts

def contact_validation(spark: SparkSession, root: str) -> DataFrame:
    """Missing required fields of each contact, in field order; an address needs city, street, house."""
    address = F.coalesce(F.col("type") == "address", F.lit(False))
    rules = [
        ("type", is_blank(F.col("type"))),
        ("value", ~address & is_blank(F.col("value"))),
        ("city", address & is_blank(F.col("city"))),
        ("street", address & is_blank(F.col("street"))),
        ("house", address & is_blank(F.col("house"))),
    ]
    return (Tables(spark, root).contacts
            .select("contact_id", "type", ordered_errors(rules).alias("missing"))
            .select("contact_id", "type", (F.size("missing") == 0).alias("valid"), "missing"))


CONTACT_VALIDATION_SQL = r"""
WITH m AS (
  SELECT contact_id, type, list_filter([
    CASE WHEN type IS NULL OR regexp_matches(type, '^\s*$') THEN 'type' END,
    CASE WHEN coalesce(type, '') <> 'address'
              AND (value IS NULL OR regexp_matches(value, '^\s*$')) THEN 'value' END,
    CASE WHEN type = 'address' AND (city IS NULL OR regexp_matches(city, '^\s*$')) THEN 'city' END,
    CASE WHEN type = 'address' AND (street IS NULL OR regexp_matches(street, '^\s*$'))
         THEN 'street' END,
    CASE WHEN type = 'address' AND (house IS NULL OR regexp_matches(house, '^\s*$'))
         THEN 'house' END], lambda x: x IS NOT NULL) AS missing
  FROM contacts)
SELECT contact_id, type, len(missing) = 0 AS valid, missing FROM m
"""


# ----------------------------------------------------------- unique keys

def audit_unique(rows: DataFrame, table: str, keys: list[str], id_col: str) -> DataFrame:
    """Rows that repeat a unique key; the smallest id of each key wins.

    Key groups are reduced to (key, winner, size) by an aggregate, and only
    groups with more than one row are joined back.  Null keys never conflict.
    """
    present = rows.filter(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
    groups = (present.groupBy(*keys)
              .agg(F.min(id_col).alias("winner_id"), F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).drop("_n"))
    return (present.select(*keys, id_col).join(groups, keys)
            .filter(F.col(id_col) != F.col("winner_id"))
            .select(F.lit(table).alias("table_name"), F.col(id_col).alias("id"), "winner_id"))


def unique_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Key conflicts in offers, order lines and account emails."""
    t = Tables(spark, root)
    return (audit_unique(t.offers, "offers", ["product_id", "shop_id", "external_id"], "offer_id")
            .unionByName(audit_unique(t.purchase_lines, "purchase_lines",
                                      ["purchase_id", "product_id", "shop_id"], "line_id"))
            .unionByName(audit_unique(t.accounts, "accounts", ["email"], "account_id")))


def _unique_sql(table: str, keys: list[str], id_col: str) -> str:
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name, {id_col} AS id,
       min({id_col}) OVER (PARTITION BY {key_list}) AS winner_id
FROM {table} WHERE {nonnull}
QUALIFY {id_col} <> min({id_col}) OVER (PARTITION BY {key_list})"""


UNIQUE_KEY_AUDIT_SQL = "\nUNION ALL\n".join([
    _unique_sql("offers", ["product_id", "shop_id", "external_id"], "offer_id"),
    _unique_sql("purchase_lines", ["purchase_id", "product_id", "shop_id"], "line_id"),
    _unique_sql("accounts", ["email"], "account_id"),
])


# ---------------------------------------------------------- foreign keys

# Child table, reference column, child id column, parent table, parent key.
RELATIONS = [
    ("shops", "account_id", "shop_id", "accounts", "account_id"),
    ("products", "category_id", "product_id", "categories", "category_id"),
    ("offers", "product_id", "offer_id", "products", "product_id"),
    ("offers", "shop_id", "offer_id", "shops", "shop_id"),
    ("contacts", "account_id", "contact_id", "accounts", "account_id"),
    ("purchases", "account_id", "purchase_id", "accounts", "account_id"),
    ("purchases", "contact_id", "purchase_id", "contacts", "contact_id"),
    ("purchase_lines", "purchase_id", "line_id", "purchases", "purchase_id"),
    ("purchase_lines", "product_id", "line_id", "products", "product_id"),
    ("purchase_lines", "shop_id", "line_id", "shops", "shop_id"),
]


def audit_foreign_keys(child: DataFrame, column: str, id_col: str, parent: DataFrame,
                       parent_key: str, relation: str) -> DataFrame:
    """Non-null references of ``child.column`` with no parent row."""
    refs = child.filter(F.col(column).isNotNull()).select(id_col, F.col(column).alias("_ref"))
    keys = parent.select(F.col(parent_key).alias("_ref"))
    return (refs.join(keys, "_ref", "left_anti")
            .select(F.lit(relation).alias("relation"), F.col(id_col).alias("child_id"),
                    F.col("_ref").alias("missing_value")))


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Broken references across all marketplace relations, one row per child row and relation."""
    out = None
    for child, column, id_col, parent, key in RELATIONS:
        part = audit_foreign_keys(read_table(spark, root, child), column, id_col,
                                  read_table(spark, root, parent), key, f"{child}.{column}")
        out = part if out is None else out.unionByName(part)
    return out


FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}' AS relation, {idc} AS child_id, {col} AS missing_value FROM {c}
WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)"""
    for c, col, idc, p, k in RELATIONS)


# --------------------------------------------------------------- brackets

def bracket_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per source: documents, and how many have ()[]{} that do not nest properly.

    The check is a JVM fold per row over only the bracket characters; the
    count per source is a plain aggregate with partial aggregation.
    """
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("source", "text")
    return (docs.groupBy("source")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if(~brackets_balanced(F.col("text"))).alias("unbalanced")))


BRACKET_AUDIT_SQL = r"""
WITH b AS (
  SELECT source, list_reduce(
           list_filter(string_split(regexp_replace(coalesce(text, ''), '[^()\[\]{}]', '', 'g'), ''),
                       lambda c: c <> ''),
           lambda acc, c: CASE WHEN acc = '!' THEN '!'
                               WHEN c IN ('(', '[', '{') THEN acc || c
                               WHEN length(acc) = 0 THEN '!'
                               WHEN right(acc, 1) = (CASE c WHEN ')' THEN '(' WHEN ']' THEN '['
                                                     ELSE '{' END) THEN left(acc, length(acc) - 1)
                               ELSE '!' END, '') AS stack
  FROM documents)
SELECT source, count(*) AS documents, count(*) FILTER (WHERE stack <> '') AS unbalanced
FROM b GROUP BY source
"""


# ------------------------------------------------------------ schema upgrade

ADDRESS_PARTS = ("city", "street", "house", "building", "apartment")


def evolve_schema(rows: DataFrame, target: list[str], defaults: dict[str, str]) -> DataFrame:
    """Bring rows to ``target`` columns: absent columns are added, nulls get ``defaults``."""
    for column in target:
        if column not in rows.columns:
            rows = rows.withColumn(column, F.lit(None).cast("string"))
    return rows.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults
                         else F.col(c) for c in target])


def contact_schema_upgrade(spark: SparkSession, root: str) -> DataFrame:
    """Contacts with every address part present: null parts become ''."""
    contacts = Tables(spark, root).contacts
    target = ["contact_id", "account_id", "type", "value", *ADDRESS_PARTS]
    return evolve_schema(contacts, target, {c: "" for c in ADDRESS_PARTS})


CONTACT_SCHEMA_UPGRADE_SQL = """
SELECT contact_id, account_id, type, value, coalesce(city, '') AS city,
       coalesce(street, '') AS street, coalesce(house, '') AS house,
       coalesce(building, '') AS building, coalesce(apartment, '') AS apartment
FROM contacts
"""
