"""Contact and display cleaning: phones, names, the merged phone book, slugs, report fields.

All cleaning is column expressions in the JVM.  The only Python is the
Unicode decomposition behind slugs of non-ASCII names, which Spark has no
built-in for; those rows are split off so ASCII names never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.contacts import (address_text, ascii_slug, money_text, name_parts,
                                          non_ascii, standard_phone, unicode_slug)
from tradewind.functions.labels import (STATUS_COLORS, DEFAULT_STATUS_COLOR, status_color,
                                        status_label, status_label_sql)
from tradewind.operators.pricing import price_lines
from tradewind.session import new_run_dir
from tradewind.sources.tables import Tables


def phone_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Phone contacts rewritten as +7(XXX)XXX-XX-XX; other numbers keep their bare digits."""
    phones = Tables(spark, root).contacts.filter(F.col("type") == "phone")
    return phones.select("contact_id", "value", standard_phone(F.col("value")).alias("phone"))


PHONE_NORMALIZATION_SQL = r"""
WITH d AS (SELECT contact_id, value, regexp_replace(value, '[^0-9]', '', 'g') AS digits
           FROM contacts WHERE type = 'phone')
SELECT contact_id, value,
       CASE WHEN regexp_matches(digits, '^[78][0-9]{10}$') OR regexp_matches(digits, '^9[0-9]{9}$')
            THEN '+7(' || substr(right(digits, 10), 1, 3) || ')' || substr(right(digits, 10), 4, 3)
                 || '-' || substr(right(digits, 10), 7, 2) || '-' || substr(right(digits, 10), 9, 2)
            ELSE digits END AS phone
FROM d
"""


def name_standardization(spark: SparkSession, root: str) -> DataFrame:
    """Last, first and middle name of every account from its joined name text."""
    accounts = Tables(spark, root).accounts
    last, first, middle = name_parts(F.col("last_name"), F.col("first_name"))
    return accounts.select("account_id", last.alias("last"), first.alias("first"),
                           middle.alias("middle"))


NAME_STANDARDIZATION_SQL = r"""
WITH t AS (SELECT account_id, last_name,
                  regexp_extract_all(coalesce(last_name, '') || ' ' || coalesce(first_name, ''),
                                     '\S+') AS tok
           FROM accounts)
SELECT account_id,
       CASE WHEN len(tok) IN (2, 3) THEN tok[1] ELSE last_name END AS last,
       CASE WHEN len(tok) IN (2, 3) THEN tok[2] ELSE '' END AS first,
       CASE WHEN len(tok) = 3 THEN tok[3] ELSE '' END AS middle
FROM t
"""


# ------------------------------------------------------------ phone book

BOOK_COLUMNS = ("company", "position", "phone", "email")


def phone_book(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """One book entry per account: split name, company, position, first phone, email.

    The phone is the normalized value of the account's phone contact with
    the smallest contact id, or '' without one.
    """
    first_phone = (contacts.filter(F.col("type") == "phone")
                   .groupBy("account_id")
                   .agg(F.min(F.struct("contact_id", "value")).value.alias("_phone")))
    last, first, middle = name_parts(F.col("last_name"), F.col("first_name"))
    return (accounts.join(first_phone, "account_id", "left")
            .select("account_id", last.alias("last"), first.alias("first"), middle.alias("middle"),
                    "company", "position",
                    F.coalesce(standard_phone(F.col("_phone")), F.lit("")).alias("phone"), "email"))


def merge_contacts(entries: DataFrame, order_col: str = "account_id") -> DataFrame:
    """Merge book entries on exact (last, first).

    ``middle`` comes from the group's first entry even when blank; the other
    columns take the first non-blank value in entry order, '' if none.
    Each "first" is a ``min`` over a struct led by the order column, so the
    merge is one aggregate with partial aggregation, however large a group.
    """
    seq = F.col(order_col)
    aggs = [F.min(seq).alias("first_seen"),
            F.min(F.struct(seq, F.col("middle"))).middle.alias("middle")]
    for column in BOOK_COLUMNS:
        value = F.col(column)
        nonblank = value.isNotNull() & (value != "")
        aggs.append(F.coalesce(F.min(F.when(nonblank, F.struct(seq, value)))[column],
                               F.lit("")).alias(column))
    return (entries.groupBy("last", "first").agg(*aggs)
            .select("last", "first", "middle", *BOOK_COLUMNS, "first_seen"))


def contact_book_merge(spark: SparkSession, root: str) -> DataFrame:
    """Phone book built from accounts and phone contacts, merged by name; written as CSV.

    The merged book is written as CSV in first-seen order to the run folder
    and read back from it.
    """
    t = Tables(spark, root)
    merged = merge_contacts(phone_book(t.accounts, t.contacts))
    out = new_run_dir(spark, "contact_book")
    (merged.orderBy("first_seen").write.option("header", True).option("escape", '"')
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    schema = ("last string, first string, middle string, company string, position string, "
              "phone string, email string, first_seen bigint")
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).csv(out)
            .select(*[F.coalesce(F.col(c), F.lit("")).alias(c)
                      for c in ("last", "first", "middle", *BOOK_COLUMNS)], "first_seen")
            .orderBy("first_seen"))  # files may be read back in another order


CONTACT_BOOK_MERGE_SQL = r"""
WITH t AS (SELECT account_id, last_name, company, position, email,
                  regexp_extract_all(coalesce(last_name, '') || ' ' || coalesce(first_name, ''),
                                     '\S+') AS tok
           FROM accounts),
ph AS (SELECT account_id, arg_min(value, contact_id) AS value FROM contacts
       WHERE type = 'phone' GROUP BY account_id),
e AS (
  SELECT t.account_id,
         CASE WHEN len(tok) IN (2, 3) THEN tok[1] ELSE last_name END AS last,
         CASE WHEN len(tok) IN (2, 3) THEN tok[2] ELSE '' END AS first,
         CASE WHEN len(tok) = 3 THEN tok[3] ELSE '' END AS middle,
         company, position, email,
         coalesce(CASE WHEN regexp_matches(regexp_replace(ph.value, '[^0-9]', '', 'g'), '^[78][0-9]{10}$')
                         OR regexp_matches(regexp_replace(ph.value, '[^0-9]', '', 'g'), '^9[0-9]{9}$')
                       THEN '+7(' || substr(right(regexp_replace(ph.value, '[^0-9]', '', 'g'), 10), 1, 3)
                            || ')' || substr(right(regexp_replace(ph.value, '[^0-9]', '', 'g'), 10), 4, 3)
                            || '-' || substr(right(regexp_replace(ph.value, '[^0-9]', '', 'g'), 10), 7, 2)
                            || '-' || substr(right(regexp_replace(ph.value, '[^0-9]', '', 'g'), 10), 9, 2)
                       ELSE regexp_replace(ph.value, '[^0-9]', '', 'g') END, '') AS phone
  FROM t LEFT JOIN ph USING (account_id))
SELECT last, first, arg_min(middle, account_id) AS middle,
       coalesce(arg_min(company, account_id) FILTER (WHERE company <> ''), '') AS company,
       coalesce(arg_min(position, account_id) FILTER (WHERE position <> ''), '') AS position,
       coalesce(arg_min(phone, account_id) FILTER (WHERE phone <> ''), '') AS phone,
       coalesce(arg_min(email, account_id) FILTER (WHERE email <> ''), '') AS email,
       min(account_id) AS first_seen
FROM e GROUP BY last, first
"""


# ------------------------------------------------------------------ slugs

def slugs(rows: DataFrame, name_col: str = "name") -> DataFrame:
    """``rows`` plus ``slug``: ASCII names in the JVM, others through Arrow-batched Python."""
    name = F.col(name_col)
    plain = rows.filter(~F.coalesce(non_ascii(name), F.lit(False))).withColumn("slug", ascii_slug(name))
    other = rows.filter(non_ascii(name)).withColumn("slug", unicode_slug(name))
    return plain.unionByName(other)


def product_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Slug of every product name and whether it collides with a smaller product id's slug.

    The first product of each slug is found by an aggregate and joined back
    on the unique product id, not on the slug, so a slug shared by very many
    products (all-Cyrillic names give '') never forms one join partition.
    """
    products = Tables(spark, root).products.select("product_id", "name")
    with_slug = slugs(products).select("product_id", "slug")
    winners = (with_slug.groupBy("slug").agg(F.min("product_id").alias("product_id"))
               .select("product_id", F.lit(True).alias("_first")))
    return (with_slug.join(winners, "product_id", "left")
            .select("product_id", "slug", F.col("_first").isNull().alias("collision")))


# --------------------------------------------------------- report fields

def order_report_format(spark: SparkSession, root: str) -> DataFrame:
    """Display fields of every purchase: label, color, money text, date text and address."""
    t = Tables(spark, root)
    totals = (price_lines(t.purchase_lines, t.offers).groupBy("purchase_id")
              .agg(F.sum("line_total").alias("total")))
    contacts = t.contacts.select("contact_id", F.col("type").alias("ctype"), "value", "city",
                                 "street", "house")
    status = F.col("status")
    return (t.purchases.join(totals, "purchase_id", "left").join(contacts, "contact_id", "left")
            .select("purchase_id", status_label(status).alias("status_label"),
                    status_color(status).alias("status_color"),
                    money_text(F.coalesce("total", F.lit(0).cast("bigint"))).alias("total_text"),
                    F.date_format("dt", "dd.MM.yyyy HH:mm").alias("dt_text"),
                    address_text(F.col("ctype"), F.col("value"), F.col("city"), F.col("street"),
                                 F.col("house")).alias("address")))



_COLOR_SQL = "CASE status " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in STATUS_COLORS.items()) + f" ELSE '{DEFAULT_STATUS_COLOR}' END"

ORDER_REPORT_FORMAT_SQL = f"""
WITH first_offers AS (
  SELECT product_id, shop_id, arg_min(price, offer_id) AS price FROM offers GROUP BY 1, 2),
totals AS (
  SELECT l.purchase_id, CAST(sum(coalesce(f.price, 0) * l.quantity) AS BIGINT) AS total
  FROM purchase_lines l LEFT JOIN first_offers f USING (product_id, shop_id) GROUP BY 1)
SELECT o.purchase_id, {status_label_sql('o.status')} AS status_label, {_COLOR_SQL} AS status_color,
       replace(format('{{:,}}', coalesce(t.total, 0)), ',', ' ') || ' ₽' AS total_text,
       strftime(o.dt AT TIME ZONE 'UTC', '%d.%m.%Y %H:%M') AS dt_text,
       CASE WHEN c.type = 'address'
            THEN coalesce(c.city, '') || ', ' || coalesce(c.street, '') || ', д. ' || coalesce(c.house, '')
            ELSE c.value END AS address
FROM purchases o LEFT JOIN totals t USING (purchase_id)
LEFT JOIN contacts c ON c.contact_id = o.contact_id
"""
