import os

import pytest
from pyspark.sql import functions as F

from tradewind.functions.contacts import slugify_text, standard_phone
from tradewind.plans import contacts
from tradewind.sources.tables import read_table
from tests.compare import assert_same

JOBS = [
    (contacts.phone_normalization, contacts.PHONE_NORMALIZATION_SQL),
    (contacts.name_standardization, contacts.NAME_STANDARDIZATION_SQL),
    (contacts.contact_book_merge, contacts.CONTACT_BOOK_MERGE_SQL),
    (contacts.order_report_format, contacts.ORDER_REPORT_FORMAT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_root, tables, job, sql):
    root = os.path.join(data_root, tables)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_slugs_match_python_model(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    got = {r.product_id: (r.slug, r.collision)
           for r in contacts.product_slugs(spark, root).collect()}
    names = sorted((r.product_id, r.name)
                   for r in read_table(spark, root, "products").select("product_id", "name").collect())
    seen = set()
    for pid, name in names:
        slug = slugify_text(name)
        assert got[pid] == (slug, slug in seen), (pid, name)
        seen.add(slug)
    assert len(got) == len(names)


def test_slug_examples():
    assert slugify_text("iPhone 15 Pro+") == "iphone-15-pro"
    assert slugify_text("Телефон") == ""
    assert slugify_text("  Café -- crème_ ") == "cafe-creme"
    assert slugify_text("_a_") == "a"


def test_phone_layouts(spark):
    # Phone numbers made up for the test.
    values = ["8 (912) 345-67-89", "+7 912 345 67 89", "9123456789", "912345678",
              "8 912 345 67 89 доб. 123", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.p for r in df.select(standard_phone(F.col("v")).alias("p")).collect()]
    assert got == ["+7(912)345-67-89", "+7(912)345-67-89", "+7(912)345-67-89", "912345678",
                   "89123456789123", "", None]
