import os
import tempfile

from pyspark.sql import functions as F

from tradewind.plans import changes, tags
from tradewind.plans.contacts import merge_contacts
from tradewind.sources.contacts_csv import export_contacts_csv, scan_contacts_csv


def test_basket_removals(spark):
    purchases = spark.createDataFrame([(1, 10, "basket"), (2, 10, "new"), (3, 20, "basket")],
                                      "purchase_id bigint, account_id bigint, status string")
    lines = spark.createDataFrame([(100, 1), (101, 1), (200, 2), (300, 3)],
                                  "line_id bigint, purchase_id bigint")
    requests = spark.createDataFrame([(1, 10, 100), (2, 10, 100), (3, 10, 200), (4, 10, 300),
                                      (5, 10, 999), (6, 20, 300)],
                                     "request_id bigint, account_id bigint, line_id bigint")
    result = changes.remove_from_baskets(purchases, lines, requests)
    got = {r.request_id: r.outcome for r in result["outcomes"].collect()}
    assert got == {1: "removed", 2: "not_found", 3: "not_open", 4: "not_owner", 5: "not_found",
                   6: "removed"}
    assert sorted(r.line_id for r in result["lines"].collect()) == [101, 200]


def test_main_tag_audit_and_order(spark):
    names = "abcxymn"
    links = [(1, "b", True, False), (1, "a", False, False), (1, "c", False, False), (2, "x", False, False),
             (2, "y", True, True), (3, "m", True, False), (3, "n", True, False), (1, "?", False, False)]
    links = spark.createDataFrame([(i, a, names.find(t), m, d) for i, (a, t, m, d) in enumerate(links)],
                                  "link_id bigint, article_id bigint, tag_id bigint, is_main boolean, deleted boolean")
    tag_rows = spark.createDataFrame(list(enumerate(names)), "tag_id bigint, name string")
    articles = spark.createDataFrame([(i, f"t{i}") for i in range(1, 5)], "article_id bigint, title string")
    articles = articles.withColumn("published_at", F.timestamp_seconds("article_id"))
    got = {r.article_id: (r.links, r.main_links, r.verdict) for r in tags.audit_main_tag(articles, links).collect()}
    assert got == {1: (4, 1, "ok"), 2: (1, 0, "no_main"), 3: (2, 2, "several_main"), 4: (0, 0, "no_main")}
    ordered = [(r.article_id, [t.name for t in r.tags]) for r in tags.tag_lists(articles, links, tag_rows).collect()]
    assert ordered == [(4, []), (3, ["m", "n"]), (2, ["x"]), (1, ["b", "a", "c"])]


def test_contacts_csv_round_trip(spark):
    # Contacts made up for the test; the same person appears twice.
    text = ("lastname,firstname,surname,organization,position,phone,email\n"
            "Иванов,Иван,Иванович,ФНС,,+7 912 000-00-00,\n"
            "Petrov,Petr,,\"Acme, Inc\",dev,,p@x.test\n"
            "Иванов,Иван,,,,,ivan@x.test\n")
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "phonebook.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = scan_contacts_csv(spark, folder)
    entries = rows.select(F.col("lastname").alias("last"), F.col("firstname").alias("first"),
                          F.coalesce("surname", F.lit("")).alias("middle"),
                          F.coalesce("organization", F.lit("")).alias("company"),
                          F.coalesce("position", F.lit("")).alias("position"),
                          F.coalesce("phone", F.lit("")).alias("phone"),
                          F.coalesce("email", F.lit("")).alias("email"), "seq")
    book = merge_contacts(entries, "seq")
    out = os.path.join(tempfile.mkdtemp(), "book")
    export_contacts_csv(book, out)
    back = spark.read.option("header", True).csv(out).collect()
    assert [(r["last"], r["first"], r["email"] or "") for r in back] == [
        ("Иванов", "Иван", "ivan@x.test"), ("Petrov", "Petr", "p@x.test")]
    assert back[1]["company"] == "Acme, Inc" and back[0]["middle"] == "Иванович"
