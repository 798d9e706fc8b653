import os

import pytest
from pyspark.sql import functions as F

from tradewind.functions.checks import brackets_balanced
from tradewind.plans import quality
from tests.compare import assert_same

JOBS = [
    (quality.ad_validation, quality.AD_VALIDATION_SQL),
    (quality.ad_ingest, quality.AD_INGEST_SQL),
    (quality.account_validation, quality.ACCOUNT_VALIDATION_SQL),
    (quality.contact_validation, quality.CONTACT_VALIDATION_SQL),
    (quality.unique_key_audit, quality.UNIQUE_KEY_AUDIT_SQL),
    (quality.foreign_key_audit, quality.FOREIGN_KEY_AUDIT_SQL),
    (quality.bracket_audit, quality.BRACKET_AUDIT_SQL),
    (quality.contact_schema_upgrade, quality.CONTACT_SCHEMA_UPGRADE_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_root, tables, job, sql):
    root = os.path.join(data_root, tables)
    assert_same(job(spark, root), sql, root)


def _stack_model(text):
    pairs = {")": "(", "]": "[", "}": "{"}
    stack = []
    for ch in text or "":
        if ch in "([{":
            stack.append(ch)
        elif ch in pairs:
            if not stack or stack.pop() != pairs[ch]:
                return False
    return not stack


def test_brackets_match_a_stack(spark):
    texts = ["", None, "a(b)c", "([)]", "(((", ")", "{[()]}x", "}{", "[(])", "((a)[b]{c})",
             "текст (с) [скобками]", "x" * 50 + "(" * 30 + ")" * 30]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(brackets_balanced(F.col("t")).alias("ok")).collect()]
    assert got == [_stack_model(t) for t in texts]


def test_all_errors_are_reported(spark):
    # Ads made up for the test: one breaks every rule at once.
    df = spark.createDataFrame(
        [(1, "  ", None, None, "", None, None), (2, "t" * 201, "d", -1.0, "a" * 101, 3, None),
         (3, "ok", "d", 10.0, "me", 1, None)],
        "ad_id bigint, title string, description string, price double, author string, "
        "owner_id bigint, created_at timestamp")
    rows = {r.ad_id: r for r in quality.validate_ads(df).collect()}
    assert rows[1].errors == ["author_required", "description_required", "price_required",
                              "title_required"]
    assert rows[2].errors == ["author_too_long", "price_not_positive", "title_too_long"]
    assert rows[3].valid and rows[3].errors == []
