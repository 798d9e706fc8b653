import datetime as dt
import os

import pytest

from tradewind.plans import orders
from tradewind.sources.tables import SCHEMAS
from tests.compare import assert_same

JOBS = [
    (orders.first_offer, orders.FIRST_OFFER_SQL),
    (orders.price_order_lines, orders.PRICE_ORDER_LINES_SQL),
    (orders.partner_order_report, orders.PARTNER_ORDER_REPORT_SQL),
    (orders.order_documents, orders.ORDER_DOCUMENTS_SQL),
    (orders.basket_summaries, orders.BASKET_SUMMARIES_SQL),
    (orders.partner_summary, orders.PARTNER_SUMMARY_SQL),
    (orders.order_history, orders.ORDER_HISTORY_SQL),
    (orders.stock_shortages, orders.STOCK_SHORTAGES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_root, tables, job, sql):
    root = os.path.join(data_root, tables)
    assert_same(job(spark, root), sql, root)


def test_report_is_newest_first(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    assert_same(orders.partner_order_report(spark, root), orders.PARTNER_ORDER_REPORT_SQL,
                root, ordered=True)


def test_report_keeps_repeated_and_incomplete_rows_apart(spark, tmp_path):
    """An order or account that is listed twice gives a row each time, with the order's lines once."""
    day = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    tables = {
        "purchase_lines": [dict(line_id=i, purchase_id=p, product_id=1, shop_id=s, quantity=2)
                           for i, p, s in [(1, 1, 5), (2, 1, 5), (2, 1, 5), (3, 2, 5), (4, 3, None), (5, None, 5), (6, 9, 5)]],
        "purchases": [dict(purchase_id=p, account_id=a, dt=d, status=s) for p, a, d, s in
                      [(1, 7, day, "new"), (1, 7, day, "new"), (2, 8, day, "sent"), (3, None, None, None), (None, 7, day, "new")]],
        "accounts": [dict(account_id=a, email=e) for a, e in [(7, "a@x.test"), (8, "b@x.test"), (8, "b@x.test")]],
        "products": [dict(product_id=1, name="Lamp")],
        "offers": [dict(offer_id=1, product_id=1, shop_id=5, price=10, model="M", quantity=1)],
    }
    for name, rows in tables.items():
        rows = [tuple(row.get(column) for column in SCHEMAS[name].fieldNames()) for row in rows]
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = [(r.purchase_id, r.shop_id, r.email, r.total, [line.line_id for line in r.lines])
           for r in orders.partner_order_report(spark, str(tmp_path)).collect()]
    assert got == [(2, 5, "b@x.test", 20, [3])] * 2 + [(1, 5, "a@x.test", 60, [1, 2, 2])] * 2 + [(3, None, None, 0, [4])]


def test_report_moves_no_nested_lines(spark, data_root):
    """Once lines are grouped, neither the headers nor the order of the report need another shuffle."""
    report = orders.partner_order_report(spark, os.path.join(data_root, "sf0.001"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("collect_list")]
