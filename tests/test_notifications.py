import os
import tempfile

import pytest

from tradewind.plans import notifications
from tests.compare import assert_same, duck_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_order_messages_match_sql(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    assert_same(notifications.order_notifications(spark, root),
                notifications.ORDER_NOTIFICATIONS_SQL, root)


def test_outbox_counts(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    got = {r.type: r for r in notifications.outbox_scan(spark, root).collect()}
    _, orders = duck_rows("SELECT count(*) FROM purchases WHERE status = 'new'", root)
    _, signups = duck_rows("SELECT count(DISTINCT request_id) FROM request_log "
                           "WHERE scope = 'signup' AND email IS NOT NULL", root)
    assert got["order_confirmation"].messages == orders[0][0]
    assert got["confirm_email"].messages == signups[0][0]
    assert all(r.messages == r.event_ids for r in got.values())


def test_missing_outbox_gives_no_rows(spark):
    missing = os.path.join(tempfile.mkdtemp(), "nothing-here")
    assert notifications.scan_outbox(spark, missing).count() == 0


def test_appends_never_overwrite(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    from tradewind.sources.tables import Tables
    t = Tables(spark, root)
    msgs = notifications.as_outbox(notifications.order_messages(
        t.purchases, t.purchase_lines, t.offers, t.products, t.accounts))
    path = os.path.join(tempfile.mkdtemp(), "outbox")
    notifications.write_outbox(msgs, path)
    notifications.write_outbox(msgs, path)
    scanned = notifications.scan_outbox(spark, path)
    n = msgs.count()
    assert scanned.count() == 2 * n
    assert scanned.select("event_id").distinct().count() == 2 * n
