"""The request-log stream on late, keyless and repeated requests."""

import datetime as dt

from tradewind.sources.tables import SCHEMAS
from tradewind.streaming.replays import RateLimitStream

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _request(request_id, received, sent, **values):
    """A request made up for the test; times are minutes after ``START``."""
    times = {"received_at": START + dt.timedelta(minutes=received), "ts": START + dt.timedelta(minutes=sent)}
    row = {"request_id": request_id, "scope": "signup", **times, **values}
    return tuple(row.get(name) for name in SCHEMAS["request_log"].fieldNames())


def test_every_request_gets_one_label(spark, tmp_path):
    landing = str(tmp_path / "landing")
    first = [_request(i, i, i, email="a@x.test") for i in range(7)]  # five are allowed
    first += [_request(7, 7, 7), _request(8, 8, 8, scope=None, email="a@x.test"), first[0]]
    second = [_request(20, 40, 40, email="b@x.test"), _request(21, 41, 20, email="b@x.test"), _request(22, 42, 20),
              _request(23, 43, 43, email="a@x.test"), _request(24, 62, 62, email="a@x.test"), first[3]]
    for rows in (first, second):
        spark.createDataFrame(rows, SCHEMAS["request_log"]).coalesce(1).write.mode("append").parquet(landing)
    got = sorted(map(tuple, RateLimitStream(spark, str(tmp_path / "work")).run(landing).collect()))
    throttled, late = {5, 6, 23}, {21, 22}
    assert got == [(i, i in late, None if i in late else i not in throttled) for i in [*range(9), *range(20, 25)]]
