"""CSV entries by round trip through files and splits of many sizes."""

import csv
import io
import random

import pytest

from tradewind.sources.contacts_csv import scan_phone_book
from tradewind.sources.csv_entries import read_csv_entries


@pytest.fixture
def small_splits(spark):
    """Splits of a few lines each, so that fields go on in the next ones."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")
    before = {name: spark.conf.get(name, None) for name in names}
    yield lambda size: [spark.conf.set(name, value) for name, value in zip(names, (size, 1, 1))]
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("split", [1500, 1 << 27])
def test_entries_keep_order_and_fields(spark, tmp_path, small_splits, split):
    pick = random.Random(split)
    pieces = ["a", " ", ",", '"', '""', "\n", "\n\n", "\r\n", "\r", "\\", "\\\"", "Ж", "\t", "", "'", "x" * 90]
    long = "one line\n" * 400  # longer than a split
    entries = [["".join(pick.choices(pieces, k=pick.randrange(7))) for _ in range(pick.choice([1, 3, 6, 7, 9]))] for _ in range(300)]
    entries[50], entries[299] = [long, "a"], ["b"] * 6 + [long]
    (tmp_path / "book").mkdir()
    for i, start in enumerate((0, 130, 131)):
        text = io.StringIO(newline="")
        csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(entries[start:(130, 131, 300)[i]])
        (tmp_path / "book" / f"part-{i}.csv").write_bytes(text.getvalue().encode())
    small_splits(split)
    rows = read_csv_entries(spark, str(tmp_path / "book")).collect()
    assert {r.entry_no: r.fields for r in rows} == dict(enumerate(entries, 1)) and len(rows) == len(entries)

    book = {r.entry_no: tuple(r)[1:] for r in scan_phone_book(spark, str(tmp_path / "book"), str(tmp_path / "short")).collect()}
    assert book == {i: ("ok", *[*e, ""][:7]) if len(e) > 5 else ("short", *[None] * 7) for i, e in enumerate(entries, 1)}
    short = spark.read.parquet(str(tmp_path / "short")).collect()
    assert {r.entry_no: r.fields for r in short} == {i: e for i, e in enumerate(entries, 1) if len(e) < 6}
