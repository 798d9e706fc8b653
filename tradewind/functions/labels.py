"""Display labels and colors of order statuses, as column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses in lifecycle order with their Russian display labels.
STATUS_LABELS = {
    "basket": "Статус корзины",
    "new": "Новый",
    "confirmed": "Подтвержден",
    "assembled": "Собран",
    "sent": "Отправлен",
    "delivered": "Доставлен",
    "canceled": "Отменен",
}

# Badge colors by what a status means to the shop: silver asks for nothing yet, warm colors wait
# for the shop, blue ones are on their way, green is done and red has stopped.
STATUS_COLORS = {
    "basket": "silver",
    "new": "orange",
    "confirmed": "gold",
    "assembled": "skyblue",
    "sent": "blue",
    "delivered": "green",
    "canceled": "red",
}
DEFAULT_STATUS_COLOR = "gray"


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    table = F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])
    return F.try_element_at(table, key)


def status_label(status: Column) -> Column:
    """The status's display label, or the status text itself when unknown."""
    return F.coalesce(_lookup(STATUS_LABELS, status), status)


def status_color(status: Column) -> Column:
    return F.coalesce(_lookup(STATUS_COLORS, status), F.lit(DEFAULT_STATUS_COLOR))


def status_label_sql(column: str) -> str:
    """The same label mapping as a SQL CASE expression."""
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STATUS_LABELS.items())
    return f"CASE {column} {arms} ELSE {column} END"
