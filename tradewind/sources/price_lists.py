"""Supplier price lists landed as YAML text: parse each file into one typed row.

Spark has no YAML reader, so each body is parsed by PyYAML's safe loader (its
libyaml-backed form when installed, several times faster) inside an
Arrow-batched ``mapInArrow`` stage: the files stay partitioned across
executors and each is parsed exactly once.  The output has a declared
schema: the verdict (``accepted``/``error``), the shop header and the
categories and goods as arrays of structs, ready to ``explode``.

Verdicts, checked in this order (the first failing check is the error):
``bad_yaml`` (not valid YAML), ``empty`` (empty document or not a mapping),
``no_shop`` (shop missing or blank), ``bad_goods`` (a good lacks id,
category, name, price, price_rrc or quantity, or one of id, category,
price, price_rrc, quantity is not an integer).  An absent goods list is
valid and has no goods.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_GOOD_KEYS = ("id", "category", "name", "price", "price_rrc", "quantity")
INTEGER_GOOD_KEYS = ("id", "category", "price", "price_rrc", "quantity")

_PARAMS = T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                    T.StructField("value", T.StringType())]))
CATEGORY = T.StructType([T.StructField("position", T.IntegerType()),
                         T.StructField("id", T.LongType()),
                         T.StructField("name", T.StringType())])
GOOD = T.StructType([T.StructField("position", T.IntegerType()),
                     T.StructField("id", T.LongType()),
                     T.StructField("category", T.LongType()),
                     T.StructField("model", T.StringType()),
                     T.StructField("name", T.StringType()),
                     T.StructField("price", T.LongType()),
                     T.StructField("price_rrc", T.LongType()),
                     T.StructField("quantity", T.LongType()),
                     T.StructField("parameters", _PARAMS)])
PARSED = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("shop", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("goods_count", T.LongType()),
    T.StructField("categories", T.ArrayType(CATEGORY)),
    T.StructField("goods", T.ArrayType(GOOD)),
])


# The libyaml-backed safe loader when PyYAML was built with it; the same documents load alike.
_SAFE_LOADER = getattr(yaml, "CSafeLoader", yaml.SafeLoader)


class _TextLoader(_SAFE_LOADER):
    """Keeps dates as the text they are written as, so an impossible date is no error."""


def _as_written(loader, node):
    return loader.construct_scalar(node)


_TextLoader.add_constructor("tag:yaml.org,2002:timestamp", _as_written)


def _is_int(value) -> bool:
    """An integer that fits into a bigint column."""
    return isinstance(value, int) and not isinstance(value, bool) and -2**63 <= value < 2**63


def _header_texts(root: yaml.Node | None) -> dict[str, str | None]:
    """shop and url as they are written, so that 007 stays 007 and yes stays yes."""
    if not isinstance(root, yaml.MappingNode):
        return {}
    return {key.value: None if value.tag == "tag:yaml.org,2002:null" else value.value
            for key, value in root.value
            if key.value in ("shop", "url") and isinstance(value, yaml.ScalarNode)}


def _load(body: str) -> tuple[object, dict[str, str | None]]:
    """The document and its header texts; the text is read once for both."""
    loader = _TextLoader(body)
    try:
        root = loader.get_single_node()
        written = _header_texts(root)  # before merge keys are filled in
        return None if root is None else loader.construct_document(root), written
    finally:
        loader.dispose()


def _text(value) -> str | None:
    return None if value is None else str(value)


def parse_price_list(body: str | None) -> dict:
    """Verdict and typed content of one price-list body (see module docstring)."""
    out = {"accepted": False, "error": None, "shop": None, "url": None, "goods_count": None,
           "categories": None, "goods": None}
    try:
        doc, written = _load(body) if body is not None else (None, {})
    except (yaml.YAMLError, ValueError, RecursionError):  # no YAML, or a value that Python can't hold
        out["error"] = "bad_yaml"
        return out
    if not isinstance(doc, dict):
        out["error"] = "empty"
        return out
    out["shop"] = shop = written.get("shop", _text(doc.get("shop")))
    out["url"] = written.get("url", _text(doc.get("url")))
    if shop is None or not shop.strip():
        out["error"] = "no_shop"
        return out
    goods = doc.get("goods") or []
    if not isinstance(goods, list):
        out["error"] = "bad_goods"
        return out
    parsed_goods = []
    for pos, good in enumerate(goods):
        if (not isinstance(good, dict) or any(k not in good for k in REQUIRED_GOOD_KEYS)
                or not all(_is_int(good[k]) for k in INTEGER_GOOD_KEYS)):
            out["error"] = "bad_goods"
            return out
        params = good.get("parameters") or {}
        parsed_goods.append({
            "position": pos, "id": good["id"], "category": good["category"],
            "model": _text(good.get("model")) or "", "name": _text(good["name"]),
            "price": good["price"], "price_rrc": good["price_rrc"], "quantity": good["quantity"],
            "parameters": [{"name": str(k), "value": str(v)} for k, v in params.items()]
            if isinstance(params, dict) else [],
        })
    categories = doc.get("categories") or []
    parsed_categories = [
        {"position": pos, "id": c.get("id"), "name": _text(c.get("name"))}
        for pos, c in enumerate(categories if isinstance(categories, list) else [])
        if isinstance(c, dict) and _is_int(c.get("id"))]
    out.update(accepted=True, goods_count=len(parsed_goods), categories=parsed_categories,
               goods=parsed_goods)
    return out


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(PARSED)
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            row.update(parse_price_list(row.pop("body")))
            rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def parse_price_lists(files: DataFrame) -> DataFrame:
    """Parse landed price lists: file_id, account_id, name, received_at plus the parsed fields.

    Every file column travels through the same Arrow stage, so parsing
    needs no join and no shuffle.
    """
    cols = files.select("file_id", "account_id", "name", "received_at", "body")
    return cols.mapInArrow(_parse_batches, PARSED)


def landed_price_lists(landed: DataFrame) -> DataFrame:
    """Price-list rows of the landed files, one per file id."""
    return (landed.filter(F.col("kind") == "price_list")
            .select("file_id", "account_id", "name", "received_at", "body")
            .dropDuplicates(["file_id"]))
