"""Ad edits at table scale: partial patches and owner-checked replace, patch and delete.

Edits arrive as a table of change rows with a JSON payload and a ``seq``
order.  Payload field presence is told apart from an explicit null with
``map_contains_key`` on the parsed payload.  Every rule is set-based:

* each patch's supplied fields are validated on their own, so whether a
  patch applies never depends on earlier patches;
* a field's final value is the one from the applied change with the
  greatest ``seq`` that supplies it (an aggregate per ad);
* a change after the first applied delete of its ad finds no ad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions.checks import is_blank

AD_FIELDS = ("title", "description", "price", "author")
NOT_NULL_FIELDS = ("title", "description", "price", "author")
_PAYLOAD = T.MapType(T.StringType(), T.StringType())


def _field(payload: Column, name: str) -> tuple[Column, Column]:
    """(supplied, value) of one payload field; value is null for an explicit null."""
    return F.coalesce(F.map_contains_key(payload, name), F.lit(False)), F.try_element_at(payload, F.lit(name))


def _field_errors(payload: Column) -> Column:
    """Rule names broken by the fields a payload supplies (null values are judged elsewhere)."""
    title_s, title = _field(payload, "title")
    author_s, author = _field(payload, "author")
    price_s, price = _field(payload, "price")
    desc_s, _ = _field(payload, "description")
    price_num = price.try_cast("decimal(10,2)")
    rules = [
        ("title_required", title_s & title.isNotNull() & is_blank(title)),
        ("title_too_long", title_s & (F.length(title) > 200)),
        ("author_required", author_s & author.isNotNull() & is_blank(author)),
        ("author_too_long", author_s & (F.length(author) > 100)),
        ("price_invalid", price_s & price.isNotNull() & price_num.isNull()),
        ("price_not_positive", price_s & (price_num <= 0)),
        ("no_fields", ~(title_s | author_s | price_s | desc_s)),
    ]
    flagged = [F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]
    return F.array_compact(F.array(*flagged))


def _explicit_nulls(payload: Column) -> Column:
    """Names of supplied fields whose value is an explicit null."""
    flagged = []
    for name in AD_FIELDS:
        supplied, value = _field(payload, name)
        flagged.append(F.when(supplied & value.isNull(), F.lit(name)))
    return F.array_compact(F.array(*flagged))


def _apply_fields(ads: DataFrame, applied: DataFrame, policy: str) -> DataFrame:
    """Ads with every field set from the applied change of greatest seq that supplies it."""
    aggs = []
    for name in AD_FIELDS:
        supplied, value = _field(F.col("_p"), name)
        use = supplied if policy != "ignore" else supplied & value.isNotNull()
        aggs.append(F.max(F.when(use, F.struct(F.col("seq"), value.alias("v")))).alias(f"_{name}"))
    latest = applied.groupBy("ad_id").agg(*aggs)
    out = ads.join(latest, "ad_id", "left")
    cols = []
    for f in ads.schema.fields:
        if f.name in AD_FIELDS:
            new = F.col(f"_{f.name}.v").cast(f.dataType)
            cols.append(F.when(F.col(f"_{f.name}").isNotNull(), new).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return out.select(*cols)


def patch_records(ads: DataFrame, patches: DataFrame, policy: str = "ignore") -> dict[str, DataFrame]:
    """Apply partial edits ``(patch_id, ad_id, seq, payload)``; returns outcomes and the new ads.

    Null policies for a field supplied as JSON null: ``ignore`` skips it,
    ``reject`` refuses the patch (``null_rejected``), ``assign`` sets it and
    a NOT NULL field then refuses the patch (``null_refused``).  Other
    outcomes: ``invalid`` (a supplied value breaks a rule), ``not_found``,
    ``applied``.
    """
    if policy not in ("ignore", "reject", "assign"):
        raise ValueError(policy)
    parsed = patches.withColumn("_p", F.from_json("payload", _PAYLOAD))
    nulls = _explicit_nulls(F.col("_p"))
    not_null_hit = F.exists(nulls, lambda n: n.isin(*NOT_NULL_FIELDS))
    errors = _field_errors(F.col("_p"))
    exists = ads.select("ad_id", F.lit(True).alias("_exists"))
    judged = parsed.join(exists, "ad_id", "left")
    outcome = (F.when(F.col("_p").isNull(), "invalid")
               .when(F.col("_exists").isNull(), "not_found")
               .when(F.size(errors) > 0, "invalid"))
    if policy == "reject":
        outcome = outcome.when(F.size(nulls) > 0, "null_rejected")
    elif policy == "assign":
        outcome = outcome.when(not_null_hit, "null_refused")
    judged = judged.withColumn("outcome", outcome.otherwise("applied")).withColumn("errors", errors)
    applied = judged.filter(F.col("outcome") == "applied")
    return {"outcomes": judged.select("patch_id", "ad_id", "seq", "outcome", "errors"),
            "ads": _apply_fields(ads, applied, policy)}


def apply_owned_changes(ads: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Replace, patch or delete ads only for their owner.

    ``changes``: change_id, seq, actor_id, ad_id, op ('replace', 'patch',
    'delete'), payload.  Outcomes, first failing check wins: ``invalid``
    (unknown op, or a payload that breaks a rule; a replace must supply
    title, description, price and author), ``not_found`` (no such ad, or
    after the ad's first applied delete), ``forbidden`` (actor is not the
    owner), ``applied``.
    """
    parsed = changes.withColumn("_p", F.from_json("payload", _PAYLOAD))
    errors = _field_errors(F.col("_p"))
    replace_missing = F.exists(F.array(*[F.lit(n) for n in AD_FIELDS]),
                               lambda n: ~F.coalesce(F.map_contains_key(F.col("_p"), n), F.lit(False)))
    bad_payload = (F.col("_p").isNull() | (F.size(errors) > 0)
                   | (F.size(_explicit_nulls(F.col("_p"))) > 0))
    invalid = (~F.col("op").isin("replace", "patch", "delete")
               | ((F.col("op") != "delete") & bad_payload)
               | ((F.col("op") == "replace") & replace_missing))
    owners = ads.select("ad_id", F.col("owner_id").alias("_owner"), F.lit(True).alias("_exists"))
    judged = parsed.withColumn("_invalid", F.coalesce(invalid, F.lit(True))).join(owners, "ad_id", "left")
    owner_ok = F.coalesce(F.col("actor_id") == F.col("_owner"), F.lit(False))
    first_delete = (judged.filter(~F.col("_invalid") & F.col("_exists").isNotNull() & owner_ok
                              & (F.col("op") == "delete"))
                    .groupBy("ad_id").agg(F.min("seq").alias("_deleted_at")))
    judged = judged.join(first_delete, "ad_id", "left")
    gone = F.col("_exists").isNull() | F.coalesce(F.col("seq") > F.col("_deleted_at"), F.lit(False))
    outcome = (F.when(F.col("_invalid"), "invalid").when(gone, "not_found")
               .when(~owner_ok, "forbidden").otherwise("applied"))
    judged = judged.withColumn("outcome", outcome)
    applied = judged.filter((F.col("outcome") == "applied") & (F.col("op") != "delete"))
    deleted = judged.filter((F.col("outcome") == "applied") & (F.col("op") == "delete")).select("ad_id")
    new_ads = _apply_fields(ads, applied, "assign").join(deleted, "ad_id", "left_anti")
    return {"outcomes": judged.select("change_id", "ad_id", "op", "actor_id", "outcome"),
            "ads": new_ads}
