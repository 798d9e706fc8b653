"""Account-side bulk changes: shop order-taking states and email confirmations.

Both take a table of requests ordered by ``seq`` and return one outcome per
request plus the next snapshot; "first" and "last" per key are aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_shop_states(shops: DataFrame, accounts: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Set the order-taking flag of every shop of a shop-type account.

    ``changes``: change_id, seq, account_id, state (boolean, may be null).
    Outcomes, first failing check wins: ``not_shop_user`` (account missing
    or not of type 'shop'), ``missing_state``, ``no_shop``, ``applied``.
    A shop takes the state of its owner's applied change with the greatest seq.
    """
    kinds = accounts.select("account_id", F.col("type").alias("_type"))
    owned = shops.groupBy("account_id").agg(F.count(F.lit(1)).alias("_shops"))
    judged = changes.join(kinds, "account_id", "left").join(owned, "account_id", "left")
    outcome = (F.when(F.coalesce(F.col("_type") != "shop", F.lit(True)), "not_shop_user")
               .when(F.col("state").isNull(), "missing_state")
               .when(F.col("_shops").isNull(), "no_shop").otherwise("applied"))
    judged = judged.withColumn("outcome", outcome)
    latest = (judged.filter(F.col("outcome") == "applied").groupBy("account_id")
              .agg(F.max(F.struct("seq", "state")).state.alias("_new")))
    new_shops = (shops.join(latest, "account_id", "left")
                 .withColumn("state", F.coalesce("_new", "state")).drop("_new")
                 .select(*shops.columns))
    return {"outcomes": judged.select("change_id", "account_id", "state", "outcome"),
            "shops": new_shops}


def reconcile_confirmations(users: DataFrame, tokens: DataFrame, attempts: DataFrame) -> dict[str, DataFrame]:
    """Match confirmation attempts to users and unused tokens.

    ``users``: account_id, email, is_active; ``tokens``: account_id, key;
    ``attempts``: attempt_id, seq, email, key.  The user is found by exact
    email (the smallest id when an email repeats).  Outcomes:
    ``unknown_user``, ``wrong_token`` (no such token for that user),
    ``token_used`` (an earlier attempt already used it), ``activated``.
    Tokens have no expiry; an activated user's token is used up.
    """
    by_email = users.groupBy("email").agg(F.min("account_id").alias("_user"))
    valid = tokens.select(F.col("account_id").alias("_user"), "key", F.lit(True).alias("_token"))
    judged = (attempts.join(by_email, "email", "left")
              .join(valid, ["_user", "key"], "left"))
    first_use = (judged.filter(F.col("_token").isNotNull()).groupBy("_user", "key")
                 .agg(F.min("seq").alias("_first")))
    judged = judged.join(first_use, ["_user", "key"], "left")
    outcome = (F.when(F.col("_user").isNull(), "unknown_user")
               .when(F.col("_token").isNull(), "wrong_token")
               .when(F.col("seq") > F.col("_first"), "token_used").otherwise("activated"))
    judged = judged.withColumn("outcome", outcome)
    activated = judged.filter(F.col("outcome") == "activated").select(
        F.col("_user").alias("account_id"), "key")
    new_users = (users.join(activated.select("account_id", F.lit(True).alias("_on")).distinct(),
                            "account_id", "left")
                 .withColumn("is_active", F.col("is_active") | F.coalesce("_on", F.lit(False)))
                 .drop("_on").select(*users.columns))
    left_tokens = tokens.join(activated, ["account_id", "key"], "left_anti")
    return {"outcomes": judged.select("attempt_id", F.col("_user").alias("account_id"), "outcome"),
            "users": new_users, "tokens": left_tokens}
