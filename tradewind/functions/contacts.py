"""Contact cleaning expressions: phone layout, name splitting, slugs, money and addresses."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def phone_digits(value: Column) -> Column:
    """The value with every non-digit removed."""
    return F.regexp_replace(value, r"[^0-9]", "")


def standard_phone(value: Column) -> Column:
    """``+7(XXX)XXX-XX-XX`` for Russian numbers, otherwise the bare digits.

    11 digits starting with 7 or 8, or 10 digits starting with 9, are
    Russian numbers; their last ten digits are laid out.  Anything else,
    including a number with an extension, stays as all its digits.
    """
    digits = phone_digits(value)
    russian = digits.rlike(r"^[78][0-9]{10}$") | digits.rlike(r"^9[0-9]{9}$")
    d = F.substring(digits, -10, 10)
    laid_out = F.concat(F.lit("+7("), F.substring(d, 1, 3), F.lit(")"), F.substring(d, 4, 3),
                        F.lit("-"), F.substring(d, 7, 2), F.lit("-"), F.substring(d, 9, 2))
    return F.when(russian, laid_out).otherwise(digits)


def name_parts(last_name: Column, first_name: Column) -> tuple[Column, Column, Column]:
    """(last, first, middle) from the joined name text.

    The text ``last + ' ' + first`` is split on runs of white space.  Two
    tokens give (last, first, ''); three give all parts; any other count
    keeps the stored last name with empty first and middle names.
    """
    joined = F.concat(F.coalesce(last_name, F.lit("")), F.lit(" "), F.coalesce(first_name, F.lit("")))
    tokens = F.regexp_extract_all(joined, F.lit(r"(?U)\S+"), 0)
    n = F.size(tokens)
    two_or_three = n.isin(2, 3)
    last = F.when(two_or_three, F.get(tokens, 0)).otherwise(last_name)
    first = F.when(two_or_three, F.get(tokens, 1)).otherwise(F.lit(""))
    middle = F.when(n == 3, F.get(tokens, 2)).otherwise(F.lit(""))
    return last, first, middle


def money_text(amount: Column) -> Column:
    """Whole units with a space between thousand groups and a rouble sign: ``1 234 567 ₽``."""
    return F.concat(F.regexp_replace(F.format_number(amount, 0), ",", " "), F.lit(" ₽"))


def address_text(kind: Column, value: Column, city: Column, street: Column, house: Column) -> Column:
    """``city, street, д. house`` for an address contact, else the contact's value."""
    full = F.concat(F.coalesce(city, F.lit("")), F.lit(", "), F.coalesce(street, F.lit("")),
                    F.lit(", д. "), F.coalesce(house, F.lit("")))
    return F.when(kind == "address", full).otherwise(value)


# ------------------------------------------------------------------ slugs

_NOT_SLUG = re.compile(r"[^\w\s-]")
_DASHES = re.compile(r"[-\s]+")


def slugify_text(value: str | None) -> str | None:
    """URL slug of one name: NFKD to ASCII, lower case, keep word characters, '-' joins."""
    if value is None:
        return None
    ascii_text = unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")
    return _DASHES.sub("-", _NOT_SLUG.sub("", ascii_text.lower())).strip("-_")


@F.pandas_udf(T.StringType())
def _slugify_batch(names: pd.Series) -> pd.Series:
    return names.map(slugify_text)


def ascii_slug(name: Column) -> Column:
    """The slug of an ASCII-only name, computed in the JVM."""
    kept = F.regexp_replace(F.lower(name), r"[^a-z0-9_\s-]", "")
    joined = F.regexp_replace(kept, r"[-\s]+", "-")
    return F.regexp_replace(joined, r"^[-_]+|[-_]+$", "")


def non_ascii(name: Column) -> Column:
    return name.rlike(r"[^\x00-\x7F]")


def unicode_slug(name: Column) -> Column:
    """The slug of any name via Unicode decomposition (Arrow-batched Python)."""
    return _slugify_batch(name)
