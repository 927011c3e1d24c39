"""Facility ids and facility codes.

A facility code joins the two halves of a business code with '-'.  Feeds
disagree on zero padding ('0000000010' vs '10'), so the normalised form drops
leading zeros of all-digit parts; text is never cast to a number, so long
digit strings keep their exact value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]+\z"


def is_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits; null input gives false."""
    return F.coalesce(c.rlike(_DIGITS), F.lit(False))


def to_id(c: Column) -> Column:
    """Digits-only text as a bigint (leading zeros allowed), otherwise null."""
    return F.when(is_digits(c), c.try_cast("bigint"))


def is_id(c: Column) -> Column:
    """True for digits-only text that fits a bigint; null input gives false."""
    return to_id(c).isNotNull()


def normalized_part(c: Column) -> Column:
    """An all-digit part without its leading zeros ('000' gives '0'); other text unchanged."""
    return F.when(is_digits(c), F.regexp_replace(c, r"^0+(?=[0-9])", "")).otherwise(c)


def literal_code(code1: Column, code2: Column) -> Column:
    """code1 || '-' || code2 as sent; null if either part is null."""
    return F.concat(code1, F.lit("-"), code2)


def normalized_code(code1: Column, code2: Column) -> Column:
    """Facility code with the leading zeros of all-digit parts removed."""
    return F.concat(normalized_part(code1), F.lit("-"), normalized_part(code2))


def integer_code(code1: Column, code2: Column) -> Column:
    """Both parts written as decimal integers, or null unless both are digits only."""
    return F.when(is_digits(code1) & is_digits(code2), normalized_code(code1, code2))
