"""Text tests and clean-ups used by the landing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hublake.schemas import MISSING_VALUE_TOKENS

# Optional sign, digits, then optionally a point and more digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def null_missing_tokens(c: Column) -> Column:
    """Turn a value equal to one of the missing-value tokens into null.

    Only exact matches count: surrounding spaces or another case keep the
    value as it is.
    """
    return F.when(c.isin(MISSING_VALUE_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_plain_decimal(c: Column) -> Column:
    """True when the text is a plain decimal number; null stays null."""
    return c.rlike(PLAIN_DECIMAL_PATTERN)


def plain_decimal_is_negative(c: Column) -> Column:
    """For a plain decimal text: true when it is below zero.

    Decided on the text, so no rounding can turn -0.001 into zero and
    '-0.00' counts as zero.
    """
    return c.startswith("-") & c.rlike("[1-9]")


def char_length(c: Column) -> Column:
    """Length in characters (not bytes)."""
    return F.char_length(c)
