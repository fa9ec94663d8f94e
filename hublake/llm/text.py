"""Words of a text: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One or more of space, tab, line feed, vertical tab, form feed, carriage return.
# Python's bytes.split() breaks at the same six characters.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def word_count(text: Column) -> Column:
    """Number of words as a long."""
    return F.size(words(text)).cast("long")


def only(df: DataFrame, **columns: str) -> DataFrame:
    """``df`` reduced to the named columns, renamed: ``only(docs, key="doc_id")``.

    Operators work on frames of their own column names, so extra columns of
    the input can't clash with theirs.
    """
    return df.select(*[F.col(f"`{source}`").alias(name) for name, source in columns.items()])
