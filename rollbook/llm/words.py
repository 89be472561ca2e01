"""Words as the corpus operators count them.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  All other
characters, no-break spaces included, belong to words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BREAK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAK), "")


def word_count(text: Column) -> Column:
    """The number of words as a long, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def set_apart(table: DataFrame, results: tuple[str, ...]) -> DataFrame:
    """The table with ``given_`` before the name of each column that is called like a result."""
    return table.withColumnsRenamed({c: f"given_{c}" for c in table.columns if c in results})
