"""Flags and display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import clean, col_of

ATTENDED_TRUE = ("yes", "1", "true")


def parse_attended(c) -> Column:
    """1 when the stripped value is yes, 1 or true in any case, else 0."""
    return F.when(F.lower(clean(col_of(c))).isin(*ATTENDED_TRUE), F.lit(1)).otherwise(F.lit(0))


def form_checkbox(c) -> Column:
    """1 only for exactly '1', as an edit form's ticked box posts it."""
    return F.when(col_of(c) == "1", F.lit(1)).otherwise(F.lit(0))


def none_text(c) -> Column:
    """Text for display where a missing value shows as 'None'."""
    return F.coalesce(col_of(c), F.lit("None"))


def dash_if_blank(c) -> Column:
    """The value, or an em dash when NULL or ''."""
    c = col_of(c)
    return F.when(c.isNull() | (c == ""), F.lit("—")).otherwise(c)


def capitalize(c) -> Column:
    """First character upper-cased, the rest lower-cased (one word, unlike initcap)."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))
