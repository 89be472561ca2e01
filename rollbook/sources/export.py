"""Writing results for people outside Spark: CSV exports of search results."""

from __future__ import annotations

from pyspark.sql import DataFrame

EXPORT_HEADERS = (
    ("id", "ID"),
    ("first_name", "First Name"),
    ("last_name", "Last Name"),
    ("primary_email", "Email"),
    ("city", "City"),
    ("country", "Country"),
)


def export_people(df: DataFrame, path: str) -> None:
    """Write a people result as CSV with display headers, in the result's order.

    The dialect matches common spreadsheet CSV: quotes doubled, values never
    trimmed, '' written as an empty cell, lines ended by CRLF.  Every output
    file carries the header.
    """
    out = df.select(*[df[c].cast("string").alias(h) for c, h in EXPORT_HEADERS])
    (
        out.write.option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("lineSep", "\r\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
