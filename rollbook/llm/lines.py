"""Removal of lines that many documents share: menus, footers, notices.

Lines are exploded, normalised and hashed; the documents that hold each hash
are counted; lines found in too many documents go, and the others are put
together again by their position.  The document with the largest id keeps the
line, so one copy of every line stays in the corpus.

Only hashes and positions are shuffled by line.  A line that a third of all
documents hold is counted map-side first, and the join that marks it has one
row on its other side, so adaptive execution can split it.  Texts meet the
positions of their dropped lines by id and text hash; equal rows share one list.

NULL and empty texts have one empty line.  Where ids repeat, the rows of an id
count as one document; NULL is such an id and the smallest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.session import materialize

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters as they are."""
    # lower() has a fast path for ASCII text, where it does just this.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def frequent_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Lines to drop: doc_id, body (hash of the text) and at, the sorted positions from 0."""
    body = F.xxhash64("text").alias("body")
    line = F.btrim(F.col("line"), F.lit(SPACE))
    exploded = docs.select("doc_id", body, F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    key = exploded.select("doc_id", "body", "at", line.alias("line")).where(F.length("line") >= min_chars)
    # Two hashes: at a trillion lines, one of 64 bits would take some different lines for equal.
    hashed = key.withColumn("line", lower_ascii(F.col("line"))).select(
        "doc_id", "body", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")
    )
    hashed = materialize(hashed, "lines")
    held = hashed.select("h1", "h2", "doc_id").distinct()
    shared = held.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs)
    # Written, so that the join below reads both sides through exchanges of its own and can split a hot line.
    shared = materialize(shared, "shared-lines")
    dropped = hashed.join(shared, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return dropped.groupBy("doc_id", "body").agg(F.sort_array(F.collect_set("at")).alias("at"))


def cut_frequent_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop every line of ``min_chars`` or more that ``min_docs`` or more documents hold.

    ``docs`` has doc_id and text.  Returns one row per row: row (the given row
    as a struct, so that no name can clash), n_lines, n_dropped and kept, the
    remaining lines.  Lines are compared without white space at their ends and
    without regard to the case of A-Z.
    """
    drops = frequent_lines(docs.select("doc_id", "text"), min_chars, min_docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_body"))
    marked = rows.join(drops, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_body") == F.col("body")), "left")
    parts = marked.select("row", "at", _lines(F.col("row.text")).alias("lines"), F.size(F.coalesce("at", F.array())).alias("n"))
    # The stretches between dropped lines, so that the work grows with the text alone.
    start = lambda k: F.coalesce(F.get("at", k - 1) + 1, F.lit(0))
    stop = lambda k: F.coalesce(F.get("at", k), F.size("lines"))
    stretch = F.transform(F.sequence(F.lit(0), F.col("n")), lambda k: F.slice("lines", start(k) + 1, stop(k) - start(k)))
    return parts.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.col("n").cast("long").alias("n_dropped"),
        F.when(F.col("n") == 0, F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(F.flatten(stretch), "\n")).alias("kept"),
    )
