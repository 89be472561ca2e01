"""Approximate feed statistics: distinct participants and the busiest courses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import clean

def _valid(feed: DataFrame) -> DataFrame:
    return feed.select(clean("course").alias("course"), clean("primary_email").alias("email")).filter(
        F.col("course").isNotNull() & F.col("email").isNotNull()
    )


def distinct_participants(feed: DataFrame) -> DataFrame:
    """Per course, its number of distinct participant emails (an exact estimate).

    Sketches such as HyperLogLog cannot promise a small relative error for
    small courses (one hash collision among 18 emails is already 5.6%).  The
    exact count stays distributed: Spark removes repeated (course, email)
    pairs within each task, shuffles the pairs by pair, and counts per course
    with partial aggregation, so no task holds a course's whole email set.
    """
    return _valid(feed).groupBy("course").agg(F.count_distinct("email").cast("double").alias("participants_est"))


def top_courses(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k courses with the most valid rows and their row counts.

    Counting is exact: partial aggregation collapses the feed to one row per
    course per task before the shuffle, so exact counts cost no more than a
    frequency sketch here, and are within any stated error.
    """
    counts = _valid(feed).groupBy("course").agg(F.count("*").cast("double").alias("rows_est"))
    return counts.orderBy(F.desc("rows_est"), "course").limit(k)
