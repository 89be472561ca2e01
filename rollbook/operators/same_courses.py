"""Unite courses that were entered more than once under nearly the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import WHITESPACE, strip_ws
from rollbook.operators.ingest import BATCH_KEY
from rollbook.store import Store


def folded_name(c) -> Column:
    """A name in lower case, without outer white space and with single spaces inside."""
    return F.lower(F.regexp_replace(strip_ws(c), f"[{WHITESPACE}]+", " "))


def _with_kept(df: DataFrame, *key) -> DataFrame:
    """Add ``kept``, the smallest id among the rows with an equal key; NULL equals NULL."""
    return df.withColumn("kept", F.min("id").over(Window.partitionBy(*key)))


def _moved(df: DataFrame, kept: DataFrame, col: str) -> DataFrame:
    """Point ``col`` at the row that stays, where its row goes."""
    gone = kept.filter("id <> kept").select(F.col("id").alias(col), F.col("kept").alias("_kept"))
    columns = [F.coalesce("_kept", col).alias(c) if c == col else F.col(c) for c in df.columns]
    return df.join(gone, col, "left").select(*columns)


def merge_duplicate_courses(store: Store) -> tuple[Store, DataFrame]:
    """The store with one course per name, and (table_name, removed_id, kept_id) for every row that went.

    Of equal rows the one with the smallest id stays unchanged.  Batches of one
    course with equal type and dates then become one too, and each person keeps one
    enrollment and one certification per batch.
    """
    courses = _with_kept(store.courses, folded_name("name"))
    batches = _with_kept(_moved(store.batches, courses, "course_id"), *BATCH_KEY)
    marked = {"courses": courses, "batches": batches}
    for name in ("enrollments", "certifications"):
        marked[name] = _with_kept(_moved(store.table(name), batches, "batch_id"), "person_id", "batch_id")
    removed = None
    for name, df in marked.items():
        part = df.filter("id <> kept").select(
            F.lit(name).alias("table_name"), F.col("id").alias("removed_id"), F.col("kept").alias("kept_id")
        )
        removed = part if removed is None else removed.unionByName(part)
    return store.replace(**{name: df.filter("id = kept") for name, df in marked.items()}), removed


def enrollments_by_course(store: Store) -> DataFrame:
    """Every enrollment with its batch's course and the certificate of its person and batch."""
    batches = store.batches.select(F.col("id").alias("batch_id"), "course_id")
    courses = store.courses.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    certificates = store.certifications.select("person_id", "batch_id", "certificate_id")
    return (
        store.enrollments.select(F.col("id").alias("enrollment_id"), "person_id", "batch_id")
        .join(certificates, ["person_id", "batch_id"], "left")
        .join(batches, "batch_id", "left")
        .join(courses, "course_id", "left")
        .select("enrollment_id", "person_id", "batch_id", "course_id", "course_name", "certificate_id")
    )
