"""Audit a store against its keys, NOT NULL rules and foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.store import Store

NOT_NULL = {
    "people_emails": ("person_id", "email", "is_primary"),
    "courses": ("name",),
    "batches": ("course_id", "batch_type"),
    "enrollments": ("person_id", "batch_id", "attended"),
    "certifications": ("person_id", "batch_id"),
}
UNIQUE = {
    "people": ("primary_email",),
    "people_emails": ("email",),
    "courses": ("name",),
    "batches": ("course_id", "batch_type", "start_date", "end_date"),
    "enrollments": ("person_id", "batch_id"),
    "certifications": ("person_id", "batch_id"),
}
FOREIGN = (
    ("people_emails", "person_id", "people"),
    ("enrollments", "person_id", "people"),
    ("certifications", "person_id", "people"),
    ("enrollments", "batch_id", "batches"),
    ("certifications", "batch_id", "batches"),
    ("batches", "course_id", "courses"),
)
ORDER = ("people", "people_emails", "courses", "batches", "enrollments", "certifications")


def _row(table: str, rule: str, count: DataFrame) -> DataFrame:
    return count.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("n").cast("bigint").alias("violations"))


def _repeated_keys(df: DataFrame, cols) -> DataFrame:
    """Key values held by more than one row; keys with a NULL part are exempt."""
    keyed = df.select(*cols).dropna()
    return keyed.groupBy(*cols).count().agg(F.count_if(F.col("count") > 1).alias("n"))


def _null_counts(table: str, df: DataFrame, cols) -> DataFrame:
    """NULLs in each column, all counted in one pass."""
    counts = df.agg(*(F.count_if(F.col(c).isNull()).alias(f"not_null({c})") for c in cols))
    found = counts.unpivot([], [F.col(f"`{c}`") for c in counts.columns], "rule", "n")
    return found.select(F.lit(table).alias("table_name"), "rule", F.col("n").cast("bigint").alias("violations"))


def check_constraints(store: Store) -> DataFrame:
    """Violations of every rule, one row for each, those without any included."""
    parts = []
    for t in ORDER:
        parts.append(_row(t, "primary_key(id)", _repeated_keys(store.table(t), ["id"])))
    for t, cols in NOT_NULL.items():
        parts.append(_null_counts(t, store.table(t), cols))
    for t in ORDER:
        cols = UNIQUE[t]
        parts.append(_row(t, f"unique({','.join(cols)})", _repeated_keys(store.table(t), list(cols))))
    for child, col, parent in FOREIGN:
        orphans = (
            store.table(child).select(col).filter(F.col(col).isNotNull())
            .join(store.table(parent).select(F.col("id").alias(col)), col, "left_anti")
            .agg(F.count("*").alias("n"))
        )
        parts.append(_row(child, f"foreign_key({col})", orphans))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
