"""Cohort search: composable filters over each person's enrollment rows.

A person matches when at least one of their joined rows (person, one
enrollment, its batch, course and certification) meets every set filter at
once.  People without enrollments contribute one row whose enrollment parts
are NULL, so "lacks a waiver" and "lacks a certificate" match them.

Instead of joining every person to every enrollment and de-duplicating, the
conditions on enrollment rows are evaluated over enrollments alone and the
matching person ids are semi-joined back to people: the person-side shuffle
carries one key per matching enrollment, not whole rows.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import blank, like_contains, present
from rollbook.schema import SEARCH_COLUMNS
from rollbook.store import Store

PERSON_ORDER = ("first_name", "last_name", "id")


BATCH_PARTS = ("batch_type", "start_date", "course_id", "course_name")
COURSE_PARTS = ("course_id", "course_name")


def enrollment_rows(store: Store, needs=None) -> DataFrame:
    """Each enrollment with its batch, course and certification (NULL when absent).

    ``needs`` names the columns a caller reads; joins that add none of them
    are left out.  Every join is a left join on the joined table's key, so a
    left-out join can only have added columns, never removed rows.
    """
    needs = None if needs is None else set(needs)

    def wants(cols):
        return needs is None or bool(needs & set(cols))

    rows = store.enrollments.select(
        F.col("id").alias("enrollment_id"), "person_id", "batch_id", "fee_waiver"
    )
    if wants(BATCH_PARTS):
        b = store.batches.select(
            F.col("id").alias("batch_id"), F.col("course_id").alias("_course"), "batch_type", "start_date"
        )
        rows = rows.join(b, "batch_id", "left")
        if wants(COURSE_PARTS):
            # The course id of a row is the joined course's, NULL when the course is missing.
            c = store.courses.select(
                F.col("id").alias("_course"), F.col("id").alias("course_id"), F.col("name").alias("course_name")
            )
            rows = rows.join(c, "_course", "left")
        rows = rows.drop("_course")
    if wants(("certificate_id",)):
        cert = store.certifications.select("person_id", "batch_id", "certificate_id")
        rows = rows.join(cert, ["person_id", "batch_id"], "left")
    return rows


def person_activity(store: Store) -> DataFrame:
    """People left-joined to their enrollment rows; one padded row for a person with none."""
    p = store.people.select(
        F.col("id").alias("person_id"), "first_name", "last_name", "primary_email", "country"
    )
    rows = p.join(enrollment_rows(store), "person_id", "left")
    return rows.select(
        "person_id",
        "first_name",
        "last_name",
        "primary_email",
        "country",
        "enrollment_id",
        "fee_waiver",
        "batch_id",
        "batch_type",
        "start_date",
        "course_id",
        "course_name",
        "certificate_id",
    )


@dataclasses.dataclass(frozen=True)
class Filters:
    """Search arguments; None (or blank text) leaves a filter unset.

    ``waiver`` is a text to look for, or 'none' for "no waiver"; ``has_cert``
    is 'yes' or 'no'; 'any' unsets waiver, has_cert and batch_type.
    """

    q: str | None = None
    course: int | None = None
    waiver: str | None = None
    has_cert: str | None = None
    batch_type: str | None = None
    country: str | None = None
    start_from: str | None = None
    start_to: str | None = None

    def normalized(self) -> "Filters":
        def text(v):
            if v is None:
                return None
            v = str(v).strip()
            return v or None

        def choice(v):
            """Choices are compared as given, padding included."""
            return None if v in (None, "", "any") else v

        course = text(self.course)
        return Filters(
            q=text(self.q),
            course=int(course) if course is not None else None,
            waiver=choice(self.waiver),
            has_cert=choice(self.has_cert),
            batch_type=choice(self.batch_type),
            country=text(self.country),
            start_from=text(self.start_from),
            start_to=text(self.start_to),
        )


def _person_condition(f: Filters) -> Column | None:
    cond = []
    if f.q is not None:
        full_name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
        cond.append(like_contains(full_name, f.q) | like_contains("primary_email", f.q))
    if f.country is not None:
        cond.append(like_contains("country", f.country))
    return _and(cond)


def _row_condition(f: Filters) -> Column | None:
    """Conditions on one joined enrollment row (NULL-padded for people without one)."""
    cond = []
    if f.course is not None:
        cond.append(F.coalesce(F.col("course_id") == F.lit(f.course), F.lit(False)))
    if f.waiver is not None:
        if f.waiver == "none":
            cond.append(blank("fee_waiver"))
        else:
            cond.append(like_contains("fee_waiver", f.waiver.lower()))
    if f.has_cert == "yes":
        cond.append(present("certificate_id"))
    elif f.has_cert == "no":
        cond.append(blank("certificate_id"))
    if f.batch_type is not None:
        cond.append(F.coalesce(F.col("batch_type") == F.lit(f.batch_type), F.lit(False)))
    if f.start_from is not None:
        cond.append(F.coalesce(F.col("start_date") >= F.lit(f.start_from), F.lit(False)))
    if f.start_to is not None:
        cond.append(F.coalesce(F.col("start_date") <= F.lit(f.start_to), F.lit(False)))
    return _and(cond)


def _row_columns(f: Filters):
    """The joined-row columns the set row filters read."""
    cols = set()
    if f.course is not None:
        cols.add("course_id")
    if f.waiver is not None:
        cols.add("fee_waiver")
    if f.has_cert is not None:
        cols.add("certificate_id")
    if f.batch_type is not None:
        cols.add("batch_type")
    if f.start_from is not None or f.start_to is not None:
        cols.add("start_date")
    return cols


def _and(conds):
    out = None
    for c in conds:
        out = c if out is None else (out & c)
    return out


def _padded_row_matches(f: Filters) -> bool:
    """Whether the all-NULL row of a person without enrollments meets the row filters."""
    if f.course is not None or f.batch_type is not None:
        return False
    if f.start_from is not None or f.start_to is not None:
        return False
    if f.waiver is not None and f.waiver != "none":
        return False
    if f.has_cert == "yes":
        return False
    return True


def search_people(store: Store, filters: Filters | None = None, **kwargs) -> DataFrame:
    """Distinct people meeting every set filter on one joined row, sorted by name."""
    f = (filters or Filters(**kwargs)).normalized()
    people = store.people
    pcond = _person_condition(f)
    if pcond is not None:
        people = people.filter(pcond)
    rcond = _row_condition(f)
    if rcond is not None:
        rows = enrollment_rows(store, _row_columns(f))
        # Only enrollments of existing people form joined rows.
        matches = rows.filter(rcond).select(F.col("person_id").alias("id"))
        hit = people.join(matches, "id", "left_semi")
        if _padded_row_matches(f):
            idle = people.join(
                store.enrollments.select(F.col("person_id").alias("id")), "id", "left_anti"
            )
            hit = hit.unionByName(idle)
        people = hit
    return people.select(*SEARCH_COLUMNS).orderBy(*PERSON_ORDER)


PRESETS = {
    "scholarship_cert": {"waiver": "scholarship", "has_cert": "yes"},
    "discount": {"waiver": "discount"},
    "no_cert": {"has_cert": "no"},
}


def preset(store: Store, name: str, **filters) -> DataFrame:
    """A named search: its forced filters override the caller's, the rest still apply."""
    if name == "multi_course":
        return multi_course(store)
    forced = PRESETS.get(name, {})
    return search_people(store, **{**filters, **forced})


def multi_course(store: Store) -> DataFrame:
    """People enrolled in two or more distinct courses (no organization column)."""
    courses = (
        store.enrollments.select("person_id", "batch_id")
        .join(store.batches.select(F.col("id").alias("batch_id"), "course_id"), "batch_id")
        .groupBy("person_id")
        .agg(F.count_distinct("course_id").alias("n"))
        .filter(F.col("n") > 1)
        .select(F.col("person_id").alias("id"))
    )
    return (
        store.people.join(courses, "id", "left_semi")
        .select("id", "first_name", "last_name", "primary_email", "city", "country")
        .orderBy(*PERSON_ORDER)
    )


def lookup(table: DataFrame, keys: DataFrame, key_cols=("id",)) -> DataFrame:
    """Rows of ``table`` whose key is among ``keys``; unknown keys give nothing."""
    return table.join(keys.select(*key_cols).dropna(), list(key_cols), "left_semi")
