"""Which courses people combine, and how many people return for more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.store import Store


def course_combinations(store: Store) -> DataFrame:
    """One row per pair of courses that at least one person has taken both of.

    People who took exactly the same courses are counted together first, so pairs
    are made once per distinct set of courses rather than once per person.
    ``lift`` is above 1 where people take both more often than chance would have it.
    """
    courses = store.courses.select(F.col("id").alias("course_id"), "name")
    known = store.batches.select(F.col("id").alias("batch_id"), "course_id").join(courses, "course_id", "left_semi")
    taken = store.enrollments.select("person_id", "batch_id").join(known, "batch_id")
    sets = (
        taken.groupBy("person_id")
        .agg(F.sort_array(F.collect_set("course_id")).alias("taken"))
        .groupBy("taken")
        .agg(F.count("*").alias("people"))
    )
    everyone = sets.select(F.sum("people")).scalar()
    per_course = sets.select(F.explode("taken").alias("course_id"), "people").groupBy("course_id").agg(
        F.sum("people").alias("people")
    )
    named = per_course.join(courses, "course_id")
    first = sets.select(F.posexplode("taken").alias("at", "course_a"), "taken", "people")
    later = F.explode(F.slice("taken", F.col("at") + 2, F.size("taken"))).alias("course_b")
    pairs = first.select("course_a", later, "people").groupBy("course_a", "course_b").agg(
        F.sum("people").alias("people_both")
    )
    a, b = (
        named.select(
            F.col("course_id").alias(f"course_{s}"), F.col("name").alias(f"name_{s}"), F.col("people").alias(f"people_{s}")
        )
        for s in "ab"
    )
    lift = F.col("people_both") * everyone / (F.col("people_a") * F.col("people_b"))
    return pairs.join(a, "course_a").join(b, "course_b").select(
        "course_a", "course_b", "name_a", "name_b", "people_a", "people_b", "people_both", lift.alias("lift")
    )


def returning_learners(store: Store) -> DataFrame:
    """Per month of people's first batch, how many of them start a batch in each later month.

    Only batches with a real start date written yyyy-MM-dd count.
    """
    written = F.col("start_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    day = F.when(written, F.col("start_date").try_cast("date"))
    starts = store.batches.select(
        F.col("id").alias("batch_id"), (F.year(day) * 12 + F.month(day) - 1).alias("month")
    ).filter("month IS NOT NULL")
    months = (
        store.enrollments.select("person_id", "batch_id")
        .join(starts, "batch_id")
        .groupBy("person_id")
        .agg(F.collect_set("month").alias("months"))
    )
    counts = (
        months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
        .groupBy("first", "month")
        .agg(F.count("*").alias("people"))
    )
    # Everyone of a cohort starts a batch in its first month.
    cohort = F.max(F.when(F.col("month") == F.col("first"), F.col("people"))).over(Window.partitionBy("first"))
    year, month = F.floor(F.col("first") / 12), F.col("first") % 12 + 1
    return counts.withColumn("cohort_people", cohort).select(
        F.format_string("%04d-%02d", year, month).alias("cohort_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_later"),
        "people",
        "cohort_people",
        (F.col("people") / F.col("cohort_people")).alias("share"),
    )
