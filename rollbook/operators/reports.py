"""Reports: histories, rosters, details, headline counts and country totals.

Aggregations are computed per child table before joining to the parent, so
no join fans out before a count (for example course_summary counts batches
and enrollments per batch, then rolls those up per course).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.flags import capitalize, dash_if_blank, none_text
from rollbook.functions.text import present
from rollbook.schema import STORE_TABLES
from rollbook.store import Store

HISTORY_COLUMNS = (
    "id",
    "person_id",
    "attended",
    "fee_waiver",
    "organization",
    "phone",
    "domain",
    "notes",
    "start_date",
    "end_date",
    "batch_type",
    "batch_id",
    "course_name",
    "course_id",
    "certificate_id",
    "cert_id",
)


def _certs(store: Store) -> DataFrame:
    return store.certifications.select(
        "person_id", "batch_id", "certificate_id", F.col("id").alias("cert_id")
    )


def history_rows(store: Store) -> DataFrame:
    """Enrollments inner-joined to batch and course, left-joined to their certification."""
    b = store.batches.select(
        F.col("id").alias("batch_id"), "course_id", "batch_type", "start_date", "end_date"
    )
    c = store.courses.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    return (
        store.enrollments.join(b, "batch_id")
        .join(c, "course_id")
        .join(_certs(store), ["person_id", "batch_id"], "left")
        .select(*HISTORY_COLUMNS)
    )


def enrollment_history(store: Store, ids: DataFrame | None = None) -> DataFrame:
    """Every (or the given) person's enrollments, latest start first within a person."""
    rows = history_rows(store)
    if ids is not None:
        rows = rows.join(ids.select(F.col(ids.columns[0]).alias("person_id")), "person_id", "left_semi")
    return rows.orderBy("person_id", F.desc_nulls_last("start_date"), "id")


def enrollment_details(store: Store, ids: DataFrame | None = None) -> DataFrame:
    """Each enrollment with its person, batch, course and optional certificate."""
    p = store.people.select(F.col("id").alias("person_id"), "first_name", "last_name")
    rows = history_rows(store).join(p, "person_id")
    if ids is not None:
        rows = rows.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    return rows.select(*HISTORY_COLUMNS, "first_name", "last_name")


def batch_details(store: Store, ids: DataFrame | None = None) -> DataFrame:
    """Batches with their course name; batches of missing courses are left out."""
    c = store.courses.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    b = store.batches
    if ids is not None:
        b = b.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    return b.join(c, "course_id").select(
        "id", "course_id", "batch_type", "start_date", "end_date", "notes", "course_name"
    )


def batch_roster(store: Store, ids: DataFrame | None = None) -> DataFrame:
    """Each batch's enrollees with attendance, waiver and certificate, by name."""
    p = store.people.select(
        F.col("id").alias("person_id"), "first_name", "last_name", "primary_email"
    )
    e = store.enrollments
    if ids is not None:
        e = e.join(ids.select(F.col(ids.columns[0]).alias("batch_id")), "batch_id", "left_semi")
    cert = store.certifications.select("person_id", "batch_id", "certificate_id")
    return (
        e.join(p, "person_id")
        .join(cert, ["person_id", "batch_id"], "left")
        .select(
            "id",
            "batch_id",
            "attended",
            "fee_waiver",
            "organization",
            "first_name",
            "last_name",
            "primary_email",
            "person_id",
            "certificate_id",
        )
        .orderBy("batch_id", "first_name", "last_name", "id")
    )


def report_labels(store: Store) -> DataFrame:
    """Display labels of every history row of an existing person."""
    p = store.people.select(F.col("id").alias("person_id"), "first_name", "last_name")
    rows = history_rows(store).join(p, "person_id")
    start, end = F.col("start_date"), F.col("end_date")
    start_or_q = F.when(start.isNull() | (start == ""), F.lit("?")).otherwise(start)
    end_or_q = F.when(end.isNull() | (end == ""), F.lit("?")).otherwise(end)
    shows_end = present(end) & (F.coalesce(start, F.lit("")) != end)
    return rows.select(
        "id",
        F.concat(none_text("first_name"), F.lit(" "), none_text("last_name")).alias("full_name"),
        F.when(shows_end, F.concat(start_or_q, F.lit(" → "), end)).otherwise(start_or_q).alias(
            "history_span"
        ),
        F.concat(start_or_q, F.lit(" → "), end_or_q).alias("batch_span"),
        F.when(F.col("attended") == 1, F.lit("Yes")).otherwise(F.lit("No")).alias("attended_label"),
        dash_if_blank("fee_waiver").alias("waiver_label"),
        dash_if_blank("certificate_id").alias("cert_label"),
        capitalize("batch_type").alias("type_label"),
    )


def course_list(store: Store) -> DataFrame:
    return store.courses.select("id", "name").orderBy("name", "id")


def person_emails(store: Store, ids: DataFrame | None = None, secondary_only: bool = False) -> DataFrame:
    """Addresses per person, primary first, numbered from 1 within the person."""
    e = store.people_emails
    if ids is not None:
        e = e.join(ids.select(F.col(ids.columns[0]).alias("person_id")), "person_id", "left_semi")
    if secondary_only:
        e = e.filter(F.col("is_primary") == 0)
    w = Window.partitionBy("person_id").orderBy(F.desc("is_primary"), "id")
    return e.select(
        "person_id", F.row_number().over(w).alias("position"), "id", "email", "is_primary"
    ).orderBy("person_id", "position")


def enrollment_counts(store: Store) -> DataFrame:
    """Enrollments per person, keeping people with none."""
    n = store.enrollments.groupBy("person_id").agg(F.count("*").alias("enrollment_count"))
    return (
        store.people.select(F.col("id").alias("person_id"))
        .join(n, "person_id", "left")
        .select("person_id", F.coalesce("enrollment_count", F.lit(0)).cast("bigint").alias("enrollment_count"))
    )


def result_counts(df: DataFrame, by=()) -> DataFrame:
    """Size of a result, or of each group of it."""
    return df.groupBy(*by).agg(F.count("*").alias("n"))


def headline_counts(store: Store) -> dict:
    """One-row DataFrames of the six dashboard counts, keyed by name."""
    return {
        "people": store.people.agg(F.count("*").alias("people")),
        "courses": store.courses.agg(F.count("*").alias("courses")),
        "batches": store.batches.agg(F.count("*").alias("batches")),
        "enrollments": store.enrollments.agg(
            F.count("*").alias("enrollments"),
            F.count_if(present("fee_waiver")).alias("scholarships"),
        ),
        "certs": store.certifications.agg(F.count_if(present("certificate_id")).alias("certs")),
    }


def side_by_side(parts) -> DataFrame:
    """Put one-row aggregates side by side in one row.

    Each part is a global aggregate with exactly one row and its own columns;
    stacking them and taking each column's only non-NULL value needs no join.
    """
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    cols = [c for df in parts for c in df.columns]
    return out.agg(*[F.max(c).alias(c) for c in cols])


def dashboard_stats(store: Store) -> DataFrame:
    h = headline_counts(store)
    out = side_by_side([h["people"], h["courses"], h["batches"], h["enrollments"], h["certs"]])
    return out.select(
        *[F.col(c).cast("bigint") for c in ("people", "courses", "batches", "enrollments", "scholarships", "certs")]
    )


def table_counts(store: Store) -> DataFrame:
    out = None
    for name in STORE_TABLES:
        df = store.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        out = df if out is None else out.unionByName(df)
    return out


def enrollments_by_country(store: Store) -> DataFrame:
    """Enrollments (not people) per exact country text; NULL and '' left out.

    Enrollments are counted per person first, so the join to people carries
    one row per person, and a person holding many enrollments is no hot key.
    """
    per_person = store.enrollments.groupBy("person_id").agg(F.count("*").alias("n"))
    p = store.people.filter(present("country")).select(F.col("id").alias("person_id"), "country")
    return (
        per_person.join(p, "person_id")
        .groupBy("country")
        .agg(F.sum("n").cast("bigint").alias("total"))
    )


BAND_BREAKS = (1, 5, 15, 40, 100, 250)


def country_bands(counts: DataFrame, countries: DataFrame, name_col: str = "country_name") -> DataFrame:
    """Each listed country's total by exact name (0 if none) and its colour band 0-6."""
    breaks = F.array(*[F.lit(b) for b in BAND_BREAKS])
    listed = countries.select(F.col(name_col).alias("country"))
    return (
        listed.join(counts, "country", "left")
        .select("country", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))
        .withColumn("band", F.size(F.filter(breaks, lambda b: F.col("total") >= b)).cast("int"))
    )


def country_coverage(counts: DataFrame) -> DataFrame:
    return counts.agg(
        F.count("*").cast("bigint").alias("countries"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("enrollments"),
    )


def country_json(counts: DataFrame) -> DataFrame:
    """One row holding a JSON object of country to total, keys in code-point order.

    The totals are one row per distinct country, so the single object is as
    large as the number of countries, never the number of enrollments.
    """
    entries = F.sort_array(F.collect_list(F.struct("country", "total")))
    return counts.agg(
        F.coalesce(
            F.when(F.size(entries) > 0, F.to_json(F.map_from_entries(entries))),
            F.lit("{}"),
        ).alias("json")
    )


def course_summary(store: Store) -> DataFrame:
    """Batches and enrollments per course, keeping zeros, ordered by name."""
    per_batch = store.enrollments.groupBy("batch_id").agg(F.count("*").alias("n"))
    per_course = (
        store.batches.select(F.col("id").alias("batch_id"), "course_id")
        .join(per_batch, "batch_id", "left")
        .groupBy("course_id")
        .agg(
            F.count_distinct("batch_id").alias("batch_count"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("enrollment_count"),
        )
    )
    return (
        store.courses.join(per_course.withColumnRenamed("course_id", "id"), "id", "left")
        .select(
            "id",
            "name",
            "description",
            F.coalesce("batch_count", F.lit(0)).cast("bigint").alias("batch_count"),
            F.coalesce("enrollment_count", F.lit(0)).cast("bigint").alias("enrollment_count"),
        )
        .orderBy("name", "id")
    )


def batch_summary(store: Store, course_ids: DataFrame | None = None) -> DataFrame:
    """Batches with enrollment counts, keeping empty ones, latest start first per course."""
    n = store.enrollments.groupBy("batch_id").agg(F.count("*").alias("enrollment_count"))
    b = store.batches
    if course_ids is not None:
        b = b.join(course_ids.select(F.col(course_ids.columns[0]).alias("course_id")), "course_id", "left_semi")
    return (
        b.join(n.withColumnRenamed("batch_id", "id"), "id", "left")
        .select(
            "id",
            "course_id",
            "batch_type",
            "start_date",
            "end_date",
            "notes",
            F.coalesce("enrollment_count", F.lit(0)).cast("bigint").alias("enrollment_count"),
        )
        .orderBy("course_id", F.desc_nulls_last("start_date"), "id")
    )


def _latest_start_first(left, right):
    """Comparator: start_date descending with NULL last, then id ascending."""
    ls, rs = left["start_date"], right["start_date"]
    by_id = F.when(left["id"] < right["id"], -1).when(left["id"] > right["id"], 1).otherwise(0)
    return (
        F.when(ls.isNull() & rs.isNull(), by_id)
        .when(ls.isNull(), 1)
        .when(rs.isNull(), -1)
        .when(ls > rs, -1)
        .when(ls < rs, 1)
        .otherwise(by_id)
    )


def person_profiles(store: Store, ids: DataFrame | None = None) -> DataFrame:
    """Each person with their history and addresses as sorted arrays (empty when none).

    Children are grouped per person before the join, so each person joins one
    history row and one address row.
    """
    people = store.people
    if ids is not None:
        people = people.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    hist = history_rows(store).groupBy("person_id").agg(
        F.array_sort(
            F.collect_list(F.struct(*[F.col(c) for c in HISTORY_COLUMNS])), _latest_start_first
        ).alias("history")
    )
    emails = store.people_emails.groupBy("person_id").agg(
        F.sort_array(
            F.collect_list(F.struct((1 - F.col("is_primary")).alias("_rank"), "id", "email", "is_primary"))
        ).alias("_emails")
    )
    out = people.join(hist.withColumnRenamed("person_id", "id"), "id", "left").join(
        emails.withColumnRenamed("person_id", "id"), "id", "left"
    )
    return out.select(
        *store.people.columns,
        F.coalesce("history", F.array_compact(F.array(F.lit(None).cast(hist.schema["history"].dataType.elementType)))).alias("history"),
        F.transform(
            F.coalesce("_emails", F.array_compact(F.array(F.lit(None).cast(emails.schema["_emails"].dataType.elementType)))),
            lambda e: e.dropFields("_rank"),
        ).alias("emails"),
    )
