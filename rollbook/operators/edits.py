"""Change sets from edit forms, applied to whole tables at once.

A change set is a DataFrame of target ``id``, ``edit_seq`` and posted values.
Edits apply in edit_seq order and edits of unknown ids change nothing.  Where
only the latest edit per row matters (profile fields, enrollment fields,
certificates) the change set reduces to one ``max_by`` per id and a join.
Where edits interact (addresses claimed by several people, course names and
batch keys that must stay unique) the rows that can interact are replayed
together in request order, grouped by what they compete for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.flags import form_checkbox
from rollbook.functions.text import clean, strip_ws
from rollbook.operators.ids import assign_ids, max_ids
from rollbook.operators.sequence import EVENT, number_inserts, replay_claims
from rollbook.operators.unique_keys import edit_outcomes
from rollbook.schema import STORE_SCHEMAS
from rollbook.session import materialize
from rollbook.store import Change, Store

PROFILE_FIELDS = ("first_name", "last_name", "primary_phone", "city", "country", "social_media", "notes", "organization")


def known_edits(edits: DataFrame, table: DataFrame) -> DataFrame:
    """Edits whose target exists; a delivered copy of an edit (an equal row) counts once."""
    return edits.distinct().join(table.select("id"), "id", "left_semi")


def latest_edit(edits: DataFrame, fields) -> DataFrame:
    """Per id, the posted fields of the edit with the largest edit_seq, as struct ``e``."""
    return edits.groupBy("id").agg(F.max_by(F.struct(*fields), "edit_seq").alias("e"))


def _overwrite(store: Store, name: str, latest: DataFrame, values: dict) -> Change:
    """The rows of a table that have an edit, with the posted values."""
    edited = store.near(name, latest.select("id")).join(latest, "id")
    return Change(changed=edited.select(*[values.get(c, F.col(c)).alias(c) for c in STORE_SCHEMAS[name].fieldNames()]))


def profile_edits(store: Store, edits: DataFrame) -> Change:
    """Posted profile values overwrite, untrimmed; only organization turns '' into NULL."""
    values = {c: F.col(f"e.{c}") for c in PROFILE_FIELDS}
    values["organization"] = F.nullif(F.col("e.organization"), F.lit(""))
    return _overwrite(store, "people", latest_edit(edits, PROFILE_FIELDS), values)


def update_people(store: Store, edits: DataFrame) -> DataFrame:
    """people after all profile edits."""
    return store.change(people=profile_edits(store, edits)).people


def normalize_email_lists(edits: DataFrame, people: DataFrame) -> DataFrame:
    """(edit_seq, person_id, position, email) of each edit's cleaned secondary list."""
    primary = people.select(F.col("id"), F.lower(F.col("primary_email")).alias("_primary"))
    exploded = (
        known_edits(edits, people)
        .select("id", "edit_seq", F.posexplode("emails").alias("pos", "raw"))
        .join(primary, "id")
        .select(
            "edit_seq", F.col("id").alias("person_id"), "pos",
            F.lower(strip_ws("raw")).alias("email"), "_primary",
        )
        .filter((F.col("email") != "") & (F.col("_primary").isNull() | (F.col("email") != F.col("_primary"))))
    )
    first = exploded.groupBy("edit_seq", "person_id", "email").agg(F.min("pos").alias("pos"))
    w = Window.partitionBy("edit_seq").orderBy("pos")
    return first.select(
        "edit_seq", "person_id", (F.row_number().over(w) - 1).cast("int").alias("position"), "email"
    )


def address_change(numbered: DataFrame) -> Change:
    """Inserted and deleted address rows; an inserted row may take the id of a deleted one."""
    numbered = materialize(numbered, "address-changes")
    deleted = numbered.filter(F.col("change") == "delete").select("id")
    added = numbered.filter(F.col("change") == "insert").select("id", "person_id", "email", "is_primary")
    return Change(added=added, gone=deleted)


def secondary_email_edits(store: Store, edits: DataFrame) -> Change:
    """What changes when every edit replaces its person's secondary addresses."""
    edits = known_edits(edits, store.people)
    requests = edits.select(F.col("edit_seq").alias("seq"), F.col("id").alias("person_id"))
    lists = normalize_email_lists(edits, store.people).select(
        F.col("edit_seq").alias("seq"), "person_id", "position", F.col("email").alias("address")
    )
    emails = store.people_emails
    secondaries = emails.filter(F.col("is_primary") == 0)
    # A person's next edit frees what this one claims, and the first edit what they held before.
    own = Window.partitionBy("person_id").orderBy("seq")
    turns = requests.select("seq", F.lead("seq").over(own).alias("until"))
    editors = requests.groupBy("person_id").agg(F.min("seq").alias("until"))
    held = emails.join(lists.select(F.col("address").alias("email")), "email", "left_semi").join(editors, "person_id", "left")
    claims = replay_claims(
        lists.join(turns, "seq").withColumn("is_primary", F.lit(0)).select(*EVENT).unionByName(
            held.select(
                F.col("email").alias("address"), F.lit(-1).cast("long").alias("seq"), "person_id",
                F.when(F.col("is_primary") == 0, F.col("until")).alias("until"), F.lit(-1).alias("position"), "is_primary",
            )
        )
    )
    clearable = secondaries.join(editors, "person_id", "left_semi").select("id", "person_id")
    fixed = emails.join(clearable.select("id"), "id", "left_anti").agg(F.max("id").alias("id"))
    numbered = number_inserts(
        requests.select("seq", F.col("person_id").alias("clears")), claims, clearable, fixed
    )
    return address_change(numbered)


def replace_secondary_emails(store: Store, edits: DataFrame) -> DataFrame:
    """people_emails after all edits."""
    return store.change(people_emails=secondary_email_edits(store, edits)).people_emails


def secondaries_by_person(people: DataFrame, emails: DataFrame) -> DataFrame:
    """People columns plus their secondary addresses ordered by row id (empty when none)."""
    sec = (
        emails.filter(F.col("is_primary") == 0)
        .groupBy("person_id")
        .agg(F.sort_array(F.collect_list(F.struct("id", "email"))).alias("_s"))
    )
    out = people.join(sec.withColumnRenamed("person_id", "id"), "id", "left")
    return out.select(
        *people.columns,
        F.coalesce(F.transform("_s", lambda s: s["email"]), F.array().cast("array<string>")).alias("secondaries"),
    )


def apply_person_edits(store: Store, edits: DataFrame) -> Store:
    return store.change(people=profile_edits(store, edits), people_emails=secondary_email_edits(store, edits))


# -- enrollments and certificates -------------------------------------------------


def enrollment_edits(store: Store, edits: DataFrame) -> Change:
    """attended is 1 only for exactly '1'; '' and NULL waiver and notes become NULL."""
    latest = latest_edit(edits, ("attended", "fee_waiver", "notes"))
    values = {
        "attended": form_checkbox("e.attended"),
        "fee_waiver": F.nullif(F.col("e.fee_waiver"), F.lit("")),
        "notes": F.nullif(F.col("e.notes"), F.lit("")),
    }
    return _overwrite(store, "enrollments", latest, values)


def update_enrollments(store: Store, edits: DataFrame) -> DataFrame:
    """enrollments after all edits."""
    return store.change(enrollments=enrollment_edits(store, edits)).enrollments


def certificate_edits(store: Store, edits: DataFrame) -> Change:
    """What the certificate field of every enrollment edit changes in certifications.

    A pair with a certification takes the last edit's stripped value, even
    NULL.  A pair without one gains a row at its first edit with a value, and
    later edits of it overwrite that row; new rows are numbered in order of
    that first edit, after the largest stored id.
    """
    e = edits.select("id", "edit_seq", clean("certificate_id").alias("v"))
    per = e.groupBy("id").agg(
        F.max_by("v", "edit_seq").alias("last_v"),
        F.min(F.when(F.col("v").isNotNull(), F.col("edit_seq"))).alias("first_set"),
    )
    edited = store.near("enrollments", per.select("id")).select("id", "person_id", "batch_id")
    pairs = materialize(per.join(edited, "id").select("person_id", "batch_id", "last_v", "first_set"), "certificate-edits")
    certs = store.certifications
    changed = certs.join(pairs, ["person_id", "batch_id"]).select(
        "id", "person_id", "batch_id", F.col("last_v").alias("certificate_id"), "certificate_url", "issue_date"
    )
    new = pairs.filter(F.col("first_set").isNotNull()).join(
        certs.select("person_id", "batch_id"), ["person_id", "batch_id"], "left_anti"
    )
    start = max_ids({"certifications": certs})["certifications"]
    numbered = assign_ids(new.select("person_id", "batch_id", "last_v", "first_set"), ["first_set"], start)
    added = numbered.select(
        "id", "person_id", "batch_id", F.col("last_v").alias("certificate_id"),
        F.lit(None).cast("string").alias("certificate_url"), F.lit(None).cast("string").alias("issue_date"),
    )
    return Change(added=added, changed=changed)


def set_certificates(store: Store, edits: DataFrame) -> DataFrame:
    """certifications after all edits."""
    return store.change(certifications=certificate_edits(store, edits)).certifications


def apply_enrollment_edits(store: Store, edits: DataFrame) -> Store:
    return store.change(enrollments=enrollment_edits(store, edits), certifications=certificate_edits(store, edits))


def enrollment_certificates(store: Store) -> DataFrame:
    """(id, attended, fee_waiver, notes, certificate_id) per enrollment."""
    cert = store.certifications.select("person_id", "batch_id", "certificate_id")
    return store.enrollments.join(cert, ["person_id", "batch_id"], "left").select(
        "id", "attended", "fee_waiver", "notes", "certificate_id"
    )


# -- batches -------------------------------------------------------------------------

def batch_edit_outcomes(store: Store, edits: DataFrame) -> DataFrame:
    """Every known batch edit (edit_seq, id, start_date, end_date, notes) with whether it was accepted.

    An edit is refused if another batch then has its course, type and both dates.
    """
    key = F.when(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull(),
        F.to_json(F.struct("course_id", "batch_type", "start_date", "end_date")),
    ).alias("key")
    batches = store.batches
    posted = known_edits(edits, batches).select("id", "edit_seq", "start_date", "end_date", "notes")
    keyed = posted.join(batches.select("id", "course_id", "batch_type"), "id")
    outcomes = edit_outcomes(batches.select("id", key), keyed.select("id", F.col("edit_seq").alias("seq"), key))
    return posted.join(outcomes.withColumnRenamed("seq", "edit_seq"), "edit_seq")


def accepted_batch_edits(store: Store, outcomes: DataFrame) -> Change:
    """The batches that an accepted edit changes."""
    latest = latest_edit(outcomes.filter("accepted"), ("start_date", "end_date", "notes"))
    return _overwrite(store, "batches", latest, {c: F.col(f"e.{c}") for c in ("start_date", "end_date", "notes")})


def update_batches(store: Store, edits: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """batches after all edits."""
    outcomes = outcomes if outcomes is not None else batch_edit_outcomes(store, edits)
    return store.change(batches=accepted_batch_edits(store, outcomes)).batches


# -- courses ---------------------------------------------------------------------------

def update_courses(store: Store, edits: DataFrame) -> DataFrame:
    """Courses after renames, with ``rejected`` true where one of a course's edits was refused.

    A rename is refused when another course holds exactly the new name at that
    moment, or when the new name is NULL.
    """
    courses = store.courses
    posted = known_edits(edits, courses).select("id", "edit_seq", "name", "description")
    named = posted.filter("name IS NOT NULL").select("id", F.col("edit_seq").alias("seq"), F.col("name").alias("key"))
    outcomes = edit_outcomes(courses.select("id", F.col("name").alias("key")), named)
    judged = posted.join(outcomes.withColumnRenamed("seq", "edit_seq"), "edit_seq", "left")
    accepted = F.coalesce("accepted", F.lit(False))
    latest = judged.groupBy("id").agg(
        F.max_by(F.struct("name", "description"), F.when(accepted, F.col("edit_seq"))).alias("e"),
        F.max(~accepted).alias("rejected"),
    )
    value = lambda c: F.when(F.col("e").isNotNull(), F.col(f"e.{c}")).otherwise(F.col(c)).alias(c)
    return courses.join(latest, "id", "left").select(
        "id", value("name"), value("description"), F.coalesce("rejected", F.lit(False)).alias("rejected")
    )
