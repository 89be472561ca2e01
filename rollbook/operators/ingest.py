"""Ingest: apply a feed of uploaded rows to the store.

The feed applies row by row in order of (received_at, upload_id, line_no),
and every table has its own conflict rule.  Each rule is a grouped reduction
over the whole feed, shuffled on that table's natural key:

* people: per exact email, the last non-NULL value of each field wins
  (``max_by`` ordered by the row position, NULLs ignored);
* people_emails: per address, the first claim wins (``min_by``), the primary
  address of a row claiming before its secondary;
* courses and batches: get or create by natural key, stored rows first;
* enrollments: per (person, batch), the first whole row wins;
* certifications: per (person, batch), the first row offering an id wins.

Each row's place in that order is one number, ``at``, and ``row`` tells rows of the
same place apart.  Rules that only ask which row came first carry these numbers
through their shuffles; the row's text is fetched by ``row`` once, for the rows
that are stored in the end.

New rows are numbered after the table's largest id in order of their first
row (see ``rollbook.operators.ids``).  Rows take the ids of their person and
batch before they are grouped into enrollments; adaptive execution splits the
join partition of a hot key (one shared address on a tenth of the rows).
"""

from __future__ import annotations

import concurrent.futures
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.cleaning import BULK, UPLOAD, prepare_feed
from rollbook.operators.ids import assign_ids, max_ids
from rollbook.schema import FEED_ORDER, PERSON_FIELDS
from rollbook.session import materialize
from rollbook.store import Change, Store

BATCH_KEY = ("course_id", "batch_type", "start_date", "end_date")
FEED_BATCH_KEY = ("course", "batch_type", "start_date", "end_date")
ENROLLMENT_FIELDS = ("attended", "fee_waiver", "organization", "phone", "domain", "notes")


#: Person fields that hold the same cell as a field of the enrollment; they are stored once.
SHARED_CELLS = {"p_primary_phone": "phone", "p_notes": "notes", "p_organization": "organization"}
#: Line numbers take the lower 32 bits of a row's place; a missing one comes before all others.
LINES, NO_LINE = 1 << 32, -(1 << 31)


def _first() -> list[F.Column]:
    """A group's first row: its place and its upload."""
    return [F.min("at").alias("at"), F.min_by("upload_id", "at").alias("upload_id")]


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Join on keys where NULL matches NULL; the right side's key columns are dropped."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys]) if how not in ("left_semi", "left_anti") else out


class Ingest:
    """One feed applied to one store; each stage is computed when first needed.

    A ``prepared`` feed holds the output of ``prepare_feed``, read from storage.
    """

    def __init__(
        self, store: Store, feed: DataFrame, mode: str = UPLOAD, default_batch_type: str = "public", prepared: bool = False
    ):
        self.base = store
        self.mode = mode
        self.feed = feed
        self.rows = feed if prepared else prepare_feed(feed, mode, default_batch_type)

    @functools.cached_property
    def valid(self) -> DataFrame:
        """Cleaned valid rows with their place, written once: every table's reduction reads them."""
        upload = ["received_at", "upload_id"]
        # One row for each uploaded file; written, so that Spark knows how small the table is.
        uploads = materialize(assign_ids(self.feed.select(*upload).distinct(), upload, 0, id_col="place"), "uploads")
        valid = _null_safe_join(self.rows.filter("valid"), uploads, upload, "inner")
        at = F.col("place") * LINES + F.coalesce("line_no", F.lit(NO_LINE))
        valid = valid.withColumns({"at": at, "row": F.monotonically_increasing_id()})
        written = materialize(valid.drop("valid", "place", "received_at", *SHARED_CELLS), "valid-feed")
        return written.withColumns({p: F.col(c) for p, c in SHARED_CELLS.items()})

    def _together(self, *stages: str) -> None:
        with concurrent.futures.ThreadPoolExecutor(max_workers=len(stages)) as pool:
            list(pool.map(functools.partial(getattr, self), stages))

    @functools.cached_property
    def max_ids(self) -> dict:
        """Largest stored id per table, gathered in one job."""
        return max_ids(self.base.tables())

    # -- courses ---------------------------------------------------------
    @functools.cached_property
    def new_courses(self) -> DataFrame:
        """(name, id, first_upload_id, first_line_no)."""
        first = self.valid.groupBy("course").agg(*_first(), F.min_by("line_no", "at").alias("line_no"))
        stored = self.base.courses.select(F.col("name").alias("course"))
        new = first.join(stored, "course", "left_anti")
        numbered = assign_ids(new, ["at"], self.max_ids["courses"])
        return numbered.select(
            F.col("course").alias("name"),
            "id",
            F.col("upload_id").alias("first_upload_id"),
            F.col("line_no").alias("first_line_no"),
        )

    @functools.cached_property
    def course_change(self) -> Change:
        return Change(added=self.new_courses.select("id", "name", F.lit(None).cast("string").alias("description")))

    @functools.cached_property
    def courses(self) -> DataFrame:
        return self.base.change(courses=self.course_change).courses

    @functools.cached_property
    def course_map(self) -> DataFrame:
        return self.courses.select(F.col("id").alias("course_id"), F.col("name").alias("course"))

    # -- people ----------------------------------------------------------
    @functools.cached_property
    def _people_delta(self) -> DataFrame:
        """Per feed email: first row, latest non-NULL fields and the stored person id."""
        latest = [
            F.max_by(F.col(f"p_{f}"), F.when(F.col(f"p_{f}").isNotNull(), F.col("at"))).alias(f)
            for f in PERSON_FIELDS
        ]
        per_email = self.valid.groupBy("email").agg(*_first(), *latest)
        stored = (
            self.base.people.filter(F.col("primary_email").isNotNull())
            .groupBy(F.col("primary_email").alias("email"))
            .agg(F.min("id").alias("person_id"))
        )
        return materialize(per_email.join(stored, "email", "left"), "people-delta")

    @functools.cached_property
    def _new_people(self) -> DataFrame:
        """The rows of _people_delta without a stored person, with the ids they get."""
        new = self._people_delta.filter(F.col("person_id").isNull()).drop("person_id")
        return assign_ids(new, ["at"], self.max_ids["people"], id_col="person_id")

    @functools.cached_property
    def email_map(self) -> DataFrame:
        """email -> person_id for every email of a valid row."""
        known = self._people_delta.filter(F.col("person_id").isNotNull()).select("email", "person_id")
        return known.unionByName(self._new_people.select("email", "person_id"))

    @functools.cached_property
    def people_change(self) -> Change:
        """New people, and stored ones with a value that differs afterwards."""
        fields = [F.col(f).alias(f"u_{f}") for f in PERSON_FIELDS]
        known = self._people_delta.filter("person_id IS NOT NULL").select(F.col("person_id").alias("id"), *fields)
        old = self.base.near("people", known.select("id")).join(known, "id")
        differs = [F.col(f"u_{f}").isNotNull() & ~F.col(f"u_{f}").eqNullSafe(F.col(f)) for f in PERSON_FIELDS]
        changed = old.filter(functools.reduce(lambda a, b: a | b, differs)).select(
            "id", "primary_email", *[F.coalesce(f"u_{f}", f).alias(f) for f in PERSON_FIELDS]
        )
        added = self._new_people.select(F.col("person_id").alias("id"), F.col("email").alias("primary_email"), *PERSON_FIELDS)
        return Change(added=added, changed=materialize(changed, "changed-people"))

    @functools.cached_property
    def people(self) -> DataFrame:
        return self.base.change(people=self.people_change).people

    # -- emails ----------------------------------------------------------
    @functools.cached_property
    def email_change(self) -> Change:
        # Claims are ordered by row, a row's primary address before its secondary one.  An owner is
        # named only for secondary addresses, as a primary one is its own.
        primary = self.valid.select(
            (F.col("at") * 2).alias("claim"), F.col("email").alias("address"), F.lit(None).cast("string").alias("owner")
        )
        secondary = self.valid.filter(F.col("secondary").isNotNull()).select(
            (F.col("at") * 2 + 1).alias("claim"), F.col("secondary").alias("address"), F.col("email").alias("owner")
        )
        first = primary.unionByName(secondary).groupBy("address").agg(
            F.min("claim").alias("claim"), F.min_by("owner", "claim").alias("owner")
        )
        stored = self.base.people_emails.select(F.col("email").alias("address"))
        new = first.join(stored, "address", "left_anti").select(
            "address", "claim", F.coalesce("owner", "address").alias("email"), F.col("owner").isNull().cast("int").alias("is_primary")
        )
        owned = new.join(self.email_map, "email").drop("email")
        numbered = assign_ids(owned, ["claim"], self.max_ids["people_emails"])
        return Change(added=numbered.select("id", "person_id", F.col("address").alias("email"), "is_primary"))

    @functools.cached_property
    def people_emails(self) -> DataFrame:
        return self.base.change(people_emails=self.email_change).people_emails

    # -- batches ---------------------------------------------------------
    def _keyed(self, df: DataFrame) -> DataFrame:
        """Attach course_id to rows carrying a course name."""
        return df.join(self.course_map, "course")

    @functools.cached_property
    def batch_map(self) -> DataFrame:
        """Batch key -> batch id for every key of a valid row, stored keys first."""
        first = (
            self._keyed(self.valid.select("at", *FEED_BATCH_KEY))
            .groupBy(*BATCH_KEY)
            .agg(F.min("at").alias("at"))
        )
        stored = self.base.batches.groupBy(*BATCH_KEY).agg(F.min("id").alias("batch_id"))
        matched = materialize(_null_safe_join(first, stored, BATCH_KEY, "left"), "batch-keys")
        known = matched.filter(F.col("batch_id").isNotNull()).select(*BATCH_KEY, "batch_id", F.lit(False).alias("is_new"))
        new = assign_ids(
            matched.filter(F.col("batch_id").isNull()).select(*BATCH_KEY, "at"),
            ["at"],
            self.max_ids["batches"],
            id_col="batch_id",
        ).select(*BATCH_KEY, "batch_id", F.lit(True).alias("is_new"))
        return known.unionByName(new)

    @functools.cached_property
    def batch_change(self) -> Change:
        added = self.batch_map.filter("is_new")
        return Change(added=added.select(F.col("batch_id").alias("id"), *BATCH_KEY, F.lit(None).cast("string").alias("notes")))

    @functools.cached_property
    def batches(self) -> DataFrame:
        return self.base.change(batches=self.batch_change).batches

    # -- enrollments and certifications ------------------------------------
    @functools.cached_property
    def _pairs(self) -> DataFrame:
        """Per (person_id, batch_id): the first row and the first offer of a certificate, written once."""
        offered = F.when(F.col("cert").isNotNull(), F.col("at"))
        rows = self._keyed(self.valid.select("at", "row", "upload_id", "email", *FEED_BATCH_KEY, offered.alias("offered"))).drop("course")
        rows = _null_safe_join(rows, self.batch_map.select(*BATCH_KEY, "batch_id"), BATCH_KEY, "inner")
        rows = rows.drop(*BATCH_KEY).join(self.email_map, "email").drop("email")
        grouped = rows.groupBy("person_id", "batch_id").agg(
            *_first(), F.min_by("row", "at").alias("row"),
            F.min("offered").alias("offered"), F.min_by("row", "offered").alias("offer_row"),
        )
        return materialize(grouped, "feed-pairs")

    @functools.cached_property
    def _new_pairs(self) -> DataFrame:
        """Pairs without a stored enrollment, with the ids they get."""
        stored = self.base.enrollments.select("person_id", "batch_id")
        new = self._pairs.drop("offered", "offer_row").join(stored, ["person_id", "batch_id"], "left_anti")
        return assign_ids(new, ["at"], self.max_ids["enrollments"])

    @functools.cached_property
    def new_enrollments(self) -> DataFrame:
        return self._new_pairs.drop("upload_id", "at").join(self.valid.select("row", *ENROLLMENT_FIELDS), "row").drop("row")

    @functools.cached_property
    def enrollments(self) -> DataFrame:
        return self.base.change(enrollments=Change(added=self.new_enrollments)).enrollments

    @functools.cached_property
    def certification_change(self) -> Change:
        offers = self._pairs.filter(F.col("offered").isNotNull()).select(
            "person_id", "batch_id", "offered", F.col("offer_row").alias("row")
        )
        stored = self.base.certifications.select("person_id", "batch_id")
        new = offers.join(stored, ["person_id", "batch_id"], "left_anti")
        offered = self.valid.filter("cert IS NOT NULL").select("row", F.col("cert").alias("certificate_id"), "issue_date")
        numbered = assign_ids(new, ["offered"], self.max_ids["certifications"]).join(offered, "row")
        return Change(added=numbered.select(
            "id", "person_id", "batch_id", "certificate_id",
            F.lit(None).cast("string").alias("certificate_url"), "issue_date",
        ))

    @functools.cached_property
    def certifications(self) -> DataFrame:
        return self.base.change(certifications=self.certification_change).certifications

    # -- results -----------------------------------------------------------
    @functools.cached_property
    def store(self) -> Store:
        """The base store with every table's change; a save writes only the buckets they touch."""
        # Stages that don't wait for each other share the cluster.
        self._together("max_ids", "_people_delta")
        self._together("email_map", "batch_map")
        self._pairs
        self._together("people_change", "email_change", "new_enrollments", "certification_change")
        return self.base.change(
            people=self.people_change,
            people_emails=self.email_change,
            courses=self.course_change,
            batches=self.batch_change,
            enrollments=Change(added=self.new_enrollments),
            certifications=self.certification_change,
        )

    @functools.cached_property
    def changed_rows(self) -> DataFrame:
        """table_name, id and change ('new' or 'changed') of every stored row that the feed adds or changes."""
        parts = [
            df.select(F.lit(name).alias("table_name"), "id", F.lit(kind).alias("change"))
            for name, change in self.store.changes.items()
            for kind, df in (("new", change.added), ("changed", change.changed))
            if df is not None
        ]
        return functools.reduce(DataFrame.unionByName, parts)

    @functools.cached_property
    def rejected(self) -> DataFrame:
        return self.rows.filter(~F.col("valid"))

    @property
    def _first_uploads(self) -> DataFrame:
        """upload_id of each new enrollment's first row; known already if the enrollments were numbered."""
        if "_new_pairs" in vars(self):
            return self._new_pairs.select("upload_id")
        pairs = self.valid.groupBy("email", *FEED_BATCH_KEY).agg(*_first())
        people = self._people_delta.select("email", "person_id")
        stored_courses = self.base.courses.select(F.col("id").alias("course_id"), F.col("name").alias("course"))
        stored_batches = self.base.batches.groupBy(*BATCH_KEY).agg(F.min("id").alias("batch_id"))
        resolved = _null_safe_join(
            pairs.join(people, "email", "left").join(stored_courses, "course", "left"), stored_batches, BATCH_KEY, "left"
        )
        enrolled = self.base.enrollments.select("person_id", "batch_id")
        return resolved.join(enrolled, ["person_id", "batch_id"], "left_anti").select("upload_id")

    @functools.cached_property
    def upload_report(self) -> DataFrame:
        """Per upload: new_people, existing_people, new_enrollments, skipped.

        Counting needs no new ids: an email is new when no stored person has
        it, and a (person, batch) pair is new unless its email, course and
        batch key all resolve to stored rows whose pair is already enrolled.
        Each is counted in the upload of its first valid row.
        """
        per_upload = self.rows.groupBy("upload_id").agg(
            F.count_if("valid").alias("v"), F.count_if(~F.col("valid")).alias("r")
        )
        delta = self._people_delta
        new_people = (
            delta.filter(F.col("person_id").isNull())
            .groupBy("upload_id")
            .agg(F.count("*").alias("new_people"))
        )
        new_enr = self._first_uploads.groupBy("upload_id").agg(F.count("*").alias("new_enrollments"))
        out = per_upload.join(new_people, "upload_id", "left").join(new_enr, "upload_id", "left")
        np_, ne = F.coalesce("new_people", F.lit(0)), F.coalesce("new_enrollments", F.lit(0))
        return out.select(
            "upload_id",
            np_.cast("bigint").alias("new_people"),
            (F.col("v") - np_).cast("bigint").alias("existing_people"),
            ne.cast("bigint").alias("new_enrollments"),
            (F.col("r") + F.col("v") - ne).cast("bigint").alias("skipped"),
        )

    @functools.cached_property
    def bulk_report(self) -> DataFrame:
        return self.valid.agg(
            F.count("*").cast("bigint").alias("rows_processed"),
            F.count("cert").cast("bigint").alias("certs_imported"),
        )


def enrollments_with_keys(store: Store, person=("primary_email",)) -> DataFrame:
    """Every enrollment with columns of its person, its batch key, course name and certificate."""
    p = store.people.select(F.col("id").alias("person_id"), *person)
    b = store.batches.select(F.col("id").alias("batch_id"), *BATCH_KEY)
    c = store.courses.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    cert = store.certifications.select("person_id", "batch_id", "certificate_id")
    e = store.enrollments.withColumnRenamed("id", "enrollment_id")
    # Joined by batch first, rows of a batch lie together, and its repeated names take little space in later shuffles.
    return (
        e.join(b.join(c, "course_id", "left"), "batch_id", "left")
        .join(cert, ["person_id", "batch_id"], "left")
        .join(p, "person_id", "left")
        .select(
            "enrollment_id", "person_id", "batch_id", *person, "course_name", "batch_type",
            "start_date", "end_date", "attended", "fee_waiver", "organization", "phone", "domain",
            "notes", "certificate_id",
        )
    )


def ingest(
    store: Store, feed: DataFrame, mode: str = UPLOAD, default_batch_type: str = "public", prepared: bool = False
) -> Ingest:
    return Ingest(store, feed, mode, default_batch_type, prepared)


__all__ = ["Ingest", "ingest", "enrollments_with_keys", "UPLOAD", "BULK"]
