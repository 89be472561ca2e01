"""Fixed schemas of the six store tables and of the upload feed."""

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, nullable) for name, kind, nullable in fields])


PEOPLE = _struct(
    ("id", _L, False),
    ("first_name", _S, True),
    ("last_name", _S, True),
    ("primary_email", _S, True),
    ("primary_phone", _S, True),
    ("city", _S, True),
    ("country", _S, True),
    ("social_media", _S, True),
    ("notes", _S, True),
    ("organization", _S, True),
)
PEOPLE_EMAILS = _struct(
    ("id", _L, False),
    ("person_id", _L, False),
    ("email", _S, False),
    ("is_primary", _I, False),
)
COURSES = _struct(("id", _L, False), ("name", _S, False), ("description", _S, True))
BATCHES = _struct(
    ("id", _L, False),
    ("course_id", _L, False),
    ("batch_type", _S, False),
    ("start_date", _S, True),
    ("end_date", _S, True),
    ("notes", _S, True),
)
ENROLLMENTS = _struct(
    ("id", _L, False),
    ("person_id", _L, False),
    ("batch_id", _L, False),
    ("attended", _I, False),
    ("fee_waiver", _S, True),
    ("organization", _S, True),
    ("phone", _S, True),
    ("domain", _S, True),
    ("notes", _S, True),
)
CERTIFICATIONS = _struct(
    ("id", _L, False),
    ("person_id", _L, False),
    ("batch_id", _L, False),
    ("certificate_id", _S, True),
    ("certificate_url", _S, True),
    ("issue_date", _S, True),
)

STORE_SCHEMAS = {
    "people": PEOPLE,
    "people_emails": PEOPLE_EMAILS,
    "courses": COURSES,
    "batches": BATCHES,
    "enrollments": ENROLLMENTS,
    "certifications": CERTIFICATIONS,
}
STORE_TABLES = tuple(STORE_SCHEMAS)

# The columns of the upload template, in template order, plus issue_date,
# which only the bulk rebuild reads.
TEMPLATE_COLUMNS = (
    "first_name",
    "last_name",
    "primary_email",
    "primary_phone",
    "city",
    "country",
    "organization",
    "social_media",
    "course",
    "batch_type",
    "start_date",
    "end_date",
    "attended",
    "fee_waiver",
    "domain",
    "certificate_id",
    "secondary_email",
    "notes",
    "issue_date",
)

# Columns that say where a feed row came from and when it applies.
FEED_ORIGIN_COLUMNS = ("upload_id", "line_no", "received_at", "source_name", "form_batch_type")

# Feed rows apply in this order; a file's rows share received_at and upload_id.
FEED_ORDER = ("received_at", "upload_id", "line_no")

PERSON_FIELDS = (
    "first_name",
    "last_name",
    "primary_phone",
    "city",
    "country",
    "organization",
    "social_media",
    "notes",
)

SEARCH_COLUMNS = ("id", "first_name", "last_name", "primary_email", "organization", "city", "country")
