"""Feed cleaning: every rule is a native Column expression over the whole feed.

Upload mode reads cells as text (a token such as ``NA`` is a value); bulk mode
first turns spreadsheet NULL tokens into NULL.  Both then strip Unicode white
space and treat an empty result as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_date_text, squeeze, with_normalized_dates
from rollbook.functions.flags import parse_attended as attended_flag
from rollbook.functions.text import BULK_NULL_TOKENS, bulk_null, clean, usable
from rollbook.schema import FEED_ORDER, PERSON_FIELDS, TEMPLATE_COLUMNS

UPLOAD = "upload"
BULK = "bulk"
_KEYS = ("upload_id", "line_no")


def _check_mode(mode: str):
    if mode not in (UPLOAD, BULK):
        raise ValueError(f"mode must be {UPLOAD!r} or {BULK!r}, not {mode!r}")


def clean_strings(feed: DataFrame, cols=TEMPLATE_COLUMNS) -> DataFrame:
    """Strip Unicode white space from each template value; empty gives NULL."""
    return feed.select(*_KEYS, *[clean(c).alias(c) for c in cols])


def normalize_dates(feed: DataFrame, cols=("start_date", "end_date", "issue_date")) -> DataFrame:
    return with_normalized_dates(feed, {c: F.col(c) for c in cols}, keep=_KEYS)


def parse_attended(feed: DataFrame) -> DataFrame:
    return feed.select(*_KEYS, attended_flag("attended").alias("attended"))


def resolve_batch_type(feed: DataFrame, mode: str = UPLOAD, default: str = "public"):
    """The row's batch type, else (upload mode) the form's choice, else ``default``."""
    _check_mode(mode)
    own = clean("batch_type") if mode == UPLOAD else clean(bulk_null("batch_type"))
    if mode == UPLOAD and "form_batch_type" in feed.columns:
        return F.coalesce(own, F.col("form_batch_type"), F.lit(default))
    return F.coalesce(own, F.lit(default))


def default_batch_type(feed: DataFrame, default: str = "public") -> DataFrame:
    return feed.select(*_KEYS, resolve_batch_type(feed, UPLOAD, default).alias("batch_type"))


def certificate_id(mode: str):
    """Upload mode: stripped, NULL when blank or '-'.  Bulk mode: '-' is an id."""
    _check_mode(mode)
    if mode == UPLOAD:
        return F.nullif(clean("certificate_id"), F.lit("-"))
    return clean(bulk_null("certificate_id"))


def clean_certificate_ids(feed: DataFrame) -> DataFrame:
    return feed.select(
        *_KEYS, certificate_id(UPLOAD).alias("upload_cert"), certificate_id(BULK).alias("bulk_cert")
    )


def valid_row(mode: str):
    _check_mode(mode)
    if mode == UPLOAD:
        return usable("course") & usable("primary_email")
    return usable(bulk_null("course")) & usable(bulk_null("primary_email"))


def split_valid_rows(feed: DataFrame) -> DataFrame:
    return feed.select(
        *_KEYS, valid_row(UPLOAD).alias("valid_upload"), valid_row(BULK).alias("valid_bulk")
    )


def split_valid(feed: DataFrame, mode: str = UPLOAD):
    """(valid, rejected): rows with both a course and a primary email, and the rest."""
    ok = valid_row(mode)
    return feed.filter(ok), feed.filter(~ok)


def reject_reasons(feed: DataFrame) -> DataFrame:
    """Rows upload rules reject, with why, keeping the raw course and email."""
    no_course, no_email = ~usable("course"), ~usable("primary_email")
    reason = (
        F.when(no_course & no_email, F.lit("missing_course_and_email"))
        .when(no_course, F.lit("missing_course"))
        .when(no_email, F.lit("missing_email"))
    )
    return feed.select(
        *_KEYS, "source_name", reason.alias("reason"), "course", "primary_email"
    ).filter(F.col("reason").isNotNull())


def empty_columns(feed: DataFrame, cols=TEMPLATE_COLUMNS) -> DataFrame:
    """Per upload, the template columns holding only NULL or bulk NULL tokens.

    One aggregation pass counts the real values of every column per upload;
    the zero counts are unpivoted into (upload_id, column_name) rows.
    """
    present = [c for c in cols if c in feed.columns]
    counts = feed.groupBy("upload_id").agg(
        *[F.count(bulk_null(c)).alias(c) for c in present]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in present])
    missing = [c for c in cols if c not in feed.columns]
    out = counts.select("upload_id", F.inline(pairs)).filter(F.col("n") == 0).select("upload_id", "column_name")
    if missing:
        uploads = feed.select("upload_id").distinct()
        extra = uploads.select("upload_id", F.explode(F.array(*[F.lit(c) for c in missing])).alias("column_name"))
        out = out.unionByName(extra)
    return out


def prepare_feed(feed: DataFrame, mode: str = UPLOAD, default_batch_type: str = "public") -> DataFrame:
    """Everything ingest needs from a feed row, cleaned once.

    Output columns: the order keys (received_at, upload_id, line_no), valid,
    email, course, the eight person fields (p_*), secondary, batch_type,
    start_date, end_date, attended, fee_waiver, organization, phone, domain,
    notes, cert, issue_date.  Rows delivered twice stay twice: they apply twice.
    Cleaning runs in a first projection and date parsing in a second, so each
    cell is cleaned once however many date patterns are tried.
    """
    _check_mode(mode)
    for c in TEMPLATE_COLUMNS:
        if c not in feed.columns:
            feed = feed.withColumn(c, F.lit(None).cast("string"))

    def raw(c):
        return F.col(c) if mode == UPLOAD else bulk_null(c)

    def cl(c):
        return clean(raw(c))

    dates = ["start_date", "end_date"] + (["issue_date"] if mode == BULK else [])
    staged = feed.select(
        *[F.col(c) for c in FEED_ORDER],
        valid_row(mode).alias("valid"),
        cl("primary_email").alias("email"),
        cl("course").alias("course"),
        *[cl(c).alias(f"p_{c}") for c in PERSON_FIELDS],
        (cl("secondary_email") if mode == UPLOAD else F.lit(None).cast("string")).alias("secondary"),
        resolve_batch_type(feed, mode, default_batch_type).alias("batch_type"),
        *[cl(c).alias(f"_c_{c}") for c in dates],
        attended_flag(raw("attended")).alias("attended"),
        cl("fee_waiver").alias("fee_waiver"),
        cl("organization").alias("organization"),
        cl("primary_phone").alias("phone"),
        cl("domain").alias("domain"),
        cl("notes").alias("notes"),
        certificate_id(mode).alias("cert"),
    )
    staged = staged.select("*", *[squeeze(f"_c_{c}").alias(f"_s_{c}") for c in dates])
    parsed = {c: parse_date_text(f"_s_{c}", f"_c_{c}").alias(c) for c in dates}
    if "issue_date" not in parsed:
        parsed["issue_date"] = F.lit(None).cast("string").alias("issue_date")
    cols = [c for c in staged.columns if not c.startswith(("_c_", "_s_"))]
    out = staged.select(*cols, *parsed.values())
    order = [*FEED_ORDER, "valid", "email", "course", *[f"p_{c}" for c in PERSON_FIELDS], "secondary",
             "batch_type", "start_date", "end_date", "attended", "fee_waiver", "organization", "phone",
             "domain", "notes", "cert", "issue_date"]
    return out.select(*order)


__all__ = [
    "BULK_NULL_TOKENS",
    "UPLOAD",
    "BULK",
    "clean_strings",
    "normalize_dates",
    "parse_attended",
    "default_batch_type",
    "clean_certificate_ids",
    "split_valid_rows",
    "split_valid",
    "reject_reasons",
    "empty_columns",
    "prepare_feed",
]
