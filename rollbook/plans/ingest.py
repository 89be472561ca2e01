"""Ingest jobs: upload-mode ingest into an existing store and the bulk rebuild.

``upload_files`` and ``rebuild_from_files`` are the production jobs: they read CSV
files and commit the result to a store folder, where the next job opens it.
``apply_uploads`` skips uploads the store has already applied (so a re-run after
a stop never applies a file twice) and writes the rejected rows, the ledger of
applied uploads and the per-upload report with the snapshot.  The other
functions expose single stages for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import ingest as ops
from rollbook.operators.cleaning import BULK, UPLOAD
from rollbook.operators.reports import table_counts
from rollbook.session import work_path
from rollbook.sources.csv_feed import read_uploads
from rollbook.store import LEDGER, Store, empty_store, load_snapshot, load_store, save_store


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/feed_rows.parquet")


def applied_uploads(spark: SparkSession, store: Store) -> DataFrame:
    """Upload ids a store already holds (empty for a store without a ledger)."""
    if LEDGER in store.files:
        return spark.read.parquet(store.files[LEDGER])
    return spark.range(0).withColumnRenamed("id", "upload_id")  # known to be small, so joins broadcast it


def apply_uploads(
    spark: SparkSession,
    store_root: str,
    feed: DataFrame,
    out_root: str | None = None,
    default_batch_type: str = "public",
) -> str:
    """Apply every upload not yet applied; returns the new snapshot's path.

    The result is committed to the store itself unless ``out_root`` names another folder.
    """
    store = load_store(spark, store_root)
    done = applied_uploads(spark, store)
    pending = feed.join(done, "upload_id", "left_anti")
    run = ops.ingest(store, pending, UPLOAD, default_batch_type)
    changed = run.store
    ledger = done.unionByName(pending.select("upload_id").distinct())
    # A snapshot counts as complete only with its ledger, or a re-run would apply its files twice.
    notes = {LEDGER: ledger, "quarantine": run.rejected, "upload_report": run.upload_report, "changed_rows": run.changed_rows}
    return save_store(changed, out_root or store_root, notes=notes)


def latest_upload(feed: DataFrame) -> DataFrame:
    """The rows of the uploaded file received last."""
    last = feed.agg(F.max(F.struct("received_at", "upload_id")).alias("last")).select("last.upload_id")
    return feed.join(F.broadcast(last), "upload_id", "left_semi")


def rebuild(spark: SparkSession, feed: DataFrame, out_root: str) -> str:
    """Build a whole store out of a feed in bulk mode, in place of any store in ``out_root``.

    Prints the row count of each table and returns the new snapshot's path.
    """
    run = ops.ingest(empty_store(spark), feed, BULK)
    path = save_store(run.store, out_root, notes={"bulk_report": run.bulk_report})
    table_counts(load_snapshot(spark, path)).show(truncate=False)
    return path


def upload_files(spark: SparkSession, store_root: str, paths, form_batch_type: str | None = None) -> str:
    """Add uploaded CSV files to the store; files it already holds are skipped."""
    return apply_uploads(spark, store_root, read_uploads(spark, paths, UPLOAD, form_batch_type))


def rebuild_from_files(spark: SparkSession, store_root: str, paths) -> str:
    """Replace the store by one built from CSV files."""
    return rebuild(spark, read_uploads(spark, paths, BULK), store_root)


def ingest_upload(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments of the store after ingesting every upload of the feed."""
    path = apply_uploads(spark, root, read_feed(spark, root), work_path(spark, "ingest"))
    return ops.enrollments_with_keys(load_snapshot(spark, path))


def apply_latest_upload(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row that the newest uploaded file adds or changes.

    Only the buckets of these rows are written; rejected lines are quarantined.
    """
    path = apply_uploads(spark, root, latest_upload(read_feed(spark, root)), work_path(spark, "latest-upload"))
    return spark.read.parquet(load_snapshot(spark, path).files["changed_rows"])


def ingest_rebuild(spark: SparkSession, root: str) -> DataFrame:
    path = rebuild(spark, read_feed(spark, root), work_path(spark, "rebuild"))
    return ops.enrollments_with_keys(load_snapshot(spark, path))


def _upload(spark: SparkSession, root: str) -> ops.Ingest:
    return ops.ingest(load_store(spark, root), read_feed(spark, root), UPLOAD)


def upsert_courses(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).courses


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).new_courses


def upsert_batches(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).batches


def upsert_people(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).people


def register_emails(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).people_emails


def insert_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).enrollments


def insert_certifications(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).certifications


def upload_report(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).upload_report


def bulk_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.ingest(empty_store(spark), read_feed(spark, root), BULK).bulk_report


__all__ = [
    "apply_uploads",
    "rebuild",
    "upload_files",
    "rebuild_from_files",
    "ingest_upload",
    "ingest_rebuild",
    "latest_upload",
    "apply_latest_upload",
    "upsert_courses",
    "assign_ids",
    "upsert_batches",
    "upsert_people",
    "register_emails",
    "insert_enrollments",
    "insert_certifications",
    "upload_report",
    "bulk_report",
]
